"""Text forms of typed values, as they appear in string maps and RDF literals.

Every value that leaves a typed table becomes text in one canonical form:

* integers in decimal;
* doubles as the shortest decimal that reads back equal, always with a
  fractional digit and never with an exponent (``180.0``, ``0.0001``);
* dates as ``yyyy-MM-dd``;
* timestamps in UTC as ``yyyy-MM-dd HH:mm:ss`` plus the non-zero fraction of a
  second without trailing zeros;
* strings unchanged.

All of it is built from JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark writes doubles like Java's Double.toString: "1.2345E7", "1.0E-4".
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _without_exponent(s: Column) -> Column:
    """Plain notation of a number's text in scientific notation; other text has no meaning here."""
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    point = F.regexp_extract(s, _SCI, 4).cast("int") + F.lit(1)
    n = F.length(digits)
    int_part = F.when(point <= 0, F.lit("0")).when(
        point >= n, F.rpad(digits, point, "0")
    ).otherwise(digits.substr(F.lit(1), point))
    frac_part = F.when(
        point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)
    ).when(point >= n, F.lit("")).otherwise(digits.substr(point + 1, n - point))
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    return F.concat(sign, int_part, F.lit("."), frac_part)


def double_text(c: Column) -> Column:
    """Plain-notation text of a double (or float) column.

    Spark's own cast gives the shortest round-trip digits but switches to
    scientific notation outside [1e-3, 1e7); this shifts the decimal point
    back so the text never carries an exponent.
    """
    s = c.cast("string")
    # Few numbers need the shift.  As a lambda it stays out of the code generated for the whole row,
    # which is then small enough for the JVM to compile.
    return F.when(s.contains("E"), F.transform(F.array(s), _without_exponent)[0]).otherwise(s)


def utc_timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fff]`` of a timestamp, in UTC, whatever the session zone."""
    since_1970 = F.make_dt_interval(secs=F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_1970).cast("string")


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a typed column; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                          T.DateType, T.TimestampNTZType, T.BooleanType)):
        return c.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.make_valid_utf8(c.cast("string"))
    return F.to_json(c)


def missing_to_null(c: Column) -> Column:
    """NULL for a missing value: NULL or the empty string."""
    return F.when(c != "", c)


def trimmed(c: Column) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# A quote, a backslash or a control character: text that JSON must escape.
_NEEDS_ESCAPE = r'["\\\x00-\x1f]'


def json_string(c: Column) -> Column:
    """The JSON string literal (quoted and escaped) of a string column; ``null`` for NULL.

    Text with nothing to escape is just quoted; only the rest goes through the
    JSON writer.
    """
    wrapped = F.to_json(F.array(c))
    escaped = wrapped.substr(F.lit(2), F.length(wrapped) - 2)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(_NEEDS_ESCAPE), escaped)
            .otherwise(F.concat(F.lit('"'), c, F.lit('"'))))


def utf8_text(c: Column) -> Column:
    """Decode a binary column as UTF-8, turning invalid bytes into U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


# A JSON string, kept as it is, or a number outside strings.
_STRING_OR_NUMBER = r'''"((?:[^"\\]++|\\.)*+)"|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'''


def number_quoted(document: Column) -> Column:
    """JSON text with every number as a string of its exact text, so that parsing loses no digit."""
    return F.regexp_replace(document, _STRING_OR_NUMBER, '"$1$2"')


#: Options of the JSON parser that lift its limits on depth and on the length of numbers and strings.
ANY_JSON = {"maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1)}

_END = "end of the only value"


def only_json_value(text: Column) -> Column:
    """The one JSON value that a text holds, as a variant; NULL if it holds anything else.

    Spark's parser stops after the first value, so the text is read as the first of two array
    elements; text after its value then breaks the array or adds to it.  Objects that repeat a
    member are read after :func:`rdfloom.context.last_member_wins`.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
