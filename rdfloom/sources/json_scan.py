"""Raw JSON text to top-level objects, and strict typed records.

``frame`` runs the Arrow-batched framing helper once per text; everything
after it (size caps, type checks, explode) is JVM-side column work.  Each text
is framed on its own, so the work splits by row: a file whose objects never
span two rows scales with the number of rows, not with one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.context import last_member_wins
from rdfloom.functions.jsonframe import frame_json

NESTED_MAX_BYTES = 1_000_000
TYPED_MAX_BYTES = 100_000

DRUG_STRING_FIELDS = ["STRUCTUREID", "MOLFILE", "FORMULA", "NAME", "HASH", "SMILES", "METABOLISM"]
DRUG_SCHEMA = T.StructType(
    [T.StructField("ID", T.IntegerType(), False)]
    + [T.StructField(n, T.StringType()) for n in DRUG_STRING_FIELDS[:2]]
    + [T.StructField("MOLWEIGHT", T.DoubleType())]
    + [T.StructField(n, T.StringType()) for n in DRUG_STRING_FIELDS[2:]]
)
"""The typed DRUG record: a required 32-bit ID, an optional number, seven strings."""

_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def frame(df: DataFrame, text: str) -> DataFrame:
    """Add ``frame: struct<error, objects>`` for the JSON text column ``text``."""
    return df.withColumn("frame", frame_json(F.col(text)))


def _fail_if(cond: Column, message: Column) -> Column:
    return F.when(cond, F.raise_error(message))


def json_objects(df: DataFrame, text: str, keys: list[str], max_bytes: int | None = None,
                 strict: bool = True) -> DataFrame:
    """One row per top-level object of ``text``: ``keys``, ``position`` and ``document``.

    With ``strict`` a text that cannot be framed (or, with ``max_bytes``, an
    object above the cap in UTF-8 bytes) ends the job with an error naming it;
    without it such texts give no rows.
    """
    framed = frame(df, text)
    err = F.col("frame.error")
    key_text = F.to_json(F.struct(*keys))
    if max_bytes is not None:
        big = F.exists("frame.objects", lambda o: F.octet_length(o) > max_bytes)
    else:
        big = F.lit(False)
    if strict:
        objects = F.coalesce(
            _fail_if(err.isNotNull(), F.concat(F.lit("malformed JSON text at "), key_text)),
            _fail_if(big, F.concat(F.lit(f"JSON object above {max_bytes} bytes at "), key_text)),
            F.col("frame.objects"))
    else:
        objects = F.when(err.isNull() & ~big, F.col("frame.objects"))
    return framed.select(*keys, F.posexplode(objects).alias("position", "document")).withColumn(
        "position", F.col("position").cast("int"))


def body_rejects(df: DataFrame, text: str, key: str, max_bytes: int = NESTED_MAX_BYTES,
                 keep: list[str] | None = None) -> DataFrame:
    """``(key, reason, bytes, *keep)`` for each text that is malformed or holds an
    object over the cap."""
    framed = frame(df, text)
    big = F.exists("frame.objects", lambda o: F.octet_length(o) > max_bytes)
    reason = (F.when(F.col("frame.error").isNotNull(), F.lit("malformed"))
              .when(big, F.lit("too_large")))
    return (framed.select(key, reason.alias("reason"),
                          F.octet_length(text).cast("bigint").alias("bytes"), *(keep or []))
            .where(F.col("reason").isNotNull()))


def _kind(v: Column, member: str) -> Column:
    """Variant type name of a member, NULL when absent; JSON null is ``VOID``."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant"))


def drug_object_reason(obj: Column, v: Column, max_bytes: int = TYPED_MAX_BYTES) -> Column:
    """Why a DRUG object (text ``obj``, parsed ``v``) is invalid, or NULL:
    ``malformed``, ``too_large``, ``missing_id`` or ``bad_type``, the first that applies."""
    id_kind = _kind(v, "ID")
    id_value = F.try_variant_get(v, "$.ID", "bigint")
    id_ok = id_kind.rlike(_INTEGER) & id_value.between(-(2 ** 31), 2 ** 31 - 1)
    weight_kind = _kind(v, "MOLWEIGHT")
    weight_ok = weight_kind.isNull() | (weight_kind == "VOID") | weight_kind.rlike(_NUMBER)
    strings_ok = F.lit(True)
    for name in DRUG_STRING_FIELDS:
        k = _kind(v, name)
        strings_ok = strings_ok & (k.isNull() | k.isin("STRING", "VOID"))
    return (F.when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("malformed"))
            .when(F.octet_length(obj) > max_bytes, F.lit("too_large"))
            .when(id_kind.isNull() | (id_kind == "VOID"), F.lit("missing_id"))
            .when(~id_ok | ~weight_ok | ~strings_ok, F.lit("bad_type")))


def typed_line_reasons(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``reason``: that of the line's first failing object, ``malformed`` if it
    cannot be framed, NULL for a good line."""
    last_member_wins(df.sparkSession)
    framed = frame(df, text)
    # Parse each object once; the checks then read the parsed value.
    parsed = F.transform("frame.objects", lambda o: F.struct(o.alias("o"), F.try_parse_json(o).alias("v")))
    per_object = F.transform(parsed, lambda x: drug_object_reason(x["o"], x["v"]))
    first = F.try_element_at(F.filter(per_object, lambda r: r.isNotNull()), F.lit(1))
    return framed.withColumn(
        "reason", F.when(F.col("frame.error").isNotNull(), F.lit("malformed")).otherwise(first))


def drug_record(v: Column) -> Column:
    """The typed DRUG struct of a validated, parsed object (keys matched exactly)."""
    fields = []
    for f in DRUG_SCHEMA.fields:
        fields.append(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    return F.struct(*fields)


def typed_drug_objects(df: DataFrame, key: str = "line_no", text: str = "text",
                       strict: bool = True, checked: DataFrame | None = None) -> DataFrame:
    """One typed DRUG row per object: ``key``, ``position``, ``reason`` and the record fields.

    With ``strict`` the first invalid line ends the job; otherwise invalid lines
    are left out.  ``checked`` is :func:`typed_line_reasons` of ``df`` where it is at hand.
    """
    checked = typed_line_reasons(df, text) if checked is None else checked
    reason = F.col("reason")
    if strict:
        objects = F.coalesce(
            _fail_if(reason.isNotNull(),
                     F.concat(F.lit("invalid DRUG record ("), reason, F.lit(") at "),
                              F.col(key).cast("string"))),
            F.col("frame.objects"))
    else:
        objects = F.when(reason.isNull(), F.col("frame.objects"))
    exploded = checked.select(key, F.posexplode(objects).alias("position", "document"))
    parsed = exploded.select(key, F.col("position").cast("int").alias("position"),
                             F.parse_json("document").alias("v"))
    return parsed.select(key, "position", drug_record(F.col("v")).alias("r")).select(key, "position", "r.*")


def objects_and_rejects(df: DataFrame, text: str, key: str, max_bytes: int | None = NESTED_MAX_BYTES) -> DataFrame:
    """Frame each text once into both outputs of a load: one row per object of a
    good text (``reason`` NULL, ``position``, ``document``) and one row per
    rejected text (``reason``, its ``bytes`` and the text as ``body``).

    Writing this frame once lets a job read the objects and the quarantine
    rows from the same Python pass.
    """
    framed = frame(df, text)
    big = F.exists("frame.objects", lambda o: F.octet_length(o) > max_bytes) if max_bytes else F.lit(False)
    reason = (F.when(F.col("frame.error").isNotNull(), F.lit("malformed"))
              .when(big, F.lit("too_large")))
    null_item = F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("document"))
    items = F.when(reason.isNull(), F.transform(
        "frame.objects", lambda o, i: F.struct(i.alias("position"), o.alias("document")))
    ).otherwise(F.array(null_item))
    staged = framed.select(key, reason.alias("reason"),
                           F.when(reason.isNotNull(), F.octet_length(text).cast("bigint")).alias("bytes"),
                           F.when(reason.isNotNull(), F.col(text)).alias("body"),
                           items.alias("items"))
    return staged.select(key, "reason", "bytes", "body", F.inline("items"))
