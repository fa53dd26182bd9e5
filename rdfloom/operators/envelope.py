"""Envelopes: a payload tagged with the mapping that should be applied to it.

``model_name, model_file, source_type, document, row`` where ``row`` is a
flat record as ``map<string,string>`` and ``document`` the text of a nested
JSON object; the unused payload is NULL.  Envelopes travel through topics as
UTF-8 JSON objects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.context import last_member_wins
from rdfloom.functions.text import ANY_JSON, double_text, only_json_value, value_text

ENVELOPE_TYPE = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_file", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("row", T.MapType(T.StringType(), T.StringType())),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_TYPE.fields]

FLAT_SOURCE = "OBJECT"
TYPED_SOURCE = "Json"
NESTED_SOURCE = "JL"


def row_to_string_map(df: DataFrame) -> Column:
    """``map<string,string>`` of a row: upper-cased column name to canonical text.

    NULL becomes ``""``.  Of two columns whose names agree ignoring case the
    last wins, resolved here on the schema rather than per row.
    """
    chosen: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        chosen.pop(f.name.upper(), None)
        chosen[f.name.upper()] = f
    parts: list[Column] = []
    for key, f in chosen.items():
        parts += [F.lit(key), F.coalesce(value_text(F.col(f"`{f.name}`"), f.dataType), F.lit(""))]
    return F.create_map(*parts)


DRUG_MAP_KEYS = ["ID", "STRUCTUREID", "MOLFILE", "MOLWEIGHT", "FORMULA", "NAME", "HASH",
                 "SMILES", "METABOLISM"]
"""The nine keys of a typed DRUG record as a string map, in record order."""


def typed_record_to_map(df: DataFrame) -> Column:
    """Nine-key string map of typed DRUG records; absent fields give ``""``."""
    parts: list[Column] = []
    for key in DRUG_MAP_KEYS:
        c = F.col(key)
        text = double_text(c) if key == "MOLWEIGHT" else c.cast("string")
        parts += [F.lit(key), F.coalesce(text, F.lit(""))]
    return F.create_map(*parts)


def tag(model_name: str, model_file: str, source_type: str,
        document: Column | None = None, row: Column | None = None) -> list[Column]:
    """The five envelope columns for one mapping."""
    return [
        F.lit(model_name).alias("model_name"),
        F.lit(model_file).alias("model_file"),
        F.lit(source_type).alias("source_type"),
        (document if document is not None else F.lit(None).cast("string")).alias("document"),
        (row if row is not None else F.lit(None).cast("map<string,string>")).alias("row"),
    ]


def envelope_flat(df: DataFrame, model_name: str, model_file: str,
                  source_type: str = FLAT_SOURCE) -> DataFrame:
    """Tag each row of a table for a flat mapping."""
    return df.select(*tag(model_name, model_file, source_type, row=row_to_string_map(df)))


def encode(envelopes: DataFrame) -> Column:
    """UTF-8 JSON body of an envelope; NULL payloads are written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in ENVELOPE_COLUMNS]),
                     {"ignoreNullFields": "false"}).cast("binary")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same column names."""
    return reduce(DataFrame.unionByName, frames)


def _kind(v: Column, member: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant"))


def _optional_string(v: Column, member: str) -> Column:
    k = _kind(v, member)
    return k.isNull() | k.isin("STRING", "VOID")


_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\["\\/bfnrt][^"\\\x00-\x1f]*+)*+"'
_OPTIONAL = f"(?:null|{_TEXT})"
_PAIR = f"{_TEXT}: *+{_OPTIONAL}"
#: The form in which envelopes are written: only their own members, in order, all texts or null.
_WRITTEN = (rf'^\{{"model_name": *+{_TEXT}, *+"model_file": *+{_OPTIONAL}, *+"source_type": *+{_OPTIONAL}, *+'
            rf'"document": *+{_OPTIONAL}, *+"row": *+(?:null|\{{(?:{_PAIR}(?:, *+{_PAIR})*+)?+\}})\}}\z')


def _valid(v: Column) -> Column:
    """Whether a JSON value is an envelope."""
    row_kind = _kind(v, "row")
    row_values = F.try_variant_get(v, "$.row", "map<string,variant>")
    row_ok = (row_kind.isNull() | (row_kind == "VOID")
              | (row_kind.startswith("OBJECT")
                 & F.forall(F.map_values(row_values),
                            lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))))
    ok = (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
          & (_kind(v, "model_name") == "STRING")
          & _optional_string(v, "model_file") & _optional_string(v, "source_type")
          & _optional_string(v, "document") & row_ok)
    return F.coalesce(ok, F.lit(False))


def decode(messages: DataFrame, value: str = "value", strict: bool = True,
           keep: list[str] | None = None) -> DataFrame:
    """Envelope columns read from UTF-8 JSON message bodies.

    A body is valid when it is UTF-8, one complete JSON object, has a string
    ``model_name``, string-or-null ``model_file``, ``source_type`` and
    ``document``, and a ``row`` that is null or an object of strings.  Other
    members are ignored.  With ``strict`` an invalid body ends the job with an
    error naming it; otherwise the envelope is NULL and ``decoded`` is false.
    """
    keep = keep if keep is not None else [c for c in ("topic_partition", "topic_offset")
                                          if c in messages.columns]
    last_member_wins(messages.sparkSession)
    text = F.col("_text")
    # Each body is parsed once, behind a generator: filters on decoded fields are
    # not pushed below it, so the optimizer cannot copy the parse into every predicate.
    # Bodies in the written form need no checks of types; only the others are read as variants.
    bodies = messages.select(*keep, F.col(value).cast("string").alias("_text"))
    written = F.when(F.is_valid_utf8(text) & text.rlike(_WRITTEN), F.from_json(text, ENVELOPE_TYPE, ANY_JSON))
    bodies = bodies.select(*keep, "_text", F.explode_outer(F.array(written)).alias("_e"))
    keys = F.map_keys("_e.row")
    plain = F.col("_e.model_name").isNotNull() & (F.col("_e.row").isNull() | (F.size(F.array_distinct(keys)) == F.size(keys)))
    parse = F.when(~F.col("_plain") & F.is_valid_utf8(text), only_json_value(text))
    parsed = (bodies.select(*keep, "_text", "_e", plain.alias("_plain"))
              .select(*keep, "_e", "_plain", F.explode_outer(F.array(parse)).alias("_v")))
    v = F.col("_v")
    read = {f.name: F.col(f"_e.{f.name}") for f in ENVELOPE_TYPE.fields}
    read["row"] = F.map_from_entries(F.sort_array(F.map_entries("_e.row")))  # in the order that variants have
    fields = {f.name: F.when(F.col("_plain"), read[f.name])
              .otherwise(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString())) for f in ENVELOPE_TYPE.fields}
    staged = parsed.select(*keep, (F.col("_plain") | _valid(v)).alias("decoded"),
                           *[c.alias(f"_{k}") for k, c in fields.items()])
    if strict:
        where = F.to_json(F.struct(*keep)) if keep else F.lit("a message")
        err = F.raise_error(F.concat(F.lit("undecodable message at "), where))
        cols = [F.when(F.col("decoded"), F.col(f"_{k}")).otherwise(err.cast(t.dataType)).alias(k)
                for k, t in zip(fields, ENVELOPE_TYPE.fields)]
        return staged.select(*keep, *cols)
    cols = [F.when(F.col("decoded"), F.col(f"_{k}")).alias(k) for k in fields]
    return staged.select(*keep, "decoded", *cols)


PKDATA_KEYS = ["ID", "DRUG_ID", "SOURCE_ID", "SPECIE_ID", "ROUTE_ID", "PARAMETER_ID", "VALUE", "UNIT"]
"""The keys of a PKDATA row map that the PKDATA rules read."""


def maps_to_table(envelopes: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """One string column per key, looked up by name (NULL when absent)."""
    return envelopes.select(*keep, *[F.try_element_at("row", F.lit(k)).alias(k) for k in keys])


EVIDENCE_TABLE_TYPE = T.StructType([
    T.StructField("evidenceId", T.StringType()),
    T.StructField("recordedAt", T.StringType()),
    T.StructField("drug", T.StructType([T.StructField("id", T.LongType()),
                                        T.StructField("name", T.StringType())])),
    T.StructField("species", T.StructType([T.StructField("id", T.LongType()),
                                           T.StructField("name", T.StringType())])),
    T.StructField("route", T.StructType([T.StructField("id", T.LongType()),
                                         T.StructField("name", T.StringType())])),
    T.StructField("source", T.StructType([T.StructField("id", T.LongType()),
                                          T.StructField("title", T.StringType()),
                                          T.StructField("agency", T.StringType())])),
    T.StructField("measurements", T.ArrayType(T.StructType([
        T.StructField("parameter", T.StructType([T.StructField("id", T.LongType()),
                                                 T.StructField("name", T.StringType())])),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timePoints", T.ArrayType(T.DoubleType())),
    ]))),
    T.StructField("comment", T.StringType()),
])
"""Typed shape of an evidence document (names matched exactly)."""


def documents_to_table(envelopes: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Parse each envelope's document into typed nested columns."""
    return envelopes.select(*keep, F.from_json("document", schema, ANY_JSON).alias("d")).select(*keep, "d.*")
