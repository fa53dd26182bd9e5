"""Jobs on source records and envelopes: string maps, tagging, coding, framing, checks.

Every function takes the session and the folder holding the source tables,
and returns a DataFrame; jobs that must leave files behind (quarantine
folders) write them under the session's shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.context import last_member_wins, run_dir
from rdfloom.operators import envelope as env
from rdfloom.operators.guard import size_offenders
from rdfloom.operators.transform import numeric_value
from rdfloom.functions.text import only_json_value
from rdfloom.plans.common import (
    NESTED_MODEL, accepted_drug_records, accepted_evidence, accepted_messages, judged_messages, mappings, spread,
)
from rdfloom.sources import json_scan
from rdfloom.sources.tables import FLAT_TABLE_MODELS, read_table


def _model_file(spark: SparkSession, base: str, model: str) -> str:
    return mappings(spark, base)[model].model_file


def row_to_string_map(spark: SparkSession, base: str) -> DataFrame:
    """Each ``source`` row as a map from upper-cased column name to text (NULL as "")."""
    df = read_table(spark, base, "source")
    return df.select("id", env.row_to_string_map(df).alias("row"))


def typed_record_to_map(spark: SparkSession, base: str) -> DataFrame:
    """Valid DRUG objects of the JSON dump as nine-key string maps."""
    typed = json_scan.typed_drug_objects(read_table(spark, base, "drug_json"), strict=False)
    return typed.select("line_no", "position", env.typed_record_to_map(typed).alias("row"))


def envelope_flat(spark: SparkSession, base: str) -> DataFrame:
    """``pk_data`` rows tagged for the PKDATA mapping."""
    return env.envelope_flat(spread(read_table(spark, base, "pk_data")), "PKDATA",
                             _model_file(spark, base, "PKDATA"))


def envelope_nested(spark: SparkSession, base: str) -> DataFrame:
    """Evidence objects (of records that pass the load checks) tagged for the nested mapping."""
    from rdfloom.plans.common import evidence_objects
    objs = evidence_objects(spark, base)
    return objs.select("seq", "position", *env.tag(
        NESTED_MODEL, _model_file(spark, base, NESTED_MODEL), env.NESTED_SOURCE,
        document=F.col("document")))


def envelope_encode(spark: SparkSession, base: str) -> DataFrame:
    """DRUG envelopes as UTF-8 JSON message bodies, keyed by drug id."""
    drug = read_table(spark, base, "drug")
    tagged = drug.select("id", *env.tag("DRUG", _model_file(spark, base, "DRUG"), env.FLAT_SOURCE,
                                        row=env.row_to_string_map(drug)))
    return tagged.select("id", env.encode(tagged).alias("value"))


def message_payload(spark: SparkSession, base: str) -> DataFrame:
    """The body of every topic message, metadata dropped."""
    return read_table(spark, base, "topic_messages").select(F.col("value").alias("message"))


def envelope_decode(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Envelopes of every topic message; undecodable ones are quarantined or, with ``strict``, an error."""
    return accepted_messages(spark, base, strict=strict)


def maps_to_table(spark: SparkSession, base: str) -> DataFrame:
    """PKDATA envelopes of the topic rebuilt as a table, columns looked up by key."""
    dec = env.decode(read_table(spark, base, "topic_messages"), strict=False)
    pk = dec.where(F.col("decoded") & (F.col("model_name") == "PKDATA"))
    return env.maps_to_table(pk, env.PKDATA_KEYS, ["topic_partition", "topic_offset"])


def documents_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Evidence envelopes of the topic parsed into typed nested rows."""
    dec = env.decode(read_table(spark, base, "topic_messages"), strict=False)
    docs = dec.where(F.col("decoded") & (F.col("model_name") == NESTED_MODEL))
    return env.documents_to_table(docs, env.EVIDENCE_TABLE_TYPE, ["topic_partition", "topic_offset"])


def record_size_guard(spark: SparkSession, base: str, max_bytes: int = 100_000) -> DataFrame:
    """Drugs whose metabolism text exceeds ``max_bytes`` of UTF-8: ``(id, bytes)``."""
    return size_offenders(read_table(spark, base, "drug"), "metabolism", "id", max_bytes)


def topic_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Messages that would stop the mapping streams, with the reason; also written
    to a quarantine folder."""
    judged = judged_messages(read_table(spark, base, "topic_messages"), mappings(spark, base))
    rejects = judged.where(F.col("reason").isNotNull()).select("topic_partition", "topic_offset", "value", "reason")
    folder = run_dir(spark, "topic-message-quarantine")
    rejects.write.parquet(folder)
    return spark.read.parquet(folder).select("topic_partition", "topic_offset", "reason")


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of all six source tables as one table (UNION ALL)."""
    maps = mappings(spark, base)
    frames = [env.envelope_flat(spread(read_table(spark, base, t)), m, maps[m].model_file)
              for t, m in FLAT_TABLE_MODELS.items()]
    return env.union_all(frames)


def mapping_transform(spark: SparkSession, base: str) -> DataFrame:
    """``pk_data.value`` with its numeric reading ``value_num`` (the VALUE_NUM field)."""
    pk = read_table(spark, base, "pk_data")
    return pk.select("id", "value", numeric_value(F.col("value")).alias("value_num"))


def json_objects_scan(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Every top-level JSON object of the evidence bodies; malformed bodies are quarantined
    as a whole or, with ``strict``, an error."""
    return accepted_evidence(spark, base, max_bytes=None, strict=strict)


def json_typed_scan(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """The DRUG JSON dump as typed rows; lines with an invalid object are quarantined as a
    whole or, with ``strict``, an error."""
    typed = accepted_drug_records(spark, base, strict)
    return typed.select(*[f.name for f in json_scan.DRUG_SCHEMA.fields])


def typed_json_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the DRUG JSON dump the typed load rejects, with the reason; the
    rejected lines are also written to a quarantine folder."""
    checked = json_scan.typed_line_reasons(read_table(spark, base, "drug_json"))
    rejects = checked.where(F.col("reason").isNotNull()).select("line_no", "reason", "text")
    folder = run_dir(spark, "drug-json-quarantine")
    rejects.write.parquet(folder)
    return spark.read.parquet(folder).select("line_no", "reason")


def evidence_body_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Evidence records the document load rejects: ``(seq, reason, bytes)``; the
    records are also written to a quarantine folder."""
    raw = read_table(spark, base, "evidence_raw")
    rejects = json_scan.body_rejects(raw.select("seq", "body"), "body", "seq", keep=["body"])
    folder = run_dir(spark, "evidence-quarantine")
    rejects.write.parquet(folder)
    return spark.read.parquet(folder).select("seq", "reason", "bytes")


def jsonld_array_split(spark: SparkSession, base: str) -> DataFrame:
    """Elements of evidence bodies that are one JSON array of objects, one row each."""
    last_member_wins(spark)
    raw = read_table(spark, base, "evidence_raw").select("seq", "body")
    arrays = raw.where(F.col("body").rlike(r"^[ \t\n\r]*\[")
                       & F.schema_of_variant(only_json_value(F.col("body"))).startswith("ARRAY"))
    objs = json_scan.json_objects(arrays, "body", ["seq"], strict=False)
    return objs.select("seq", "position", F.col("document").alias("value"))
