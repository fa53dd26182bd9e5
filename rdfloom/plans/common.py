"""Building blocks shared by the jobs: rules, mapped tables and evidence objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.text import number_quoted
from rdfloom.context import run_dir
from rdfloom.operators import envelope as env
from rdfloom.operators import jsonld
from rdfloom.operators.mapping import (
    TRIPLE_COLUMNS, Mappings, Model, document_hash, flat_subject, flat_triples, nested_triples,
    non_null, parse_document, triples_table, typed_fields, with_flat_terms,
)
from rdfloom.operators.transform import with_transforms
from rdfloom.sources import json_scan
from rdfloom.sources.tables import FLAT_TABLE_MODELS, read_table

NESTED_MODEL = "SampleEvidenceExpression"

#: Table rows whose statements meet in one task, so that their set fits its memory.
ROWS_PER_TASK = 50_000


def rules_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mapping_rule")


def mappings(spark: SparkSession, base: str) -> Mappings:
    """The models of the rules table as it is now."""
    return Mappings.from_table(rules_table(spark, base))


def contexts(spark: SparkSession, base: str) -> dict[str, dict[str, str]]:
    """``{model: {iri: term}}`` for the inline JSON-LD contexts."""
    return jsonld.contexts_of(mappings(spark, base))


def spread(df: DataFrame) -> DataFrame:
    """Spread a source over the cluster when it arrives in fewer partitions than cores.

    Mapping is CPU work per record; a small table stored as one row group would
    otherwise be mapped by one task.  Large tables already have many
    partitions and pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def distinct_rows(df: DataFrame, source: DataFrame) -> DataFrame:
    """Each row of ``df`` once, in as many partitions as its ``source`` table has, or one per core."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, source.rdd.getNumPartitions())
    return df.repartition(parts, *df.columns).distinct()


def document_records(df: DataFrame, model: Model, field, iri_terms: dict[str, str],
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, subject, value)``: one JSON-LD document per record with a subject."""
    staged, get, terms = with_flat_terms(df, model, field, keep)
    ctx = jsonld.context_json(iri_terms)
    docs = staged.select(*keep, flat_subject(model, get, terms=terms).alias("subject"),
                         jsonld.flat_document(model, get, terms, iri_terms, ctx).alias("value"))
    return non_null(docs, "value", *keep, "subject")


def map_records(df: DataFrame, model: Model, field, kinds: set[str] | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with their ``subject`` and their statements as ``triples``."""
    staged, get, terms = with_flat_terms(df, model, field, keep)
    return staged.select(*keep, flat_subject(model, get, terms=terms).alias("subject"),
                         flat_triples(model, get, kinds, terms=terms).alias("triples"))


def mapped_table(spark: SparkSession, base: str, table: str, model: Model,
                 kinds: set[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """A source table with its ``subject`` and its statements as ``triples``."""
    df = spread(read_table(spark, base, table))
    return map_records(df, model, typed_fields(df), kinds, keep)


def statements_of(frames: dict[str, DataFrame], maps: Mappings, transforms: dict[str, dict] | None = None,
                  kinds: set[str] | None = None) -> DataFrame:
    """Every statement the flat rules give for the rows of each model's table (per row distinct).

    ``transforms`` holds, by model, fields to derive first: name -> function of the table giving a
    column.  A field of the same name is replaced; all functions see the original fields.
    """
    parts = []
    for name, df in frames.items():
        df = with_transforms(spread(df), (transforms or {}).get(name, {}))
        parts.append(triples_table(map_records(df, maps[name], typed_fields(df), kinds), "triples"))
    return reduce(DataFrame.unionByName, parts)


def subject_partitions(spark: SparkSession, frames: dict[str, DataFrame]) -> int:
    """Partitions in which the statements of each subject of these tables can meet."""
    rows = reduce(DataFrame.union, [df.select(F.lit(1)) for df in frames.values()]).count()
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def mapped_by_subject(df: DataFrame, model: Model, parts: int, distinct: bool = False) -> DataFrame:
    """The statements of a table's rows, all of one subject in one of ``parts`` partitions.

    With ``distinct``, equal rows are one record and each record gives a statement once; otherwise the
    statements still have to be made a set.
    """
    known = non_null(df.withColumn("_subject", flat_subject(model, typed_fields(df))), "_subject", *df.columns)
    known = known.repartition(parts, "_subject")
    if distinct:
        known = known.distinct()
    staged, get, terms = with_flat_terms(known, model, typed_fields(df), subject="_subject")
    mapped = triples_table(staged.select("_subject", flat_triples(model, get, terms=terms, repeats=not distinct).alias("triples")),
                           "triples", "_subject")
    return mapped.select(F.col("_subject").alias("s"), *TRIPLE_COLUMNS[1:])


def statements_by_subject(spark: SparkSession, frames: dict[str, DataFrame], maps: Mappings,
                          transforms: dict[str, dict] | None = None, other: DataFrame | None = None) -> DataFrame:
    """The statements of :func:`statements_of` and those of ``other``, all of one subject in one partition; they may repeat.

    Rows are sent to their subject's partition before they are mapped: a row is far smaller than its
    statements.  Grouping the result by ``s``, or making it a set, then moves nothing more.
    """
    frames = {name: with_transforms(df, (transforms or {}).get(name, {})) for name, df in frames.items()}
    parts = subject_partitions(spark, frames)
    found = [mapped_by_subject(df, maps[name], parts) for name, df in frames.items()]
    if other is not None:  # its records may repeat the statements of one subject very often
        found.append(other.select(*TRIPLE_COLUMNS).distinct().repartition(parts, "s"))
    return reduce(DataFrame.unionByName, found)


def source_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    """The source tables, or those named, by the model that maps them."""
    return {m: read_table(spark, base, t) for t, m in FLAT_TABLE_MODELS.items() if not names or t in names}


def flat_statements(spark: SparkSession, base: str, maps: Mappings | None = None,
                    tables: dict[str, str] | None = None,
                    kinds: set[str] | None = None) -> DataFrame:
    """Every statement the flat rules give for the source tables (per row distinct)."""
    maps = maps or mappings(spark, base)
    frames = {m: read_table(spark, base, t) for t, m in (tables or FLAT_TABLE_MODELS).items()}
    return statements_of(frames, maps, kinds=kinds)


def evidence_objects(spark: SparkSession, base: str) -> DataFrame:
    """``(seq, position, document)`` for the objects of every evidence record that
    frames cleanly and holds no object over the 1,000,000-byte cap."""
    raw = spread(read_table(spark, base, "evidence_raw").select("seq", "body"))
    return json_scan.json_objects(raw, "body", ["seq"], max_bytes=json_scan.NESTED_MAX_BYTES,
                                  strict=False)


def with_nested_triples(df: DataFrame, model: Model, document: str = "document") -> DataFrame:
    """Add ``triples``: the distinct statements of each nested document."""
    parsed = parse_document(model, number_quoted(F.col(document)))
    return df.withColumn("triples", nested_triples(model, parsed, document_hash(F.col(document))))


def nested_statements(spark: SparkSession, base: str, maps: Mappings | None = None) -> DataFrame:
    """``(seq, position, triple columns)`` of every evidence object."""
    maps = maps or mappings(spark, base)
    objs = with_nested_triples(evidence_objects(spark, base), maps[NESTED_MODEL])
    return triples_table(objs, "triples", "seq", "position")


def kept_and_quarantined(judged: DataFrame, name: str) -> DataFrame:
    """Rows without a ``reason``; the others are written to a quarantine folder, unchanged.

    The judged rows are written once, so both parts come from one pass over the source.
    """
    spark = judged.sparkSession
    folder = run_dir(spark, name)
    judged.write.parquet(f"{folder}/judged")
    rows = spark.read.schema(judged.schema).parquet(f"{folder}/judged")
    rows.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    return rows.where(F.col("reason").isNull())


def judged_messages(messages: DataFrame, maps: Mappings | None = None, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages with their ``value``, the columns ``keep`` and the ``reason`` against them, if any:
    ``undecodable``, or ``unknown_model`` where ``maps`` are given."""
    decoded = env.decode(messages, strict=False, keep=["topic_partition", "topic_offset", "value", *(keep or [])])
    reason = F.when(~F.col("decoded"), F.lit("undecodable"))
    if maps is not None:
        reason = reason.when(~F.col("model_name").isin(maps.names()), F.lit("unknown_model"))
    return decoded.withColumn("reason", reason).drop("decoded")


def accepted_messages(spark: SparkSession, base: str, maps: Mappings | None = None,
                      strict: bool = False) -> DataFrame:
    """Envelopes of the topic's usable messages; the rest is quarantined or, with ``strict``, an error."""
    messages = read_table(spark, base, "topic_messages")
    if strict:
        return env.decode(messages, strict=True)
    return kept_and_quarantined(judged_messages(messages, maps), "messages").drop("value", "reason")


def accepted_evidence(spark: SparkSession, base: str, max_bytes: int | None, strict: bool = False) -> DataFrame:
    """``(seq, position, document)`` of every object of the usable evidence records; the other
    records are quarantined or, with ``strict``, an error."""
    raw = read_table(spark, base, "evidence_raw").select("seq", "body")
    if strict:
        return json_scan.json_objects(raw, "body", ["seq"], max_bytes=max_bytes, strict=True)
    judged = json_scan.objects_and_rejects(raw, "body", "seq", max_bytes)
    return kept_and_quarantined(judged, "evidence").select("seq", "position", "document")


def accepted_drug_records(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Typed records of the usable lines of the DRUG dump; the other lines are quarantined or,
    with ``strict``, an error."""
    lines = read_table(spark, base, "drug_json")
    if strict:
        return json_scan.typed_drug_objects(lines, strict=True)
    checked = kept_and_quarantined(json_scan.typed_line_reasons(lines), "drug-json")
    return json_scan.typed_drug_objects(lines, strict=False, checked=checked)
