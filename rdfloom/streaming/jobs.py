"""Streaming jobs: mapping streams, topic copies and their run modes.

Each ``start_*`` function starts one named query on a topic folder with its
own checkpoint and returns the :class:`StreamingQuery`; :func:`run` drives it
to the end of the available input.  The ``(spark, base)`` functions publish
the ``topic_messages`` table as a topic folder, run a query over it from the
earliest file, and return what the query wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rdfloom.context import run_dir
from rdfloom.operators import envelope as env
from rdfloom.operators import jsonld
from rdfloom.operators.mapping import Mappings, rows_of
from rdfloom.plans.common import NESTED_MODEL, contexts, judged_messages, mappings, with_nested_triples
from rdfloom.sources import json_scan, topics
from rdfloom.sources.tables import read_table
from rdfloom.streaming.mapping import flat_documents, nested_entities

FLAT_INTERVAL = "1 second"
NESTED_INTERVAL = "30 seconds"


# ------------------------------------------------------------------ running

def _writer(df: DataFrame, name: str, checkpoint: str, trigger: str | None):
    w = (df.writeStream.queryName(name).outputMode("append")
         .option("checkpointLocation", checkpoint))
    return w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)


@contextmanager
def one_store_per_core(spark: SparkSession) -> Iterator[None]:
    """New queries started here divide their state by cores.

    Every micro-batch commits each store, however few rows it has, so more stores only take time.
    A query that resumes keeps the stores of its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(*queries: StreamingQuery) -> None:
    """Drive queries, side by side, to the end of their available input, then stop them.

    A failed query raises its error here.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _values(records: DataFrame) -> DataFrame:
    return records.select(F.lit(None).cast("binary").alias("key"),
                          F.encode(F.col("value"), "UTF-8").alias("value"))


def read_values(spark: SparkSession, folder: str) -> DataFrame:
    """The message values of an output topic folder, as UTF-8 text."""
    return spark.read.schema("key binary, value binary").parquet(folder) \
        .select(F.col("value").cast("string").alias("value"))


def _usable(messages: DataFrame, maps: Mappings, strict: bool) -> DataFrame:
    """Envelopes of known models; with ``strict`` any other message ends the query."""
    decoded = env.decode(messages, strict=strict)
    known = F.col("model_name").isin(maps.names())
    if strict:
        unknown = F.raise_error(F.concat(F.lit("no mapping rules for model "), F.col("model_name")))
        return decoded.where(F.when(known, F.lit(True)).otherwise(unknown.cast("boolean")))
    return decoded.where(F.col("decoded") & known)


# ------------------------------------------------------------ mapping streams

def flat_stream(spark: SparkSession, topic: str, maps: Mappings,
                ctx: dict[str, dict[str, str]], strict: bool = False) -> DataFrame:
    """Streaming ``value`` column: one JSON-LD document per flat envelope."""
    usable = _usable(topics.stream_topic(spark, topic), maps, strict)
    flat = usable.where(F.coalesce(F.col("source_type"), F.lit("")) != env.NESTED_SOURCE)
    return flat_documents(maps, ctx, flat)


def start_flat_mapping(spark: SparkSession, topic: str, maps: Mappings,
                       ctx: dict[str, dict[str, str]], output: str, checkpoint: str,
                       trigger: str | None = None, name: str = "flat_mapping",
                       strict: bool = False) -> StreamingQuery:
    """Start the flat mapping stream: ``topic`` to JSON-LD values in ``output``.

    ``trigger`` is a processing-time interval (``"1 second"``) or ``None`` to
    process everything available once.  With ``strict`` an unusable message ends
    the query; otherwise it is left to :func:`start_quarantine`.
    """
    docs = flat_stream(spark, topic, maps, ctx, strict)
    return _writer(_values(docs), name, checkpoint, trigger).format("parquet").start(output)


def nested_stream(spark: SparkSession, topic: str, maps: Mappings, strict: bool = False) -> DataFrame:
    """Streaming ``(key, value)`` entities, each subject kept only the first time."""
    usable = _usable(topics.stream_topic(spark, topic), maps, strict)
    nested = usable.where(F.col("source_type") == env.NESTED_SOURCE)
    return dedup_entities(nested_entities(maps, nested))


def dedup_entities(entities: DataFrame) -> DataFrame:
    """First entity per key, for ever: state keyed by subject, never expired."""
    return entities.dropDuplicates(["key"])


def start_nested_mapping(spark: SparkSession, topic: str, maps: Mappings, output: str,
                         checkpoint: str, trigger: str | None = None,
                         name: str = "nested_mapping", keep_key: bool = False,
                         strict: bool = False) -> StreamingQuery:
    """Start the nested mapping stream: ``topic`` to one entity per subject in ``output``."""
    ents = nested_stream(spark, topic, maps, strict)
    out = ents if keep_key else ents.drop("key")
    with one_store_per_core(spark):
        return _writer(_values(out), name, checkpoint, trigger).format("parquet").start(output)


def start_quarantine(spark: SparkSession, topic: str, maps: Mappings, output: str, checkpoint: str,
                     trigger: str | None = None, name: str = "quarantine") -> StreamingQuery:
    """Start a stream of the messages that the mapping streams cannot use, unchanged, with the reason."""
    judged = judged_messages(topics.stream_topic(spark, topic), maps)
    rejects = judged.where(F.col("reason").isNotNull()).select("topic_partition", "topic_offset", "value", "reason")
    return _writer(rejects, name, checkpoint, trigger).format("parquet").start(output)


def _with_quarantine(mapping: StreamingQuery, spark: SparkSession, topic: str, maps: Mappings, checkpoint: str,
                     strict: bool) -> list[StreamingQuery]:
    if strict:
        return [mapping]
    return [mapping, start_quarantine(spark, topic, maps, f"{checkpoint}-rejects", f"{checkpoint}-rejects-ckpt",
                                      name=f"{mapping.name}_quarantine")]


def map_flat(spark: SparkSession, topic: str, maps: Mappings, ctx: dict[str, dict[str, str]], output: str,
             checkpoint: str, strict: bool = False, **options) -> None:
    """Run the flat mapping stream, and the quarantine beside it, to the end of the topic."""
    mapping = start_flat_mapping(spark, topic, maps, ctx, output, checkpoint, strict=strict, **options)
    run(*_with_quarantine(mapping, spark, topic, maps, checkpoint, strict))


def map_nested(spark: SparkSession, topic: str, maps: Mappings, output: str, checkpoint: str,
               strict: bool = False, **options) -> None:
    """Run the nested mapping stream, and the quarantine beside it, to the end of the topic."""
    mapping = start_nested_mapping(spark, topic, maps, output, checkpoint, strict=strict, **options)
    run(*_with_quarantine(mapping, spark, topic, maps, checkpoint, strict))


def map_both(spark: SparkSession, topic: str, maps: Mappings, ctx: dict[str, dict[str, str]], output: str) -> DataFrame:
    """Run both mapping streams side by side, each into its own part of ``output``; all values, read back."""
    flat, nested = run_dir(spark, "flat-ckpt"), run_dir(spark, "nested-ckpt")
    first = start_flat_mapping(spark, topic, maps, ctx, output + "/flat", flat)
    second = start_nested_mapping(spark, topic, maps, output + "/nested", nested)
    run(*_with_quarantine(first, spark, topic, maps, flat, False), *_with_quarantine(second, spark, topic, maps, nested, False))
    return spark.read.schema("key binary, value binary").parquet(output + "/flat", output + "/nested") \
        .select(F.col("value").cast("string").alias("value"))


def stage_topic(spark: SparkSession, base: str) -> str:
    """Publish the ``topic_messages`` table, messages unchanged, as a topic folder."""
    folder = run_dir(spark, "topic")
    topics.publish(read_table(spark, base, "topic_messages"), folder)
    return folder


def flat_mapping_stream(spark: SparkSession, base: str) -> DataFrame:
    """The flat mapping stream run over the whole topic; its published values."""
    maps, ctx = mappings(spark, base), contexts(spark, base)
    topic = stage_topic(spark, base)
    out, ckpt = run_dir(spark, "flat-out"), run_dir(spark, "flat-ckpt")
    map_flat(spark, topic, maps, ctx, out, ckpt)
    return read_values(spark, out)


def nested_mapping_stream(spark: SparkSession, base: str) -> DataFrame:
    """The nested mapping stream run over the whole topic; its published values."""
    maps = mappings(spark, base)
    topic = stage_topic(spark, base)
    out, ckpt = run_dir(spark, "nested-out"), run_dir(spark, "nested-ckpt")
    map_nested(spark, topic, maps, out, ckpt)
    return read_values(spark, out)


def stream_trigger(spark: SparkSession, base: str) -> DataFrame:
    """The flat stream on a 1-second trigger until drained and, side by side, once over all
    available input from a checkpoint of its own; the second run's values."""
    maps, ctx = mappings(spark, base), contexts(spark, base)
    topic = stage_topic(spark, base)
    out1, ck1 = run_dir(spark, "trigger-interval"), run_dir(spark, "trigger-interval-ckpt")
    out2, ck2 = run_dir(spark, "trigger-once"), run_dir(spark, "trigger-once-ckpt")
    first = start_flat_mapping(spark, topic, maps, ctx, out1, ck1, trigger=FLAT_INTERVAL, name="flat_mapping_interval")
    second = start_flat_mapping(spark, topic, maps, ctx, out2, ck2, name="flat_mapping_once")
    run(*_with_quarantine(first, spark, topic, maps, ck1, False), *_with_quarantine(second, spark, topic, maps, ck2, False))
    return read_values(spark, out2)


def union_mapped_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Both mapping streams writing their own part of one output topic, read as one."""
    maps, ctx = mappings(spark, base), contexts(spark, base)
    topic = stage_topic(spark, base)
    return map_both(spark, topic, maps, ctx, run_dir(spark, "mapped-topic"))


def clean_topic_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Both mapping streams over the topic's messages that would not stop them.

    Messages that do not decode, or name a model without rules, are left out
    (``topic_message_rejects`` lists them); the rest are published to a topic
    folder, mapped by the flat and the nested stream, and read back as one
    output topic of JSON-LD values.
    """
    maps, ctx = mappings(spark, base), contexts(spark, base)
    cols = [f.name for f in topics.TOPIC_SCHEMA.fields]
    dec = env.decode(read_table(spark, base, "topic_messages"), strict=False, keep=cols)
    clean = dec.where(F.col("decoded") & F.col("model_name").isin(maps.names())).select(*cols)
    topic = run_dir(spark, "clean-topic")
    topics.publish(clean, topic)
    return map_both(spark, topic, maps, ctx, run_dir(spark, "clean-mapped-topic"))


# --------------------------------------------------------------- topic copies

def start_topic_copy(spark: SparkSession, source: str, output: str, checkpoint: str,
                     trigger: str | None = None, name: str = "topic_copy",
                     columns: list[str] | None = None) -> StreamingQuery:
    """Copy messages of one topic folder into another, in append mode."""
    cols = columns or ["key", "value", "topic_partition", "topic_offset", "ts"]
    msgs = topics.stream_topic(spark, source, files_per_batch=None).select(*cols)
    return _writer(msgs, name, checkpoint, trigger).format("parquet").start(output)


def topic_stream_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the topic streamed from the earliest offset, metadata kept."""
    topic = stage_topic(spark, base)
    out = run_dir(spark, "scan-out")
    run(start_topic_copy(spark, topic, out, run_dir(spark, "scan-ckpt"), name="topic_scan"))
    return spark.read.schema(topics.TOPIC_SCHEMA).parquet(out)


def topic_stream_sink(spark: SparkSession, base: str) -> DataFrame:
    """Message values streamed into a new topic by a named query that is stopped
    after its first micro-batch and restarted on the same checkpoint."""
    topic = stage_topic(spark, base)
    out, ckpt = run_dir(spark, "sink-out"), run_dir(spark, "sink-ckpt")
    first = start_topic_copy(spark, topic, out, ckpt, trigger=FLAT_INTERVAL, name="topic_sink",
                             columns=["key", "value"])
    while first.isActive and first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    run(start_topic_copy(spark, topic, out, ckpt, name="topic_sink", columns=["key", "value"]))
    return spark.read.schema("key binary, value binary").parquet(out).select("value")


def stream_rate_limit(spark: SparkSession, base: str,
                      max_messages: int = topics.MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """``(batch_id, messages)`` per micro-batch of a capped stream over the topic."""
    topic = run_dir(spark, "topic")
    topics.publish(read_table(spark, base, "topic_messages"), topic, records_per_file=max(1, max_messages // topics.FILES_PER_BATCH))
    counts = run_dir(spark, "batch-counts")

    def record(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, overwritten on a retry, so a re-run batch is counted once.
        batch.groupBy().count().select(F.col("count").alias("messages")) \
            .where(F.col("messages") > 0).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")

    q = (topics.stream_topic(spark, topic).writeStream.queryName("rate_limited")
         .option("checkpointLocation", run_dir(spark, "rate-ckpt"))
         .trigger(availableNow=True).foreachBatch(record).start())
    run(q)
    return spark.read.schema("messages bigint, batch_id bigint").parquet(counts) \
        .select("batch_id", "messages")


# ------------------------------------------------------------ evidence stream

EVIDENCE_SCHEMA = "seq bigint, received_at timestamp, body string"


def evidence_entity_stream(spark: SparkSession, folder: str, maps: Mappings,
                           files_per_batch: int = 1) -> DataFrame:
    """Streaming ``(key, value)``: entities of evidence records arriving as files,
    each subject kept the first time it is seen.

    Records that cannot be framed, or hold an object over 1,000,000 bytes, give
    no entities (list them with the batch rejects job).
    """
    raw = (spark.readStream.schema(EVIDENCE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(folder).select("seq", "body"))
    # One small file is one task.  Ranges keep the records' order, in which the first entity is looked for.
    raw = raw.repartitionByRange(spark.sparkContext.defaultParallelism, "seq")
    objs = json_scan.json_objects(raw, "body", ["seq"], max_bytes=json_scan.NESTED_MAX_BYTES,
                                  strict=False)
    mapped = with_nested_triples(objs, maps[NESTED_MODEL])
    return dedup_entities(rows_of(mapped, jsonld.entity_values(F.col("triples")), first="key"))


def start_evidence_entities(spark: SparkSession, folder: str, maps: Mappings, output: str,
                            checkpoint: str, name: str = "evidence_entities") -> StreamingQuery:
    """Start the evidence entity stream, writing ``(key, value)`` Parquet files."""
    ents = evidence_entity_stream(spark, folder, maps)
    with one_store_per_core(spark):
        return _writer(ents, name, checkpoint, None).format("parquet").start(output)
