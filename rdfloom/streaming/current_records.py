"""The current state of every record in a topic, kept as a table that a stream brings up to date.

A table is a folder of layers.  A micro-batch writes its records as a layer of their own under ``data``;
whenever enough layers of one level have gathered, they are merged into one of the next.  So a record is
written anew a few times, however large the table grows.  ``versions`` says which layers count.  Readers
use the latest version, so they never see half a batch.  The newest message of a record wins, so a batch
that is repeated after a failure, or arrives late, gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rdfloom.context import run_dir
from rdfloom.functions.text import ANY_JSON, missing_to_null
from rdfloom.operators.mapping import Mappings
from rdfloom.plans.common import judged_messages, mappings
from rdfloom.sources import topics
from rdfloom.streaming.jobs import run, stage_topic

KEY = ["model_name", "record_id"]
_ROWS = ("model_name string, record_id string, ts timestamp, topic_partition int, topic_offset bigint, source_type string, "
         "model_file string, document string, row map<string,string>")
_VERSIONS = "level int, folder string, buckets int, version bigint"

#: Parts, by a hash of the record's key, in which layers of a new table are merged.
BUCKETS = 64
#: Layers of one level that are merged into one of the next.
LAYERS = 8


def record_id(maps: Mappings) -> Column:
    """The ``ID`` of a flat envelope's row or the ``evidenceId`` of a nested one's document; NULL if missing."""
    nested = F.from_json("document", "evidenceId string", ANY_JSON)["evidenceId"]
    return missing_to_null(F.when(F.col("model_name").isin(maps.nested_names()), nested)
                           .otherwise(F.try_element_at("row", F.lit("ID"))))


def identified(messages: DataFrame, maps: Mappings) -> DataFrame:
    """Decoded messages with their ``record_id`` and the ``reason`` against them, if any."""
    judged = judged_messages(messages, maps, keep=["ts"])
    found = judged.withColumn("record_id", record_id(maps))
    return found.withColumn("reason", F.when(F.col("reason").isNull() & F.col("record_id").isNull(), "no_record_id")
                            .otherwise(F.col("reason")))


class CurrentRecords:
    """The table of current records in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], _VERSIONS).write.mode("append").partitionBy("version").parquet(f"{folder}/versions")
        versions = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions")
        self.version = versions.agg(F.max("version")).first()[0] or 0
        latest = versions.where(F.col("version") == self.version).collect()
        self.layers = [(r["level"], r["folder"]) for r in latest]
        self.buckets = latest[0]["buckets"] if latest else buckets

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _ROWS)
        return self.spark.read.schema(_ROWS).parquet(*[f"{self.folder}/data/{f}" for f in folders])

    def _write(self, rows: DataFrame) -> str:
        place = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/data/{place}")
        return place

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*[c for c in rows.columns if c not in KEY]), F.struct("ts", "topic_partition", "topic_offset"))
        return rows.groupBy(*KEY).agg(newest.alias("r")).select(*KEY, "r.*")

    def merge(self, records: DataFrame) -> None:
        """Bring the table up to date with ``records``, whose columns are those of the table."""
        layers = [*self.layers, (0, self._write(records.select(*self._columns())))]
        level = 0
        while len(full := [f for at, f in layers if at == level]) >= LAYERS:
            merged = self._write(self._newest(self._read(full).repartition(self.buckets, *KEY)))
            level += 1
            layers = [x for x in layers if x[0] != level - 1] + [(level, merged)]
        rows = [(at, f, self.buckets, self.version + 1) for at, f in layers]
        (self.spark.createDataFrame(rows, _VERSIONS).coalesce(1).write.mode("append").partitionBy("version")
         .parquet(f"{self.folder}/versions"))
        self.version, self.layers = self.version + 1, layers

    @staticmethod
    def _columns() -> list[str]:
        return [field.split()[0] for field in _ROWS.split(", ")]

    def read(self) -> DataFrame:
        """One row per record: its key and the newest message's time and envelope."""
        return self._newest(self._read([f for _, f in self.layers])).drop("topic_partition", "topic_offset")


def start_current_records(messages: DataFrame, maps: Mappings, folder: str, checkpoint: str, trigger: str | None = None,
                          name: str = "current_records", buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream that keeps the table in ``folder`` up to date with a stream of topic messages.

    Messages without a known model or a record id are left to :func:`start_unidentified`.
    """
    table = CurrentRecords(messages.sparkSession, folder, buckets)

    def update(batch: DataFrame, _: int) -> None:
        table.merge(identified(batch, maps).where("reason is null"))

    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def start_unidentified(messages: DataFrame, maps: Mappings, output: str, checkpoint: str,
                       name: str = "unidentified") -> StreamingQuery:
    """Start a stream of the messages that belong to no record, unchanged, with the reason."""
    rejects = (identified(messages, maps).where("reason is not null")
               .select("topic_partition", "topic_offset", "value", "reason"))
    return (rejects.writeStream.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .format("parquet").start(output))


def topic_current_records(spark: SparkSession, base: str) -> DataFrame:
    """The newest message of every record, after the whole topic was streamed into a table."""
    maps, topic, folder = mappings(spark, base), stage_topic(spark, base), run_dir(spark, "current-records")
    run(start_current_records(topics.stream_topic(spark, topic), maps, folder, f"{folder}-checkpoint"),
        start_unidentified(topics.stream_topic(spark, topic), maps, f"{folder}-quarantine", f"{folder}-quarantine-checkpoint"))
    return CurrentRecords(spark, folder).read()
