"""Topics as folders of Parquet files, and the same operations on Kafka.

A topic folder holds messages with the schema of a Kafka record::

    key binary, value binary, topic_partition int, topic_offset bigint, ts timestamp

Every file holds at most ``records_per_file`` messages, so a stream that takes
``FILES_PER_BATCH`` files per micro-batch has a cap on its messages and still uses several tasks.  A
stream reads files in arrival order and keeps the files it has read in its
checkpoint; a file that disappears before it is read is skipped.  The Kafka
forms take the same options and the same ``(key, value)`` shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.functions.text import utf8_text

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

MAX_MESSAGES_PER_BATCH = 10_000
#: Files that a capped stream takes per micro-batch, each read by a task of its own.
FILES_PER_BATCH = 8


def as_messages(df: DataFrame, value: Column | str = "value") -> DataFrame:
    """Unkeyed messages from a column of payloads.

    Partition and offset come from the Spark partition and a per-partition
    rising id, so no shuffle is needed to number the messages.
    """
    v = F.col(value) if isinstance(value, str) else value
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        v.cast("binary").alias("value"),
        F.spark_partition_id().alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("ts"),
    )


def publish(messages: DataFrame, folder: str,
            records_per_file: int = MAX_MESSAGES_PER_BATCH // FILES_PER_BATCH) -> None:
    """Append messages (``TOPIC_SCHEMA`` columns) to a topic folder."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in messages.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields]
    (messages.select(*cols).write.mode("append")
     .option("maxRecordsPerFile", records_per_file).parquet(folder))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``(key, value)`` messages to a Kafka topic."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of every message in a topic folder, from the earliest."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(folder)


def stream_topic(spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream a topic folder from its earliest file, ``files_per_batch`` files per micro-batch
    (``None``: all there are).

    Missing files are skipped rather than failing the query, as a Kafka reader
    with ``failOnDataLoss=false`` skips lost offsets.
    """
    reader = (spark.readStream.schema(TOPIC_SCHEMA)
              .option("ignoreMissingFiles", "true").option("latestFirst", "false"))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_kafka(spark: SparkSession, servers: str, topic: str,
                 max_messages: int = MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """Stream a Kafka topic from the earliest offset, tolerating lost offsets."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("failOnDataLoss", "false")
            .option("maxOffsetsPerTrigger", max_messages).load()
            .select("key", "value", F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("topic_offset"), F.col("timestamp").alias("ts")))


def message_text(messages: DataFrame) -> DataFrame:
    """``(topic_partition, topic_offset, value)`` with the value as UTF-8 text."""
    return messages.select("topic_partition", "topic_offset", utf8_text(F.col("value")).alias("value"))


def export_text(values: DataFrame, folder: str, column: str = "value") -> None:
    """Write one line of UTF-8 text per value (JSON Lines when values are JSON)."""
    values.select(F.col(column).cast("string").alias("value")).write.mode("append").text(folder)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text files in ``folder`` as a ``value`` column."""
    return spark.read.text(folder)
