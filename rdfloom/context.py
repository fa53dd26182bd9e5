"""Session-level helpers: where jobs put the folders they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh private folder, which is then
    also registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        getter = getattr(sc, "getCheckpointDir", None)
        base = getter() if getter else None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="rdfloom-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/rdfloom/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    What is read again later is then not computed again, also when executors are lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def last_member_wins(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a member name; the last one counts.

    Such objects are valid JSON, but by default Spark refuses them as variants.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
