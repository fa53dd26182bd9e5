"""Parquet source tables: one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLAT_TABLE_MODELS = {
    "drug": "DRUG",
    "source": "SOURCE",
    "pk_data": "PKDATA",
    "species": "SPECIE",
    "route": "ROUTE",
    "pk_parameter": "PKPARAMETER",
}
"""The source tables the flat mappings apply to, with the model each one uses."""


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
