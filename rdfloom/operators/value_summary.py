"""Exact medians and ranges of values in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged

#: Ranges per doubling of a value in which values are counted first.
RANGES_PER_DOUBLING = 16


def summary_by(values: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """``(*by, n, median, lowest, highest)`` of the finite numbers in ``value``; NULL in ``by`` is a group of its own.

    Equal values are counted before they move.  Counts of narrow ranges of values then tell which
    ranges hold the middle of a group, and only the values in these are put in order, so that no
    task sorts a whole group.
    """
    number = F.col(value)
    counted = (values.where(F.abs(number) < float("inf"))
               .groupBy(F.struct(*by).alias("_group"), number.alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    # Rises with the value: negative numbers count down from 0, positive ones up.
    size = F.floor(F.log2(F.abs("_value")) * RANGES_PER_DOUBLING) + 1100 * RANGES_PER_DOUBLING
    place = F.when(F.col("_value") == 0, 0).otherwise(F.signum("_value") * size).cast("long")
    counted = staged(counted.withColumn("_range", place), "value-counts")
    ranges = counted.groupBy("_group", "_range").agg(F.sum("_n").alias("_n"), F.min("_value").alias("_min"), F.max("_value").alias("_max"))
    group = Window.partitionBy("_group")
    ranges = ranges.select("_group", "_range", (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"), "_n",
                           F.sum("_n").over(group).alias("n"), F.min("_min").over(group).alias("lowest"),
                           F.max("_max").over(group).alias("highest"))
    first, second = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where((F.col("_before") < second) & (F.col("_before") + F.col("_n") >= first)).drop("_n")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    ranked = counted.join(middle, ["_group", "_range"]).withColumn("_upto", upto)
    found = ranked.groupBy("_group", "n", "lowest", "highest").agg(
        F.min(F.when(F.col("_upto") >= first, F.col("_value"))).alias("_a"),
        F.min(F.when(F.col("_upto") >= second, F.col("_value"))).alias("_b"))
    return found.select("_group.*", "n", ((F.col("_a") + F.col("_b")) / 2).alias("median"), "lowest", "highest")
