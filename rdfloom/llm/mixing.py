"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Whole copies that the target calls for
are certain; the rest is drawn by Pareto order sampling: every document gets random
odds divided by its inclusion odds, and the documents with the smallest quotients are
taken until the source's words are nearest to its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.staging import small_side
from rdfloom.llm.words import WORD_PATTERN

#: Documents of a source that are ordered together to find where its sample ends.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn.  The targets sum to
    the sizes' sum; none exceeds ``max_repeats`` times its source's size, and what such a
    source can't use goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                          (turn + 1).cast("int")))
    weighted = weighted.withColumn("_most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources fill up in the order of their room per weight.  With the first i full, the others
    # would get `level` words per weight; the largest level that needs no further full source holds.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / F.sum("_weight").over(after))
    levels = weighted.withColumn("_level", level)
    holds = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    return (levels.withColumn("_level", F.max(holds).over(everything))
            .withColumn("target", F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), "_most")))
            .drop("_weight", "_most", "_level"))


def mix(documents: DataFrame, *, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, preference: str | None = None,
        seed: int = 0) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` says how often the mix holds a document and ``taken`` how many words that
    makes; documents left out stay as rows with 0.  ``preference`` names a column of
    positive factors on the inclusion odds (null: 1).  Reruns with the same ``seed`` agree;
    rows equal in key, text and preference share their fate.  Null texts have size 0 and
    null sources are a source of their own.  Existing columns of the added names are replaced.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    documents = documents.drop(*(c for c in added if c not in (text, source, key, preference)))
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    chance = (F.shiftrightunsigned(draw, 12) + 0.5) / float(1 << 52)
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    # The source's own inclusion odds divide all of its documents alike, so the order needs
    # the document's part only.  x / (1 + x) keeps the order and spreads it evenly over 0 to 1.
    odds = chance / (1 - chance) / liking
    ranked = {"size": word_count(F.col(text)), "_rank": odds / (1 + odds), "_tie": draw}

    slim = staged(documents.withColumns(ranked).select(F.col(source).alias("source"), "size", "_rank", "_tie"),
                  "mix-sizes")
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = staged(source_targets(sources, weights, max_repeats), "mix-targets")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    needs = sources.select("*", whole.alias("_whole"),
                           (F.col("target") - whole * F.col("source_size")).alias("_need"),
                           F.ceil(F.col("_rows") / BUCKET_ROWS).alias("_buckets"))

    # Where each source's sample ends: first the bucket by summed sizes, then the place in it.
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    bucket = F.floor(F.col("_rank") * F.col("_buckets"))
    placed = (slim.alias("d").join(small_side(needs).alias("s"), same_source)
              .select("s.source", "_need", "size", "_rank", "_tie", bucket.alias("_bucket")))
    running = Window.partitionBy("source").orderBy("_bucket")
    ends = (placed.groupBy("source", "_need", "_bucket").agg(F.sum("size").alias("_words"))
            .withColumn("_before", F.sum("_words").over(running) - F.col("_words"))
            .where((F.col("_before") <= F.col("_need")) & (F.col("_need") < F.col("_before") + F.col("_words")))
            .select(F.col("source").alias("_of"), F.col("_bucket").alias("_at"), "_before"))
    ends = staged(ends, "mix-ends")
    inside = Window.partitionBy("source").orderBy("_rank", "_tie")
    last = (placed.join(small_side(ends), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_at")))
            .withColumn("_sum", F.col("_before") + F.sum("size").over(inside))
            .where(F.col("_sum") - F.col("size") / 2 <= F.col("_need"))
            .groupBy(F.col("source").alias("_of")).agg(F.max(F.struct("_rank", "_tie")).alias("_last")))
    cuts = (needs.join(ends, needs.source.eqNullSafe(ends["_of"]), "left").drop("_of").alias("n")
            .join(last.alias("l"), F.col("n.source").eqNullSafe(F.col("l._of")), "left")
            .select(F.col("n.source").alias("_source"), "source_size", "target", "_whole",
                    F.coalesce(F.col("_last"), F.struct((F.col("_at") / F.col("_buckets")).alias("_rank"),
                                                        F.lit(-(1 << 63)).alias("_tie"))).alias("_last")))
    cuts = staged(cuts, "mix-cuts")
    one_more = F.coalesce((F.struct("_rank", "_tie") <= F.col("_last")).cast("long"), F.lit(0))
    return (documents.withColumns(ranked)
            .join(small_side(cuts), F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", F.least(F.col("_whole") + one_more, F.lit(math.ceil(max_repeats)).cast("long")))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_rank", "_tie", "_source", "_whole", "_last"))
