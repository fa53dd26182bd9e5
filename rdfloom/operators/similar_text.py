"""Pairs of texts that a few edits turn into each other, found without comparing all pairs.

An edit inserts, deletes or replaces one character, and so changes at most ``GRAM`` of a text's
letter groups.  If texts within reach of each other order their groups alike, rarest first, they
share one of the first few.  Those few name the candidates, so common endings bring no texts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged

#: Letters of a group.
GRAM = 3


def shortest_text(edits: int) -> int:
    """Fewest characters of a text for which shared letter groups are certain."""
    return GRAM * (edits - 1) + 2


def near_texts(texts: DataFrame, text: str, edits: int = 2) -> DataFrame:
    """``(a, b, edits)`` for all different texts at most ``edits`` apart, ``a`` before ``b``.

    Texts below :func:`shortest_text` characters, and NULL, match nothing.  Repeated texts count once.
    """
    once = texts.select(F.col(text).alias("text")).where(F.length("text") >= shortest_text(edits)).distinct()
    padded = F.concat(F.lit("\x02" * (GRAM - 1)), F.col("text"), F.lit("\x03" * (GRAM - 1)))
    groups = F.transform(F.sequence(F.lit(1), F.length("text") + (GRAM - 1)), lambda i: F.substring(padded, i, F.lit(GRAM)))
    # A group that a text repeats counts each time, so its later places are groups of their own.
    numbered = F.transform(groups, lambda g, i: F.struct(
        g.alias("group"), F.size(F.filter(F.slice(groups, 1, i), lambda x: x == g)).alias("turn"), i.alias("place")))
    placed = staged(once.select("text", F.inline(numbered)), "letter-groups")
    common = placed.groupBy("group", "turn").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rare = F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "group", "turn", "place")
    first = (placed.join(common, ["group", "turn"], "left").groupBy("text")
             .agg(F.slice(F.array_sort(F.collect_list(rare)), 1, GRAM * edits + 1).alias("_first"))
             .select("text", F.inline("_first")).where("texts > 1"))
    first = staged(first.withColumn("length", F.length("text")), "rare-letter-groups")
    a, b = first.alias("a"), first.alias("b")
    near = ((F.col("a.group") == F.col("b.group")) & (F.col("a.turn") == F.col("b.turn")) & (F.col("a.text") < F.col("b.text"))
            & (F.abs(F.col("a.length") - F.col("b.length")) <= edits))
    pairs = a.join(b, near).select(F.col("a.text").alias("a"), F.col("b.text").alias("b")).distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b", edits)).where("edits >= 0")
