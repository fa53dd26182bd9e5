"""Compare graphs whose blank nodes have other labels in each of them.

The description of a subject is its statements and those of the blank nodes that they lead to.
Blank nodes are told apart by what stands around them instead of their labels: each turn hashes
a node's statements with the hashes that its neighbours had before, until no turn tells more
nodes apart.  All hashes of a node are summed up, so a node with many statements is no burden
to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.operators.graph import distinct_triples

_SUBJECT = ["graph", "root"]


def _sum(*parts) -> Column:
    """A hash of a group of rows that doesn't depend on their order; equal rows count each."""
    return F.xxhash64(F.count(F.lit(1)), F.sum(F.xxhash64(*parts).cast("decimal(20,0)")).cast("string"))


def _described(statements: DataFrame) -> DataFrame:
    """``(graph, root, ...)``: the statements of each subject's description, written once."""
    blank = F.col("s").startswith("_:")
    links = statements.where(blank & (F.col("o_kind") == "bnode")).select("graph", F.col("s").alias("node"), F.col("o").alias("_next"))
    reached = found = staged(statements.where(~blank & (F.col("o_kind") == "bnode"))
                             .select("graph", F.col("s").alias("root"), F.col("o").alias("node")).distinct(), "blank-nodes")
    while not found.isEmpty():
        further = found.join(links, ["graph", "node"]).select(*_SUBJECT, F.col("_next").alias("node")).distinct()
        found = staged(further.join(reached, [*_SUBJECT, "node"], "left_anti"), "blank-nodes")
        reached = reached.union(found)
    around = statements.join(reached.withColumnRenamed("node", "s"), ["graph", "s"])
    own = statements.where(~blank).withColumn("root", F.col("s"))
    value = F.when(F.col("o_kind") != "bnode", F.xxhash64("o", "o_kind", "datatype", F.lit("lang"), "lang"))
    return staged(own.unionByName(around).select(*_SUBJECT, F.when(F.col("s") != F.col("root"), F.col("s")).alias("s"), "p",
                                                 F.when(F.col("o_kind") == "bnode", F.col("o")).alias("o"), value.alias("value")),
                  "descriptions")


def _hashed(described: DataFrame, hashes: DataFrame | None) -> DataFrame:
    """Descriptions with the hash of each statement's subject, ``_s``, and object, ``_o``."""
    if hashes is None:
        return described.withColumns({"_s": F.when(F.col("s").isNotNull(), 0), "_o": F.coalesce("value", F.lit(0))})
    for end in ("s", "o"):
        described = described.join(hashes.select(*_SUBJECT, F.col("node").alias(end), F.col("hash").alias(f"_{end}")),
                                   [*_SUBJECT, end], "left")
    return described.withColumn("_o", F.coalesce("_o", "value"))


def changed_subjects(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(s, change)`` for every IRI whose description differs: ``added``, ``removed`` or ``changed``.

    Descriptions are equal if a one-to-one renaming of blank nodes makes them the same set of
    statements.  (Hashing can't tell apart some very regular networks of blank nodes, in which
    every node has the same surroundings; trees and chains are always told apart.)
    """
    both = staged(distinct_triples(old).withColumn("graph", F.lit("old"))
                  .unionByName(distinct_triples(new).withColumn("graph", F.lit("new"))), "graphs")
    described = _described(both)
    hashes, kinds = None, 0
    while True:
        statements = _hashed(described, hashes)
        ends = statements.select(*_SUBJECT, F.inline(F.array(
            F.struct(F.col("s").alias("node"), F.lit("from").alias("end"), F.col("_s").alias("own"), F.col("_o").alias("other")),
            F.struct(F.col("o").alias("node"), F.lit("to").alias("end"), F.col("_o").alias("own"), F.col("_s").alias("other")))), "p")
        finer = (ends.where("node is not null").groupBy(*_SUBJECT, "node")
                 .agg(_sum("end", "p", "own", F.coalesce("other", F.lit(1))).alias("hash")))
        finer = staged(finer, "node-hashes")
        more = finer.select("hash").distinct().count()
        if more <= kinds:
            break
        hashes, kinds = finer, more
    whole = _hashed(described, hashes).groupBy("root", "graph").agg(_sum("p", F.coalesce("_s", F.lit(1)), "_o").alias("_hash"))
    sides = {side: F.max(F.when(F.col("graph") == side, F.col("_hash"))) for side in ("old", "new")}
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed"))
    return (whole.groupBy(F.col("root").alias("s")).agg(*[c.alias(side) for side, c in sides.items()])
            .select("s", change.alias("change")).where("change is not null"))
