"""Rules on the links of a graph: how many objects a property has, and of which class."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.functions.iri import RDF_TYPE


class LinkRule(NamedTuple):
    """Subjects of ``class_iri`` have ``least`` to ``most`` objects of ``p`` (no upper limit if ``None``),
    all of ``object_class`` if one is given."""

    class_iri: str
    p: str
    least: int
    most: int | None
    object_class: str | None


def broken_rules(triples: DataFrame, rules: Sequence[LinkRule]) -> DataFrame:
    """``(s, class_iri, p, problem, found)`` for each way in which a subject breaks a rule.

    ``triples`` are distinct statements.  ``count``: ``found`` distinct objects are too few or too many.
    ``class``: ``found`` objects lack the required class, as literals always do.

    Where all statements of a subject are in one partition, its links are counted there, and only what the
    classes of objects need is stored.
    """
    # A rule without a property lists the subjects of a class that objects must have.
    classes = [LinkRule(c, None, 0, None, None) for c in sorted({r.object_class for r in rules if r.object_class is not None})]
    table = F.broadcast(triples.sparkSession.createDataFrame(
        [*rules, *classes], "class_iri string, p string, least long, most long, object_class string"))
    rule = table.columns
    typed = F.col("_p") == RDF_TYPE
    marked = (triples.where((F.col("p") == RDF_TYPE) | F.col("p").isin(sorted({r.p for r in rules})))
              .select("s", F.col("p").alias("_p"), "o", "o_kind")
              .withColumn("_classes", F.collect_set(F.when(typed, F.col("o"))).over(Window.partitionBy("s"))))
    # Each subject of a rule's class meets the rule with its type, also if it has none of the links.
    linked = F.coalesce((F.col("_p") == F.col("p")) & F.array_contains("_classes", F.col("class_iri")), F.lit(False))
    judged = (marked.join(table, linked | (typed & (F.col("o") == F.col("class_iri"))))
              .select("s", *rule, F.when(linked, F.col("o")).alias("o"), "o_kind")
              .withColumn("found", F.count("o").over(Window.partitionBy("s", *rule))))
    outside = (F.col("found") < F.col("least")) | F.coalesce(F.col("found") > F.col("most"), F.lit(False))
    asked = F.col("o").isNotNull() & F.col("object_class").isNotNull()
    judged = staged(judged.where(F.col("p").isNull() | outside | asked).withColumn("outside", outside), "judged-links")

    described = judged.where("p is null").select(F.col("s").alias("_of"), F.col("class_iri").alias("_class"))
    end = ["o", "o_kind", "object_class"]
    # Each object is looked up once per class, however many subjects link to it.
    untyped = staged(judged.where(asked).select(*end).distinct().join(
        described, (F.col("o") == F.col("_of")) & (F.col("object_class") == F.col("_class")) & (F.col("o_kind") != "literal"),
        "left_anti"), "untyped-objects")
    counts = judged.where("outside").select("s", *rule, "found").distinct().withColumn("problem", F.lit("count"))
    lacking = (judged.where(asked).join(untyped, end).groupBy("s", *rule).agg(F.count(F.lit(1)).alias("found"))
               .withColumn("problem", F.lit("class")))
    return counts.unionByName(lacking).select("s", "class_iri", "p", "problem", "found")
