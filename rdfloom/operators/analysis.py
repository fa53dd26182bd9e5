"""Reports on a statement table ``(s, p, o, o_kind, datatype, lang)`` and on source records.

Functions that read their input several times expect a stored table of distinct statements.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators.components import components
from rdfloom.operators.mapping import TRIPLE_COLUMNS

VOCABULARY = "http://example.org/pk/vocab#"
XSD = "http://www.w3.org/2001/XMLSchema#"

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DATE_TIME = (r"-?([1-9][0-9]{3,}|0[0-9]{3})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
              r"T(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?|24:00:00(\.0+)?)"
              r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?")
#: Text that each checked datatype allows.
LEXICAL_FORMS = {
    "decimal": _DECIMAL,
    "double": rf"{_DECIMAL}([eE][+-]?[0-9]+)?|[+-]?INF|NaN",
    "integer": r"[+-]?[0-9]+",
    "dateTime": _DATE_TIME,
}
#: Days that no month, or only a leap year's February, has.
_NO_SUCH_DAY = r"^-?[0-9]+-(02-3[01]|(04|06|09|11)-31)T"
_LEAP_DAY = r"^-?[0-9]*([0-9]{4})-02-29T"


def valid_literal(text: Column, datatype: Column) -> Column:
    """Whether a literal's text is allowed by its XML Schema datatype; true for unchecked datatypes."""
    valid = F.lit(True)
    for name, form in LEXICAL_FORMS.items():
        fits = text.rlike(rf"^({form})\z")
        if name == "dateTime":
            # Leap years repeat every 400 years, so the last four digits decide.
            year = F.regexp_extract(text, _LEAP_DAY, 1).try_cast("int")
            leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
            fits = fits & ~text.rlike(_NO_SUCH_DAY) & F.coalesce(leap, F.lit(True))
        valid = F.when(datatype == XSD + name, fits).otherwise(valid)
    return valid


def class_property_counts(triples: DataFrame) -> DataFrame:
    """``(class_iri, p, statements, subjects, objects)`` for every property that a class uses.

    A subject counts under each of its classes, and under ``""`` if it has none.  ``triples`` are distinct.
    Where all statements of a subject are in one partition, only counts by distinct object move.
    """
    own = Window.partitionBy("s")
    marked = (triples.withColumn("_first", F.row_number().over(Window.partitionBy("s", "p").orderBy("p")) == 1)
              .withColumn("_classes", F.collect_set(F.when(F.col("p") == RDF_TYPE, F.col("o"))).over(own)))
    classes = F.when(F.size("_classes") > 0, F.col("_classes")).otherwise(F.array(F.lit("")))
    by_object = (marked.select(F.explode(classes).alias("class_iri"), *TRIPLE_COLUMNS[1:], "_first")
                 .groupBy("class_iri", *TRIPLE_COLUMNS[1:])
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if("_first").alias("subjects")))
    return by_object.groupBy("class_iri", "p").agg(
        F.sum("n").alias("statements"), F.sum("subjects").alias("subjects"), F.count(F.lit(1)).alias("objects"))


def measurement_table(triples: DataFrame) -> DataFrame:
    """One row per measurement with its evidence, drug, species, route, source, parameter, value and unit.

    A measurement that an evidence points to takes drug, species, route and source from there.
    A missing property gives NULL, several objects of one property give a row each.
    ``triples`` are read once and may repeat.  Where all statements of a subject are in one partition, none move.
    """
    own, shared = ["parameter", "value", "unit"], ["drug", "species", "route", "source"]
    properties = [*own, *shared, "measurement", "name"]
    measured = (F.col("p") == RDF_TYPE) & (F.col("o") == VOCABULARY + "PKMeasurement")
    wide = staged(triples.where(measured | F.col("p").isin([VOCABULARY + x for x in properties])).groupBy("s")
                  .agg(F.bool_or(measured).alias("_measured"),
                       *[F.collect_set(F.when(F.col("p") == VOCABULARY + x, F.col("o"))).alias(x) for x in properties]),
                  "subject-properties")
    around = staged(wide.select(F.explode("measurement").alias("_part"), F.col("s").alias("evidence"),
                                *[F.col(x).alias(f"_{x}") for x in shared]), "evidence-properties")
    names = staged(wide.where(F.size("name") > 0).select(F.col("s").alias("drug"), F.array_sort("name").alias("drug_names")), "names")
    rows = (wide.where("_measured").join(around, F.col("s") == F.col("_part"), "left")
            .select(F.col("s").alias("measurement"), "evidence", *own,
                    *[F.when(F.col("evidence").isNull(), F.col(x)).otherwise(F.col(f"_{x}")).alias(x)
                      for x in shared]))
    for x in own + shared:
        rows = rows.select(*[c for c in rows.columns if c != x], F.explode_outer(x).alias(x))
    return (rows.join(names, "drug", "left")
            .select("measurement", "evidence", "drug",
                    F.coalesce("drug_names", F.array().cast("array<string>")).alias("drug_names"),
                    "species", "route", "source", "parameter", "value", "unit"))


def statement_support(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct statement with its ``origins``, the names of the sources that give it, ascending, and
    the number of ``records`` that do.

    ``sources`` holds statement tables by name, in which each record gives a statement once, or which count
    their ``records``.  Origins travel as bits of one number, so both columns aggregate before any shuffle.
    Where all statements of a subject are in one partition, none move.
    """
    names = sorted(sources)
    marked = [df.select(*TRIPLE_COLUMNS, F.lit(1 << i).cast("bigint").alias("_from"),
                        (F.col("records") if "records" in df.columns else F.lit(1)).cast("bigint").alias("records"))
              for i, df in enumerate(sources[name] for name in names)]
    found = reduce(DataFrame.unionByName, marked).groupBy(*TRIPLE_COLUMNS).agg(
        F.bit_or("_from").alias("_from"), F.sum("records").alias("records"))
    given = [F.when(F.col("_from").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(names)]
    return found.select(*TRIPLE_COLUMNS, F.array_compact(F.array(*given)).alias("origins"), "records")


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Statements of only one graph: ``remove`` if only ``old`` has them, ``add`` if only ``new`` has."""
    marked = old.select(*TRIPLE_COLUMNS, F.lit(False).alias("_new")).unionByName(
        new.select(*TRIPLE_COLUMNS, F.lit(True).alias("_new")))
    sides = marked.groupBy(*TRIPLE_COLUMNS).agg(F.min("_new").alias("_a"), F.max("_new").alias("_b"))
    return (sides.where("_a = _b")
            .select(F.when(F.col("_a"), F.lit("add")).otherwise(F.lit("remove")).alias("change"), *TRIPLE_COLUMNS))


def same_records(records: DataFrame, key: str, *matches: Column) -> DataFrame:
    """``(key, same_as)``: the smallest key of all records reachable over equal values of ``matches``.

    NULL matches nothing.  Each record is linked with the first one of its value only, so a
    value that many records share gives no more links than records.
    """
    values = F.array(*[F.struct(F.lit(i).alias("i"), m.alias("v")) for i, m in enumerate(matches)])
    valued = records.select(F.col(key).alias("a"), F.inline(values)).where("v is not null")
    firsts = valued.groupBy("i", "v").agg(F.min("a").alias("b"))
    labels = components(valued.join(firsts, ["i", "v"]).select("a", "b"))
    return (records.select(key).join(labels.withColumnRenamed("node", key), key, "left")
            .select(key, F.coalesce("component", key).alias("same_as")))


def tree_members(nodes: DataFrame) -> DataFrame:
    """``(root, member)`` for every node of ``(id, parent_id)`` and all nodes below it, itself included.

    Each turn doubles the distance covered, so the turns grow with the logarithm of the depth.
    Cycles are legal; a parent that is no node ends the path.
    """
    ids = nodes.select(F.col("id").alias("up")).distinct()
    jumps = staged(nodes.select("id", F.col("parent_id").alias("up")).join(ids, "up", "left_semi"), "tree-jumps")
    pairs = staged(ids.select(F.col("up").alias("root"), F.col("up").alias("member")), "tree-members")
    while True:
        higher = pairs.join(jumps, pairs["root"] == jumps["id"]).select(F.col("up").alias("root"), "member")
        grown = staged(pairs.union(higher).distinct(), "tree-members")
        if grown.count() == pairs.count():
            return grown
        pairs = grown
        further = jumps.select(F.col("id").alias("up"), F.col("up").alias("_next"))
        jumps = staged(jumps.join(further, "up").select("id", F.col("_next").alias("up")), "tree-jumps")


def tree_totals(nodes: DataFrame, measurements: DataFrame) -> DataFrame:
    """``(source_id, sources, measurements, drugs)`` of each source's tree.

    ``measurements`` are ``(id, source_id, drug_id)``; repeated rows count once.  They are counted
    per source and drug before they meet the tree.
    """
    tree = tree_members(nodes)
    used = (measurements.select("id", "source_id", "drug_id").distinct()
            .groupBy(F.col("source_id").alias("member"), "drug_id").agg(F.count(F.lit(1)).alias("n")))
    drugs = tree.join(used, "member").groupBy("root", "drug_id").agg(F.sum("n").alias("n"))
    totals = drugs.groupBy("root").agg(F.sum("n").alias("measurements"), F.count("drug_id").alias("drugs"))
    return (tree.groupBy("root").agg(F.count(F.lit(1)).alias("sources")).join(totals, "root", "left")
            .select(F.col("root").alias("source_id"), "sources",
                    F.coalesce("measurements", F.lit(0)).alias("measurements"),
                    F.coalesce("drugs", F.lit(0)).alias("drugs")))
