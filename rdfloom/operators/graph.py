"""Operations on statement tables ``(s, p, o, o_kind, datatype, lang)``.

These are where statements from different records meet, so they shuffle.
Each one reduces before it moves data: ``distinct`` and ``collect_set``
aggregate partially on the map side, so a subject that appears in a third of
all rows still sends only its distinct statements across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators import jsonld
from rdfloom.operators.mapping import TRIPLE_COLUMNS


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Every statement once; NULL equals NULL, case counts."""
    return triples.select(*TRIPLE_COLUMNS).distinct()


def _statement() -> Column:
    return F.struct("p", "o", "o_kind", "datatype", "lang")


def group_by_subject(triples: DataFrame) -> DataFrame:
    """``(s, statements)``: each subject's distinct statements, sorted (NULL first)."""
    return (triples.groupBy("s")
            .agg(F.array_sort(F.collect_set(_statement())).alias("statements")))


def subject_documents(triples: DataFrame) -> DataFrame:
    """``(key, value, statements)``: one stand-alone JSON-LD node per distinct subject.

    Each statement is rendered to its JSON fragment before the shuffle (plain
    generated code), the set of fragments per subject is collected with a
    partial aggregation, and the sorted fragments are joined in one pass, so
    equal statement sets give equal bytes.
    """
    frags = triples.select("s", jsonld.fragment(F.struct(*TRIPLE_COLUMNS)).alias("f"))
    grouped = frags.groupBy("s").agg(F.array_sort(F.collect_set("f")).alias("f"))
    return grouped.select(F.col("s").alias("key"), jsonld.entity_json(F.col("s"), F.col("f")).alias("value"),
                          F.size("f").cast("bigint").alias("statements"))


def typed_resource_lookup(triples: DataFrame, class_iri: str, property_iri: str) -> DataFrame:
    """``(s, o)`` for each subject typed ``class_iri``: one value of ``property_iri``
    with double quotes removed, ``""`` when it has none."""
    typed = (F.col("p") == RDF_TYPE) & (F.col("o") == class_iri)
    wanted = F.col("p") == property_iri
    found = (triples.where(typed | wanted).groupBy("s")
             .agg(F.bool_or(typed).alias("_typed"), F.max(F.when(wanted, F.col("o"))).alias("o")))
    return found.where("_typed").select("s", F.coalesce(F.replace(F.col("o"), F.lit('"'), F.lit("")), F.lit("")).alias("o"))


def value_conflicts(triples: DataFrame, class_iri: str, property_iri: str) -> DataFrame:
    """``(s, values, n)``: subjects typed ``class_iri`` with more than one distinct
    literal of ``property_iri`` (case counts), values sorted.

    Values are de-duplicated per subject with a partial aggregation before the
    shuffle, so a subject stated millions of times moves only its distinct values.
    """
    typed = (F.col("p") == RDF_TYPE) & (F.col("o") == class_iri)
    wanted = (F.col("p") == property_iri) & (F.col("o_kind") == "literal")
    found = (triples.where(typed | wanted).groupBy("s")
             .agg(F.bool_or(typed).alias("_typed"), F.array_sort(F.collect_set(F.when(wanted, F.col("o")))).alias("values")))
    return (found.where(F.col("_typed") & (F.size("values") > 1))
            .select("s", "values", F.size("values").cast("bigint").alias("n")))


def dangling_links(triples: DataFrame) -> DataFrame:
    """``(target, refs)``: IRIs linked to (other than by ``rdf:type``) that are no subject.

    One pass over the statements: each gives a row marking its subject as
    described and, if it is an IRI link, a row for the link's target.  Rows are
    de-duplicated on all their columns (a link is fixed by s, p and o, so long
    literals never cross the network), which spreads a hot target over many
    tasks; the count per target then aggregates partially before its shuffle.
    """
    is_link = (F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE)
    marks = triples.select(F.explode(F.array_compact(F.array(
        F.struct(F.col("s").alias("target"), F.lit(None).cast("string").alias("from_s"),
                 F.lit(None).cast("string").alias("from_p")),
        F.when(is_link, F.struct(F.col("o").alias("target"), F.col("s").alias("from_s"),
                                 F.col("p").alias("from_p")))))).alias("m")).select("m.*")
    per_target = marks.distinct().groupBy("target").agg(
        F.count("from_s").alias("refs"), F.count_if(F.col("from_s").isNull()).alias("described"))
    return per_target.where((F.col("described") == 0) & (F.col("refs") > 0)).select("target", "refs")


def _nt_escape(c: Column) -> Column:
    for a, b in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _nt_term(term: Column, kind: Column) -> Column:
    return F.when(kind == "bnode", term).otherwise(F.concat(F.lit("<"), term, F.lit(">")))


def ntriples_line(t: DataFrame) -> Column:
    """One N-Triples line (without the newline) per statement row."""
    s_kind = F.when(F.col("s").startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))
    literal = F.concat(
        F.lit('"'), _nt_escape(F.col("o")), F.lit('"'),
        F.when(F.col("datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("datatype"), F.lit(">")))
        .when(F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang")))
        .otherwise(F.lit("")))
    obj = F.when(F.col("o_kind") == "literal", literal).otherwise(_nt_term(F.col("o"), F.col("o_kind")))
    return F.concat(_nt_term(F.col("s"), s_kind), F.lit(" <"), F.col("p"), F.lit("> "), obj, F.lit(" ."))


def write_ntriples(triples: DataFrame, folder: str) -> None:
    """Write statements as N-Triples text files, compressed by gzip: a graph repeats its IRIs on every line."""
    triples.select(ntriples_line(triples).alias("value")).write.mode("append").option("compression", "gzip").text(folder)
