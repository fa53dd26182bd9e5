"""Jobs that check, compare and summarise the knowledge graph and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.context import run_dir, staged
from rdfloom.functions.text import ANY_JSON, trimmed
from rdfloom.operators import analysis, graph
from rdfloom.operators.analysis import VOCABULARY as V
from rdfloom.operators import envelope as env
from rdfloom.operators.graph_compare import changed_subjects
from rdfloom.operators.graph_rules import LinkRule, broken_rules
from rdfloom.operators.linked_documents import linked_documents
from rdfloom.operators.mapping import TRIPLE_COLUMNS, TRIPLE_TYPE, Mappings, map_fields, triples_table, typed_fields
from rdfloom.operators.similar_text import near_texts
from rdfloom.operators.transform import clean_unit, clean_value
from rdfloom.operators.value_summary import summary_by
from rdfloom.plans.common import (
    NESTED_MODEL, accepted_drug_records, distinct_rows, evidence_objects, flat_statements, map_records,
    mapped_by_subject, mapped_table, mappings, source_tables, statements_by_subject, subject_partitions, with_nested_triples,
)
from rdfloom.plans.rdf import all_statements
from rdfloom.sources.tables import FLAT_TABLE_MODELS, read_table

SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"

#: What every evidence, measurement and drug of the knowledge graph must link to.
LINK_RULES = [LinkRule(*[V + x if isinstance(x, str) else x for x in rule]) for rule in (
    ("Evidence", "drug", 1, 1, "Drug"),
    ("Evidence", "source", 1, 1, "Source"),
    ("Evidence", "measurement", 1, None, "PKMeasurement"),
    ("PKMeasurement", "parameter", 1, 1, "Parameter"),
    ("PKMeasurement", "drug", 0, 1, "Drug"),
    ("PKMeasurement", "source", 0, 1, "Source"),
    ("Drug", "name", 1, 1, None),
)]


def clean_measurement_graph(spark: SparkSession, base: str) -> DataFrame:
    """The statements of pk_data with cleaned values and units: every value is a valid number."""
    cleaned = {"PKDATA": {"value": clean_value, "unit": clean_unit}}
    return graph.distinct_triples(
        statements_by_subject(spark, source_tables(spark, base, "pk_data"), mappings(spark, base), cleaned))


def graph_statistics(spark: SparkSession, base: str) -> DataFrame:
    """How often each class uses each property, with distinct subjects and objects."""
    return analysis.class_property_counts(graph.distinct_triples(all_statements(spark, base)))


def validate_graph(spark: SparkSession, base: str) -> DataFrame:
    """Literals that their datatype does not allow, also written to a quarantine folder as JSON Lines; all
    other statements are written as N-Triples files."""
    invalid = write_checked(graph.distinct_triples(all_statements(spark, base)), run_dir(spark, "checked-graph"))
    return invalid.select("s", "p", "o", "datatype")


def write_checked(triples: DataFrame, folder: str) -> DataFrame:
    """Write statements in one pass to ``folder``, valid and invalid ones apart; returns the invalid ones."""
    valid = (F.col("o_kind") != "literal") | F.col("datatype").isNull() \
        | analysis.valid_literal(F.col("o"), F.col("datatype"))
    judged = triples.withColumn("part", F.when(valid, "ntriples").otherwise("quarantine"))
    line = F.when(F.col("part") == "ntriples", graph.ntriples_line(triples)).otherwise(F.to_json(F.struct(*TRIPLE_COLUMNS)))
    judged.select("part", line.alias("value")).write.partitionBy("part").option("compression", "gzip").text(folder)
    # Without invalid statements there is no folder for them, so the files are chosen by their path.
    files = triples.sparkSession.read.schema("value string").option("recursiveFileLookup", "true").text(folder)
    lines = files.where(F.col("_metadata.file_path").contains("/part=quarantine/"))
    return lines.select(F.from_json("value", TRIPLE_TYPE).alias("t")).select("t.*")


def measurements_from_graph(spark: SparkSession, base: str) -> DataFrame:
    """One flat table of all measurements, from tables and evidence documents alike."""
    return analysis.measurement_table(all_statements(spark, base))


def drug_graph_changes(spark: SparkSession, base: str) -> DataFrame:
    """Statements to remove from and add to the graph of the last JSON dump to get that of the DRUG
    table; both are also written as N-Triples files."""
    maps = mappings(spark, base)
    typed = accepted_drug_records(spark, base)
    rows = typed.select(env.typed_record_to_map(typed).alias("row"))
    old = triples_table(map_records(rows, maps["DRUG"], map_fields(F.col("row"))), "triples")
    changes = staged(analysis.graph_changes(old, flat_statements(spark, base, maps, {"drug": "DRUG"})), "changes")
    folder = run_dir(spark, "drug-changes")
    for change in ("remove", "add"):
        graph.write_ntriples(changes.where(F.col("change") == change), f"{folder}/{change}")
    return changes


def drug_identity(spark: SparkSession, base: str) -> DataFrame:
    """Link drugs that share a name or structure hash to the smallest id of their group; the links
    are also written as ``owl:sameAs`` statements in N-Triples files."""
    drug = read_table(spark, base, "drug")
    name = F.lower(trimmed(F.col("name")))
    matches = [F.when(name != "", name), F.when(trimmed(F.col("hash")) != "", F.col("hash"))]
    same = staged(analysis.same_records(drug, "id", *matches).withColumnRenamed("same_as", "same_as_id"), "same-drugs")
    iris = mapped_table(spark, base, "drug", mappings(spark, base)["DRUG"], keep=("id",)).select("id", "subject")
    links = (same.where("id <> same_as_id").join(iris.withColumnRenamed("subject", "s"), "id")
             .join(iris.select(F.col("id").alias("same_as_id"), F.col("subject").alias("o")), "same_as_id"))
    none = F.lit(None).cast("string")
    graph.write_ntriples(links.select("s", F.lit(SAME_AS).alias("p"), "o", F.lit("iri").alias("o_kind"),
                                      none.alias("datatype"), none.alias("lang")), run_dir(spark, "same-drugs-nt"))
    return same


def source_tree_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sources, measurements and drugs that each source accounts for with all sources below it."""
    return analysis.tree_totals(read_table(spark, base, "source"), read_table(spark, base, "pk_data"))


def check_graph_rules(spark: SparkSession, base: str, rules: list[LinkRule] | None = None) -> DataFrame:
    """Subjects of the knowledge graph whose links break a rule on their number or class."""
    return broken_rules(graph.distinct_triples(all_statements(spark, base)), LINK_RULES if rules is None else rules)


def misspelt_drug_names(spark: SparkSession, base: str) -> DataFrame:
    """Drug names that one or two edits turn into each other, with the ids of the drugs that have them."""
    drug = read_table(spark, base, "drug").select("id", F.lower(trimmed(F.col("name"))).alias("name"))
    ids = drug.groupBy("name").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    pairs = near_texts(drug, "name").withColumnsRenamed({"a": "name_a", "b": "name_b"})
    for side in "ab":
        pairs = pairs.join(ids.withColumnsRenamed({"name": f"name_{side}", "ids": f"ids_{side}"}), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "ids_a", "ids_b")


def compare_evidence(old: DataFrame, new: DataFrame, maps: Mappings) -> DataFrame:
    """IRIs that the evidence objects of two loads, given as ``document``, describe differently."""
    graphs = [triples_table(with_nested_triples(objects, maps[NESTED_MODEL]), "triples") for objects in (old, new)]
    return changed_subjects(*graphs)


def distinct_evidence(spark: SparkSession, base: str) -> DataFrame:
    """``(document)``: the evidence objects, those with the same text once."""
    return distinct_rows(evidence_objects(spark, base).select("document"), read_table(spark, base, "evidence_raw"))


def statement_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Every statement of the knowledge graph with the tables and the number of records that support it:
    what a withdrawn record would take away."""
    maps = mappings(spark, base)
    frames = source_tables(spark, base)
    parts = subject_partitions(spark, frames)
    sources = {table: mapped_by_subject(frames[model], maps[model], parts, distinct=True)
               for table, model in FLAT_TABLE_MODELS.items()}
    nested = triples_table(with_nested_triples(distinct_evidence(spark, base), maps[NESTED_MODEL]), "triples")
    # Documents may repeat the statements of one subject very often, so these are counted before they meet.
    sources["evidence_raw"] = nested.groupBy(*TRIPLE_COLUMNS).agg(F.count(F.lit(1)).alias("records")).repartition(parts, "s")
    return analysis.statement_support(sources)


def pk_value_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, median and range of each drug's values by parameter, species, route and unit, from pk_data and
    the evidence documents alike.  Units are compared in lower case and not converted."""
    by = ["drug_id", "specie_id", "route_id", "parameter_id", "unit"]
    table = read_table(spark, base, "pk_data")
    table = table.distinct().withColumn("value", clean_value(table))
    objects = distinct_evidence(spark, base).select(F.from_json("document", env.EVIDENCE_TABLE_TYPE, ANY_JSON).alias("d"))
    measured = objects.select(F.col("d.drug.id").alias("drug_id"), F.col("d.species.id").alias("specie_id"),
                              F.col("d.route.id").alias("route_id"), F.explode("d.measurements").alias("m"))
    measured = measured.select("drug_id", "specie_id", "route_id", F.col("m.parameter.id").alias("parameter_id"),
                               F.col("m.unit").alias("unit"), F.col("m.value").alias("value"))
    values = table.select(*by, "value").unionByName(measured)
    return summary_by(values.withColumn("unit", F.nullif(clean_unit(values), F.lit(""))), by)


def write_linked_evidence(triples: DataFrame) -> DataFrame:
    """Each evidence of a stored graph as one JSON-LD document with its drug, source, species, route and
    parameters embedded; written as JSON Lines."""
    folder = run_dir(triples.sparkSession, "linked-evidence")
    documents = linked_documents(triples, V + "Evidence")
    documents.write.json(folder)
    return triples.sparkSession.read.schema(documents.schema).json(folder)
