"""Jobs that map source tables and evidence documents to RDF and JSON-LD.

Mapping is one projection per table (no shuffle).  Only the jobs that merge
statements across records shuffle: set semantics, grouping by subject and
first-wins de-duplication, each reduced map-side before it moves data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.context import run_dir
from rdfloom.functions.iri import resolve_base, resolve_template
from rdfloom.functions.text import ANY_JSON
from rdfloom.operators import graph, jsonld
from rdfloom.operators import envelope as env
from rdfloom.operators.mapping import (
    TRIPLE_COLUMNS, blank_label, document_hash, map_fields, rows_of, triples_table, typed_fields,
)
from rdfloom.plans.common import (
    NESTED_MODEL, accepted_drug_records, accepted_messages, contexts, document_records, evidence_objects,
    flat_statements, mappings, nested_statements, rules_table, source_tables, spread, statements_by_subject,
    with_nested_triples,
)
from rdfloom.sources import json_scan
from rdfloom.sources.tables import FLAT_TABLE_MODELS, read_table
from rdfloom.streaming.mapping import routed_triples, stage_flat_fields

BASE_IRI = "http://example.org/pk/"


# ----------------------------------------------------------------- statements

def map_flat_to_rdf(spark: SparkSession, base: str) -> DataFrame:
    """Every statement the flat rules give for the six source tables."""
    return flat_statements(spark, base)


def map_nested_to_rdf(spark: SparkSession, base: str) -> DataFrame:
    """Every statement of every evidence object, with its record's seq and position."""
    return nested_statements(spark, base)


def class_assertion(spark: SparkSession, base: str) -> DataFrame:
    """The ``rdf:type`` statement of every mapped subject, per class rule."""
    return flat_statements(spark, base, kinds={"class"})


def literal_property(spark: SparkSession, base: str) -> DataFrame:
    """The literal statements of the DRUG rules over ``drug``."""
    return flat_statements(spark, base, tables={"drug": "DRUG"}, kinds={"literal"})


def object_link(spark: SparkSession, base: str) -> DataFrame:
    """The IRI links of the PKDATA rules over ``pk_data``."""
    return flat_statements(spark, base, tables={"pk_data": "PKDATA"}, kinds={"iri"})


def iri_template(spark: SparkSession, base: str, template: str = "drug/{NAME}/{ID}",
                 base_iri: str = BASE_IRI) -> DataFrame:
    """``(id, iri)``: a template filled from each drug; NULL when a slot is missing."""
    drug = read_table(spark, base, "drug")
    return drug.select("id", resolve_template(template, base_iri, typed_fields(drug)).alias("iri"))


def base_iri_resolve(spark: SparkSession, base: str, base_iri: str = BASE_IRI) -> DataFrame:
    """Source URLs, relative source paths and blank labels resolved against a base."""
    src = read_table(spark, base, "source")
    return src.select(
        "id",
        resolve_base(F.col("url"), base_iri).alias("url_iri"),
        resolve_base(F.concat(F.lit("source/"), F.col("id").cast("string")), base_iri).alias("self_iri"),
        resolve_base(F.concat(F.lit("_:s"), F.col("id").cast("string")), base_iri).alias("blank_iri"),
    )


def blank_node(spark: SparkSession, base: str) -> DataFrame:
    """``(seq, position, idx, label)``: the blank label of each measurement node."""
    objs = evidence_objects(spark, base)
    parsed = objs.select("seq", "position", document_hash(F.col("document")).alias("h"),
                         F.from_json("document", env.EVIDENCE_TABLE_TYPE, ANY_JSON).alias("d"))
    ex = parsed.select("seq", "position", "h", F.posexplode("d.measurements").alias("idx", "m"))
    return ex.select("seq", "position", F.col("idx").cast("int").alias("idx"),
                     blank_label(F.col("h"), "$.measurements[*]",
                                 F.concat(F.lit("_"), F.col("idx").cast("string"))).alias("label"))


def nested_iteration(spark: SparkSession, base: str) -> DataFrame:
    """One row per measurement, in order, with the parent's fields in scope."""
    objs = evidence_objects(spark, base)
    parsed = objs.select("seq", "position", F.from_json("document", env.EVIDENCE_TABLE_TYPE, ANY_JSON).alias("d"))
    ex = parsed.select("seq", "position", "d.evidenceId", F.col("d.drug.id").alias("drug_id"),
                       F.posexplode("d.measurements").alias("idx", "m"))
    return ex.select("seq", "position", F.col("idx").cast("int").alias("idx"), "evidenceId", "drug_id",
                     F.col("m.parameter.id").alias("parameter_id"), F.col("m.value").alias("value"),
                     F.col("m.unit").alias("unit"), F.col("m.timePoints").alias("time_points"))


def route_by_mapping(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Statements of every topic message, mapped by the model its envelope names; messages that
    are undecodable or name no model are quarantined or, with ``strict``, an error."""
    maps = mappings(spark, base)
    staged = stage_flat_fields(accepted_messages(spark, base, maps, strict), maps, maps.flat_names())
    return triples_table(staged[0], routed_triples(maps, staged[0], staged=staged),
                         "topic_partition", "topic_offset")


# ------------------------------------------------------------ set and grouping

def distinct_triples(spark: SparkSession, base: str) -> DataFrame:
    """The flat statements as a set."""
    return graph.distinct_triples(statements_by_subject(spark, source_tables(spark, base), mappings(spark, base)))


def group_by_subject(spark: SparkSession, base: str) -> DataFrame:
    """Each subject's distinct flat statements, sorted."""
    return graph.group_by_subject(statements_by_subject(spark, source_tables(spark, base), mappings(spark, base)))


def typed_resource_lookup(spark: SparkSession, base: str,
                          class_iri: str = "http://example.org/pk/vocab#Drug",
                          property_iri: str = "http://example.org/pk/vocab#name") -> DataFrame:
    """Drugs with their name, double quotes removed."""
    return graph.typed_resource_lookup(flat_statements(spark, base), class_iri, property_iri)


def all_statements(spark: SparkSession, base: str, more: DataFrame | None = None) -> DataFrame:
    """Flat statements of the six tables plus those of every evidence object and of ``more``, all of
    one subject in one partition."""
    maps = mappings(spark, base)
    nested = nested_statements(spark, base, maps).select(*TRIPLE_COLUMNS)
    other = nested if more is None else nested.unionByName(more)
    return statements_by_subject(spark, source_tables(spark, base), maps, other=other)


def subject_merged_view(spark: SparkSession, base: str) -> DataFrame:
    """One JSON-LD entity per subject holding everything known about it."""
    return graph.subject_documents(all_statements(spark, base))


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Link targets no source describes, with the number of statements pointing to them."""
    return graph.dangling_links(all_statements(spark, base))


def drug_name_conflicts(spark: SparkSession, base: str,
                        class_iri: str = "http://example.org/pk/vocab#Drug",
                        property_iri: str = "http://example.org/pk/vocab#name") -> DataFrame:
    """Drugs named differently by the DRUG table and the evidence documents (or by
    several documents), with every distinct name: a report for curators."""
    return graph.value_conflicts(all_statements(spark, base), class_iri, property_iri)


def knowledge_graph_triples(spark: SparkSession, base: str) -> DataFrame:
    """The whole graph as a set of statements, also written as N-Triples files."""
    triples = graph.distinct_triples(all_statements(spark, base))
    folder = run_dir(spark, "knowledge-graph")
    triples.write.parquet(folder + "/statements")
    stored = spark.read.parquet(folder + "/statements")
    graph.write_ntriples(stored, folder + "/ntriples")
    return stored


# -------------------------------------------------------------------- JSON-LD

def jsonld_context(spark: SparkSession, base: str) -> DataFrame:
    """Each model's context terms."""
    return jsonld.context_terms(rules_table(spark, base))


def _documents(spark: SparkSession, base: str, table: str, model_name: str,
               keep: tuple[str, ...] = (), maps=None, ctxs=None) -> DataFrame:
    maps = maps or mappings(spark, base)
    ctx = (ctxs if ctxs is not None else contexts(spark, base)).get(model_name, {})
    df = spread(read_table(spark, base, table))
    docs = document_records(df, maps[model_name], typed_fields(df), ctx, keep)
    return docs.select(*keep, F.lit(model_name).alias("model_name"), "subject", "value")


def jsonld_documents(spark: SparkSession, base: str) -> DataFrame:
    """``(id, value)``: each drug as one compact JSON-LD object with an inline context."""
    return _documents(spark, base, "drug", "DRUG", keep=("id",)).select("id", "value")


def jsonld_to_triples(spark: SparkSession, base: str) -> DataFrame:
    """The statements read back from the drug JSON-LD documents."""
    docs = jsonld_documents(spark, base)
    return triples_table(docs, jsonld.jsonld_triples(F.col("value")), "id")


def tables_to_jsonld(spark: SparkSession, base: str) -> DataFrame:
    """One JSON-LD document per source row of the six tables, written as JSON Lines."""
    maps, ctxs = mappings(spark, base), contexts(spark, base)
    parts = [_documents(spark, base, t, m, maps=maps, ctxs=ctxs) for t, m in FLAT_TABLE_MODELS.items()]
    docs = reduce(DataFrame.unionByName, parts)
    folder = run_dir(spark, "tables-jsonld")
    docs.write.option("compression", "gzip").json(folder)
    return spark.read.schema("model_name string, subject string, value string").json(folder)


def entity_to_jsonld(spark: SparkSession, base: str) -> DataFrame:
    """One sorted JSON-LD node per subject of the drug and pk_data statements."""
    triples = statements_by_subject(spark, source_tables(spark, base, "drug", "pk_data"), mappings(spark, base))
    return graph.subject_documents(triples).select("key", "value")


def entity_split(spark: SparkSession, base: str) -> DataFrame:
    """Each evidence object split into one JSON-LD entity per subject."""
    maps = mappings(spark, base)
    objs = with_nested_triples(evidence_objects(spark, base), maps[NESTED_MODEL])
    return rows_of(objs, jsonld.entity_values(F.col("triples")), "seq", "position", first="key")


def evidence_entity_candidates(spark: SparkSession, base: str) -> DataFrame:
    """``(seq, position, key, value)`` of every evidence object.

    Bodies are framed once into one table of objects and rejected records,
    written to the shared folder: the rejects are the quarantine output (with
    their seq), and the objects feed the mapping from the written table.
    """
    raw = spread(read_table(spark, base, "evidence_raw").select("seq", "body"))
    folder = run_dir(spark, "evidence-framed")
    json_scan.objects_and_rejects(raw, "body", "seq").write.parquet(folder)
    framed = spark.read.parquet(folder)
    objs = framed.where(F.col("reason").isNull()).select("seq", "position", "document")
    mapped = with_nested_triples(objs, mappings(spark, base)[NESTED_MODEL])
    return rows_of(mapped, jsonld.entity_values(F.col("triples")), "seq", "position", first="key")


def first_entities(entities: DataFrame) -> DataFrame:
    """``(key, value)``: the entity of each key from its first object by (seq, position).

    ``min_by`` aggregates partially, so a hot key sends one candidate per task.
    """
    return entities.groupBy("key").agg(
        F.min_by("value", F.struct("seq", "position")).alias("value"))


def evidence_entities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct JSON-LD entities of all evidence, the earliest record winning;
    written as JSON Lines."""
    best = first_entities(evidence_entity_candidates(spark, base))
    folder = run_dir(spark, "evidence-entities")
    best.write.json(folder)
    return spark.read.schema("key string, value string").json(folder)


def drop_entity_key(spark: SparkSession, base: str) -> DataFrame:
    """The evidence entities without their subject key."""
    return evidence_entities(spark, base).drop("key")


def typed_json_to_jsonld(spark: SparkSession, base: str) -> DataFrame:
    """JSON-LD documents of the valid DRUG JSON objects; invalid lines go to a
    quarantine folder with their reason."""
    maps = mappings(spark, base)
    model = maps["DRUG"]
    ctx = contexts(spark, base).get("DRUG", {})
    typed = accepted_drug_records(spark, base)
    rows = typed.select("line_no", "position", env.typed_record_to_map(typed).alias("row"))
    docs = document_records(rows, model, map_fields(F.col("row")), ctx,
                            keep=("line_no", "position")).drop("subject")
    folder = run_dir(spark, "typed-json")
    docs.write.json(folder)
    return spark.read.schema("line_no bigint, position int, value string").json(folder)


def nested_jsonld_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each evidence object as one JSON-LD document with linked nodes embedded."""
    maps = mappings(spark, base)
    model = maps[NESTED_MODEL]
    ctx = contexts(spark, base).get(NESTED_MODEL, {})
    objs = with_nested_triples(evidence_objects(spark, base), model)
    root = jsonld.subjects_of(F.col("triples"))[0]
    return objs.where(F.size("triples") > 0).select(
        "seq", "position",
        jsonld.embedded_json(root, F.col("triples"), ctx, jsonld.context_json(ctx)).alias("value"))

