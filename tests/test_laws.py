"""Laws between jobs, checked on the smallest tables (sf0.001) unless noted."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators import envelope as env
from rdfloom.operators.jsonld import jsonld_triples
from rdfloom.operators.mapping import TRIPLE_COLUMNS
from rdfloom.plans import common, rdf, records
from rdfloom.sources import topics
from rdfloom.streaming import jobs


def _triples(df):
    return Counter(tuple(r) for r in df.select(*TRIPLE_COLUMNS).collect())


def _read_back(df, value="value"):
    return df.select(F.inline(jsonld_triples(F.col(value))))


@pytest.fixture(scope="module")
def small(data_root):
    import os
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def flat(spark, small):
    return _triples(rdf.map_flat_to_rdf(spark, small))


def test_tables_jsonld_reads_back_as_flat_statements(spark, small, flat):
    assert _triples(_read_back(rdf.tables_to_jsonld(spark, small))) == flat


def test_tables_jsonld_files_are_compressed(spark, small):
    assert all(f.endswith(".json.gz") for f in rdf.tables_to_jsonld(spark, small).inputFiles())


def test_drug_jsonld_round_trip(spark, small):
    back = Counter(tuple(r)[1:] for r in rdf.jsonld_to_triples(spark, small).collect())
    drug = _triples(common.flat_statements(spark, small, tables={"drug": "DRUG"}))
    assert back == drug


def test_class_assertions_are_the_type_rows(spark, small, flat):
    types = Counter({t: n for t, n in flat.items() if t[1] == RDF_TYPE})
    assert _triples(rdf.class_assertion(spark, small)) == types


def test_flat_stream_over_ingested_topic_equals_batch(spark, small, flat, tmp_path):
    envs = records.union_sources(spark, small)
    topic = str(tmp_path / f"topic-{uuid.uuid4().hex[:6]}")
    topics.publish(topics.as_messages(envs, env.encode(envs)), topic)
    maps, ctx = common.mappings(spark, small), common.contexts(spark, small)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run(jobs.start_flat_mapping(spark, topic, maps, ctx, out, ckpt))
    assert _triples(_read_back(jobs.read_values(spark, out))) == flat


def test_evidence_entities_first_object_wins(spark, small):
    nested = rdf.map_nested_to_rdf(spark, small).collect()
    first = {}
    for r in sorted(nested, key=lambda r: (r.seq, r.position)):
        first.setdefault(r.s, (r.seq, r.position))
    expected = Counter((r.s, r.p, r.o, r.o_kind, r.datatype, r.lang) for r in nested
                       if first[r.s] == (r.seq, r.position))
    ents = rdf.evidence_entities(spark, small)
    keys = [r.key for r in ents.collect()]
    assert len(keys) == len(set(keys)) == len(first)
    got = ents.select("key", F.inline(jsonld_triples(F.col("value"))))
    assert all(r.key == r.s for r in got.collect())
    assert _triples(got) == expected


def test_blank_labels_are_the_measurement_subjects(spark, small):
    labels = {r.label for r in rdf.blank_node(spark, small).collect()}
    bnodes = {r.s for r in rdf.map_nested_to_rdf(spark, small).where(F.col("s").startswith("_:")).collect()}
    assert labels == bnodes


def test_typed_json_rejects_reasons(spark, sf001):
    got = {r.line_no: r.reason for r in records.typed_json_rejects(spark, sf001).collect()}
    assert got == {7: "bad_type", 52: "missing_id", 113: "malformed"}


def test_subject_view_counts_distinct_statements(spark, small):
    view = rdf.subject_merged_view(spark, small)
    total = view.agg(F.sum("statements")).first()[0]
    assert total == rdf.knowledge_graph_triples(spark, small).count()


def test_name_conflicts_against_brute_force(spark, small):
    from rdfloom.functions.iri import RDF_TYPE as TYPE
    name = "http://example.org/pk/vocab#name"
    rows = rdf.all_statements(spark, small).where(F.col("p").isin(TYPE, name)).collect()
    drugs = {r.s for r in rows if r.p == TYPE and r.o == "http://example.org/pk/vocab#Drug"}
    names = {}
    for r in rows:
        if r.p == "http://example.org/pk/vocab#name" and r.o_kind == "literal" and r.s in drugs:
            names.setdefault(r.s, set()).add(r.o)
    want = {s: sorted(v) for s, v in names.items() if len(v) > 1}
    got = {r.s: r.values for r in rdf.drug_name_conflicts(spark, small).collect()}
    assert got == want and len(want) > 0


def test_dangling_links_against_brute_force(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.001")
    rows = rdf.all_statements(spark, base).select("s", "p", "o", "o_kind").distinct().collect()
    subjects = {r.s for r in rows}
    refs = Counter(r.o for r in rows if r.o_kind == "iri" and r.p != RDF_TYPE)
    want = {t: n for t, n in refs.items() if t not in subjects}
    got = {r.target: r.refs for r in rdf.dangling_links(spark, base).collect()}
    assert got == want and len(want) > 0


def test_embedded_documents_read_back_as_nested_statements(spark, small):
    docs = rdf.nested_jsonld_documents(spark, small)
    back = docs.select("seq", "position", F.inline(jsonld_triples(F.col("value"), max_depth=3)))
    got = {tuple(r) for r in back.collect()}
    want = {tuple(r) for r in rdf.map_nested_to_rdf(spark, small).collect()}
    assert got == want
