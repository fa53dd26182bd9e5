import json
import time

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.functions.text import number_quoted
from rdfloom.operators import jsonld
from rdfloom.operators.mapping import (
    Mappings, TRIPLE_COLUMNS, document_hash, flat_subject, flat_triples, map_fields,
    nested_triples, parse_document, typed_fields,
)

V = "http://v/"
RULES = [
    # rule_id, model, file, type, base, node, subject, class, predicate, field, template, kind, dt, lang
    (1, "T", "t.ttl", "OBJECT", "http://b/", None, "t/{ID}", V + "T", None, None, None, None, None, None),
    (2, "T", "t.ttl", "OBJECT", "http://b/", None, "t/{ID}", None, V + "name", "NAME", None, "literal", None, "en"),
    (3, "T", "t.ttl", "OBJECT", "http://b/", None, "t/{ID}", None, V + "w", "W", None, "literal", V + "double", None),
    (4, "T", "t.ttl", "OBJECT", "http://b/", None, "t/{ID}", None, V + "ref", None, "r/{REF}", "iri", None, None),
    (10, "N", "n.ttl", "JL", "http://b/", "$", "doc/{id}", V + "Doc", None, None, None, None, None, None),
    (11, "N", "n.ttl", "JL", "http://b/", "$", "doc/{id}", None, V + "a", None, "$.a[*]", "node", None, None),
    (12, "N", "n.ttl", "JL", "http://b/", "$", "doc/{id}", None, V + "b", None, "$.b[*]", "node", None, None),
    (13, "N", "n.ttl", "JL", "http://b/", "$.a[*]", None, V + "Item", None, None, None, None, None, None),
    (14, "N", "n.ttl", "JL", "http://b/", "$.a[*]", None, None, V + "v", "v", None, "literal", V + "double", None),
    (15, "N", "n.ttl", "JL", "http://b/", "$.a[*]", None, None, V + "t", "t[*]", None, "literal", None, None),
    (16, "N", "n.ttl", "JL", "http://b/", "$.b[*]", "item/{k}", None, V + "k", "k", None, "literal", None, None),
]
RULE_SCHEMA = ("rule_id bigint, model_name string, model_file string, source_type string, base_iri string, "
               "node string, subject_template string, class_iri string, predicate_iri string, "
               "object_field string, object_template string, object_kind string, datatype string, lang string")


@pytest.fixture(scope="module")
def maps(spark):
    return Mappings.from_table(spark.createDataFrame(RULES, RULE_SCHEMA))


def _triples(df, col):
    return {tuple(r) for r in df.select(F.inline(col)).select(*TRIPLE_COLUMNS).collect()}


def test_flat_rules_missing_values_give_no_triple(spark, maps):
    df = spark.createDataFrame([(1, "a b", 2.5, None), (2, "", None, "x/y"), (None, "z", 1.0, "q")],
                               "id bigint, name string, w double, ref string")
    field = typed_fields(df)
    got = _triples(df, flat_triples(maps["T"], field))
    assert (f"http://b/t/1", V + "name", "a b", "literal", None, "en") in got
    assert (f"http://b/t/1", V + "w", "2.5", "literal", V + "double", None) in got
    assert (f"http://b/t/2", V + "ref", "http://b/r/x%2Fy", "iri", None, None) in got
    assert not any(t[0] == "http://b/t/1" and t[1] == V + "ref" for t in got)
    assert not any(t[0] == "http://b/t/2" and t[1] in (V + "name", V + "w") for t in got)
    assert not any("None" in t[0] or t[0].endswith("/t/") for t in got)
    assert len([t for t in got if t[1] == RDF_TYPE]) == 2


def test_flat_rules_on_maps_match_typed(spark, maps):
    df = spark.createDataFrame([(1, "n", 3.0, "r")], "id bigint, name string, w double, ref string")
    typed = _triples(df, flat_triples(maps["T"], typed_fields(df)))
    m = spark.createDataFrame([({"ID": "1", "name": "n", "W": "3.0", "REF": "r"},)], "row map<string,string>")
    assert _triples(m, flat_triples(maps["T"], map_fields(F.col("row")))) == typed


def _nested(spark, maps, docs):
    df = spark.createDataFrame([(d,) for d in docs], "document string")
    df = df.withColumn("q", number_quoted(F.col("document")))
    m = maps["N"]
    return df.select("document", nested_triples(m, parse_document(m, F.col("q")),
                                                document_hash(F.col("document"))).alias("triples"))


def test_nested_sibling_arrays_and_edge_cases(spark, maps):
    docs = [
        json.dumps({"id": "d1", "a": [{"v": 1.50, "t": [1, 2]}, {"v": 2}], "b": [{"k": "x"}, {"k": "y"}, {"k": "z"}]}),
        json.dumps({"id": "d2", "a": [], "b": None}),
        json.dumps({"id": "d3", "a": [{"v": 7}, {"v": 7}]}),
    ]
    rows = {r.document: r.triples for r in _nested(spark, maps, docs).collect()}
    t1 = rows[docs[0]]
    links = [t for t in t1 if t.p in (V + "a", V + "b")]
    assert len(links) == 5
    assert {t.o for t in t1 if t.p == V + "v"} == {"1.5", "2"} or {t.o for t in t1 if t.p == V + "v"} == {"1.50", "2"}
    assert [t for t in rows[docs[1]] if t.p != RDF_TYPE] == []
    labels = {t.o for t in rows[docs[2]] if t.p == V + "a"}
    assert len(labels) == 2 and all(x.startswith("_:") for x in labels)


def test_nested_numbers_keep_their_text(spark, maps):
    doc = '{"id": "d", "a": [{"v": 24.50, "t": [1.0]}]}'
    t = _nested(spark, maps, [doc]).first().triples
    assert {x.o for x in t if x.p == V + "v"} == {"24.50"}
    assert {x.o for x in t if x.p == V + "t"} == {"1.0"}


def test_blank_labels_stable_and_content_based(spark, maps):
    doc = '{"id": "d", "a": [{"v": 1}]}'
    a = _nested(spark, maps, [doc, doc]).collect()
    assert a[0].triples == a[1].triples
    other = _nested(spark, maps, ['{"id": "d", "a": [{"v": 2}]}']).first().triples
    assert {t.s for t in a[0].triples if t.s.startswith("_:")} != {t.s for t in other if t.s.startswith("_:")}


def test_jsonld_round_trip_and_split(spark, maps):
    doc = json.dumps({"id": "d1", "a": [{"v": 1, "t": [3, 4]}], "b": [{"k": 'q"uote'}]})
    df = _nested(spark, maps, [doc])
    ents = df.select(F.inline(jsonld.entity_values(F.col("triples"))))
    back = ents.select("key", F.inline(jsonld.jsonld_triples(F.col("value"))))
    original = _triples(df, F.col("triples"))
    assert {tuple(r)[1:] for r in back.collect()} == original
    assert all(r.key == r.s for r in back.collect())
    ctx = {V + "a": "a", V + "b": "b", V + "v": "v", V + "Doc": "Doc"}
    own = jsonld.subject_fragments(F.filter("triples", lambda t: t["s"] == "http://b/doc/d1"))
    node = df.select(jsonld.entity_json(F.lit("http://b/doc/d1"), F.array_sort(own), ctx,
                                        jsonld.context_json(ctx)).alias("v"))
    read = node.select(F.inline(jsonld.jsonld_triples(F.col("v"))))
    assert {tuple(r) for r in read.collect()} == {t for t in original if t[0] == "http://b/doc/d1"}


def test_jsonld_reader_rejects_deep_nesting(spark):
    deep = '{"@id": "http://a", "http://p": {"@id": "http://b", "http://q": {"@id": "http://c", "http://r": {"@id": "http://d", "http://s": "x"}}}}'
    df = spark.createDataFrame([(deep,)], "v string")
    with pytest.raises(Exception, match="nesting deeper"):
        df.select(F.inline(jsonld.jsonld_triples(F.col("v"), max_depth=2))).collect()


def test_subject_of_flat_record(spark, maps):
    df = spark.createDataFrame([(5,), (None,)], "id bigint")
    assert [r[0] for r in df.select(flat_subject(maps["T"], typed_fields(df))).collect()] == ["http://b/t/5", None]


def test_long_documents_take_time_in_proportion(spark, maps):
    def seconds(n):
        doc = json.dumps({"id": "d", "a": [{"v": i, "t": [i]} for i in range(n)], "b": [{"k": str(i)} for i in range(n)]})
        df = _nested(spark, maps, [doc])
        start = time.monotonic()
        entities = df.select(F.size(jsonld.entity_values(F.col("triples")))).first()[0]
        assert entities == 2 * n + 1
        return time.monotonic() - start

    seconds(100)
    assert seconds(8000) < 20


def test_unpaired_surrogates_do_not_stop_the_job(spark, maps):
    df = _nested(spark, maps, ['{"id": "d1", "b": [{"k": "\\ud800"}]}', '{"id": "d2"}'])
    assert {t.s for r in df.collect() for t in r.triples} >= {"http://b/doc/d1", "http://b/doc/d2"}


def test_jsonld_reader_keeps_types_and_refuses_unknown_values(spark):
    df = spark.createDataFrame([('{"@id":"http://a","http://p":{"@id":"http://b","@type":"http://T"}}',)], "v string")
    rows = {(t.s, t.o) for t in df.select(F.inline(jsonld.jsonld_triples(df.v))).collect()}
    assert rows == {("http://a", "http://b"), ("http://b", "http://T")}
    for value in ('{"http://q":"x"}', '{"@list":[]}'):
        odd = spark.createDataFrame([(f'{{"@id":"http://a","http://p":{value}}}',)], "v string")
        with pytest.raises(Exception, match="without @id or @value"):
            odd.select(F.inline(jsonld.jsonld_triples(odd.v))).collect()


def test_contexts_equal_the_context_table(spark, maps):
    table = jsonld.context_terms(spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    assert {(m, i, t) for m, c in jsonld.contexts_of(maps).items() for i, t in c.items()} == {tuple(r) for r in table}
