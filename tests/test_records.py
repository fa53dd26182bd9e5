"""Hand-built rows for typed records, byte caps, user transforms and lookups."""

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators import envelope as env
from rdfloom.operators import graph
from rdfloom.operators.mapping import Mappings, flat_triples, typed_fields
from rdfloom.operators.transform import numeric_value, value_num, with_transforms
from rdfloom.sources import json_scan

# Made-up lines of a DRUG JSON dump, including broken ones.
LINES = [
    (1, '{"ID":1,"NAME":"alpha","MOLWEIGHT":180}'),
    (2, '{"ID":2} {"ID":3,"EXTRA":"x"}'),
    (3, '[{"ID":4,"NAME":"b {\\" }"}, {"ID":5}]'),
    (4, '{"NAME":"x"}'),
    (5, '{"ID":"x"}'),
    (6, '{"ID":6,"MOLWEIGHT":"heavy"}'),
    (7, '{"ID":7,"NAME":5}'),
    (8, '{"ID":8,"NAME":"cut'),
    (9, '   '),
    (10, '{"ID":3000000000}'),
    (11, '{"ID":9} trailing'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, text string")


def test_typed_line_reasons(lines):
    got = {r.line_no: r.reason for r in json_scan.typed_line_reasons(lines).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "missing_id", 5: "bad_type", 6: "bad_type",
                   7: "bad_type", 8: "malformed", 9: None, 10: "bad_type", 11: "malformed"}


def test_typed_objects_and_nine_key_maps(lines):
    typed = json_scan.typed_drug_objects(lines, strict=False)
    rows = {(r.line_no, r.position): r for r in
            typed.select("line_no", "position", env.typed_record_to_map(typed).alias("row")).collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1)]
    first = rows[(1, 0)].row
    assert first["ID"] == "1" and first["MOLWEIGHT"] == "180.0" and first["NAME"] == "alpha"
    assert sorted(first) == sorted(env.DRUG_MAP_KEYS)
    assert sum(1 for v in first.values() if v == "") == 6
    assert rows[(3, 0)].row["NAME"] == 'b {" }'


def test_strict_typed_scan_fails(lines):
    with pytest.raises(Exception, match="invalid DRUG record"):
        json_scan.typed_drug_objects(lines, strict=True).collect()


def test_numeric_value_readings(spark):
    vals = ["12.5", "12,500", "1.2e+03", " 7 ", "3.10 ± 0.62", "n/a", "<LLOQ", "", None, "-.5"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [r[0] for r in df.select(numeric_value(F.col("value"))).collect()]
    assert got == [12.5, 12.5, 1200.0, 7.0, None, None, None, None, None, -0.5]


def test_rules_see_a_derived_field(spark):
    rules = spark.createDataFrame([
        (1, "P", "p.ttl", "OBJECT", "http://b/", None, "pk/{ID}", "http://v/M", None, None, None, None, None, None),
        (2, "P", "p.ttl", "OBJECT", "http://b/", None, "pk/{ID}", None, "http://v/num", "VALUE_NUM", None,
         "literal", "http://www.w3.org/2001/XMLSchema#double", None),
    ], "rule_id bigint, model_name string, model_file string, source_type string, base_iri string, "
       "node string, subject_template string, class_iri string, predicate_iri string, object_field string, "
       "object_template string, object_kind string, datatype string, lang string")
    model = Mappings.from_table(rules)["P"]
    pk = spark.createDataFrame([(1, "12,500"), (2, "n/a")], "id bigint, value string")
    derived = with_transforms(pk, {"VALUE_NUM": value_num})
    got = derived.select(F.inline(flat_triples(model, typed_fields(derived)))).where(F.col("p") == "http://v/num")
    assert [(r.s, r.o) for r in got.collect()] == [("http://b/pk/1", "12.5")]


def test_typed_lookup_strips_quotes(spark):
    t = spark.createDataFrame([
        ("http://d/1", RDF_TYPE, "http://v/Drug", "iri"), ("http://d/1", "http://v/name", 'say "hi"', "literal"),
        ("http://d/2", RDF_TYPE, "http://v/Drug", "iri"),
        ("http://d/3", "http://v/name", "untyped", "literal"),
    ], "s string, p string, o string, o_kind string")
    got = {r.s: r.o for r in graph.typed_resource_lookup(t, "http://v/Drug", "http://v/name").collect()}
    assert got == {"http://d/1": "say hi", "http://d/2": ""}


def test_objects_and_rejects_in_one_frame(spark):
    # Made-up evidence bodies: good layouts, a truncated one and one over a small cap.
    bodies = [(1, '{"a":1}\n{"a":2}'), (2, '[{"b":1},{"b":2}]'), (3, '{"a":'), (4, '{"big":"' + "x" * 50 + '"}'),
              (5, '   ')]
    df = spark.createDataFrame(bodies, "seq bigint, body string")
    rows = json_scan.objects_and_rejects(df, "body", "seq", max_bytes=40).collect()
    objects = sorted((r.seq, r.position, r.document) for r in rows if r.reason is None)
    rejects = sorted((r.seq, r.reason, r.bytes) for r in rows if r.reason is not None)
    assert objects == [(1, 0, '{"a":1}'), (1, 1, '{"a":2}'), (2, 0, '{"b":1}'), (2, 1, '{"b":2}')]
    assert rejects == [(3, "malformed", 5), (4, "too_large", 60)]
