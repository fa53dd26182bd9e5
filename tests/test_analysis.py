import pytest
from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators import analysis
from rdfloom.operators.analysis import VOCABULARY as V, XSD
from rdfloom.operators.graph import distinct_triples, write_ntriples
from rdfloom.operators.mapping import _RULE_COLUMNS, TRIPLE_TYPE, Mappings
from rdfloom.operators.transform import clean_unit, clean_value
from rdfloom.plans.analysis import write_checked
from rdfloom.plans.common import statements_by_subject, statements_of

TRIPLES = "s string, p string, o string, o_kind string, datatype string, lang string"


def _iri(s, p, o):
    return (s, p, o, "iri", None, None)


def _text(s, p, o, datatype=None):
    return (s, V + p, o, "literal", datatype, None)


VALID = {
    "decimal": ["12.5", "-3", ".5", "7.", "+0"],
    "double": ["1.2e+03", "INF", "+INF", "-INF", "NaN", ".5E1"],
    "integer": ["0012", "-7"],
    "dateTime": ["2024-02-29T00:00:00", "2000-02-29T24:00:00Z", "-0004-02-29T01:02:03.5+14:00", "12024-02-29T00:00:00"],
}
INVALID = {
    "decimal": ["1.2e+03", "12,500", "3.10 ± 0.62", "n/a", " 12", "12\n", "", ".", "١٢"],
    "double": ["inf", "1e", "-NaN"],
    "integer": ["1.0", "+"],
    "dateTime": ["2023-02-29T00:00:00", "1900-02-29T00:00:00", "2024-04-31T00:00:00", "2024-02-30T00:00:00",
                 "2024-01-01", "2024-01-01T24:00:01", "2024-01-01T00:00:00+14:01", "02024-01-01T00:00:00"],
}


def test_literals_are_judged_by_their_datatype(spark):
    rows = [(t, XSD + d, ok) for forms, ok in ((VALID, True), (INVALID, False)) for d, ts in forms.items() for t in ts]
    df = spark.createDataFrame(rows + [("any", XSD + "string", True)], "o string, datatype string, expected boolean")
    judged = df.withColumn("valid", analysis.valid_literal(F.col("o"), F.col("datatype")))
    assert judged.where("valid is distinct from expected").collect() == []


def test_statements_are_checked_in_one_pass(spark, tmp_path):
    good = [_text("a", "n", "1", XSD + "integer"), _iri("a", V + "n", "b")]
    bad = [_text("a", "n", ' "1"\n\\ é\u2028', XSD + "integer"), ("b", V + "n", "", "literal", XSD + "decimal", None)]
    invalid = write_checked(spark.createDataFrame(good + bad, TRIPLES), str(tmp_path / "some"))
    assert {tuple(r) for r in invalid.collect()} == set(bad)
    assert {p.name for p in (tmp_path / "some").iterdir() if p.is_dir()} == {"part=ntriples", "part=quarantine"}
    assert spark.read.text(str(tmp_path / "some" / "part=ntriples")).count() == 2
    for name, rows in (("valid", good), ("empty", [])):
        assert write_checked(spark.createDataFrame(rows, TRIPLES), str(tmp_path / name)).collect() == []


def test_same_records_follow_chains_over_either_value(spark):
    rows = [(1, "a", None), (2, "a", "x"), (3, "b", "x"), (4, "b", None), (5, None, None), (6, "c", "a"), (7, None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, hash string")
    found = {r.id: r.same_as for r in analysis.same_records(df, "id", F.col("name"), F.col("hash")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7}


def _below(parents, root):
    """Nodes from which following parents leads to ``root``, itself included."""
    found = {root}
    while more := {n for n, up in parents.items() if up in found} - found:
        found |= more
    return found


@pytest.mark.parametrize("parents", [
    {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 1, 8: 99},
    {1: 2, 2: 3, 3: 1, 4: 1, 5: 5, 6: 5, 7: None},
    {1: 1},
], ids=["deep", "cycles", "own-parent"])
def test_tree_totals_equal_a_search_from_every_node(spark, parents):
    used = [(100 + i, i % 8 + 1, i % 3) for i in range(30)]
    used += used[:5] + [(500, None, 1)]
    totals = analysis.tree_totals(spark.createDataFrame(list(parents.items()), "id bigint, parent_id bigint"),
                                  spark.createDataFrame(used, "id bigint, source_id bigint, drug_id bigint"))
    expected = set()
    for root in parents:
        tree = _below(parents, root)
        own = {(i, d) for i, s, d in used if s in tree}
        expected.add((root, len(tree), len(own), len({d for _, d in own})))
    assert {tuple(r) for r in totals.collect()} == expected


def test_changes_turn_the_old_graph_into_the_new_one(spark):
    old = {_iri("a", "p", "b"), _text("a", "name", "x"), _text("a", "name", "y")}
    new = {_iri("a", "p", "b"), _text("a", "name", "X"), _text("a", "name", "x", XSD + "double")}
    changes = analysis.graph_changes(spark.createDataFrame([*old, *old], TRIPLES), spark.createDataFrame([*new], TRIPLES))
    found = [(r[0], tuple(r[1:])) for r in changes.collect()]
    assert len(found) == len(set(found)) == 4
    removed, added = ({t for c, t in found if c == change} for change in ("remove", "add"))
    assert (old - removed) | added == new


def test_measurements_take_context_from_their_evidence(spark):
    rows = [_iri("m1", RDF_TYPE, V + "PKMeasurement"), _iri("m1", V + "drug", "d1"), _text("m1", "value", "1"),
            _iri("_:m2", RDF_TYPE, V + "PKMeasurement"), _iri("e", V + "measurement", "_:m2"),
            _iri("e", V + "drug", "d2"), _iri("e", V + "route", "r"), _text("_:m2", "unit", "h"),
            _text("_:m2", "unit", "hr"), _text("d1", "name", "b"), _text("d1", "name", "B")]
    found = analysis.measurement_table(spark.createDataFrame(rows, TRIPLES))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("_:m2", "e", "d2", [], None, "r", None, None, None, "h"),
        ("_:m2", "e", "d2", [], None, "r", None, None, None, "hr"),
        ("m1", None, "d1", ["B", "b"], None, None, None, None, "1", None)]


def test_measurements_need_no_stored_graph(spark, monkeypatch):
    stored, write = {}, analysis.staged

    def planned(df, name):
        stored[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(analysis, "staged", planned)
    rows = [_iri("m", RDF_TYPE, V + "PKMeasurement"), _text("m", "value", "1"), _text("m", "value", "1")]
    found = analysis.measurement_table(spark.createDataFrame(rows, TRIPLES).repartition(3, "s"))
    assert [r.value for r in found.collect()] == ["1"]
    assert stored["subject-properties"].count("hashpartitioning(") == 1


def test_properties_are_counted_per_class(spark):
    rows = [_iri("a", RDF_TYPE, "A"), _iri("a", RDF_TYPE, "B"), _iri("b", RDF_TYPE, "A"), _text("a", "n", "1"),
            _text("b", "n", "1"), _text("b", "n", "1", XSD + "double"), _text("c", "n", "1")]
    found = {tuple(r) for r in analysis.class_property_counts(spark.createDataFrame(rows, TRIPLES)).collect()}
    assert found == {("A", RDF_TYPE, 3, 2, 2), ("B", RDF_TYPE, 2, 1, 2), ("A", V + "n", 3, 2, 2),
                     ("B", V + "n", 1, 1, 1), ("", V + "n", 1, 1, 1)}


def test_mapping_applies_transforms_to_the_original_fields(spark):
    rules = [(1, "PK", "pk.ttl", "OBJECT", "http://b/", None, "pk/{ID}", None, V + name.lower(), name, None, "literal",
              None, None) for name in ("VALUE", "UNIT", "COPY")]
    maps = Mappings.from_table(spark.createDataFrame(
        rules, "rule_id bigint, model_name string, model_file string, source_type string, base_iri string, node string, "
               "subject_template string, class_iri string, predicate_iri string, object_field string, "
               "object_template string, object_kind string, datatype string, lang string"))
    rows = [(1, "1.2e+03", " NG/ML"), (2, "12,500", None), (3, "n/a", "h"), (4, "1e999", ""), (5, None, None)]
    transforms = {"PK": {"value": clean_value, "unit": clean_unit, "copy": lambda df: F.col("value")}}
    found = statements_of({"PK": spark.createDataFrame(rows, "id bigint, value string, unit string")}, maps, transforms)
    assert {(r.s[-1], r.p.removeprefix(V), r.o) for r in found.collect()} == {
        ("1", "value", "1200.0"), ("1", "unit", "ng/ml"), ("1", "copy", "1.2e+03"), ("2", "value", "12.5"),
        ("2", "copy", "12,500"), ("3", "unit", "h"), ("3", "copy", "n/a"), ("4", "copy", "1e999")}


def test_statements_of_one_subject_meet_before_rows_are_mapped(spark):
    rule = dict.fromkeys(_RULE_COLUMNS) | {"model_name": "PK", "model_file": "pk", "source_type": "OBJECT", "base_iri": "http://x/",
                                           "subject_template": "pk/{ID}", "predicate_iri": "http://x/value", "object_kind": "literal"}
    rules = [rule | {"rule_id": i, "object_field": f} for i, f in enumerate(("VALUE", "UNIT"))]
    maps = Mappings.from_table(spark.createDataFrame(rules, "rule_id int, " + ", ".join(f"{c} string" for c in _RULE_COLUMNS[1:])))
    rows = [(1, "a", "b"), (1, "a", "b"), (1, "c", None), (None, "a", "b"), (2, "a", "a"), (3, None, None)]
    frames = {"PK": spark.createDataFrame(rows, "id bigint, value string, unit string")}
    plain = statements_of(frames, maps)
    found = distinct_triples(statements_by_subject(spark, frames, maps, other=plain.where("s like '%1'")))
    assert sorted((r.s[-1], r.o) for r in found.collect()) == [("1", "a"), ("1", "b"), ("1", "c"), ("2", "a")]
    alone = distinct_triples(statements_by_subject(spark, frames, maps))
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "array_distinct" not in plan  # the set is made once, not for each row before


def test_ntriples_files_are_small_and_read_back(spark, tmp_path):
    rows = [(f"http://x/{i}", "http://x/a-long-property-name", "value", "literal", None, None) for i in range(2000)]
    write_ntriples(spark.createDataFrame(rows, TRIPLE_TYPE).coalesce(1), str(tmp_path / "graph"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "graph")).collect()]
    assert len(lines) == 2000 and '<http://x/7> <http://x/a-long-property-name> "value" .' in lines
    assert sum(f.stat().st_size for f in (tmp_path / "graph").glob("part-*")) * 4 < sum(map(len, lines))


def test_property_counts_move_no_subject_twice(spark):
    one_place = spark.createDataFrame([("a", RDF_TYPE, "C", "iri", None, None)], TRIPLES).repartition(3, "s")
    counts = analysis.class_property_counts(one_place)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [("C", RDF_TYPE, 1, 1, 1)]
    assert plan.count("hashpartitioning(s#") == 1
