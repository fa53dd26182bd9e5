import random
from itertools import combinations

from pyspark.sql import functions as F

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators import graph_rules
from rdfloom.operators.graph_compare import changed_subjects
from rdfloom.operators.graph_rules import LinkRule, broken_rules
from rdfloom.operators.similar_text import near_texts

TRIPLES = "s string, p string, o string, o_kind string, datatype string, lang string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    names = ["".join(rng.choice(["mab", "zep", "tin", "ol"]) for _ in range(rng.randrange(2, 6))) for _ in range(150)]
    names += ["aaaaa", "aaaaaa", "aaaaaaaa", "abcde", "xbcdy", "äbcdé", "four", "foura", "", None, "abcde"]
    for name in names[:60]:  # made-up misspellings
        i = rng.randrange(len(name))
        names.append(name[:i] + rng.choice(["", "x", name[i] + "q", "qq"]) + name[i + 1:])
    found = near_texts(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    long = sorted({n for n in names if n and len(n) >= 5})
    assert {(r.a, r.b): r.edits for r in found} == {(a, b): n for a, b in combinations(long, 2) if (n := edits(a, b)) <= 2}
    assert len(found) > 100


def described(name, *nodes, label=""):
    """A subject whose blank nodes hold values and may hold nodes of their own."""
    rows = [(name, "name", name, "literal", None, None)]

    def add(owner, path, node):
        blank = f"_:{label}{name}{path}"
        rows.append((owner, "part", blank, "bnode", None, None))
        for i, value in enumerate(node):
            if isinstance(value, tuple):
                add(blank, f"{path}-{i}", value)
            else:
                rows.append((blank, "value", value, "literal", "int", None))

    for i, node in enumerate(nodes):
        add(name, f"{i}", node)
    return rows


def test_only_real_changes_count(spark):
    old = (described("same", ("1", ("2", ("3",))), ("4",)) + described("twice", ("1",), ("1",)) + described("deep", ("1", ("2", ("3",))))
           + described("moved", ("1", ("2",)), ("1", ("3",)), ("5", ("2",))) + described("gone", ("1",)) + described("plain"))
    new = (described("same", ("4",), ("1", ("2", ("3",))), label="n") + described("twice", ("1",), label="n")
           + described("deep", ("1", ("2", ("4",))), label="n") + described("moved", ("1", ("2",)), ("1", ("2",)), ("5", ("3",)), label="n")
           + described("here", ("1",)) + described("plain"))
    # Two nodes that share a part differ from two with equal parts of their own; cycles end.
    old += [("shared", "part", x, "bnode", None, None) for x in ("_:a", "_:b")] + [(x, "part", "_:c", "bnode", None, None) for x in ("_:a", "_:b")]
    new += [("shared", "part", x, "bnode", None, None) for x in ("_:a", "_:b")] + [("_:a", "part", "_:c", "bnode", None, None), ("_:b", "part", "_:d", "bnode", None, None)]
    old += [("cycle", "part", "_:x", "bnode", None, None), ("_:x", "part", "_:y", "bnode", None, None), ("_:y", "part", "_:x", "bnode", None, None)]
    new += [("cycle", "part", "_:z", "bnode", None, None), ("_:z", "part", "_:x", "bnode", None, None), ("_:x", "part", "_:z", "bnode", None, None)]
    frames = [spark.createDataFrame(rows, TRIPLES).coalesce(2) for rows in (old + old[:9], new)]
    expected = {"twice": "changed", "deep": "changed", "moved": "changed", "shared": "changed", "gone": "removed", "here": "added"}
    assert {r.s: r.change for r in changed_subjects(*frames).collect()} == expected
    assert changed_subjects(frames[0], frames[0].orderBy(F.rand(1))).count() == 0


def test_links_that_keep_all_rules_are_not_stored(spark, monkeypatch):
    stored, write = {}, graph_rules.staged

    def remembered(df, name):
        stored[name] = write(df, name)
        return stored[name]

    monkeypatch.setattr(graph_rules, "staged", remembered)
    rows = [("a", RDF_TYPE, "A", "iri", None, None), ("a", "text", "x", "literal", None, None)]
    assert broken_rules(spark.createDataFrame(rows, TRIPLES), [LinkRule("A", "text", 1, 1, None)]).collect() == []
    assert stored["judged-links"].count() == 0


def test_each_rule_is_broken_by_those_who_break_it(spark):
    rules = [LinkRule("A", "one", 1, 1, "B"), LinkRule("A", "any", 0, None, "B"), LinkRule("A", "text", 2, 2, None)]
    rows = [(s, RDF_TYPE, c) for s, c in (("good", "A"), ("bad", "A"), ("none", "A"), ("b1", "B"), ("b2", "B"), ("c", "C"))]
    rows += [("good", "one", "b1"), ("good", "any", "b1"), ("good", "any", "b2"), ("bad", "one", "b1"), ("bad", "one", "c"),
             ("bad", "any", "nowhere"), ("bad", "any", "c"), ("c", "one", "c")]
    triples = [(*r, "iri", None, None) for r in rows]
    triples += [(s, "text", t, "literal", None, lang) for s, t, lang in (("good", "x", "en"), ("good", "x", "de"), ("bad", "x", None))]
    triples += [("bad", "any", "b1", "literal", None, None)]
    found = broken_rules(spark.createDataFrame(triples, TRIPLES), rules).collect()
    assert {(r.s, r.p, r.problem, r.found) for r in found} == {
        ("bad", "one", "count", 2), ("bad", "one", "class", 1), ("bad", "any", "class", 3), ("bad", "text", "count", 1),
        ("none", "one", "count", 0), ("none", "text", "count", 0)}
