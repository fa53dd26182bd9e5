import json

from rdfloom.functions.iri import RDF_TYPE
from rdfloom.operators.analysis import statement_support

TRIPLES = "s string, p string, o string, o_kind string, datatype string, lang string"


def statements(node):
    """The statements of a JSON-LD node object, without recursion."""
    found, waiting = set(), [node]
    while waiting:
        node = waiting.pop()
        for key, values in node.items():
            for value in values if key != "@id" else []:
                if key == "@type":
                    found.add((node["@id"], RDF_TYPE, value, "iri", None, None))
                elif isinstance(value, str):
                    found.add((node["@id"], key, value, "literal", None, None))
                elif "@value" in value:
                    found.add((node["@id"], key, value["@value"], "literal", value.get("@type"), value.get("@language")))
                else:
                    o = value["@id"]
                    found.add((node["@id"], key, o, "bnode" if o.startswith("_:") else "iri", None, None))
                    waiting.append(value)
    return found


def test_support_names_each_source_once(spark):
    a, b = ("s", "p", "o", "literal", None, None), ("s", "p", "O", "literal", None, None)
    sources = {"z": [a, a, b], "m": [a], "k": [("t", "p", "o", "iri", None, None)]}
    found = statement_support({k: spark.createDataFrame(v, TRIPLES) for k, v in sources.items()}).collect()
    assert {tuple(r)[:3]: (r.origins, r.records) for r in found} == {
        ("s", "p", "o"): (["m", "z"], 3), ("s", "p", "O"): (["z"], 1), ("t", "p", "o"): (["k"], 1)}


def test_support_moves_no_statement_twice(spark):
    a = ("s", "p", "o", "literal", None, None)
    sources = {"x": spark.createDataFrame([a, a], TRIPLES).repartition(3, "s"),
               "y": spark.createDataFrame([(*a, 5)], TRIPLES + ", records bigint").repartition(3, "s")}
    support = statement_support(sources)
    plan = support._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2
    assert [(r.origins, r.records) for r in support.collect()] == [(["x", "y"], 7)]
