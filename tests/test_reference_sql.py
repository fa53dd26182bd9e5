"""Jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

import glob
import math
import os

import duckdb
import pytest

from rdfloom.plans import rdf, records
from rdfloom.plans import reference_sql as sql

CASES = {
    "message_payload": (records.message_payload, sql.MESSAGE_PAYLOAD),
    "record_size_guard": (records.record_size_guard, sql.METABOLISM_OVER_CAP),
    "mapping_transform": (records.mapping_transform, sql.NUMERIC_VALUES),
    "base_iri_resolve": (rdf.base_iri_resolve, sql.SOURCE_IRIS_RESOLVED),
    "class_assertion": (rdf.class_assertion, sql.CLASS_STATEMENTS),
    "object_link": (rdf.object_link, sql.PKDATA_LINKS),
    "literal_property": (rdf.literal_property, sql.DRUG_LITERALS),
    "typed_resource_lookup": (rdf.typed_resource_lookup, sql.DRUG_NAMES),
    "jsonld_context": (rdf.jsonld_context, sql.CONTEXT_TERMS),
    "iri_template": (rdf.iri_template, sql.DRUG_NAME_IRIS),
    "distinct_triples": (rdf.distinct_triples, sql.FLAT_STATEMENT_SET),
}


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _duck(base, query):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(query).fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, query = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, sf001).collect()), key=repr)
    want = sorted(_duck(sf001, query), key=repr)
    assert len(got) == len(want)
    assert got == want
