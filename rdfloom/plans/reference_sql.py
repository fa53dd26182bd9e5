"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant reads the source tables registered as views under their names
and returns the same rows as the job of the same purpose; the tests run both
and compare them as multisets.  Templates and IRIs are spelled out here as the
mapping rules give them, so these queries check the rule compiler rather than
reuse it.
"""

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
VOCAB = "http://example.org/pk/vocab#"
BASE = "http://example.org/pk/"

MESSAGE_PAYLOAD = "SELECT value AS message FROM topic_messages"

METABOLISM_OVER_CAP = """
SELECT id, CAST(strlen(metabolism) AS BIGINT) AS bytes
FROM drug
WHERE strlen(metabolism) > 100000
"""

NUMERIC_VALUES = r"""
SELECT id, value,
       CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(t AS DOUBLE) END AS value_num
FROM (SELECT id, value,
             regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^([^,]*),', '\1.') AS t
      FROM pk_data)
"""

SOURCE_IRIS_RESOLVED = f"""
SELECT id,
       CASE WHEN url IS NULL THEN NULL
            WHEN regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\\-]*:|_:)') THEN url
            ELSE '{BASE}' || url END AS url_iri,
       '{BASE}source/' || CAST(id AS VARCHAR) AS self_iri,
       '_:s' || CAST(id AS VARCHAR) AS blank_iri
FROM source
"""

_CLASS_BRANCH = """
SELECT '{base}{path}/' || CAST(id AS VARCHAR) AS s, '{rdf_type}' AS p, '{vocab}{cls}' AS o,
       'iri' AS o_kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang
FROM {table} WHERE id IS NOT NULL
"""

CLASS_STATEMENTS = "UNION ALL".join(
    _CLASS_BRANCH.format(base=BASE, path=path, rdf_type=RDF_TYPE, vocab=VOCAB, cls=cls, table=table)
    for table, path, cls in [("drug", "drug", "Drug"), ("source", "source", "Source"),
                             ("pk_data", "pk", "PKMeasurement"), ("species", "species", "Species"),
                             ("route", "route", "Route"), ("pk_parameter", "parameter", "Parameter")])

_LINK_BRANCH = """
SELECT '{base}pk/' || CAST(id AS VARCHAR) AS s, '{vocab}{pred}' AS p,
       '{base}{path}/' || CAST({col} AS VARCHAR) AS o, 'iri' AS o_kind,
       CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang
FROM pk_data WHERE {col} IS NOT NULL
"""

PKDATA_LINKS = "UNION ALL".join(
    _LINK_BRANCH.format(base=BASE, vocab=VOCAB, pred=pred, path=path, col=col)
    for pred, path, col in [("drug", "drug", "drug_id"), ("source", "source", "source_id"),
                            ("species", "species", "specie_id"), ("route", "route", "route_id"),
                            ("parameter", "parameter", "parameter_id")])

_LITERAL_BRANCH = """
SELECT '{base}drug/' || CAST(id AS VARCHAR) AS s, '{vocab}{pred}' AS p, {text} AS o,
       'literal' AS o_kind, {datatype} AS datatype, {lang} AS lang
FROM drug WHERE {text} IS NOT NULL AND {text} <> ''
"""

DRUG_LITERALS = "UNION ALL".join(
    _LITERAL_BRANCH.format(base=BASE, vocab=VOCAB, pred=pred, text=text, datatype=dt, lang=lang)
    for pred, text, dt, lang in [
        ("name", "name", "CAST(NULL AS VARCHAR)", "'en'"),
        ("formula", "formula", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)"),
        ("molecularWeight", "CAST(molweight AS VARCHAR)",
         "'http://www.w3.org/2001/XMLSchema#double'", "CAST(NULL AS VARCHAR)"),
        ("smiles", "smiles", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)"),
        ("structureHash", "hash", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)"),
        ("metabolism", "metabolism", "CAST(NULL AS VARCHAR)", "'en'"),
    ])

DRUG_NAMES = f"""
SELECT '{BASE}drug/' || CAST(id AS VARCHAR) AS s,
       coalesce(replace(nullif(name, ''), '"', ''), '') AS o
FROM drug
"""

CONTEXT_TERMS = f"""
WITH iris AS (
  SELECT DISTINCT model_name, iri FROM (
    SELECT model_name, class_iri AS iri FROM mapping_rule
    UNION ALL SELECT model_name, predicate_iri AS iri FROM mapping_rule)
  WHERE iri IS NOT NULL AND iri <> '{RDF_TYPE}'),
short AS (SELECT *, regexp_extract(iri, '([^#/]*)$', 1) AS short FROM iris)
SELECT model_name, iri,
       CASE WHEN count(*) OVER (PARTITION BY model_name, short) = 1 AND short <> ''
            THEN short ELSE iri END AS term
FROM short
"""

DRUG_NAME_IRIS = f"""
SELECT id,
       CASE WHEN name IS NULL OR name = '' THEN NULL
            ELSE '{BASE}drug/' || url_encode(name) || '/' || url_encode(CAST(id AS VARCHAR)) END AS iri
FROM drug
"""

_XSD = "http://www.w3.org/2001/XMLSchema#"

# Flat rules per table: (table, subject path, class, [(predicate, value SQL, kind, datatype, lang)]).
# A value SQL of kind 'iri' is the object's path prefix plus the column it fills.
_FLAT = [
    ("drug", "drug", "Drug", [
        ("name", "name", "literal", None, "en"),
        ("formula", "formula", "literal", None, None),
        ("molecularWeight", "CAST(molweight AS VARCHAR)", "literal", _XSD + "double", None),
        ("smiles", "smiles", "literal", None, None),
        ("structureHash", "hash", "literal", None, None),
        ("metabolism", "metabolism", "literal", None, "en"),
        ("structure", ("structure/", "structureid"), "iri", None, None)]),
    ("route", "route", "Route", [
        ("label", "name", "literal", None, "en"), ("code", "code", "literal", None, None)]),
    ("species", "species", "Species", [
        ("label", "name", "literal", None, "en"), ("code", "latin", "literal", None, None)]),
    ("pk_parameter", "parameter", "Parameter", [
        ("label", "name", "literal", None, "en")]),
    ("source", "source", "Source", [
        ("title", "title", "literal", None, "en"), ("agency", "agency", "literal", None, None)]),
    ("pk_data", "pk", "PKMeasurement", [
        ("value", "value", "literal", _XSD + "decimal", None),
        ("unit", "unit", "literal", None, None),
        ("drug", ("drug/", "drug_id"), "iri", None, None),
        ("source", ("source/", "source_id"), "iri", None, None),
        ("species", ("species/", "specie_id"), "iri", None, None),
        ("route", ("route/", "route_id"), "iri", None, None),
        ("parameter", ("parameter/", "parameter_id"), "iri", None, None)]),
]


def _sql_text(v):
    return "CAST(NULL AS VARCHAR)" if v is None else "'" + v + "'"


def _flat_branches():
    for table, path, cls, props in _FLAT:
        subject = f"'{BASE}{path}/' || url_encode(CAST(id AS VARCHAR))"
        yield (f"SELECT {subject} AS s, '{RDF_TYPE}' AS p, '{VOCAB}{cls}' AS o, 'iri' AS o_kind, "
               f"CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM {table} WHERE id IS NOT NULL")
        for pred, value, kind, dt, lang in props:
            if kind == "iri":
                prefix, col = value
                text = f"CAST({col} AS VARCHAR)"
                obj = f"'{BASE}{prefix}' || url_encode({text})"
            else:
                text = obj = value
            yield (f"SELECT {subject} AS s, '{VOCAB}{pred}' AS p, {obj} AS o, '{kind}' AS o_kind, "
                   f"{_sql_text(dt)} AS datatype, {_sql_text(lang)} AS lang FROM {table} "
                   f"WHERE id IS NOT NULL AND {text} IS NOT NULL AND {text} <> ''")


FLAT_STATEMENT_SET = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_flat_branches()) + "\n)"
