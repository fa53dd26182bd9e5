"""JSON-LD: writing statements as node objects, and reading them back.

Documents are built as JSON text with column expressions (``to_json`` for
escaping, ``array_join`` for assembly), so a document never leaves the JVM.
Written forms:

* a node object ``{"@context": {...}, "@id": s, "@type": ..., term: value}``
  where a value is a string (plain literal), ``{"@value", "@type"}``,
  ``{"@value", "@language"}`` or ``{"@id"}``, and several values of one
  property form an array;
* without a context, properties are keyed by their full IRIs.

The reader accepts these forms, with node objects embedded as property values
down to a declared depth; deeper nesting is an error, never cut silently.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.functions.arrays import distinct_structs, grouped_by, let
from rdfloom.functions.iri import RDF_TYPE
from rdfloom.functions.text import json_string
from rdfloom.operators.mapping import (
    TRIPLE_TYPE, FieldGetter, Mappings, Model, bare_field, filled_template, usable_rule, flat_subject,
)

_TRIPLES = T.ArrayType(TRIPLE_TYPE)


# ------------------------------------------------------------------- contexts

def context_terms(rules: DataFrame) -> DataFrame:
    """``(model_name, iri, term)`` for every class and property IRI of each model.

    The term is the IRI's part after its last ``#`` or ``/``; IRIs of one model
    that would share a term (or get an empty one) keep the full IRI instead.
    ``rdf:type`` is not listed: it is written as ``@type``.
    """
    iris = (rules.select("model_name", F.col("class_iri").alias("iri"))
            .unionByName(rules.select("model_name", F.col("predicate_iri").alias("iri")))
            .where(F.col("iri").isNotNull() & (F.col("iri") != RDF_TYPE))
            .distinct())
    short = iris.withColumn("short", F.regexp_extract("iri", r"([^#/]*)$", 1))
    clashes = (short.groupBy("model_name", "short").agg(F.count("*").alias("n")))
    return (short.join(clashes, ["model_name", "short"])
            .select("model_name", "iri",
                    F.when((F.col("n") == 1) & (F.col("short") != ""), F.col("short"))
                    .otherwise(F.col("iri")).alias("term")))


def contexts_of(maps: Mappings) -> dict[str, dict[str, str]]:
    """``{model: {iri: term}}``: the same terms as :func:`context_terms`, from loaded rules."""
    out: dict[str, dict[str, str]] = {}
    for name in maps.names():
        iris = {i for r in maps[name].rules for i in (r.class_iri, r.predicate_iri) if i and i != RDF_TYPE}
        short = {i: i[max(i.rfind("#"), i.rfind("/")) + 1:] for i in iris}
        used = Counter(short.values())
        out[name] = {i: t if t and used[t] == 1 else i for i, t in short.items()}
    return out


def context_json(iri_to_term: dict[str, str]) -> str:
    """The ``@context`` object text: term to IRI, in term order."""
    body = {t: i for i, t in sorted(((i, t) for i, t in iri_to_term.items()), key=lambda x: x[1])
            if t != i}
    return json.dumps(body, ensure_ascii=False, separators=(",", ":"))


# ------------------------------------------------------------------- writing

def value_json(t: Column) -> Column:
    """JSON text of one statement's object."""
    o = json_string(t["o"])
    return (F.when(t["o_kind"] != "literal", F.concat(F.lit('{"@id":'), o, F.lit("}")))
            .when(t["datatype"].isNotNull(),
                  F.concat(F.lit('{"@value":'), o, F.lit(',"@type":'), json_string(t["datatype"]),
                           F.lit("}")))
            .when(t["lang"].isNotNull(),
                  F.concat(F.lit('{"@value":'), o, F.lit(',"@language":'), json_string(t["lang"]),
                           F.lit("}")))
            .otherwise(o))


def flat_document(model: Model, field: FieldGetter, terms: dict | None,
                  iri_terms: dict[str, str] | None = None, context: str | None = None) -> Column:
    """JSON-LD node object of one flat record, or NULL when it has no subject.

    The rules fix the predicates, classes and datatypes of a flat model, so
    the document is assembled from them at plan time: one ``concat_ws`` over
    one conditional member per predicate, with no array lambdas per row.  It
    holds exactly the record's :func:`flat_triples` (all with the record's
    subject); several rules of one predicate give a de-duplicated array.
    """
    s = flat_subject(model, field, terms=terms)
    iri_terms = iri_terms or {}
    classes = list(dict.fromkeys(r.class_iri for r in model.rules if r.class_iri))
    members: list[Column] = []
    if context is not None:
        members.append(F.lit('"@context":' + context))
    members.append(F.concat(F.lit('"@id":'), json_string(s)))
    if classes:
        members.append(F.lit('"@type":' + json.dumps(classes[0] if len(classes) == 1 else classes,
                                                      ensure_ascii=False)))
    by_pred: dict[str, list] = {}
    for r in model.rules:
        if usable_rule(r) and r.object_kind in ("literal", "iri"):
            by_pred.setdefault(r.predicate_iri, []).append(r)
    for pred in sorted(by_pred):
        key = json.dumps(iri_terms.get(pred, pred), ensure_ascii=False) + ":"
        values = []
        for r in by_pred[pred]:
            if r.object_kind == "literal":
                o = field(bare_field(r.object_field))
                if r.datatype:
                    v = F.concat(F.lit('{"@value":'), json_string(o),
                                 F.lit(',"@type":' + json.dumps(r.datatype) + "}"))
                elif r.lang:
                    v = F.concat(F.lit('{"@value":'), json_string(o),
                                 F.lit(',"@language":' + json.dumps(r.lang) + "}"))
                else:
                    v = json_string(o)
            else:
                o = filled_template(r.object_template, r.base_iri, field, terms)
                v = F.concat(F.lit('{"@id":'), json_string(o), F.lit("}"))
            values.append(F.when(o.isNotNull(), v))
        if len(values) == 1:
            members.append(F.concat(F.lit(key), values[0]))
        else:
            vals = F.array_distinct(F.array_compact(F.array(*values)))
            members.append(F.when(F.size(vals) > 0, F.concat(F.lit(key), F.when(
                F.size(vals) == 1, vals[0]).otherwise(
                F.concat(F.lit("["), F.array_join(vals, ","), F.lit("]"))))))
    return F.when(s.isNotNull(), F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")))


def subjects_of(triples: Column) -> Column:
    """Distinct subjects of an ``array<triple>``, in first-seen order."""
    return F.array_distinct(F.transform(triples, lambda t: t["s"]))


def fragment(t: Column) -> Column:
    """``struct<k, v>`` of one statement: its member key and the JSON text of its value.

    ``rdf:type`` with an IRI object is keyed ``@type`` with the IRI as value;
    every other statement is keyed by its predicate IRI.  The pair determines
    the statement, so a set of pairs is a set of statements.
    """
    is_type = (t["p"] == RDF_TYPE) & (t["o_kind"] != "literal")
    return F.struct(F.when(is_type, F.lit("@type")).otherwise(t["p"]).alias("k"),
                    F.when(is_type, json_string(t["o"])).otherwise(value_json(t)).alias("v"))


def subject_fragments(triples: Column) -> Column:
    """``array<struct<s, k, v>>``: every statement's subject and :func:`fragment`."""
    def one(t: Column) -> Column:
        f = fragment(t)
        return F.struct(t["s"].alias("s"), f["k"].alias("k"), f["v"].alias("v"))

    return F.transform(triples, one)


def entity_json(subject: Column, fragments: Column, terms: dict[str, str] | None = None,
                context: str | None = None) -> Column:
    """Stand-alone node object from fragments sorted by key (``array<struct<k, v>>``).

    Every member's values form an array.  One pass over the sorted array opens
    a member where the key changes, so no per-key filtering is needed.  With
    ``terms`` (IRI to term) members are keyed by their terms, and ``context``
    is written as the inline ``@context``.
    """
    keys = {"@type": '"@type"'}
    keys.update({iri: json.dumps(term, ensure_ascii=False) for iri, term in (terms or {}).items()})
    key_map = F.create_map(*[F.lit(x) for kv in sorted(keys.items()) for x in kv])

    def key(k: Column) -> Column:
        return F.coalesce(F.try_element_at(key_map, k), json_string(k))

    parts = F.transform(fragments, lambda x, i: F.concat(
        F.when(i == 0, F.concat(key(x["k"]), F.lit(":[")))
        .when(F.get(fragments, i - 1)["k"] != x["k"],
              F.concat(F.lit("],"), key(x["k"]), F.lit(":[")))
        .otherwise(F.lit(",")),
        x["v"]))
    body = F.when(F.size(fragments) > 0,
                  F.concat(F.lit(","), F.array_join(parts, ""), F.lit("]"))).otherwise(F.lit(""))
    head = F.lit('{"@context":' + context + ',"@id":') if context is not None else F.lit('{"@id":')
    return F.concat(head, json_string(subject), body, F.lit("}"))


def entity_values(triples: Column) -> Column:
    """``array<struct<key, value>>``: one stand-alone JSON-LD node per subject, row-local.

    Members and values are sorted, so equal statement sets give equal bytes.
    """
    return F.transform(grouped_by(subject_fragments(triples), "s"), lambda g: F.struct(
        g["key"].alias("key"), entity_json(g["key"], g["items"]).alias("value")))


def embedded_json(root: Column, triples: Column, terms: dict[str, str] | None = None,
                  context: str | None = None) -> Column:
    """One node object for ``root`` with the nodes it links to embedded.

    Each subject's own node is built once from its sorted statement fragments;
    then, in the order subjects first appear, its ``{"@id": ...}`` references in
    the growing document are replaced by the node itself.  A statement's
    subject always appears after the link that reaches it, so nested links (a
    measurement's parameter) are embedded too.  A node linked from several
    places is embedded at each.
    """
    def embed(record: Column) -> Column:
        nodes, order = record["nodes"], record["order"]

        def node(k: Column, ctx: str | None) -> Column:
            own = F.try_element_at(F.filter(nodes, lambda g: g["key"] == k), F.lit(1))
            return let(F.coalesce(own["items"], F.array().cast("array<struct<s:string,k:string,v:string>>")),
                       lambda items: entity_json(k, items, terms, ctx))

        def splice(doc: Column, k: Column) -> Column:
            ref = F.concat(F.lit('{"@id":'), json_string(k), F.lit("}"))
            return F.replace(doc, ref, node(k, None))

        return F.aggregate(F.filter(order, lambda k: k != root), node(root, context), splice)

    return let(F.struct(grouped_by(subject_fragments(triples), "s").alias("nodes"),
                        subjects_of(triples).alias("order")), embed)


# ------------------------------------------------------------------- reading

def _object_kind(iri: Column) -> Column:
    return F.when(iri.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def _triple(s, p, o, kind, dt=None, lang=None) -> Column:
    return F.struct(s.alias("s"), p.alias("p"), o.alias("o"), kind.alias("o_kind"),
                    (dt if dt is not None else F.lit(None).cast("string")).alias("datatype"),
                    (lang if lang is not None else F.lit(None).cast("string")).alias("lang"))


def _as_list(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v))


def _member(obj: Column, name: str, typ: str = "string") -> Column:
    return F.try_variant_get(obj, f'$["{name}"]', typ)


def read_node(v: Column, ctx: Column, max_depth: int = 2, level: int = 1) -> Column:
    """Statements of one node object (a variant), with embedded nodes to ``max_depth``."""
    s = _member(v, "@id")
    members = F.try_variant_get(v, "$", "map<string,variant>")

    def expand(k: Column) -> Column:
        return F.coalesce(F.try_element_at(ctx, k), k)

    types = F.transform(_as_list(F.try_element_at(members, F.lit("@type"))), lambda t: _triple(
        s, F.lit(RDF_TYPE), expand(F.try_variant_get(t, "$", "string")), F.lit("iri")))
    types = F.when(F.map_contains_key(members, F.lit("@type")), types).otherwise(
        F.array().cast(_TRIPLES))
    props = F.map_filter(members, lambda k, x: ~k.startswith("@"))

    def one_value(p: Column, x: Column) -> Column:
        is_obj = F.schema_of_variant(x).startswith("OBJECT")
        oid = _member(x, "@id")
        value = _member(x, "@value")
        node_keys = F.filter(F.map_keys(F.try_variant_get(x, "$", "map<string,variant>")),
                             lambda k: ~k.startswith("@"))
        embedded = is_obj & value.isNull() & (F.size(node_keys) > 0)
        link = F.array(_triple(s, p, oid, _object_kind(oid)))
        kinds = F.when(_member(x, "@type", "variant").isNotNull(), F.transform(
            _as_list(_member(x, "@type", "variant")),
            lambda t: _triple(oid, F.lit(RDF_TYPE), expand(F.try_variant_get(t, "$", "string")), F.lit("iri"))))
        unknown = F.raise_error(F.lit("JSON-LD value without @id or @value")).cast(_TRIPLES)
        leaf = (F.when(is_obj & value.isNotNull(), F.array(_triple(
                    s, p, value, F.lit("literal"), expand(_member(x, "@type")), _member(x, "@language"))))
                .when(is_obj & oid.isNotNull(), F.concat(link, F.coalesce(kinds, F.array().cast(_TRIPLES))))
                .when(is_obj, unknown)
                .otherwise(F.array(_triple(s, p, F.try_variant_get(x, "$", "string"), F.lit("literal")))))
        if level < max_depth:
            inner = F.when(oid.isNull(), unknown).otherwise(
                F.concat(link, read_node(x, ctx, max_depth, level + 1)))
            return F.when(embedded, inner).otherwise(leaf)
        return F.when(embedded, F.raise_error(F.lit(
            f"JSON-LD nesting deeper than {max_depth} levels")).cast(_TRIPLES)).otherwise(leaf)

    prop_triples = F.flatten(F.transform(F.map_entries(props), lambda e: F.flatten(F.transform(
        _as_list(e["value"]), lambda x: one_value(expand(e["key"]), x)))))
    return F.concat(types, prop_triples)


def jsonld_triples(text: Column, max_depth: int = 2) -> Column:
    """Distinct statements of a JSON-LD node object text, as ``array<triple>``."""
    v = F.parse_json(text)
    ctx = F.coalesce(F.try_variant_get(v, '$["@context"]', "map<string,string>"),
                     F.create_map().cast("map<string,string>"))
    return distinct_structs(read_node(v, ctx, max_depth))
