"""Mapping rules compiled to Spark column expressions.

A mapping is a set of rules, one per row of a rules table::

    rule_id, model_name, model_file, source_type, base_iri, node,
    subject_template, class_iri, predicate_iri, object_field,
    object_template, object_kind, datatype, lang

Applied to one input record (a flat row, or each object a node path reaches
in a nested document):

* ``subject_template`` fills ``{field}`` slots with percent-encoded field
  text; a missing field (NULL, ``""`` or absent) gives no subject.  Relative
  results get ``base_iri``.  A NULL template makes a blank node whose label is
  stable across runs.
* ``class_iri`` gives an ``rdf:type`` statement.
* ``object_kind`` ``literal`` takes the field's text (``name[*]`` gives one
  literal per array element), ``iri`` fills ``object_template`` like a subject,
  ``node`` links to the subject of every object the child path reaches.

The rules table is configuration: it is read once, with a hard size bound, and
turned into one projection per model.  The mapping itself then runs as
ordinary column expressions on the executors: no shuffle, no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.functions.arrays import distinct_structs, let
from rdfloom.functions.iri import RDF_TYPE, resolve_template, template_fields
from rdfloom.functions.text import ANY_JSON, missing_to_null, value_text

TRIPLE_TYPE = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_kind", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lang", T.StringType()),
])
TRIPLE_COLUMNS = [f.name for f in TRIPLE_TYPE.fields]

_RULE_COLUMNS = ["rule_id", "model_name", "model_file", "source_type", "base_iri", "node",
                 "subject_template", "class_iri", "predicate_iri", "object_field",
                 "object_template", "object_kind", "datatype", "lang"]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model_name: str
    model_file: str
    source_type: str
    base_iri: str | None
    node: str | None
    subject_template: str | None
    class_iri: str | None
    predicate_iri: str | None
    object_field: str | None
    object_template: str | None
    object_kind: str | None
    datatype: str | None
    lang: str | None


def usable_rule(r: "Rule") -> bool:
    """Whether a rule has every part its kind needs; incomplete rules give no statement."""
    if r.object_kind == "literal":
        return bool(r.predicate_iri and r.object_field)
    if r.object_kind in ("iri", "node"):
        return bool(r.predicate_iri and r.object_template)
    return False


@dataclass(frozen=True)
class Model:
    """All rules of one model name."""

    name: str
    model_file: str
    source_type: str
    base_iri: str | None
    rules: tuple[Rule, ...] = dc_field(default_factory=tuple)

    @property
    def nested(self) -> bool:
        return any(r.node for r in self.rules)

    def node_rules(self, node: str | None) -> list[Rule]:
        return [r for r in self.rules if (r.node or None) == node]

    @property
    def root_node(self) -> str | None:
        return "$" if self.nested else None

    def node_subject(self, node: str | None) -> str | None:
        """Subject template of a node: the first one its rules give (NULL: a blank node)."""
        return next((r.subject_template for r in self.node_rules(node) if r.subject_template), None)

    @property
    def subject_template(self) -> str | None:
        """Template of the record's own subject."""
        return self.node_subject(self.root_node)

    def fields(self) -> list[str]:
        """Every field name the flat rules of this model read."""
        names: list[str] = list(template_fields(self.subject_template or ""))
        for r in self.rules:
            if r.object_kind == "iri" and usable_rule(r):
                names.extend(template_fields(r.object_template))
            if r.object_kind == "literal" and usable_rule(r):
                names.append(bare_field(r.object_field))
        return list(dict.fromkeys(names))


@dataclass(frozen=True)
class Mappings:
    """The models of a rules table, by exact model name."""

    models: dict[str, Model]

    def __getitem__(self, name: str) -> Model:
        if name not in self.models:
            raise KeyError(f"no mapping rules for model {name!r}")
        return self.models[name]

    def __contains__(self, name: str) -> bool:
        return name in self.models

    def names(self) -> list[str]:
        return sorted(self.models)

    def flat_names(self) -> list[str]:
        return [n for n in self.names() if not self.models[n].nested]

    def nested_names(self) -> list[str]:
        return [n for n in self.names() if self.models[n].nested]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "Mappings":
        """Read a rules table, which is configuration and not data, into models."""
        rows = rules.select(*_RULE_COLUMNS).collect()
        by_model: dict[str, list[Rule]] = {}
        for row in sorted(rows, key=lambda r: r["rule_id"]):
            by_model.setdefault(row["model_name"], []).append(Rule(**row.asDict()))
        models = {}
        for name, rs in by_model.items():
            models[name] = Model(name=name, model_file=rs[0].model_file,
                                 source_type=rs[0].source_type, base_iri=rs[0].base_iri,
                                 rules=tuple(rs))
        return cls(models)


def bare_field(name: str) -> str:
    return name[:-3] if name.endswith("[*]") else name


def _triple(s: Column, p: str, o: Column, kind: Column | str,
            datatype: str | None = None, lang: str | None = None) -> Column:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(
        s.alias("s"), F.lit(p).alias("p"), o.alias("o"), kind_col.alias("o_kind"),
        F.lit(datatype).cast("string").alias("datatype"),
        F.lit(lang).cast("string").alias("lang"),
    )


def _guarded(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def _term_kind(o: Column) -> Column:
    return F.when(o.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def _compact(items: list[Column]) -> Column:
    if not items:
        return F.array().cast(T.ArrayType(TRIPLE_TYPE))
    return F.array_compact(F.array(*items))


def _concat_arrays(arrays: list[Column]) -> Column:
    arrays = [a for a in arrays if a is not None]
    if not arrays:
        return F.array().cast(T.ArrayType(TRIPLE_TYPE))
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


# ---------------------------------------------------------------- flat records

FieldGetter = Callable[[str], Column]


def typed_fields(df: DataFrame) -> FieldGetter:
    """Field access on a typed DataFrame: names match columns ignoring case,
    values are their canonical text, and NULL or ``""`` is missing."""
    cols = {}
    for f in df.schema.fields:
        cols[f.name.upper()] = value_text(F.col(f"`{f.name}`"), f.dataType)

    def get(name: str) -> Column:
        c = cols.get(name.upper())
        return missing_to_null(c) if c is not None else F.lit(None).cast("string")

    return get


def map_fields(row: Column) -> FieldGetter:
    """Field access on a ``map<string,string>``: keys match ignoring case."""

    def get(name: str) -> Column:
        exact = F.try_element_at(row, F.lit(name))
        folded = F.try_element_at(
            F.map_values(F.map_filter(row, lambda k, v: F.upper(k) == name.upper())), F.lit(1))
        return missing_to_null(F.coalesce(exact, folded))

    return get


def flat_subject(model: Model, field: FieldGetter, record_key: Column | None = None,
                 terms: dict | None = None) -> Column:
    """The subject of a flat record under ``model``."""
    known = (terms or {}).get((model.subject_template, model.base_iri))
    if known is not None:
        return known
    if model.subject_template is None:
        return _flat_blank(model, field, record_key)
    return filled_template(model.subject_template, model.base_iri, field, terms)


def _flat_blank(model: Model, field: FieldGetter, record_key: Column | None) -> Column:
    content = record_key if record_key is not None else F.to_json(
        F.array(*[F.coalesce(field(n), F.lit("")) for n in model.fields()] or [F.lit("")]))
    return F.concat(F.lit("_:b"), F.sha2(F.concat(F.lit(model.name + "\n"), content), 256))


def with_flat_terms(df: DataFrame, model: Model, field: FieldGetter,
                    keep: list[str] | tuple[str, ...] = (),
                    subject: str | None = None) -> tuple[DataFrame, FieldGetter, dict]:
    """Project the field texts and filled templates a flat model needs, once per row.

    Returns the projected frame, a field getter and the filled templates over
    its columns, for :func:`flat_triples` and :func:`flat_subject`.  A term
    used by several statements is then computed once instead of once per
    conditional branch.  ``subject`` names a column that holds the records' subjects already.
    """
    names = model.fields()
    keep = [*keep, subject] if subject else keep
    fields = [field(n).alias(f"__f{i}") for i, n in enumerate(names)]
    staged = df.select(*keep, *fields)
    index = {n.upper(): i for i, n in enumerate(names)}

    def get(name: str) -> Column:
        i = index.get(name.upper())
        return F.col(f"__f{i}") if i is not None else F.lit(None).cast("string")

    templates: list[tuple[str, str | None]] = []
    own = (model.subject_template, model.base_iri)
    if model.subject_template and subject is None:
        templates.append(own)
    for r in model.rules:
        t = r.object_template if r.object_kind == "iri" and usable_rule(r) else None
        if t and (t, r.base_iri) not in templates and not (subject and (t, r.base_iri) == own):
            templates.append((t, r.base_iri))
    filled = [resolve_template(t, b, get).alias(f"__t{j}") for j, (t, b) in enumerate(templates)]
    staged = staged.select(*keep, *[f"__f{i}" for i in range(len(names))], *filled)
    terms = {tb: F.col(f"__t{j}") for j, tb in enumerate(templates)}
    if subject:
        terms[own] = F.col(subject)
    return staged, get, terms


def filled_template(template: str, base: str | None, field: FieldGetter, terms: dict | None) -> Column:
    if terms is not None and (template, base) in terms:
        return terms[(template, base)]
    return resolve_template(template, base, field)


def flat_triples(model: Model, field: FieldGetter, kinds: set[str] | None = None,
                 record_key: Column | None = None, terms: dict | None = None, repeats: bool = False) -> Column:
    """``array<triple>`` of one flat record: its distinct statements.

    ``kinds`` restricts the rules applied: ``class``, ``literal`` and ``iri``;
    ``terms`` are templates already filled by :func:`with_flat_terms`.  With ``repeats``,
    statements that several rules give are left in, for callers that make them a set later.
    """
    s = flat_subject(model, field, record_key, terms)
    items: list[Column] = []
    for r in model.rules:
        if r.class_iri and (kinds is None or "class" in kinds):
            items.append(_guarded(s.isNotNull(), _triple(s, RDF_TYPE, F.lit(r.class_iri), "iri")))
        if not usable_rule(r):
            continue
        if r.object_kind == "literal" and r.object_field and (kinds is None or "literal" in kinds):
            o = field(bare_field(r.object_field))
            items.append(_guarded(s.isNotNull() & o.isNotNull(),
                                  _triple(s, r.predicate_iri, o, "literal", r.datatype, r.lang)))
        elif r.object_kind == "iri" and r.object_template and (kinds is None or "iri" in kinds):
            o = filled_template(r.object_template, r.base_iri, field, terms)
            items.append(_guarded(s.isNotNull() & o.isNotNull(),
                                  _triple(s, r.predicate_iri, o, _term_kind(o))))
    return _compact(items) if repeats else F.array_distinct(_compact(items))


# ------------------------------------------------------------- nested documents

_SEGMENT = re.compile(r"^([^\[\]]+)(\[\*\])?$")


def _segments(path: str) -> list[tuple[str, bool]]:
    """``$.a[*].b`` -> ``[("a", True), ("b", False)]``."""
    if path == "$":
        return []
    if not path.startswith("$."):
        raise ValueError(f"unsupported node path {path!r}")
    out = []
    for part in path[2:].split("."):
        m = _SEGMENT.match(part)
        if not m:
            raise ValueError(f"unsupported node path {path!r}")
        out.append((m.group(1), bool(m.group(2))))
    return out


def _child_step(parent: str, child: str) -> tuple[str, bool]:
    ps, cs = _segments(parent), _segments(child)
    if len(cs) != len(ps) + 1 or cs[:len(ps)] != ps:
        raise ValueError(f"node {child!r} is not a direct child of {parent!r}")
    return cs[-1]


@dataclass
class _NodeSpec:
    path: str
    rules: list[Rule]
    children: list[tuple[Rule, str]]


def _node_specs(model: Model) -> dict[str, _NodeSpec]:
    specs: dict[str, _NodeSpec] = {}
    for r in model.rules:
        specs.setdefault(r.node, _NodeSpec(r.node, [], []))
    for r in model.rules:
        specs[r.node].rules.append(r)
        if r.object_kind == "node" and usable_rule(r):
            specs.setdefault(r.object_template, _NodeSpec(r.object_template, [], []))
            specs[r.node].children.append((r, r.object_template))
    return specs


def document_schema(model: Model) -> T.StructType:
    """Schema that ``from_json`` needs to reach every field the nested rules read.

    Leaves are strings: the document is parsed after :func:`~rdfloom.functions.text.number_quoted`, so
    numbers arrive as their exact text.
    """
    specs = _node_specs(model)

    def struct_for(path: str) -> T.StructType:
        spec = specs[path]
        fields: dict[str, T.DataType] = {}
        for name in template_fields(model.node_subject(path) or ""):
            fields.setdefault(name, T.StringType())
        for r in spec.rules:
            if not usable_rule(r):
                continue
            if r.object_kind == "iri":
                for name in template_fields(r.object_template):
                    fields.setdefault(name, T.StringType())
            if r.object_kind == "literal":
                name = bare_field(r.object_field)
                if r.object_field.endswith("[*]"):
                    fields[name] = T.ArrayType(T.StringType())
                else:
                    fields.setdefault(name, T.StringType())
        for _, child in spec.children:
            name, many = _child_step(path, child)
            sub = struct_for(child)
            fields[name] = T.ArrayType(sub) if many else sub
        return T.StructType([T.StructField(k, v) for k, v in fields.items()])

    return struct_for("$")


def _node_tag(path: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", path.replace("[*]", "")).strip("_") or "root"


def nested_triples(model: Model, doc: Column, doc_hash: Column) -> Column:
    """``array<triple>`` of one parsed document: its distinct statements.

    ``doc`` is the document parsed with :func:`document_schema`; ``doc_hash``
    is a content hash of the document text, which makes blank-node labels a
    function of content and array positions only.
    """
    specs = _node_specs(model)

    def compile_node(path: str, obj: Column, idx: Column, doc_hash: Column) -> tuple[Column, Column]:
        spec = specs[path]

        def field(name: str) -> Column:
            return missing_to_null(obj.getField(name))

        template = model.node_subject(path)
        base = spec.rules[0].base_iri if spec.rules else model.base_iri
        if template is None:
            s = blank_label(doc_hash, path, idx)
        else:
            s = resolve_template(template, base, field)
        items: list[Column] = []
        arrays: list[Column] = []
        for r in spec.rules:
            if r.class_iri:
                items.append(_guarded(s.isNotNull(), _triple(s, RDF_TYPE, F.lit(r.class_iri), "iri")))
            if not usable_rule(r):
                continue
            if r.object_kind == "literal":
                name = bare_field(r.object_field)
                if r.object_field.endswith("[*]"):
                    pred, dt, lang = r.predicate_iri, r.datatype, r.lang
                    vals = F.filter(F.coalesce(obj.getField(name), F.array().cast("array<string>")),
                                    lambda v: v.isNotNull() & (v != ""))
                    arrays.append(F.when(s.isNotNull(), F.transform(
                        vals, lambda v: _triple(s, pred, v, "literal", dt, lang))))
                else:
                    o = field(name)
                    items.append(_guarded(s.isNotNull() & o.isNotNull(),
                                          _triple(s, r.predicate_iri, o, "literal", r.datatype, r.lang)))
            elif r.object_kind == "iri" and r.object_template:
                o = resolve_template(r.object_template, r.base_iri, field)
                items.append(_guarded(s.isNotNull() & o.isNotNull(),
                                      _triple(s, r.predicate_iri, o, _term_kind(o))))
            elif r.object_kind == "node" and r.object_template:
                child = r.object_template
                name, many = _child_step(path, child)
                pred = r.predicate_iri
                if many:
                    elems = F.coalesce(obj.getField(name),
                                       F.array().cast(T.ArrayType(document_schema_for(model, child))))

                    arrays.append(F.flatten(F.transform(elems, _element_fn(compile_node, s, child, pred, idx, doc_hash))))
                else:
                    x = obj.getField(name)
                    cs, ct = compile_node(child, x, idx, doc_hash)
                    link = _compact([_guarded(s.isNotNull() & cs.isNotNull(),
                                              _triple(s, pred, cs, _term_kind(cs)))])
                    arrays.append(F.when(x.isNotNull(), F.concat(link, ct)))
        arrays = [F.coalesce(a, F.array().cast(T.ArrayType(TRIPLE_TYPE))) for a in arrays]
        return s, _concat_arrays([_compact(items)] + arrays)

    return let(F.struct(doc.alias("doc"), doc_hash.alias("hash")), lambda record: distinct_structs(
        compile_node("$", record["doc"], F.lit(""), record["hash"])[1]))


def blank_label(doc_hash: Column, path: str, idx: Column) -> Column:
    """Stable blank-node label of the object ``path`` reaches at array positions ``idx``.

    ``idx`` is ``""`` for a node outside arrays and ``_i`` (``_i_j`` ...) per
    enclosing array; with the document's content hash the label depends only
    on content and position, so redelivered documents get the same labels.
    """
    return F.concat(F.lit("_:b"), doc_hash, F.lit("_" + _node_tag(path)), idx)


def _element_fn(compile_node, s: Column, child: str, pred: str, idx: Column, doc_hash: Column):
    """Lambda for ``transform`` over a node array: link plus the element's statements."""

    def per_element(x: Column, i: Column) -> Column:
        cs, ct = compile_node(child, x, F.concat(idx, F.lit("_"), i.cast("string")), doc_hash)
        link = _compact([_guarded(s.isNotNull() & cs.isNotNull(), _triple(s, pred, cs, _term_kind(cs)))])
        return F.when(x.isNotNull(), F.concat(link, ct)).otherwise(F.array().cast(T.ArrayType(TRIPLE_TYPE)))

    return per_element


def document_schema_for(model: Model, path: str) -> T.StructType:
    """Schema of the objects a node path reaches."""
    dt: T.DataType = document_schema(model)
    for name, many in _segments(path):
        dt = dt[name].dataType
        if many:
            dt = dt.elementType
    return dt


def document_hash(text: Column) -> Column:
    """SHA-256 of a document's exact text, in hex digits."""
    return F.sha2(text, 256)


def parse_document(model: Model, quoted_text: Column) -> Column:
    """Parse number-quoted document text into the struct the rules read."""
    return F.from_json(quoted_text, document_schema(model), ANY_JSON)


def rows_of(df: DataFrame, structs: Column | str, *keep: str, first: str | None = None) -> DataFrame:
    """One row per element of an array of structs, with ``keep`` columns.

    ``inline_outer`` plus a filter on the struct's ``first`` field (never NULL
    in a real element) is used instead of ``inline``: for ``inline`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it below any
    repartition, which computes the whole array twice, the first time before
    the work is spread.
    """
    out = df.select(*keep, F.inline_outer(structs))
    name = first or out.columns[len(keep)]
    return out.where(F.col(name).isNotNull())


def non_null(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """Rows of ``df`` whose computed ``column`` is not NULL.

    The NULL check runs after a generator: a plain filter would be pushed below
    the projection that computes the column, and the optimizer would copy the
    whole expression into the predicate and evaluate it twice.
    """
    out = df.select(*keep, F.explode_outer(F.array(F.col(column))).alias(column))
    return out.where(F.col(column).isNotNull())


def triples_table(df: DataFrame, triples: Column | str, *keep: str) -> DataFrame:
    """One row per statement of an ``array<triple>`` column, with ``keep`` columns."""
    return rows_of(df, triples, *keep, first="s")
