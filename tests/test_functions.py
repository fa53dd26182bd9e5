import json

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.arrays import distinct_structs, grouped_by
from rdfloom.functions.iri import fill_template, percent_encode, resolve_base, resolve_template
from rdfloom.functions.jsonframe import split_objects
from rdfloom.functions.text import (
    double_text, json_string, number_quoted, only_json_value, utc_timestamp_text, utf8_text,
)


def test_double_text_has_no_exponent(spark):
    values = [180.0, 1e7, 1.2345e7, 1e-4, 0.001, 266.428, 1e21, 1.5e-10, -3.5e8, 12345678.9, None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(double_text(F.col("d"))).collect()]
    assert got == ["180.0", "10000000.0", "12345000.0", "0.0001", "0.001", "266.428",
                   "1000000000000000000000.0", "0.00000000015", "-350000000.0", "12345678.9", None]
    for text, v in zip(got[:-1], values[:-1]):
        assert float(text) == v


def test_timestamp_text_is_utc_without_trailing_zeros(spark):
    df = spark.sql("select timestamp'2019-01-01 00:59:24.868100' t, timestamp'2020-02-02 10:00:00' u")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc_timestamp_text(F.col("t")), utc_timestamp_text(F.col("u"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2019-01-01 00:59:24.8681"
    assert row[1] == "2020-02-02 10:00:00"


def test_percent_encoding_unreserved_set(spark):
    df = spark.createDataFrame([("a b*~+/#é",), ("  x ",), (None,)], "v string")
    got = [r[0] for r in df.select(percent_encode(F.col("v"))).collect()]
    assert got == ["a%20b%2A~%2B%2F%23%C3%A9", "%20%20x%20", None]


def test_template_missing_slot_gives_no_iri(spark):
    df = spark.createDataFrame([("x", "1"), (None, "2"), ("y", None)], "NAME string, ID string")
    cols = {"NAME": F.col("NAME"), "ID": F.col("ID")}
    iri = resolve_template("drug/{NAME}/{ID}", "http://b/", lambda n: cols[n])
    assert [r[0] for r in df.select(iri).collect()] == ["http://b/drug/x/1", None, None]
    bare = fill_template("{NAME}", lambda n: cols[n])
    assert [r[0] for r in df.select(bare).collect()] == ["x", None, "y"]


def test_base_resolution_keeps_absolute_and_blank(spark):
    df = spark.createDataFrame([("x/1",), ("http://example.org/y",), ("_:b",), ("urn:a",), (None,)], "t string")
    got = [r[0] for r in df.select(resolve_base(F.col("t"), "http://base/")).collect()]
    assert got == ["http://base/x/1", "http://example.org/y", "_:b", "urn:a", None]


def test_json_string_and_utf8(spark):
    df = spark.createDataFrame([('a"b\n', bytearray(b"a\xffb"))], "s string, b binary")
    row = df.select(json_string(F.col("s")), utf8_text(F.col("b"))).first()
    assert row[0] == '"a\\"b\\n"'
    assert row[1] == "a�b"


@pytest.mark.parametrize("text", [
    '{"a":1}\n{"a":2}',
    '{"a":1}{"a":2}',
    '{\n  "a": 1\n}\n{\n  "a": 2\n}',
    '[{"a":1}, {"a":2}]',
    '  [ {"a":1} ,{"a":2} ]  ',
])
def test_split_objects_every_layout(text):
    err, objs = split_objects(text)
    assert err is None
    assert len(objs) == 2
    assert all(o.startswith("{") and o.endswith("}") for o in objs)


def test_split_objects_keeps_strings_whole():
    err, objs = split_objects('{"s": "a } b \\" c {"}  {"t": "]"}')
    assert err is None
    assert objs == ['{"s": "a } b \\" c {"}', '{"t": "]"}']


@pytest.mark.parametrize("text", ['{"a":1', '{"a":1} junk', '[1, 2]', '[{"a":1}', '"x"'])
def test_split_objects_rejects_malformed(text):
    assert split_objects(text) == ("malformed", [])


def test_numbers_keep_their_exact_text(spark):
    df = spark.createDataFrame([('{"v": 24.50, "w": 1e3, "t": [1.0, 2], "s": "a \\"12\\" 3", "n": -0.5E-2}',)], "d string")
    out = json.loads(df.select(number_quoted(df.d)).first()[0])
    assert out == {"v": "24.50", "w": "1e3", "t": ["1.0", "2"], "s": 'a "12" 3', "n": "-0.5E-2"}


@pytest.mark.parametrize("text, holds", [
    ('{"a":1}', True), (' {"a":[1]}\n', True), ('[{"a":1}]', True), ('{"a":1} {"b":2}', False), ('{"a":1} junk }', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}] }', False), ('[{"a":1}] [{"b":2}]', False), ('{"a":', False), ("", False),
])
def test_only_one_json_value(spark, text, holds):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(only_json_value(df.d).isNotNull()).first()[0] == holds


def test_constants_are_no_json():
    assert split_objects('{"a":NaN}') == ("malformed", [])


def test_timestamps_are_utc_across_the_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select explode(array(timestamp_micros(1636261200000000), timestamp_micros(1636264800120000), "
                       "timestamp_micros(-1500000))) t")
        assert [r[0] for r in df.select(utc_timestamp_text(df.t)).collect()] == [
            "2021-11-07 05:00:00", "2021-11-07 06:00:00.12", "1969-12-31 23:59:58.5"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_distinct_and_grouped_structs(spark):
    df = spark.createDataFrame([([("b", 1), ("a", 2), ("b", 1), (None, 3), ("b", 0)], [])],
                               "a array<struct<s:string,v:int>>, e array<struct<s:string,v:int>>")
    r = df.select(distinct_structs(df.a), grouped_by(df.a, "s"), distinct_structs(df.e), grouped_by(df.e, "s")).first()
    assert [tuple(x) for x in r[0]] == [("b", 1), ("a", 2), (None, 3), ("b", 0)]
    assert {g.key: [x.v for x in g["items"]] for g in r[1]} == {None: [3], "a": [2], "b": [0, 1, 1]}
    assert r[2] == [] and r[3] == []


def test_repeated_members_deep_nesting_and_long_numbers_are_valid_json(spark):
    # Made-up texts at the edge of what parsers accept.
    for text in ('{"a": 1, "a": 2}', '{"a": ' + "9" * 5000 + "}", '{"a": ' + "[" * 5000 + "]" * 5000 + "}"):
        assert split_objects(text) == (None, [text])
    assert split_objects('{"a": ' + "[" * 200_000 + "]" * 200_000 + "}") == ("malformed", [])
