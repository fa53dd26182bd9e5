import json
import re

import pytest
from pyspark.sql import functions as F

from rdfloom.operators import envelope as env


def test_row_map_null_and_empty_both_empty(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "x", "y")], "id bigint, a string, B string")
    rows = df.select(env.row_to_string_map(df).alias("row")).collect()
    assert rows[0].row == {"ID": "1", "A": "", "B": ""}
    assert rows[1].row == {"ID": "2", "A": "x", "B": "y"}


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame(
        [("DRUG", "m.ttl", "OBJECT", None, {"ID": "1", "NAME": 'a"b'}),
         ("N", "n.ttl", "JL", '{"x": 1}', None)], env.ENVELOPE_TYPE)
    msgs = df.select(env.encode(df).alias("value"))
    back = env.decode(msgs, strict=True, keep=[])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    body = json.loads(msgs.first().value.decode())
    assert body["document"] is None and body["row"]["NAME"] == 'a"b'


# Made-up message bodies for the test: truncated, wrong member types, invalid UTF-8.
BAD_BODIES = [
    b'{"model_name": "PKDATA", "row": {"ID": "1"',
    b'{"model_name": 5}',
    b'{"model_file": "x"}',
    b'{"model_name": "PKDATA", "row": {"ID": 1}}',
    b'{"model_name": "PKDATA"} trailing',
    b'\xff\xfe',
    b'[1, 2]',
]


def test_decode_flags_every_bad_body(spark):
    good = b'{"model_name": "PKDATA", "row": {"ID": "1", "X": null}, "extra": 3}'
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate([good] + BAD_BODIES)],
                               "topic_offset bigint, value binary")
    out = {r.topic_offset: r for r in env.decode(df, strict=False).collect()}
    assert out[0].decoded and out[0].row == {"ID": "1", "X": None}
    assert [out[i].decoded for i in range(1, len(BAD_BODIES) + 1)] == [False] * len(BAD_BODIES)


def test_strict_decode_fails_loudly(spark):
    df = spark.createDataFrame([(0, bytearray(BAD_BODIES[0]))], "topic_offset bigint, value binary")
    with pytest.raises(Exception, match="undecodable message"):
        env.decode(df, strict=True).collect()


def test_maps_to_table_by_name(spark):
    df = spark.createDataFrame([({"A": "1", "B": "2"},), ({"B": "4", "A": "3"},), ({"B": "6"},)],
                               "row map<string,string>")
    got = [tuple(r) for r in env.maps_to_table(df, ["A", "B"], []).collect()]
    assert got == [("1", "2"), ("3", "4"), (None, "6")]


def test_typed_record_map_has_nine_keys(spark):
    df = spark.createDataFrame([(1, None, None, 180.0, None, "alpha", None, None, None)],
                               "ID int, STRUCTUREID string, MOLFILE string, MOLWEIGHT double, "
                               "FORMULA string, NAME string, HASH string, SMILES string, METABOLISM string")
    row = df.select(env.typed_record_to_map(df).alias("row")).first().row
    assert len(row) == 9 and row["ID"] == "1" and row["MOLWEIGHT"] == "180.0" and row["NAME"] == "alpha"
    assert sum(1 for v in row.values() if v == "") == 6


def test_of_a_repeated_member_the_last_counts(spark):
    body = b'{"model_name": "X", "model_name": "PKDATA", "row": {"ID": "1", "ID": "2"}}'
    out = env.decode(spark.createDataFrame([(bytearray(body),)], "value binary"), strict=False).first()
    assert out.decoded and out.model_name == "PKDATA" and out.row == {"ID": "2"}


def test_bodies_close_to_the_written_form_are_judged_as_all_others(spark):
    # Made-up message bodies for the test, with different row members, some of them broken.
    body = '{"model_name":"X","model_file":null,"source_type":"O","document":null,"row":{%s}}'
    members = {
        '"a":"1","b":null': {"a": "1", "b": None}, '"a": "1", "b": "\\"\\\\"': {"a": "1", "b": '"\\'}, '': {},
        '"a":"1","a":"2"': {"a": "2"}, '"a":"\\u00e9"': {"a": "é"},
        '"a":"1""b":"2"': None, '"a":"1",': None, ',"a":"1"': None, '"a":1': None, '"a":"1\n"': None, '"a":{}': None,
    }
    df = spark.createDataFrame([(i, bytearray((body % m).encode())) for i, m in enumerate(members)],
                               "topic_offset bigint, value binary")
    out = {r.topic_offset: r for r in env.decode(df, strict=False).collect()}
    assert [out[i].row for i in range(len(members))] == list(members.values())
    assert [out[i].decoded for i in range(len(members))] == [row is not None for row in members.values()]


def test_rows_are_encoded_by_code_small_enough_to_be_compiled(spark, capsys):
    df = spark.range(9).selectExpr(*[f"cast(id as double) as d{i}" for i in range(4)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        env.envelope_flat(df, "X", "x.ttl").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods
