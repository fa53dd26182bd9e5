"""Streams over small topic folders built by the tests (made-up envelopes)."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from rdfloom.operators import envelope as env
from rdfloom.operators.jsonld import jsonld_triples
from rdfloom.operators.mapping import Mappings
from rdfloom.plans.common import mappings
from rdfloom.sources import topics
from rdfloom.streaming import jobs

from tests.test_mapping import RULE_SCHEMA, RULES, V


@pytest.fixture(scope="module")
def maps(spark):
    return Mappings.from_table(spark.createDataFrame(RULES, RULE_SCHEMA))


def _dir(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:6]}")


def _publish_envelopes(spark, folder, envelopes):
    df = spark.createDataFrame(envelopes, env.ENVELOPE_TYPE)
    topics.publish(topics.as_messages(df, env.encode(df)), folder)


def _nested(doc):
    return ("N", "n.ttl", "JL", json.dumps(doc), None)


def _flat(row):
    return ("T", "t.ttl", "OBJECT", None, row)


def test_nested_stream_first_wins_across_restart(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    _publish_envelopes(spark, topic, [_nested({"id": "a", "b": [{"k": "1"}]}),
                                      _nested({"id": "b", "b": []})])
    jobs.run(jobs.start_nested_mapping(spark, topic, maps, out, ckpt, keep_key=True))
    _publish_envelopes(spark, topic, [_nested({"id": "a", "b": [{"k": "2"}]}),
                                      _nested({"id": "c", "b": []})])
    jobs.run(jobs.start_nested_mapping(spark, topic, maps, out, ckpt, keep_key=True))
    values = [r.value for r in jobs.read_values(spark, out).collect()]
    docs = spark.createDataFrame([(v,) for v in values], "v string")
    triples = docs.select(F.inline(jsonld_triples(F.col("v")))).collect()
    subjects = [json.loads(v)["@id"] for v in values]
    assert sorted(subjects) == sorted(set(subjects))
    assert set(subjects) == {"http://b/doc/a", "http://b/doc/b", "http://b/doc/c",
                             "http://b/item/1", "http://b/item/2"}
    links = {t.o for t in triples if t.s == "http://b/doc/a" and t.p == V + "b"}
    assert links == {"http://b/item/1"}


def test_flat_stream_keeps_repeats_and_maps_rows(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    row = {"ID": "7", "NAME": "seven", "W": "1.5", "REF": "x"}
    _publish_envelopes(spark, topic, [_flat(row), _flat(row), _flat({"NAME": "no id"}),
                                      _nested({"id": "skip"})])
    jobs.run(jobs.start_flat_mapping(spark, topic, maps, {}, out, ckpt))
    values = [r.value for r in jobs.read_values(spark, out).collect()]
    assert len(values) == 2 and values[0] == values[1]
    got = spark.createDataFrame([(values[0],)], "v string").select(F.inline(jsonld_triples(F.col("v"))))
    assert {(t.p, t.o) for t in got.collect()} == {
        ("http://www.w3.org/1999/02/22-rdf-syntax-ns#type", V + "T"), (V + "name", "seven"),
        (V + "w", "1.5"), (V + "ref", "http://b/r/x")}


def test_empty_topic_gives_no_rows(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    topics.publish(spark.createDataFrame([], topics.TOPIC_SCHEMA), topic)
    jobs.run(jobs.start_flat_mapping(spark, topic, maps, {}, out, ckpt))
    assert spark.read.parquet(out).count() == 0 if __import__("os").path.exists(out) else True


def test_unknown_model_stops_the_stream(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    _publish_envelopes(spark, topic, [("t", "t.ttl", "OBJECT", None, {"ID": "1"})])
    with pytest.raises(Exception, match="no mapping rules"):
        jobs.run(jobs.start_flat_mapping(spark, topic, maps, {}, out, ckpt, strict=True))


def test_unusable_messages_are_set_aside(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    good, unknown = _flat({"ID": "7", "NAME": "seven"}), ("t", "t.ttl", "OBJECT", None, {"ID": "1"})
    _publish_envelopes(spark, topic, [good, unknown, _nested({"id": "a"})])
    bodies = ['{"model_name":"T"} {"model_name":"T"}', '{"model_name":"T"} junk }', "{"]
    topics.publish(topics.as_messages(spark.createDataFrame([(b,) for b in bodies], "value string")), topic)
    jobs.map_flat(spark, topic, maps, {}, out, ckpt)
    jobs.map_nested(spark, topic, maps, out + "-n", ckpt + "-n")
    assert jobs.read_values(spark, out).count() == 1 and jobs.read_values(spark, out + "-n").count() == 1
    for folder in (ckpt, ckpt + "-n"):
        aside = spark.read.parquet(folder + "-rejects").collect()
        assert sorted(r.reason for r in aside) == ["undecodable"] * 3 + ["unknown_model"]
        assert {bytes(r.value).decode() for r in aside} >= set(bodies)


def test_rate_cap_and_copy_resume(spark, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    msgs = spark.range(25_000).select(F.col("id").cast("string").alias("value"))
    topics.publish(topics.as_messages(msgs, "value"), topic)
    counts, tasks = [], []

    def look(batch, _):
        counts.append(batch.count())
        tasks.append(batch.rdd.getNumPartitions())

    q = (topics.stream_topic(spark, topic).writeStream
         .foreachBatch(look)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    jobs.run(q)
    assert max(counts) <= 10_000 and sum(counts) == 25_000 and len(counts) >= 3 and max(tasks) > 1
    more = spark.range(25_000, 26_000).select(F.col("id").cast("string").alias("value"))
    copy_ckpt = _dir(tmp_path, "cc")
    jobs.run(jobs.start_topic_copy(spark, topic, out, copy_ckpt, columns=["value"]))
    topics.publish(topics.as_messages(more, "value"), topic)
    jobs.run(jobs.start_topic_copy(spark, topic, out, copy_ckpt, columns=["value"]))
    copied = [int(bytes(r.value).decode()) for r in spark.read.parquet(out).collect()]
    assert sorted(copied) == list(range(26_000))


def test_new_nested_stream_divides_its_state_by_cores(spark, maps, tmp_path):
    topic, out, ckpt = _dir(tmp_path, "t"), _dir(tmp_path, "o"), _dir(tmp_path, "c")
    _publish_envelopes(spark, topic, [_nested({"id": "a", "b": []})])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run(jobs.start_nested_mapping(spark, topic, maps, out, ckpt))
    stores = spark.read.format("state-metadata").load(ckpt).first()["numPartitions"]
    assert stores == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_both_mapping_streams_run_side_by_side(spark, maps, tmp_path):
    topic, out = _dir(tmp_path, "t"), _dir(tmp_path, "o")
    _publish_envelopes(spark, topic, [_nested({"id": "a", "b": []}), _flat({"ID": "1"}), ("?", None, None, None, None)])
    subjects = [json.loads(r.value)["@id"] for r in jobs.map_both(spark, topic, maps, {}, out).collect()]
    assert len(subjects) == 2 and "http://b/doc/a" in subjects


def test_records_of_one_small_file_are_dealt_to_all_cores(spark, sf001, tmp_path):
    entities = jobs.evidence_entity_stream(spark, str(tmp_path), mappings(spark, sf001))
    plan = entities._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [seq" in plan
