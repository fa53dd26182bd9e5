import datetime
import json
import random

from rdfloom.plans.common import mappings
from rdfloom.sources import topics
from rdfloom.streaming.current_records import CurrentRecords, start_current_records
from rdfloom.streaming.jobs import run


def message(model, offset, second, row=None, document=None):
    """A made-up topic message."""
    body = {"model_name": model, "model_file": "m", "source_type": "OBJECT", "row": row, "document": document}
    return None, bytearray(json.dumps(body).encode()), 0, offset, datetime.datetime(2024, 1, 1, 0, 0, second)


def test_batches_order_and_restarts_do_not_matter(spark, sf001, tmp_path):
    maps = mappings(spark, sf001)
    rng = random.Random(1)
    messages = [message("DRUG", i, rng.randrange(20), {"ID": str(rng.randrange(8)), "N": str(i)}) for i in range(60)]
    messages += [message("SampleEvidenceExpression", 100 + i, i, document=json.dumps({"evidenceId": f"e{i % 3}", "z": i})) for i in range(9)]
    messages += [message("drug", 200, 1, {"ID": "1"}), message("DRUG", 201, 30, {"ID": ""}), message("DRUG", 202, 30, {"X": "1"}),
                 message("DRUG", 203, 30), message("SampleEvidenceExpression", 204, 30, document="{}"),
                 (None, bytearray(b"{"), 0, 205, datetime.datetime(2025, 1, 1))]
    newest = {}
    for _, value, partition, offset, ts in messages[:69]:
        body = json.loads(value)
        key = body["model_name"], (body["row"] or {}).get("ID") or json.loads(body["document"])["evidenceId"]
        newest[key] = max(newest.get(key, ()), (ts, partition, offset, body["row"] or {}, body["document"]),
                          key=lambda m: m[:3] if m else (datetime.datetime.min,))

    for turn in range(2):
        topic, table, checkpoint = (str(tmp_path / f"{x}{turn}") for x in ("topic", "table", "checkpoint"))
        rng.shuffle(messages)
        for part in (messages[:30], messages[30:31], messages[31:]):  # each part restarts the stream
            topics.publish(spark.createDataFrame(part, topics.TOPIC_SCHEMA).coalesce(1), topic, records_per_file=25)
            run(start_current_records(topics.stream_topic(spark, topic, 1), maps, table, checkpoint, buckets=4))
        again = CurrentRecords(spark, table)
        found = {(r.model_name, r.record_id): (r.ts, r.row or {}, r.document) for r in again.read().collect()}
        assert found == {key: (m[0], *m[3:]) for key, m in newest.items()}
        assert again.read().count() == len(newest) and again.buckets == 4


def test_a_growing_table_is_not_written_anew_by_every_batch(spark, tmp_path):
    table = CurrentRecords(spark, str(tmp_path / "table"), buckets=2)
    for i in range(17):
        table.merge(spark.range(5 * i, 5 * i + 5, 1, 1).selectExpr(
            "'DRUG' as model_name", "string(id) as record_id", "timestamp_seconds(id) as ts", "0 as topic_partition",
            "id as topic_offset", "'OBJECT' as source_type", "'m' as model_file", "string(null) as document", "map('ID', string(id)) as row"))
    written = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "table/data")).count()
    assert table.read().count() == 85 and written <= 2 * 85
