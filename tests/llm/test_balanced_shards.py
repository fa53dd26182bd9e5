from collections import Counter, defaultdict

import pytest

from rdfloom.llm import balanced_shards
from rdfloom.llm.balanced_shards import deal
from tests.llm.odd_rows import SCHEMA, odd_documents


def size(text):
    return len((text or "").encode()) + 8


def check(rows, shards, tolerance=0.001):
    """Slots have no gaps and sizes differ by no more than the largest document allows."""
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r["size"] == size(r["text"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    mean, largest = sum(sizes.values()) / shards, max(r["size"] for r in rows)
    assert all(abs(sizes[i] - mean) <= largest + 2 * tolerance * mean for i in range(shards))


def test_odd_documents_all_arrive_in_even_shards(spark):
    rows = odd_documents()
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "slot")
    dealt = deal(df, 5).collect()
    check(dealt, 5)
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter((r[0], r[1]) for r in rows)


@pytest.mark.parametrize("part_bytes", [balanced_shards.PART_BYTES, 500])
def test_copies_stay_together_unless_they_fill_a_shard(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(balanced_shards, "PART_BYTES", part_bytes)
    copied = ["common text"] * 1000 + [f"pair {i}" for i in range(1000)] * 2
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(copied)], SCHEMA).repartition(6)
    dealt = deal(df, 12, tolerance=0.02).collect()
    check(dealt, 12, 0.02)
    homes = defaultdict(set)
    for r in dealt:
        homes[r.text].add(r.shard)
    assert len(homes.pop("common text")) >= 4
    assert sum(len(h) > 1 for h in homes.values()) == 0
    again = {(r.doc_id, r.shard, r.slot) for r in deal(df.repartition(3), 12, tolerance=0.02).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in dealt}


def test_empty_table_and_written_shards(spark, tmp_path):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    assert deal(df.limit(0), 3).count() == 0
    dealt = deal(df, 3)
    balanced_shards.write(dealt, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.text, r.shard) for r in back.collect()) == Counter((r.doc_id, r.text, r.shard) for r in dealt.collect())
