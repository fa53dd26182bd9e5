import random
import re

import numpy as np
import pyarrow as pa

from rdfloom.llm import near_duplicates, shingles
from tests.llm.odd_rows import SCHEMA, odd_documents, sentence

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(rows, width, percent):
    """Compare all pairs and merge linked rows one by one."""
    sets = [shingle_set(r[1], width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, r in zip(group, rows, strict=True):
        if r[0] is not None:
            smallest[g] = min(smallest.get(g, r[0]), r[0])
    return sorted(((r[0], len(s), smallest.get(g)) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies():
    """Made-up texts: copies of an original with words replaced or left out, further from each other than from it, and chains."""
    rng = random.Random(3)
    texts = [sentence(rng, 200, 5000) for _ in range(20)]
    texts += [edited(rng, texts[5], rng.randrange(1, 7)) for _ in range(60)]
    texts += [" ".join(w for w in texts[3].split(" ") if rng.random() > 0.02) for _ in range(40)]
    chain = texts[7]
    for _ in range(8):
        chain = edited(rng, chain, 3)
        texts.append(chain)
    texts += [sentence(rng, 7, 5000) + " " + w for w in "aab" for _ in range(2)] + [texts[0].upper()]
    order = rng.sample(range(len(texts)), len(texts))
    return [(i, texts[k], "en", "s", 0) for i, k in enumerate(order)]


def test_groups_equal_those_of_all_pairs(spark):
    for rows, width, percent in ((near_copies(), 3, 85), (near_copies(), 5, 80), (odd_documents(), 3, 85)):
        found = near_duplicates.groups(spark.createDataFrame(rows, SCHEMA).repartition(4), words=width, percent=percent)
        got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str)
        assert got == expected_groups(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    rows = odd_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.deduplicate(df)
    groups = {(r[0], r[2]) for r in expected_groups(rows, 5, 80) if r[0] is not None}
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({a for a, b in groups if a == b})
    assert near_duplicates.deduplicate(df.limit(0)).count() == 0


def test_texts_that_share_a_key_or_have_none_are_judged_one_by_one(spark):
    """Made-up texts; copies differ in letter case."""
    a, b, c, d, e, f = (sentence(random.Random(i), 40, 10_000) for i in range(6))
    rows = [(5, a), (None, a), (None, b), (None, c), (None, c.upper()), (None, c), (None, ""), (None, ""),
            (7, a), (7, d), (1, e), (1, f), (9, e), (9, f), (3, "x"), (3, "X"), (4, ""), (4, ""), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text if r.text is None else r.text.lower()) for r in near_duplicates.deduplicate(df).collect()]
    expected = [(5, a), (None, b), (None, c), (None, ""), (None, ""), (7, d), (1, e), (1, f), (3, "x"), (4, ""), (4, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(0)
    for size in (8, 400):
        agree = []
        for _ in range(60):
            pool = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(pool[:-size // 4]), np.sort(pool[size // 4:])  # half of all hashes are common
            values = shingles.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            agree.append((values[0] == values[1]).mean())
        assert abs(np.mean(agree) - 0.5) < 0.09


def test_short_texts_are_one_shingle():
    _, hashes, bounds = next(shingles.shingle_sets(pa.array(["a b", "A B", "a", None, "a b c"]), 3))
    assert np.diff(bounds).tolist() == [1, 1, 1, 0, 1]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 3
