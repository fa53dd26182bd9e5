import random
import re
from collections import Counter

import pytest

from rdfloom.llm import repeated_passages
from rdfloom.llm.automaton import SharedSuffixAutomaton
from tests.llm.odd_rows import SCHEMA, odd_documents, sentence


def expected(rows, window):
    """Count every window and drop the words of those that occur more than once."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    count = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for r, t in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(t) - window + 1):
            if count[tuple(t[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((r[0], len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return sorted(out, key=str)


def passages():
    """Made-up texts that share passages at many places, and some that repeat themselves."""
    rng = random.Random(4)
    shared = [sentence(rng, n, 9999) for n in (34, 35, 36, 60, 200)]
    texts = []
    for _ in range(90):
        parts = [sentence(rng, rng.randrange(0, 80), 9999)]
        for _ in range(rng.randrange(3)):
            words = rng.choice(shared).split(" ")
            cut = rng.randrange(0, len(words) // 2)
            parts += [" ".join(words[cut:]), "\n" + sentence(rng, rng.randrange(0, 60), 9999)]
        texts.append(" ".join(parts))
    texts += ["de " * 34, "de " * 35 + "x", "de " * 36, "a b c " * 30, shared[4] + " " + shared[4]]
    return [(i, t, "en", "s", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limit", [256, 3])
def test_removes_exactly_the_words_of_repeated_windows(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "SHARD_CONTEXTS", limit)
    for rows in (passages(), odd_documents()):
        found = repeated_passages.remove(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        got = [(r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in found]
        assert sorted(got, key=str) == expected(rows, 35)


def test_untouched_texts_and_empty_tables(spark):
    df = spark.createDataFrame([(1, " a\n\tb ", "en", "s", 0), (2, None, None, None, None)], SCHEMA).selectExpr("*", "'x' as n_words")
    assert sorted((r.doc_id, r.text, r.n_words) for r in repeated_passages.remove(df).collect()) == [(1, " a\n\tb ", 2), (2, None, 0)]
    assert repeated_passages.remove(df.limit(0)).count() == 0


def test_automaton_gives_the_longest_shared_run_at_each_word():
    rng = random.Random(0)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        automaton = SharedSuffixAutomaton(texts, [False] * 4)
        for i, text in enumerate(texts):
            others = {tuple(t[a:b]) for j, t in enumerate(texts) if j != i for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
            longest = [max([b - a for a in range(b) if tuple(text[a:b]) in others], default=0) for b in range(1, len(text) + 1)]
            assert automaton.shared(i) == longest
