"""Small document tables with the rows that real crawls hold: nulls, copies, empty and very long texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_documents(seed=0):
    """About 60 made-up documents; some repeat in part, as a whole, or together with their id."""
    rng = random.Random(seed)
    passage = sentence(rng, 60, 10_000)
    texts = [None, "", " \t\n", "one", "one two", "one two three", "it's A<|endoftext|>b", "é×ü — «x» ¾ 12345 a1b2",
             "x" * 5000, "ab " * 3000, sentence(rng, 12_000), " nbsp wide é ﬁ", "a\x0bb\x0cc\rd"]
    texts += [sentence(rng, rng.randrange(1, 300)) for _ in range(25)]
    texts += [sentence(rng, 20) + " " + passage + "\n" + sentence(rng, 30) for _ in range(4)]
    texts += texts[13:20] + [texts[13]] * 3
    rows = [(i, t, "en", f"s{i % 5}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[15], rows[15], (None, "no id here", None, "s1", 0), (None, None, None, None, None)]
