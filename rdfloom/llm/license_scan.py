"""Find licence notices in documents, also reworded or cut ones, and say where they stand.

Templates are reduced to winnowed fingerprints of word runs in an inverted index.  A document
that holds some of a template's fingerprints on nearby diagonals is a candidate, and a banded
alignment of words measures how much of the template is there and which words it spans.
Words in braces, such as names and versions, must be there in any case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rdfloom.llm.words import run_hashes, words_of

#: Words of a fingerprint, and fingerprints of which the smallest is kept.
RUN, WINNOW = 2, 3
#: Templates of up to so many words keep all fingerprints, as one changed word may cost them several.
SHORT = 20
#: Words that an alignment may shift to either side.
BAND = 8
#: Least share of a template's words that must be matched.
COVERAGE = 0.7
#: Words of all templates together at most; the index goes to every task.
TEMPLATE_WORDS = 1_000_000

RESULT = "array<struct<license:string,coverage:double,first_word:int,last_word:int>>"
_NEEDED = re.compile(r"\{([^{}]*)\}")
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+(?:[.'-][0-9A-Za-z\x80-\xff]+)*")


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's words."""
    return [words.hashes[a:b] for words in words_of(pa.array([_plain(t) for t in texts], pa.string()), lower=True)
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _plain(text: str) -> str:
    """Text with punctuation around words blanked, so that commas and quotes do not matter."""
    raw = text.encode()
    return b" ".join(_WORD.findall(raw)).decode("utf-8", "replace")


class LicenseIndex:
    """Fingerprints of the templates' words; the longest template is the longest alignment."""

    def __init__(self, templates: Mapping[str, str]):
        names = sorted(n for n in templates if (templates[n] or "").strip())
        self.names, self.words = names, []
        places = defaultdict(list)
        for number, own in enumerate(word_hashes([templates[n] for n in names])):
            self.words.append(own)
            runs = run_hashes(own, min(RUN, max(1, len(own))))
            winnow = WINNOW if len(own) > SHORT else 1
            windows = [range(i, min(i + winnow, len(runs))) for i in range(max(1, len(runs) - winnow + 1))] if len(runs) else []
            for place in {min(w, key=lambda i: (runs[i], i)) for w in windows}:
                places[int(runs[place])].append((number, place))
        needed = word_hashes([" ".join(_NEEDED.findall(templates[n])) for n in names])
        self.vocabulary = np.unique(np.concatenate([*needed, np.zeros(0, np.uint64)]))
        self.needed = [np.searchsorted(self.vocabulary, own) for own in needed]
        #: Words that say which licence a template is; all of them where none are in braces.
        self.telling = [set((own if len(own) else words).tolist()) for own, words in zip(needed, self.words, strict=True)]
        self.sets = [set(own.tolist()) for own in self.words]
        if sum(map(len, self.words)) > TEMPLATE_WORDS:
            raise ValueError(f"templates hold over {TEMPLATE_WORDS} words")
        self.places = dict(places)
        self.keys = np.sort(np.array(list(places), np.uint64))

    def find(self, words: np.ndarray) -> list[dict]:
        """Matches in one document, in order of place and name."""
        runs = run_hashes(words, RUN)
        if not len(self.keys) or not len(runs):
            return []
        at = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == runs)
        if not len(hits):
            return []
        present = np.isin(self.vocabulary, words)
        possible = [bool(present[own].all()) for own in self.needed]
        diagonals = defaultdict(list)
        for place in hits.tolist():
            for number, within in self.places[int(runs[place])]:
                if possible[number]:
                    diagonals[number].append(place - within)
        found = []  # matched words, template, match
        for number, starts in diagonals.items():
            template, last, own = self.words[number], None, []
            for start in sorted(starts):
                if last is not None and start - last <= BAND:
                    continue
                last = start
                around = words[max(0, start - BAND):max(0, start + len(template) + BAND)]
                if np.isin(template, around).sum() < COVERAGE * len(template):
                    continue
                matched, first, end = align(template, words, start)
                if matched < COVERAGE * len(template) or not np.isin(self.vocabulary[self.needed[number]], words[first:end + 1]).all():
                    continue
                match = {"license": self.names[number], "coverage": matched / len(template), "first_word": first, "last_word": end}
                if own and first <= own[-1][2]["last_word"]:
                    if match["coverage"] > own[-1][2]["coverage"]:
                        own[-1] = matched, number, match
                else:
                    own.append((matched, number, match))
            found += own
        best = []
        for matched, number, match in sorted(found, key=lambda f: (-f[0], -f[2]["coverage"], f[2]["license"])):
            if not any(self.telling[number] <= self.sets[other] and match["first_word"] <= m["last_word"]
                       and m["first_word"] <= match["last_word"] for _, other, m in best):
                best.append((matched, number, match))
        return sorted((m for _, _, m in best), key=lambda m: (m["first_word"], m["license"]))


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most template words matched in order within the band around a diagonal, with the first and last place."""
    width = 2 * BAND + 1
    best = [(0, -1, -1)] * (width + 1)  # matches, minus the first place, last place; by shift
    for i, word in enumerate(template):
        row = []
        for shift in range(width):
            place = start + i + shift - BAND
            option = best[shift + 1] if shift + 1 < width else (0, -1, -1)  # a template word is missing
            if row and row[-1] > option:  # the document has a word more
                option = row[-1]
            if 0 <= place < len(words) and words[place] == word:
                count, first, _ = best[shift]
                option = max(option, (count + 1, first if count else -place, place))
            else:
                option = max(option, best[shift])
            row.append(option)
        best = [*row, (0, -1, -1)]
    count, first, last = max(best)
    return count, -first if count else -1, last


def licenses(text: Column, templates: Mapping[str, str]) -> Column:
    """The notices found in a text, each with its coverage and the places of its first and last word.

    Words are runs of letters and digits, letter case aside, counted from 0.  Overlapping matches
    of one template are one.  Where templates overlap, one is left out if another matches more
    words and holds all that tell the first one's licence.  Null and empty texts have none.
    """
    index = LicenseIndex(templates)

    def scan(texts: pa.Array) -> pa.Array:
        plain = pa.array([_plain(t or "") for t in texts.to_pylist()], pa.large_string())
        out = []
        for words in words_of(plain, lower=True):
            out += [index.find(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        return pa.array(out, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                                 ("first_word", pa.int32()), ("last_word", pa.int32())])))

    return F.arrow_udf(scan, RESULT)(text)
