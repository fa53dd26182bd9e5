"""Word shingle sets and their MinHash signatures by one-permutation hashing.

One hash per shingle serves all bins: its upper bits name the bin, and the smallest hash
in a bin is the bin's value.  A bin without shingles copies another bin, tried in an order
that depends on the bin alone (optimal densification), so two sets agree in each bin with
a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rdfloom.llm.words import mix, run_hashes, words_of

BINS = 128
_BIN_SHIFT = np.uint64(64 - 7)
#: For each bin, all bins in the order in which it looks for a value.
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, hashes, bounds)`` for runs of texts: each text's distinct shingles, sorted.

    Words are compared with A-Z folded.  A text with fewer than ``width`` words is one
    shingle; one without words has none.
    """
    for words in words_of(texts, lower=True):
        runs = {width: run_hashes(words.hashes, width)}
        found, bounds = [], [0]
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(runs[width][a:b - width + 1])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                # The length takes part, so that a short text never equals a shingle of a longer one.
                own = mix(run_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))
            else:
                own = runs[width][:0]
            found.append(own)
            bounds.append(bounds[-1] + len(own))
        yield words.first, np.concatenate(found), np.array(bounds)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, one row per set and one column per bin; empty sets give zeros."""
    n = len(bounds) - 1
    out, filled = np.zeros((n, BINS), np.uint64), np.zeros((n, BINS), bool)
    row = np.repeat(np.arange(n), np.diff(bounds))
    place = row * BINS + (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]  # the sets are sorted, so a bin's first hash is its smallest
    out.ravel()[place[first]] = hashes[first]
    filled.ravel()[place[first]] = True
    rows, bins = np.nonzero(~filled & (np.diff(bounds) > 0)[:, None])
    for turn in range(BINS):
        if not len(rows):
            break
        source = _ORDER[bins, turn]
        hit = filled[rows, source]
        out[rows[hit], bins[hit]] = out[rows[hit], source[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return out


def band_keys(values: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One key per band of ``rows_per_band`` bins; keys of different bands never meet but by chance."""
    bands = values.shape[1] // rows_per_band
    cut = values[:, :bands * rows_per_band].reshape(len(values), bands, rows_per_band)
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.ones((len(values), 1), np.uint64)
    for i in range(rows_per_band):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, i])
    return keys


def set_digests(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """16 bytes that tell sets apart; ``None`` for empty sets."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
            for salt in (0x51ED270B, 0xA24BAED4963EE407)]
    parts = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
    return [p.tobytes() if b > a else None for p, a, b in zip(parts, bounds[:-1], bounds[1:], strict=True)]
