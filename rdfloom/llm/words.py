"""Words of whole text columns as numpy arrays, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  These bytes never occur inside a longer UTF-8 character, so
the text can be cut as bytes.  Each word gets a 64-bit fingerprint; equal words have
equal fingerprints and different ones differ except with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that part words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Java and Python pattern of a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache
def _byte_values(parting: tuple[int, ...], lower: bool) -> np.ndarray:
    """What each byte adds to a fingerprint; 0 for the bytes that part words."""
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    values[list(parting)] = 0
    return values


_VALUES = _byte_values(SPACES, False)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of the texts ``first .. first + len(bounds) - 2`` of a column.

    ``bounds[i]:bounds[i + 1]`` are the words of the i-th of these texts;
    ``starts`` and ``ends`` are their byte places in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, data, offsets)`` for runs of whole texts of about ``slice_bytes`` bytes."""
    data, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(at, at[i] + slice_bytes, "right")) - 1))
        yield i, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def piece_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Fingerprints of the runs of non-space bytes that begin at ``starts``, each up to the next start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(data))
    return mix(np.add.reduceat(values[data] * powers, starts) * inverse[starts])


def words_of(texts: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES,
             parting: tuple[int, ...] = SPACES) -> Iterator[Words]:
    """Words of every text, some texts at a time; ``lower`` folds A-Z to a-z, ``parting`` bytes part words."""
    values = _byte_values(parting, lower)
    for first, data, offsets in text_slices(texts, slice_bytes):
        inside = values[data] != 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(first, np.searchsorted(starts, offsets), piece_hashes(data, starts, values), starts, stops, data)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` consecutive words that start at each place.

    Runs may reach over the end of a text; callers keep the places whose run ends in time.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])
