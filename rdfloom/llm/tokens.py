"""Token ids of whole texts, encoding each distinct piece of a word only once.

Tokenizers that split words and punctuation before merging give a piece the same ids
wherever it stands, so ids of distinct pieces can be looked up.  Words that hold anything
but Latin letters, digits and plain punctuation are looked up whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from rdfloom.llm.words import SPACES, piece_hashes, text_slices

#: Pieces a worker remembers at most before it starts afresh.
KNOWN_PIECES = 2_000_000

_KIND = np.full(256, 3, np.uint8)
_KIND[list(SPACES)] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
# Bytes whose words stay whole: apostrophes belong to endings such as 's, "<" may begin a special
# token, control characters may be dropped, and other scripts may hold marks and signs.
_WHOLE = np.zeros(256, bool)
_WHOLE[[*range(9), *range(14, 32), 0x27, 0x3C, 0x7F, 0xC2, *range(0xC4, 256)]] = True


class PieceEncoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.known) + len(hashes) > KNOWN_PIECES:
            self._forget()
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces],
                                                                   add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in encoded for i in ids), np.uint32, counts.sum())])
        places = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, places, hashes)
        self.at, self.counts = np.insert(self.at, places, at), np.insert(self.counts, places, counts)

    def encode(self, texts: pa.Array):
        """``(first, ids, bounds)`` for runs of texts: text ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``."""
        for first, data, offsets in text_slices(texts):
            starts, ends, hashes = self._pieces(data, offsets)
            distinct, sample, place = np.unique(hashes, return_index=True, return_inverse=True)
            found = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            if len(self.known):
                new = self.known[np.minimum(found, len(self.known) - 1)] != distinct
            if new.any():
                if len(self.known) + new.sum() > KNOWN_PIECES:
                    self._forget()
                    new[:] = True
                spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
                raw = data.tobytes()
                self._learn(distinct[new], [raw[a:b] for a, b in spans])
                found = np.searchsorted(self.known, distinct)
            counts, at = self.counts[found][place], self.at[found][place]
            ends_at = np.cumsum(counts)
            total = int(ends_at[-1]) if len(ends_at) else 0
            steps = np.arange(total) + np.repeat(at - ends_at + counts, counts)
            bounds = np.concatenate([[0], ends_at])[np.searchsorted(starts, offsets)]
            yield first, self.ids[steps], bounds

    @staticmethod
    def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = _KIND[data]
        inside = kind > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        whole = _WHOLE[data]
        sign = (data[1:] == 0x97) | (data[1:] == 0xB7)
        whole[1:] |= sign & (data[:-1] == 0xC3)  # the signs × and ÷
        cuts = begins.copy()
        cuts[1:] |= inside[1:] & (kind[1:] != kind[:-1])
        if whole.any():
            words = np.flatnonzero(begins)
            odd = np.logical_or.reduceat(whole, words)
            kept_whole = np.repeat(odd, np.diff(np.append(words, len(data))))
            cuts[words[0]:] &= ~kept_whole | begins[words[0]:]
        starts = np.flatnonzero(cuts)
        stops = np.append(starts[1:], len(data))
        # A piece ends where the next begins or where white space does.
        gaps = np.flatnonzero(~inside)
        if len(gaps) and len(starts):
            near = np.searchsorted(gaps, starts)
            stops = np.minimum(stops, np.append(gaps, len(data))[near])
        return starts, stops, piece_hashes(data, starts)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer file, kept for its later tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
