"""Pack documents into training windows of several lengths with almost no padding.

A document first fills whole windows of the longest length.  What remains of it goes to
the tier of the shortest window that holds it.  Each tier is packed from its own
documents, longest first; gaps are filled from shorter tiers, and only when no document
fits is one cut.  Full windows need no padding.  One window per partition may stay part
full.  Finished windows are dealt into step groups of nearly equal token counts.
"""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rdfloom.llm.tokens import encoder

#: Window lengths, shortest first.
TIERS = (512, 1024, 2048)
#: Tokens that the windows of one step group hold together, about.
STEP_TOKENS = 1 << 17

PIECE_FIELDS = [
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("window", T.LongType()),
    T.StructField("step_group", T.LongType()), T.StructField("input_ids", T.BinaryType()),
]


class TierPacker:
    """Packs ``(length, number, start)`` pieces, where ``number`` tells documents apart."""

    def __init__(self, tiers: Sequence[int] = TIERS):
        self.tiers = tuple(sorted(tiers))
        self.pools: list[list[tuple[int, int, int]]] = [[] for _ in self.tiers]

    def add(self, number: int, length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Take in a document; gives the whole windows that it fills alone."""
        longest = self.tiers[-1]
        for start in range(0, length - longest + 1, longest):
            yield longest, [(longest, number, start)]
        if length % longest:
            self._put((length % longest, number, length - length % longest))

    def _put(self, piece: tuple[int, int, int]) -> None:
        bisect.insort(self.pools[bisect.bisect_left(self.tiers, piece[0])], piece)

    def _fitting(self, tier: int, gap: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``gap`` tokens from this tier or a shorter one."""
        for pool in reversed(self.pools[:tier + 1]):
            place = bisect.bisect_right(pool, (gap, float("inf"), 0))
            if place:
                return pool.pop(place - 1)
        return None

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows from the pools; with ``last``, also one that holds what is left."""
        for tier in reversed(range(len(self.tiers))):
            window = self.tiers[tier]
            while self.pools[tier]:
                left = sum(piece[0] for pool in self.pools[:tier + 1] for piece in pool) if self._few(tier) else window
                if left < window:
                    if not last:
                        return
                    break
                pieces, gap = [self.pools[tier].pop()], window
                gap -= pieces[0][0]
                while gap:
                    piece = self._fitting(tier, gap)
                    if piece is None:  # nothing fits whole: cut the shortest piece there is
                        length, number, start = next(pool for pool in self.pools[:tier + 1] if pool).pop(0)
                        piece = (gap, number, start)
                        self._put((length - gap, number, start + gap))
                    pieces.append(piece)
                    gap -= piece[0]
                yield window, pieces
        if last and (rest := [piece for pool in reversed(self.pools) for piece in reversed(pool)]):
            self.pools = [[] for _ in self.tiers]
            while rest:  # at most one window's worth for each tier
                pieces, room = [], self.tiers[-1]
                while rest and room:
                    length, number, start = rest.pop(0)
                    if length > room:
                        rest.insert(0, (length - room, number, start + room))
                        length = room
                    pieces.append((length, number, start))
                    room -= length
                yield self.tiers[-1], pieces

    def _few(self, tier: int) -> bool:
        """Whether the pieces left might not fill a window of this tier."""
        return sum(map(len, self.pools[:tier + 1])) <= self.tiers[tier]

    def waiting(self) -> set[int]:
        return {piece[1] for pool in self.pools for piece in pool}


def step_groups(windows: list[int], step_tokens: int) -> list[int]:
    """A group for each window, longest first to the group with the fewest tokens."""
    groups = [(0, g) for g in range(max(1, round(sum(windows) / step_tokens)))]
    out = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: -windows[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + windows[i], group))
        out[i] = group
    return out


def pack(documents: DataFrame, tokenizer: str, *, text: str = "text", keep: Sequence[str] = ("doc_id",),
         end_id: int = 1, tiers: Sequence[int] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece: the columns ``keep`` of its document, then ``PIECE_FIELDS``.

    ``tokenizer`` is a tokenizer file that every executor can open.  ``end_id`` follows each
    document, so empty and null texts have one token.  ``start`` counts the document's ids
    before the piece, ``offset`` the window's; ``input_ids`` are little-endian unsigned 32-bit
    ids.  Pieces of a window never come from two partitions, so no rows are shuffled.
    ``window`` is the length to pad to, which only a partition's last window needs.
    """
    kept = [documents.schema[c] for c in keep]
    if clash := {f.name for f in kept} & {f.name for f in PIECE_FIELDS}:
        raise ValueError(f"columns to keep clash with the result's: {sorted(clash)}")
    schema = T.StructType(kept + PIECE_FIELDS)
    longest = max(tiers)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, packer = encoder(tokenizer), TierPacker(tiers)
        base = TaskContext.get().partitionId() << 32
        documents_seen, sequences, groups = 0, 0, 0
        held: dict[int, tuple] = {}  # documents with tokens that no window has taken yet

        def emit(windows: list) -> pa.RecordBatch:
            nonlocal sequences, groups
            dealt = step_groups([w for w, _ in windows], step_tokens)
            columns: list[list] = [[] for _ in schema]
            for (window, pieces), group in zip(windows, dealt, strict=True):
                offset = 0
                for length, number, start in pieces:
                    values, ids, skipped = held[number]
                    row = (*values, start, length, skipped + len(ids), base + sequences, offset, window,
                           base + groups + group, ids[start - skipped:start - skipped + length].tobytes())
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                sequences += 1
            groups += max(dealt, default=-1) + 1
            waiting = packer.waiting()
            for number in [n for n in held if n not in waiting]:
                del held[number]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types, strict=True)],
                                              names=schema.names)

        arrow_types = None
        for batch in batches:
            if arrow_types is None:
                arrow_types = [batch.schema.field(c).type for c in keep] + [pa.int64()] * 7 + [pa.binary()]
            values = list(zip(*(batch.column(c).to_pylist() for c in keep), strict=True)) or [()] * len(batch)
            for first, ids, bounds in codes.encode(batch.column("_text")):
                windows = []
                for i in range(len(bounds) - 1):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    held[documents_seen] = (values[first + i], own, 0)
                    windows += packer.add(documents_seen, len(own))
                    documents_seen += 1
                windows += packer.windows(last=False)
                yield emit(windows)
                for number, (own_values, own, skipped) in held.items():  # whole windows are out; keep the rest
                    done = (skipped + len(own)) // longest * longest - skipped
                    if done > 0 and skipped == 0:
                        held[number] = (own_values, own[done:].copy(), done)
        if held:
            yield emit(list(packer.windows(last=True)))

    columns = [F.col(c) for c in keep]
    return documents.select(*columns, F.col(text).alias("_text")).mapInArrow(packed, schema)


def ids_checksum(input_ids: Column) -> Column:
    """CRC-32 of a piece's ids."""
    return F.crc32(input_ids)
