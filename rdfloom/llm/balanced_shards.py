"""Deal documents into shards of nearly equal bytes by histogram sort.

Documents are sorted by the hash of their text, then by a hash of their own.  The keys where
one shard ends and the next begins are found by counting: each turn counts the exact bytes
below evenly spaced probes inside every stretch of keys that still holds a boundary, and goes
on in the narrower stretch around it.  The documents move once, when all boundaries are known.

Copies of a text are neighbours in this order.  A boundary parts them only where it could not
meet the tolerance otherwise, so many copies of one text fill as many shards as they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.staging import small_side

#: Each turn divides a stretch of keys by two to this power.
PROBE_BITS = 10
#: Bytes of a document besides its text.
ROW_BYTES = 8
#: Bytes of documents, about, that one task puts in order.
PART_BYTES = 32 << 20

_FIRST_KEY = (-(1 << 63), -(1 << 63))


@dataclass(frozen=True)
class Stretch:
    """Keys that agree above ``shift`` bits: text hashes, or own hashes among the copies of one text."""

    prefix: int = 0
    shift: int = 64
    copies_of: int | None = None
    below: int = 0
    last_below: tuple[int, int] = _FIRST_KEY

    @property
    def column(self) -> Column:
        return F.col("_text_key" if self.copies_of is None else "_own_key")

    def holds(self) -> Column:
        inside = F.lit(True) if self.shift == 64 else F.shiftright(self.column, self.shift) == self.prefix
        return inside if self.copies_of is None else inside & (F.col("_text_key") == self.copies_of)


def _counts(keys: DataFrame, stretches: list[Stretch]) -> dict[int, list]:
    """For each stretch its probes in order, with the bytes and the texts between them."""
    place = None
    for number, stretch in enumerate(stretches):
        probe = F.struct(F.lit(number).alias("stretch"),
                         F.shiftright(stretch.column, max(0, stretch.shift - PROBE_BITS)).alias("probe"))
        place = F.when(stretch.holds(), probe) if place is None else place.when(stretch.holds(), probe)
    rows = (keys.select(place.alias("_place"), "*").where("_place is not null").groupBy("_place")
            .agg(F.sum("size").alias("bytes"), F.min("_text_key").alias("text"),
                 F.max(F.struct("_text_key", "_own_key")).alias("last")).collect())
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r["_place"]):
        found.setdefault(row["_place"]["stretch"], []).append(row)
    return found


def boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The last key of every shard but the final one.

    A boundary is as near to its place as whole documents allow, or within ``tolerance`` of a
    shard's bytes.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    ends: dict[int, tuple[int, int]] = {}
    searched = {i: Stretch() for i in range(1, shards)}
    while searched:
        stretches = list(dict.fromkeys(searched.values()))
        counts = _counts(keys, stretches)
        narrower = {}
        for i, stretch in searched.items():
            below, last, wanted = stretch.below, stretch.last_below, i * total / shards
            for row in counts.get(stretches.index(stretch), []):
                if below + row["bytes"] >= wanted:
                    break
                below, last = below + row["bytes"], tuple(row["last"])
            else:  # nothing lies above: the table is empty
                ends[i] = last
                continue
            before, after = wanted - below, below + row["bytes"] - wanted
            shift, one_text = max(0, stretch.shift - PROBE_BITS), row["text"] == row["last"]["_text_key"]
            if min(before, after) <= slack or (shift == 0 and stretch.copies_of is not None):
                ends[i] = last if before < after else tuple(row["last"])
            elif one_text and stretch.copies_of is None:
                narrower[i] = Stretch(copies_of=row["text"], below=below, last_below=last)
            else:
                narrower[i] = Stretch(row["_place"]["probe"], shift, stretch.copies_of, below, last)
        searched = narrower
    return [ends[i] for i in range(1, shards)]


def _shard_of(key: Column, ends: list[tuple[int, int]], first: int = 0) -> Column:
    """Number of boundaries below ``key``, by halving."""
    if not ends:
        return F.lit(first)
    half = len(ends) // 2
    end = F.struct(*[F.lit(part).cast("long") for part in ends[half]])
    return F.when(key > end, _shard_of(key, ends[half + 1:], first + half + 1)).otherwise(_shard_of(key, ends[:half], first))


def deal(documents: DataFrame, shards: int = 24, *, text: str = "text", key: str = "doc_id",
         tolerance: float = 0.001) -> DataFrame:
    """``documents`` with ``size``, ``shard`` (from 0) and ``slot``, the place in the shard (from 0, no gaps).

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has none, like an empty one.
    A shard's size is off its share by no more than the largest document or twice ``tolerance``.
    Within a shard, documents lie in a random but repeatable order.  Rows that repeat a key and its text stay together.
    Existing columns of the added names are replaced; an empty table gives no rows.
    """
    documents = documents.drop(*(c for c in ("size", "shard", "slot") if c not in (text, key)))
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.withColumns({"size": F.octet_length(content).cast("long") + ROW_BYTES,
                                   "_text_key": F.xxhash64(content), "_own_key": F.xxhash64(F.col(key), content)})
    keys = staged(keyed.select("size", "_text_key", "_own_key"), "shard-keys")
    ends = boundaries(keys, shards, tolerance)

    # A shard is put in order in parts of bounded size; counting them gives where each begins.
    parts = (keys.agg(F.sum("size")).first()[0] or 0) // shards // PART_BYTES
    part = F.shiftright("_own_key", 64 - parts.bit_length()) if parts else F.lit(0).cast("long")
    placed = {"shard": _shard_of(F.struct("_text_key", "_own_key"), ends), "_part": part}
    rising = Window.partitionBy("shard").orderBy("_part")
    begins = (keys.select(*[c.alias(name) for name, c in placed.items()])
              .groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_part", (F.sum("_rows").over(rising) - F.col("_rows")).alias("_begin")))
    inside = Window.partitionBy("shard", "_part").orderBy("_own_key", "_text_key")
    return (keyed.withColumns(placed).join(small_side(staged(begins, "shard-parts")), ["shard", "_part"])
            .withColumn("slot", F.col("_begin") + F.row_number().over(inside) - 1)
            .select(*documents.columns, "size", "shard", "slot"))


def write(dealt: DataFrame, folder: str) -> None:
    """Write dealt documents as Parquet, one folder ``shard=N`` for each shard."""
    dealt.write.partitionBy("shard").parquet(folder)
