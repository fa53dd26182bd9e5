"""Near-duplicate documents by MinHash bands, star-shaped candidates and exact confirmation.

Documents with equal shingle sets become one node.  Nodes that agree in a whole band of
their signatures share a bucket.  A bucket's most central node, its hub, is compared with the
others; all pairs of a bucket are never listed.  Where this leaves nodes of a bucket in
different groups, the links between these are searched by the rarest shingles of each node, of which
linked nodes always share one.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.shingles import BINS, band_keys, set_digests, shingle_sets, signatures
from rdfloom.llm.staging import small_side
from rdfloom.llm.words import mix
from rdfloom.operators.components import components

#: Shingle width in words, and the least similarity of linked documents in hundredths.
WORDS, PERCENT = 5, 80
#: Bins per band: 25 bands of 5 miss one in 20,000 pairs of similarity 0.8, one in 2,000,000 of 0.85.
ROWS_PER_BAND = 5

#: Slots in which the shingles of open buckets are counted, whatever their number; a power of two.
SLOTS = 1 << 20
#: Bits of a set's bit map, and the columns that hold them.
BITS, BIT_WORDS = 256, ("bits_a", "bits_b", "bits_c", "bits_d")

#: Bins that a candidate pair shares at least, as standard deviations below the expected number.
SKETCH_SLACK = 5

_SIGNED = "struct<n_shingles:bigint,node:binary,bands:array<bigint>,sketch:binary>"


def _signer(width: int):
    def sign(texts: pa.Array) -> pa.Array:
        sizes, nodes, keys, sketches = [], [], [], []
        for _, hashes, bounds in shingle_sets(texts, width):
            sizes.append(np.diff(bounds))
            nodes += set_digests(hashes, bounds)
            values = signatures(hashes, bounds)
            keys.append(band_keys(values, ROWS_PER_BAND).astype(np.int64))
            sketches += [row.tobytes() for row in mix(values).astype(np.uint8)]
        keys = np.concatenate(keys) if keys else np.zeros((0, 1), np.int64)
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(nodes, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())), pa.array(sketches, pa.binary())],
            names=["n_shingles", "node", "bands", "sketch"])

    return F.arrow_udf(sign, _SIGNED)


def _likely(percent: int):
    """Whether two sketches, one byte per bin, agree often enough for a similarity of ``percent``.

    Small sets fill few bins, so theirs say less; ``sizes`` are those of the smaller sets.
    """
    share = percent / 100

    def likely(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        bins = left.shape[1]
        drawn = np.minimum(bins, np.maximum(1, bins // BINS * sizes.to_numpy() / 2))
        return pa.array((left == right).mean(axis=1) >= share - SKETCH_SLACK * (share * (1 - share) / drawn) ** 0.5)

    return F.arrow_udf(likely, "boolean")


def _set_maker(width: int):
    def sets(texts: pa.Array) -> pa.Array:
        nodes, parts = [], [pa.array([], pa.list_(pa.int64()))]
        for _, hashes, bounds in shingle_sets(texts, width):
            nodes += set_digests(hashes, bounds)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                  pa.array(hashes.astype(np.int64))))
        return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.concat_arrays(parts)],
                                          names=["node", "shingles"])

    return F.arrow_udf(sets, "struct<node:binary,shingles:array<bigint>>")


def _digester(width: int):
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([node for _, hashes, bounds in shingle_sets(texts, width) for node in set_digests(hashes, bounds)],
                        pa.binary())

    return F.arrow_udf(digests, "binary")


def _rarest_shingles(counts: np.ndarray, percent: int):
    """For each set the shingles, with their places, among which it shares at least one with every linked set,
    and a bit map of the set.

    A linked set lacks at most ``100 - percent`` hundredths of a set's shingles, so one more than
    these, taken from the front of any order that is the same for all sets, are enough.  The order
    starts with the shingles whose slot of ``counts`` is smallest; those counted once are left out.
    A bit is set where an odd number of shingles falls, so bit maps differ in no more places than sets do.
    """
    def rarest(sets: pa.Array) -> pa.Array:
        bounds = sets.offsets.to_numpy().astype(np.int64)
        hashes = sets.values.to_numpy()[bounds[0]:bounds[-1]]
        bounds -= bounds[0]
        row = np.repeat(np.arange(len(sets)), np.diff(bounds))
        seen = counts[hashes & (len(counts) - 1)]
        order = np.lexsort((hashes, seen, row))  # rows stay where they are
        place = np.arange(len(row)) - bounds[row]
        kept = (place <= (100 - percent) * np.diff(bounds)[row] // 100) & (seen[order] > 1)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(sets)))])
        rare = pa.StructArray.from_arrays([pa.array(hashes[order][kept]), pa.array(place[kept])], names=["bucket", "place"])
        odd = np.bincount(row * BITS + (hashes >> 24 & (BITS - 1)), minlength=len(sets) * BITS) % 2 == 1
        words = np.packbits(odd.reshape(-1, BITS), axis=1).view(np.int64)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rare),
                                           *map(pa.array, words.T.copy())], names=["rare", *BIT_WORDS])

    return F.arrow_udf(rarest, f"struct<rare:array<struct<bucket:bigint,place:bigint>>,{','.join(w + ':bigint' for w in BIT_WORDS)}>")


def _possible(percent: int) -> Column:
    """Whether ``x`` and ``y``, whose first common shingle has the places given, can be linked; never wrong about links."""
    x, y = F.col("x"), F.col("y")
    both = x["n"] + y["n"]
    differ = sum((F.bit_count(x[w].bitwiseXOR(y[w])) for w in BIT_WORDS), F.lit(0))
    return (((100 + percent) * F.least(x["n"] - x["place"], y["n"] - y["place"]) >= percent * both)
            & ((100 + percent) * (both - differ) >= 2 * percent * both))


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold nodes of different groups."""
    mixed = (members.groupBy("bucket").agg(F.min("comp").alias("_a"), F.max("comp").alias("_b"))
             .where("_a <> _b").select("bucket"))
    return members.join(mixed, "bucket")


def _able(percent: int) -> Column:
    """Whether the members ``x`` and ``y`` of a pair are in different groups and near enough in size to be linked."""
    x, y = F.col("x"), F.col("y")
    return (x["comp"] != y["comp"]) & (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(x, y)`` of members whose full sets are as similar as ``percent``."""
    x, y = F.col("x"), F.col("y")
    pairs = (pairs.select(x["node"].alias("a"), y["node"].alias("b"), x["comp"].alias("comp_a"), y["comp"].alias("comp_b"))
             .dropDuplicates(["a", "b"]))
    for node, name in (("a", "_a"), ("b", "_b")):
        pairs = pairs.join(sets.select(F.col("node").alias(node), F.col("shingles").alias(name)), node)
    common = F.size(F.array_intersect("_a", "_b")).cast("long")
    return staged(pairs.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common))
                  .select("a", "b", "comp_a", "comp_b"), "links")


def _search_stars(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between the most central member of each bucket and the others, and the members of
    buckets that still hold several groups, in their groups by then."""
    own = F.struct("node", "n", "sketch", "comp")
    hubs = members.groupBy("bucket").agg(F.max_by(own, F.struct("central", "node")).alias("y"))
    pairs = members.select("bucket", own.alias("x")).join(hubs, "bucket").where(_able(percent))
    # Sketches are long, so they are compared where they are, before the pairs move.
    likely = _likely(percent)("x.sketch", "y.sketch", F.least("x.n", "y.n"))
    linked = _confirmed(pairs.where(likely), sets, percent)
    if not linked.isEmpty():  # groups grow by the new links only
        grown = components(linked.select(F.col("comp_a").alias("a"), F.col("comp_b").alias("b")))
        members = (members.join(small_side(grown.withColumnRenamed("node", "comp")), "comp", "left")
                   .withColumn("comp", F.coalesce("component", "comp")).drop("component"))
    return linked, staged(_mixed(members), "open-buckets")


def _search_open(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different groups of ``members``, by the rarest shingles of their full sets.

    Of the members that share a rare shingle, those outside the largest group are compared with the others.
    """
    sets = staged(members.select("node", "n", "comp").dropDuplicates(["node"]).join(sets, "node"), "open-sets")
    slot = F.explode(F.transform("shingles", lambda h: h.bitwiseAND(SLOTS - 1)))
    found = sets.select(slot.alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()

    rare = sets.select("node", "n", "comp", _rarest_shingles(counts, percent)("shingles").alias("_s")).select("*", "_s.*")
    rare = staged(rare.select("node", "n", "comp", *BIT_WORDS, F.inline("rare"))
                  .select("bucket", F.struct("node", "n", "comp", "place", *BIT_WORDS).alias("x")), "rare-shingles")
    sizes = rare.groupBy("bucket", "x.comp").agg(F.count(F.lit(1)).alias("_size"))
    largest = (sizes.groupBy("bucket").agg(F.max(F.struct("_size", "comp"))["comp"].alias("_largest"), F.count(F.lit(1)).alias("_groups"))
               .where("_groups > 1").drop("_groups"))
    placed = staged(rare.join(largest, "bucket").select("bucket", "x", (F.col("x.comp") != F.col("_largest")).alias("_out")), "outsiders")
    others = placed.withColumnsRenamed({"x": "y", "_out": "_too"})
    once = ~F.col("_too") | (F.col("x.node") < F.col("y.node"))
    return _confirmed(placed.where("_out").join(others, "bucket").where(once & _able(percent) & _possible(percent)), sets, percent)


def groups(documents: DataFrame, *, text: str = "text", key: str = "doc_id", words: int = WORDS,
           percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, node, component_id, kept)``, one row per row of ``documents``.

    ``component_id`` is the smallest key among the documents reachable over links, and ``kept``
    marks the document with that key.  If several texts of a group have it, the one with the
    smallest ``node``, the digest of its shingle set, is marked with its exact copies.  Texts
    without words, null ones too, have no shingles and link with nothing.  A null key is never the
    smallest unless its group has no other.
    """
    signed = (documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
              .select("_key", _signer(words)("_text").alias("_s")).select("_key", "_s.*"))
    signed = staged(signed, "signatures")
    nodes = staged(signed.where("node is not null").groupBy("node")
                   .agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    members = staged(members.join(crowded, "bucket"), "buckets")
    central = members.groupBy("node").agg(F.sum("_size").alias("central"))
    about = central.join(nodes, "node").select("node", "n", "sketch", "central", F.col("node").alias("comp"))
    members = staged(members.select("bucket", "node").join(about, "node"), "members")

    # One text of every node that shares a bucket gives the node's full set.
    wanted = (signed.join(members.select("node").distinct(), "node")
              .groupBy("node").agg(F.min("_key").alias("_wanted")))
    wanted = staged(wanted.select("_wanted").distinct(), "wanted")
    sets = (documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .join(small_side(wanted), F.col("_key").eqNullSafe(F.col("_wanted")))
            .select(_set_maker(words)("_text").alias("_s")).select("_s.*")
            .where("node is not null").dropDuplicates(["node"]))
    sets = staged(sets, "sets")
    links, members = _search_stars(members, sets, percent)
    if not members.isEmpty():
        links = links.union(_search_open(members, sets, percent))
    links = links.select("a", "b")

    rows = signed.drop("bands", "sketch")
    rows = rows.join(components(links), "node", "left").withColumn("_comp", F.coalesce("component", "node")).drop("component")
    smallest = (rows.where("_comp is not null").groupBy("_comp")
                .agg(F.min(F.struct(F.col("_key").isNull().alias("_none"), "_key", "node")).alias("_first")))
    alone = F.col("_comp").isNull()
    first = F.col("_key").eqNullSafe(F.col("_first._key")) & (F.col("node") == F.col("_first.node"))
    return (rows.join(smallest, "_comp", "left")
            .select(F.col("_key").alias(key), "n_shingles", "node",
                    F.when(alone, F.col("_key")).otherwise(F.col("_first._key")).alias("component_id"),
                    F.when(alone, True).otherwise(first).alias("kept")))


def deduplicate(documents: DataFrame, *, text: str = "text", key: str = "doc_id", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """``documents`` with one document of each group of near duplicates.

    The document with the smallest key stays, as ``groups`` marks it.  Each text is judged by itself,
    also where several have one key or none.  Texts without words are no duplicates of each other,
    but rows that repeat a key with equal text stay once.
    """
    found = groups(documents, text=text, key=key, words=words, percent=percent)
    found = staged(found.select(F.col(key).alias("_key"), F.col("node").alias("_node"), "kept"), "judged")
    rows = found.where("_key is not null").groupBy("_key").agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    odd = staged(rows.where("_rows > 1 or not _kept"), "duplicates")
    marked = documents.where(F.col(key).isNotNull()).join(small_side(odd), F.col(key) == F.col("_key"), "left")
    once = marked.where("_kept is null").select(*documents.columns)

    # A key does not tell these rows apart, so their texts are read again.
    unnamed = documents.where(F.col(key).isNull())
    content = F.coalesce(F.col(text), F.lit(""))
    has_words = content.rlike(r"[^\x20\x09-\x0D]")
    shared = marked.where("_kept and _rows > 1").select(*documents.columns).unionByName(unnamed.where(has_words))
    texts = (shared.select(F.struct(*documents.columns).alias("_row"), F.col(key).alias("_of"), content.alias("_text"),
                           _digester(words)(content).alias("_digest"))
             .groupBy("_of", "_digest", F.when(F.col("_digest").isNull(), F.col("_row")[text]).alias("_blank"))
             .agg(F.min_by("_row", "_text").alias("_row")))
    repeated = small_side(odd.where("_kept and _rows > 1").select("_key"))
    stay = (found.where("kept and _key is null").unionByName(found.where("kept").join(repeated, "_key", "left_semi"))
            .select("_key", "_node").distinct())
    texts = texts.join(stay, F.col("_of").eqNullSafe(F.col("_key")) & F.col("_digest").eqNullSafe(F.col("_node")), "left_semi")
    return once.unionByName(texts.select("_row.*")).unionByName(unnamed.where(~has_words))
