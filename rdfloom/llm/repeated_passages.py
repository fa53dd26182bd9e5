"""Remove passages that occur more than once, in other documents or the same one.

A window is a number of consecutive words.  Equal windows hold the same smallest hash of an
eight-word run, their anchor, at the same place, so only texts around equal anchors need
comparing.  The windows of one anchor place form a context.  Contexts that are equal as a
whole are repeated as a whole.  Where they differ, at the edges of passages, the contexts of
an anchor are the reference shard of a suffix automaton; each context is streamed through it
and what it shares with another for a window's length or more is removed.  Where an anchor has more
contexts than a task should hold, longer anchors divide them again.  Contexts that even share the longest
anchor differ in a few words at their ends and are settled by counting their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.automaton import SharedSuffixAutomaton, spans
from rdfloom.llm.mixing import word_count
from rdfloom.llm.staging import small_side
from rdfloom.llm.words import run_hashes, words_of

WINDOW = 35
#: Words of an anchor, and of those that divide the contexts of a crowded one, as shares of a window.
ANCHOR = 8
FINER_ANCHORS = (0.6, 0.9)
#: Contexts that one automaton holds at most.
SHARD_CONTEXTS = 256

_CONTEXT = "struct<anchor:bigint,context:bigint,start:int,windows:int>"


def anchor_places(hashes: np.ndarray, window: int, anchor: int = ANCHOR) -> np.ndarray:
    """For each window, the first place of the smallest anchor hash in it."""
    width = window - anchor + 1
    place = np.arange(len(hashes))
    best, reach = hashes, 1
    while reach < width:  # combine two stretches into one up to twice as long
        step = min(reach, width - reach)
        right = best[step:]
        left = best[:len(right)]
        better = right < left
        place = np.where(better, place[step:], place[:len(right)])
        best, reach = np.where(better, right, left), reach + step
    return place


def _contexts(window: int):
    """Each text's contexts: anchor, fingerprint of the whole context, first window and windows."""
    def contexts(texts: pa.Array) -> pa.Array:
        parts = []
        for words in words_of(texts):
            anchors = run_hashes(words.hashes, ANCHOR)
            n = len(words.hashes) - window + 1
            if n <= 0:
                parts.append((np.zeros(len(words.bounds) - 1, np.int64), *[np.zeros(0, np.int64)] * 4))
                continue
            place = anchor_places(anchors, window)[:n]
            doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            inside = doc[:n] == doc[window - 1:]
            first = inside.copy()
            first[1:] &= (place[1:] != place[:-1]) | ~inside[:-1] | (doc[1:n] != doc[:n - 1])
            starts = np.flatnonzero(first)
            counts = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
            edges = np.stack([run_hashes(words.hashes, window)[x] for x in (starts, starts + counts - 1)]) \
                if len(starts) else np.zeros((2, 0), np.uint64)
            # First and last window overlap in the anchor and cover the context together.
            whole = (edges[0] * np.uint64(0x9E3779B97F4A7C15) + edges[1]) ^ counts.astype(np.uint64)
            parts.append((np.bincount(doc[starts], minlength=len(words.bounds) - 1), anchors[place[starts]].astype(np.int64),
                          whole.astype(np.int64), starts - words.bounds[doc[starts]], counts))
        if not parts:
            parts = [tuple(np.zeros(0, np.int64) for _ in range(5))]
        sizes, anchor, whole, start, count = map(np.concatenate, zip(*parts, strict=True))
        rows = pa.StructArray.from_arrays(
            [pa.array(anchor), pa.array(whole), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
            names=["anchor", "context", "start", "windows"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), rows)

    return F.arrow_udf(contexts, f"array<{_CONTEXT}>")


def _context_words(window: int):
    """Word fingerprints of the wanted contexts of each text."""
    def context_words(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        asked, out = wanted.to_pylist(), []
        for words in words_of(texts):
            values = words.hashes.astype(np.int64)
            for i, begin in enumerate(words.bounds[:-1]):
                out.append([values[begin + w["start"]:begin + w["start"] + w["windows"] + window - 1]
                            for w in asked[words.first + i]])
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    return F.arrow_udf(context_words, "array<array<bigint>>")


def _shards(window: int):
    """Runs one automaton per anchor over partitions sorted by anchor."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, rows = None, []

        def settle() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                automaton = SharedSuffixAutomaton([r["words"] for r in rows], [r["copies"] > 1 for r in rows])
                for i, r in enumerate(rows):
                    if r["copies"] == 1:
                        found += [(r["_row"], r["start"] + a, r["start"] + b) for a, b in spans(automaton.shared(i), window)]
            columns = zip(*found, strict=True) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)],
                                              names=["_row", "first", "stop"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["anchor"] != anchor:
                    if len(rows) > 1:
                        yield settle()
                    anchor, rows = row["anchor"], []
                rows.append(row)
        yield settle()

    return shards


def _finer_contexts(window: int, anchor: int):
    """The parts of each context whose windows share a longer anchor."""
    def divide(contexts: pa.Array) -> pa.Array:
        out = []
        for words in contexts.to_pylist():
            anchors = run_hashes(np.array(words, np.int64).astype(np.uint64), anchor)
            place = anchor_places(anchors, window, anchor)[:len(words) - window + 1]
            begins = np.flatnonzero(np.diff(place, prepend=-1))
            ends = np.append(begins[1:], len(place)) + window - 1
            out.append([{"anchor": int(anchors[place[a]].astype(np.int64)), "at": int(a), "words": words[a:b]}
                        for a, b in zip(begins, ends, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("at", pa.int32()), ("words", pa.list_(pa.int64()))])))

    return F.arrow_udf(divide, "array<struct<anchor:bigint,at:int,words:array<bigint>>>")


def _window_keys(window: int):
    def keys(contexts: pa.Array) -> pa.Array:
        return pa.array([run_hashes(np.array(c, np.int64).astype(np.uint64), window).astype(np.int64)
                         for c in contexts.to_pylist()], pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<bigint>")


def _cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Each text without the words of its passages, and how many words those are."""
    kept, removed, asked = [], [], passages.to_pylist()
    for words in words_of(texts):
        for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            gone = np.zeros(end - begin + 1, np.int64)
            for p in asked[words.first + i]:
                gone[p["first"]] += 1
                gone[p["stop"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            removed.append(int(gone.sum()))
            whole = texts[words.first + i].as_py().encode()
            shift = words.starts[begin] - (len(whole) - len(whole.lstrip(b" \t\n\v\f\r"))) if end > begin else 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            parts, at = [], 0
            for a, b in zip(edges[::2], edges[1::2], strict=True):
                parts.append(whole[at:words.starts[begin + a] - shift])
                at = words.ends[begin + b - 1] - shift
            kept.append((b"".join(parts) + whole[at:]).decode())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], names=["text", "removed"])


def _merged(parts: Column) -> Column:
    """Sorted stretches with those joined that touch or overlap."""
    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["stop"], part["stop"]).alias("stop"))
        return F.when(part["first"] <= last["stop"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast("array<struct<first:int,stop:int>>"), add)


def _in_shards(edges: DataFrame, window: int) -> DataFrame:
    """What the contexts of each anchor share, where one automaton can hold them all."""
    shards = edges.where(F.col("_kinds") <= SHARD_CONTEXTS).select("anchor", "_row", "start", "copies", "words")
    return (shards.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_shards(window), "_row long, first int, stop int"))


def passages(documents: DataFrame, row: Column, text: str, window: int) -> DataFrame:
    """``(_row, _passages)``: the repeated stretches of words of each text that has any."""
    texts = documents.select(row.alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    contexts = staged(texts.select("_row", F.explode(_contexts(window)("_text")).alias("c")).select("_row", "c.*"), "contexts")
    several = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    contexts = staged(contexts.join(several, "anchor"), "repeated-anchors")
    kinds = staged(contexts.groupBy("anchor", "context")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("_row", "start", "windows")).alias("one")), "context-kinds")
    stretch = F.col("start").alias("first"), (F.col("start") + F.col("windows") + (window - 1)).alias("stop")
    whole = contexts.join(kinds.where("copies > 1").select("anchor", "context"), ["anchor", "context"]).select("_row", *stretch)

    # Edges of passages: anchors whose contexts differ.  One text per kind of context gives its words.
    edges = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds")).where("_kinds > 1")
    edges = (kinds.join(edges, "anchor")
             .select("one._row", F.struct("anchor", "one.start", "one.windows", "copies", "_kinds").alias("w"))
             .groupBy(F.col("_row").alias("_of")).agg(F.collect_list("w").alias("_wanted")))
    edges = (texts.join(small_side(staged(edges, "edges"), "_wanted"), F.col("_row") == F.col("_of"))
             .dropDuplicates(["_row"]).withColumn("_words", _context_words(window)("_text", "_wanted"))
             .select("_row", F.explode(F.arrays_zip("_wanted", "_words")).alias("z"))
             .select("_row", "z._wanted.*", F.col("z._words").alias("words")))
    edges = staged(edges, "edge-words")
    found = whole
    for share in FINER_ANCHORS:
        crowded = edges.where(F.col("_kinds") > SHARD_CONTEXTS)
        if crowded.isEmpty():
            break
        found = found.union(_in_shards(edges, window))
        finer = _finer_contexts(window, max(ANCHOR, round(share * window)))("words")
        parts = staged(crowded.select("_row", "start", "copies", F.explode(finer).alias("c"))
                       .select("_row", (F.col("start") + F.col("c.at")).alias("start"), "copies", "c.anchor", "c.words",
                               F.xxhash64("c.words").alias("context")), "finer-contexts")
        kinds = staged(parts.groupBy("anchor", "context")
                       .agg(F.sum("copies").alias("copies"), F.min(F.struct("_row", "start", "words")).alias("one")), "finer-kinds")
        again = small_side(kinds.where("copies > 1").select("anchor", "context"))
        found = found.union(parts.where("copies = 1").join(again, ["anchor", "context"])
                            .select("_row", "start", F.col("start") + F.size("words")))
        several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds")).where("_kinds > 1")
        edges = staged(kinds.join(several, "anchor").select("anchor", "copies", "_kinds", "one.*"), "edge-words")

    crowded = (edges.where(F.col("_kinds") > SHARD_CONTEXTS)
               .select("_row", "start", "copies", F.posexplode(_window_keys(window)("words")).alias("_at", "key")))
    again = crowded.groupBy("key").agg(F.sum("copies").alias("_n")).where("_n > 1").select("key")
    counted = (crowded.where("copies = 1").join(again, "key")
               .select("_row", (F.col("start") + F.col("_at")).alias("first"), (F.col("start") + F.col("_at") + window).alias("stop")))
    found = (found.union(_in_shards(edges, window)).union(counted).groupBy("_row")
             .agg(F.array_sort(F.collect_set(F.struct("first", "stop"))).alias("_parts")))
    return staged(found.select("_row", _merged(F.col("_parts")).alias("_passages")), "passages")


def remove(documents: DataFrame, *, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``documents`` without the words of repeated windows, with ``n_words`` and ``n_removed``.

    A window counts as repeated if its words also start anywhere else in the table, in the same
    document too; all of its occurrences go.  Windows are judged on the input.  Words compare
    exactly, white space does not matter, and what is left keeps its own.  Null texts stay null
    with no words.  Existing columns ``n_words`` and ``n_removed`` are replaced.
    """
    documents = documents.drop("n_words", "n_removed")
    row = F.xxhash64(F.col(key), F.col(text))
    found = small_side(passages(documents, row, text, window).withColumnRenamed("_row", "_of"), "_passages")
    joined = documents.withColumn("n_words", word_count(F.col(text))).withColumn("_row", row)
    none = joined.join(found, F.col("_row") == F.col("_of"), "left_anti").withColumn("n_removed", F.lit(0).cast("long"))
    some = (joined.join(found, F.col("_row") == F.col("_of"))
            .withColumn("_cut", F.arrow_udf(_cut, "struct<text:string,removed:bigint>")(F.col(text), F.col("_passages")))
            .withColumn(text, F.col("_cut.text")).withColumn("n_removed", F.col("_cut.removed")))
    columns = [*documents.columns, "n_words", "n_removed"]
    return none.select(columns).union(some.select(columns))
