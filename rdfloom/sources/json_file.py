"""JSON files of any size and layout, cut into top-level objects by many tasks.

A file holds objects one per line, spread over lines, back to back or in top-level arrays.
Spark reads it in slices that end at a closing brace, so neither a file on one line nor an
object over many needs a task that holds more than one object.  A first pass counts quotes and
braces, for a slice that begins inside a string and for one that doesn't.  Running sums over
the slices then say how each one really begins, and a second pass cuts out the objects.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.functions.jsonframe import one_object
from rdfloom.sources.json_scan import NESTED_MAX_BYTES

# Ship these helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: File bytes that are looked at together.
CHUNK_BYTES = 1 << 20

#: What may stand between the objects (O) of a file, with an array that is still open at the end.
_LAYOUT = re.compile(rb"(?:O|\[\]|\[O(?:,O)*\])*(?:(\[)|(\[(?:O,)*O)|(\[(?:O,)+))?")
#: Text that leads to each state between objects: outside arrays, after "[", an element or a comma.
_STATES = (b"", b"[", b"[O", b"[O,")
_BROKEN = -1


def braces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(places, steps, quoted, quotes)``: where braces stand, +1 or -1 for each, whether an odd number
    of quotes comes before it in ``data``, and how many quotes ``data`` has."""
    codes = np.frombuffer(data, np.uint8)
    quote = codes == 0x22
    slashes = np.flatnonzero(codes == 0x5C)
    if len(slashes):  # a character after an odd number of backslashes is escaped
        begins = np.flatnonzero(np.diff(slashes, prepend=-2) > 1)
        lengths = np.diff(np.append(begins, len(slashes)))
        escaped = (slashes[begins] + lengths)[lengths % 2 == 1]
        quote[escaped[escaped < len(codes)]] = False
    places = np.flatnonzero((codes == 0x7B) | (codes == 0x7D))
    quoted = np.cumsum(quote, dtype=np.uint8)[places] % 2 == 1
    return places, np.where(codes[places] == 0x7B, 1, -1), quoted, int(quote.sum())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes, bool]]:
    """``(slice, data, last)``: each slice's bytes in order, some rows at a time.

    The reader takes the closing braces away; here they are put back, but not behind the end of a file.
    """
    now, rows, size = None, [], 0

    def joined(last: bool) -> tuple[dict, bytes, bool]:
        return now, b"}".join(rows) + (b"" if last and now.get("unclosed") else b"}"), last

    for batch in batches:
        for row in batch.to_pylist():
            last = now is not None and (row["file"], row["slice"]) != (now["file"], now["slice"])
            if last or size > CHUNK_BYTES:
                yield joined(last)
                rows, size = [], 0
            now = row
            rows.append(row["value"])
            size += len(row["value"]) + 1
    if now is not None:
        yield joined(True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes, quotes, and how far braces open if the slice begins outside or inside a string."""
    total = np.zeros(4, np.int64)
    for place, data, last in _chunks(batches):
        _, steps, quoted, quotes = braces(data)
        inside = quoted ^ bool(total[1] % 2)
        total += len(data), quotes, steps[~inside].sum(), steps[inside].sum()
        if last:
            yield pa.RecordBatch.from_pylist([{"file": place["file"], "slice": place["slice"], "file_size": place["file_size"],
                                               **dict(zip(("bytes", "quotes", "outside", "inside"), total.tolist(), strict=True))}])
            total[:] = 0


def layout_states(between: bytes) -> list[int]:
    """The state after ``between`` for each state before it."""
    ends = []
    for before in _STATES:
        found = _LAYOUT.fullmatch(before + between)
        ends.append(found.lastindex or 0 if found else _BROKEN)
    return ends


_CUT = pa.schema([("file", pa.string()), ("slice", pa.int64()), ("start", pa.int64()), ("document", pa.binary()),
                  ("whole", pa.bool_()), ("opens", pa.bool_()), ("states", pa.list_(pa.int32()))])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The objects of each slice, the parts of those that reach over its ends, and what stands between them."""
    at, depth, quotes, held, begin, between = 0, 0, 0, None, 0, bytearray()
    opens = True
    for place, data, last in _chunks(batches):
        rows = []

        def found(start: int, document: bytes, whole: bool, opens: bool, states=None) -> None:
            rows.append({"file": place["file"], "slice": place["slice"], "start": start, "document": document,
                         "whole": whole, "opens": opens, "states": states})

        if held is None:
            at, depth, quotes, opens = place["begin"], place["depth"], place["quotes"], place["depth"] == 0
            held, begin, between = [], at, bytearray()
        places, steps, quoted, more = braces(data)
        outside = quoted == bool(quotes % 2)
        places, depths = places[outside], depth + np.cumsum(steps[outside])
        edges = places[(depths == 0) | ((depths == 1) & (steps[outside] == 1))].tolist()
        if len(depths) and depths.min() < 0:
            between += b"!"
            edges, depths = [], np.zeros(1, np.int64)
        done = 0
        for edge in edges:
            if depth == 0:
                between += _between(data[done:edge]) + b"O"
                begin, done, depth = at + edge, edge, 1
            else:
                document = b"".join([*held, data[done:edge + 1]])
                found(begin, document, opens, opens)
                held, done, depth, opens = [], edge + 1, 0, True
        depth = int(depths[-1]) if len(depths) else depth
        if depth:
            held.append(data[done:])
        else:
            between += _between(data[done:])
        at, quotes = at + len(data), quotes + more
        if last:
            if depth:
                found(begin, b"".join(held), False, opens)
            found(at, None, False, False, layout_states(bytes(between)))
            held = None
        yield pa.RecordBatch.from_pylist(rows, _CUT)


def _between(data: bytes) -> bytes:
    """The text between two objects without white space; anything but array signs breaks the layout."""
    signs = data.translate(None, b" \t\r\n")
    return signs if not signs.strip(b"[],") else b"!"


def sliced_objects(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``(file, start, document, error)`` for every object of sliced files, and for every broken layout.

    ``rows`` are ``(file, slice, file_size, value)``, in the order of the file within each slice;
    each value lost a closing brace behind it, but for the end of a file.
    """
    counted = staged(rows.mapInArrow(_count, "file string, slice long, file_size long, bytes long, quotes long, "
                                             "outside long, inside long"), "json-slices")
    earlier = Window.partitionBy("file").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"_{name}": F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("bytes", "quotes")}
    opened = F.when(F.col("_quotes") % 2 == 0, F.col("outside")).otherwise(F.col("inside"))
    slices = (counted.withColumns(before).withColumn("_opened", opened)
              .select("file", "slice", F.col("_bytes").alias("begin"), F.col("_quotes").alias("quotes"),
                      F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("depth"),
                      (F.col("_bytes") + F.col("bytes") > F.col("file_size")).alias("unclosed")))
    # Slices are few: Spark's driver lists them all to plan the read.
    cut = staged(rows.drop("file_size").join(F.broadcast(slices), ["file", "slice"]).mapInArrow(
        _cut, "file string, slice long, start long, document binary, whole boolean, opens boolean, states array<int>"), "json-cut")

    # Parts begin and end at braces, so each is valid text.  Those of an oversized object are not gathered.
    parts = cut.where("document is not null and not whole")
    upto = Window.partitionBy("file").orderBy("start", "slice")
    part = F.when(F.octet_length("document") <= max_bytes, F.struct("start", "document"))
    joined = (parts.withColumn("_object", F.sum(F.col("opens").cast("int")).over(upto)).groupBy("file", "_object")
              .agg(F.min("start").alias("start"), F.sum(F.octet_length("document")).alias("_bytes"),
                   F.array_sort(F.collect_list(part)).alias("_parts"))
              .select("file", "start", "_bytes", F.encode(F.array_join(
                  F.transform("_parts", lambda x: x["document"].cast("string")), ""), "UTF-8").alias("document")))
    objects = (cut.where("whole").select("file", "start", F.octet_length("document").alias("_bytes"), "document")
               .unionByName(joined))
    error = (F.when(F.col("_bytes") > max_bytes, F.lit(f"an object above {max_bytes} bytes"))
             .when(~one_object(F.col("document")), F.lit("no complete JSON object")))
    judged = objects.select("file", "start", F.col("document").cast("string").alias("document"), error.alias("error"))

    states = cut.where("states is not null").groupBy("file").agg(F.array_sort(F.collect_list(F.struct("slice", "states"))).alias("_all"))
    end = F.aggregate("_all", F.lit(0), lambda state, one: F.when(state < 0, state).otherwise(F.get(one["states"], state)))
    layout = F.lit("text that is no sequence of JSON objects or arrays of them")
    return judged.unionByName(states.where(end != 0).select("file", layout.alias("error")), allowMissingColumns=True)


def file_objects(spark: SparkSession, path: str, max_bytes: int = NESTED_MAX_BYTES) -> DataFrame:
    """``(file, start, document)`` for every top-level object of the uncompressed UTF-8 files at ``path``.

    ``start`` is the place of the object's first byte in its file and ``document`` its exact
    text.  A file that is not a sequence of complete objects and arrays of objects, or holds
    an object above ``max_bytes``, ends the job with an error that names the place.
    """
    about = F.col("_metadata")
    rows = (spark.read.option("lineSep", "}").text(path)
            .select(about["file_path"].alias("file"), about["file_block_start"].alias("slice"),
                    about["file_size"].alias("file_size"), F.col("value").cast("binary").alias("value")))
    found = staged(sliced_objects(rows, max_bytes), "json-objects")
    wrong = found.where("error is not null").orderBy("file", F.col("start").asc_nulls_last()).first()
    if wrong:
        place = "" if wrong["start"] is None else f" at byte {wrong['start']}"
        raise ValueError(f"{wrong['file']} holds {wrong['error']}{place}")
    return found.drop("error")
