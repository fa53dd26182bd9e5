"""Framing raw JSON text into top-level objects.

Spark's JSON reader keeps only the first of several back-to-back objects.
:func:`split_objects` cuts a text into the exact source text of each top-level
object, whatever the layout (one per line, pretty-printed, back to back, or
elements of a top-level array).  It runs inside an Arrow-batched pandas UDF, one
text at a time, on the executors that already hold the rows.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = re.compile(r"[ \t\n\r]*")

MALFORMED = "malformed"

FRAME_TYPE = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("objects", T.ArrayType(T.StringType())),
])


def _skip_ws(text: str, i: int) -> int:
    return _WS.match(text, i).end()


def _no_constant(name: str) -> None:
    """``NaN`` and the infinities are no JSON."""
    raise ValueError(name)


def _decoder() -> json.JSONDecoder:
    """A strict decoder that takes numbers of any length, as text."""
    return json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def _object_at(decoder: json.JSONDecoder, text: str, i: int) -> int:
    """End index of the JSON object starting at ``i``; raises ValueError otherwise."""
    if text[i] != "{":
        raise ValueError("not an object")
    obj, end = decoder.raw_decode(text, i)
    if not isinstance(obj, dict):
        raise ValueError("not an object")
    return end


def split_objects(text: str | None) -> tuple[str | None, list[str]]:
    """Return ``(error, objects)``: the exact text of each top-level object.

    ``error`` is ``"malformed"`` when the text is not a sequence of complete
    JSON objects or arrays of objects; white space between them is ignored.
    Text nested too deep for the decoder (some ten thousand levels) counts as malformed.
    """
    if text is None:
        return None, []
    decoder = _decoder()
    out: list[str] = []
    n = len(text)
    i = _skip_ws(text, 0)
    try:
        while i < n:
            ch = text[i]
            if ch == "{":
                end = _object_at(decoder, text, i)
                out.append(text[i:end])
                i = _skip_ws(text, end)
            elif ch == "[":
                i = _skip_ws(text, i + 1)
                if i < n and text[i] == "]":
                    i = _skip_ws(text, i + 1)
                    continue
                while True:
                    if i >= n:
                        raise ValueError("unterminated array")
                    end = _object_at(decoder, text, i)
                    out.append(text[i:end])
                    i = _skip_ws(text, end)
                    if i < n and text[i] == ",":
                        i = _skip_ws(text, i + 1)
                        continue
                    if i < n and text[i] == "]":
                        i = _skip_ws(text, i + 1)
                        break
                    raise ValueError("bad array separator")
            else:
                raise ValueError("unexpected text")
    except (ValueError, IndexError, RecursionError):
        return MALFORMED, []
    return None, out


@F.pandas_udf(T.BooleanType())
def one_object(texts: pd.Series) -> pd.Series:
    """Whether UTF-8 bytes are exactly one complete JSON object."""
    decoder = _decoder()

    def check(data: bytes) -> bool:
        try:
            text = data.decode()
            return _object_at(decoder, text, 0) == len(text)
        except (ValueError, IndexError, RecursionError):
            return False

    return texts.map(check).astype(bool)


@F.pandas_udf(FRAME_TYPE)
def frame_json(texts: pd.Series) -> pd.DataFrame:
    """Column form of :func:`split_objects`: ``struct<error, objects>``."""
    errors, objects = [], []
    for t in texts:
        e, objs = split_objects(t)
        errors.append(e)
        objects.append(objs)
    return pd.DataFrame({"error": errors, "objects": objects})
