"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes, by estimate, of a table that joins may send to every executor.
BROADCAST_BYTES = 32 << 20
#: Estimated bytes of a narrow row and of an element of an array in it.
ROW_BYTES, ELEMENT_BYTES = 64, 40


def small_side(df: DataFrame, *arrays: str) -> DataFrame:
    """``df`` marked for broadcasting if its rows and the elements of ``arrays`` are few enough.

    Larger tables stay as they are and are joined by a shuffle.
    Meant for staged tables of narrow rows, as the estimate reads them.
    """
    elements = sum((F.greatest(F.size(a), F.lit(0)) for a in arrays), F.lit(0))
    size = df.agg(F.sum(ROW_BYTES + ELEMENT_BYTES * elements)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
