"""Array expressions that take time in proportion to the array, not to its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def distinct_structs(items: Column) -> Column:
    """Distinct elements in first-seen order.

    ``array_distinct`` compares every pair of structs; this sorts them instead.
    """
    numbered = F.transform(items, lambda x, i: F.struct(x.alias("x"), i.alias("i")))
    first = let(F.array_sort(numbered), lambda a: F.filter(
        a, lambda e, i: (i == 0) | ~F.get(a, i - 1)["x"].eqNullSafe(e["x"])))
    in_order = F.array_sort(F.transform(first, lambda e: F.struct(e["i"].alias("i"), e["x"].alias("x"))))
    return F.transform(in_order, lambda e: e["x"])


def grouped_by(items: Column, field: str) -> Column:
    """``array<struct<key, items>>`` of structs whose first field is ``field``, all sorted."""
    def groups(a: Column) -> Column:
        places = F.when(F.size(a) > 0, F.sequence(F.lit(0), F.size(a) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | ~F.get(a, i - 1)[field].eqNullSafe(F.get(a, i)[field]))
        return let(starts, lambda s: F.transform(s, lambda at, j: F.struct(
            F.get(a, at)[field].alias("key"),
            F.slice(a, at + 1, F.coalesce(F.get(s, j + 1), F.size(a)) - at).alias("items"))))

    return let(F.array_sort(items), groups)
