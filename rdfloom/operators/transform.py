"""User transforms: fields derived from a source row before mapping.

A transform is a named column expression over the record's fields.  It runs
as part of the same projection as the mapping, so rules can name the new
field like any column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.functions.text import trimmed

_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_value(c: Column) -> Column:
    """A measured value's number: trimmed, one decimal comma read as a point, and
    then a plain decimal (sign and exponent allowed) as a double; else NULL."""
    t = F.regexp_replace(trimmed(c), r"^([^,]*),", "$1.")
    return F.when(t.rlike(_PLAIN_NUMBER), t.cast("double"))


def with_transforms(df: DataFrame, transforms: dict[str, Callable[[DataFrame], Column]]) -> DataFrame:
    """Add each derived field (name -> function of the frame giving a column)."""
    return df.withColumns({name: fn(df) for name, fn in transforms.items()})


def value_num(df: DataFrame) -> Column:
    """The VALUE_NUM field of a PKDATA row."""
    return numeric_value(F.col("value"))


def clean_value(df: DataFrame) -> Column:
    """A PKDATA row's value as a finite number; NULL if it is none."""
    number = value_num(df)
    return F.when(F.abs(number) < float("inf"), number)


def clean_unit(df: DataFrame) -> Column:
    """A PKDATA row's unit in lower case, without white space around it."""
    return F.lower(trimmed(F.col("unit")))
