"""Expressions over multiple columns of a row."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)


def ascending(*columns: str) -> list[Column]:
    """Return the library's standard tie-breaking order: ascending by code point, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return all_of(isnotnull(column) for column in columns)


def null_safe_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, reflects which columns are null."""
    return xxhash64(lit(seed), *columns, *(isnull(column) for column in columns))


def bit(position: Column) -> Column:
    """Return a bigint mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def named_struct(**fields: Column | str | int) -> Column:
    """Build a struct of named fields. Plain Python values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
