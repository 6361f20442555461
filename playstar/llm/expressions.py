"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), body)[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def accumulate(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, add_shifted)

    return bind(values, accumulate)


def count_distinct(items: Column, key: Callable[[Column], Column]) -> Column:
    """Count the distinct values of ``key`` over the elements of an array."""
    return size(array_distinct(transform(items, key)))
