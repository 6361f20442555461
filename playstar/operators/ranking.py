"""Select the top N rows per group and the most frequent values of a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark plans this as a group limit on both sides of the shuffle: each task emits at most ``n``
    rows per group, so a heavily skewed group is as cheap as any other.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(df, keys, order, 1).drop("position")


def most_frequent(df: DataFrame, column: str, n: int) -> Column:
    """Return the column's ``n`` most frequent values as a literal array, most frequent first."""
    value_counts = df.groupBy(column).count().orderBy(desc("count"), column)
    return lit([value for value, _ in value_counts.take(n)])
