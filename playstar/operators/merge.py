"""Merge new rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, isnull, lit, struct, when

from playstar.functions.rows import ascending
from playstar.operators.ranking import first_per_group


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one incoming row for each key missing from ``existing``, using null-safe equality.

    Among duplicates, the first row in ascending order is kept. Existing keys are unioned with the
    incoming rows and always rank first, so deduplication and the anti join share one shuffle, with
    duplicates dropped map-side.
    """
    existing_keys = existing.select(*keys, lit(True).alias("_is_stored"))
    combined = incoming.unionByName(existing_keys, allowMissingColumns=True)
    value_columns = [column for column in incoming.columns if column not in keys]
    if value_columns:
        deduplicated = first_per_group(
            combined, keys, ascending("_is_stored", *value_columns)
        )
    else:
        deduplicated = combined.groupBy(*keys).agg(
            F.max("_is_stored").alias("_is_stored")
        )
    return deduplicated.filter(isnull("_is_stored")).select(incoming.columns)


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on ``keys``, which must be unique on each side."""
    combined = existing.withColumn("_age", lit(1)).unionByName(
        incoming.withColumn("_age", lit(0))
    )
    return first_per_group(combined, keys, [asc("_age")]).drop("_age")


def label_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Add an ``action`` column to ``after``: 'inserted', 'updated' or 'unchanged'."""
    row = struct(*after.columns)
    action = (
        when(isnull("_before"), "inserted")
        .when(col("_before") == row, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, row.alias("_before")), key, "left")
    return joined.select(*after.columns, action.alias("action"))
