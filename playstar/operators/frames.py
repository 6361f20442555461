"""General-purpose DataFrame utilities."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame, which also gives Spark its size, and unpersist it on exit."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(frame: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    setting = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the size estimate shown by ``explain('cost')``, derived from input file sizes.

    No public API exposes this value. If the plan is inaccessible, as on Spark Connect, return
    ``sys.maxsize`` so that callers choose plans that are safe at any size.
    """
    if not hasattr(frame, "_jdf"):
        return sys.maxsize
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """True if Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(frame) <= broadcast_limit(frame)
