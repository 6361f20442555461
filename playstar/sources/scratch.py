"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Data written there survives executor loss, so recovery re-reads it instead of recomputing it.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playstar.session import lent_settings
from playstar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Concurrent output writers let a task skip sorting its rows by the partition columns.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = files.make_temporary_folder(
            spark, f"file://{tempfile.gettempdir()}", "playstar"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is deleted on application exit."""
    return files.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"playstar-{purpose}"
    )


def materialize(
    frame: DataFrame, *, split_by: Sequence[str] | None = None, **parquet_options: str
) -> DataFrame:
    """Write ``frame`` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate
    size statistics. Downstream reads benefit from column pruning. ``split_by`` lists
    low-cardinality columns to partition by, enabling partition pruning for filters on them.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark, "stage")
    location = files.join_path(scratch_dir, "rows")
    with lent_settings(spark, _PARTITIONED_WRITE_SETTINGS if split_by else {}):
        frame.write.options(**parquet_options).parquet(location, partitionBy=split_by)
    materialized = spark.read.schema(frame.schema).parquet(location)
    _MATERIALIZED_DIRS[materialized] = scratch_dir
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete the scratch files backing DataFrames returned by :func:`materialize`.

    They must no longer be in use. Any other DataFrame is ignored.
    """
    for frame in frames:
        if scratch_dir := _MATERIALIZED_DIRS.pop(frame, None):
            files.remove_temporary(frame.sparkSession, scratch_dir)
