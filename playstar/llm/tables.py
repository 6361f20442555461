"""Read corpus tables from a data directory, where each is stored as ``<name>.parquet``.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``quality`` and ``toxic`` (0 or 1) for a
subset of ``doc_id`` values; ``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``
and ``url``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.sources import files


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))
