"""File source for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.playstar.stream.maxBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size to limit reprocessing after a restart."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)
