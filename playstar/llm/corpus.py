"""Shared Spark helpers for the operators: document keys, derived columns and materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from playstar.llm.text import chunk_slices
from playstar.session import lent_settings
from playstar.sources import files
from playstar.sources.scratch import materialize, create_scratch_dir

DOCUMENT_KEY = ["doc_id", "text_hash"]

# Make Spark delete an action's shuffle files as soon as the action finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Parquet options for large, high-cardinality values.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select :data:`DOCUMENT_KEY` and ``text``. The hash distinguishes rows that share an id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, xxhash64("text").alias("text_hash"), col("text").alias("text")
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, **columns: Callable[[Column], Column]
) -> DataFrame:
    """Add columns to ``docs`` by left-joining ``results`` (at most one row per document key).

    Each function in ``columns`` receives the document's result struct, or null if it has none.
    """
    id_col, doc_hash_col, result_hash_col, result_col = (
        unique_column_name(docs, base_name) for base_name in "abcd"
    )
    packed = results.select(*DOCUMENT_KEY, struct("*")).toDF(
        id_col, result_hash_col, result_col
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        col(doc_hash_col) == col(result_hash_col)
    )
    joined = docs.withColumn(doc_hash_col, xxhash64("text")).join(
        packed, join_condition, "left"
    )
    enriched = joined.withColumns(
        {name: build_column(col(result_col)) for name, build_column in columns.items()}
    )
    return enriched.drop(id_col, doc_hash_col, result_hash_col, result_col)


def with_arrow_columns(
    frame: DataFrame,
    input_col: str,
    compute: Callable[..., dict],
    schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` in an Arrow UDF.

    ``compute`` receives a size-bounded chunk of ``input_col`` as an Arrow array, followed by the
    matching chunks of ``extra_cols``, and returns the new columns keyed by name.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunk_slices(columns[0]):
                computed = compute(*(column[chunk] for column in columns))
                yield pa.record_batch(computed).to_struct_array()
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # The optimizer would inline a deterministic UDF into every filter or function that uses it.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(frame, "computed")
    fields = {name: col(result_col)[name] for name in compute_udf.returnType.names}
    computed = frame.withColumn(result_col, compute_udf(struct(input_col, *extra_cols)))
    return computed.withColumns(fields).drop(result_col)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, limit: int
) -> DataFrame:
    """Return ``text_hash``, ``text`` and ``label`` for the ``limit`` lowest-hashing labelled ids.

    Null labels are ignored and texts are deduplicated. Conflicting labels resolve to the maximum.
    The limit also bounds the size of the broadcast.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", column]).groupBy("doc_id")
    sampled_labels = labels_by_doc.agg(F.max(column).cast("int").alias("label"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(limit)
    examples = (
        select_keyed_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text_hash")
    )
    return examples.agg(F.min("text").alias("text"), F.max("label").alias("label"))


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``frame``."""
    existing_names = {name.lower() for name in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def store(frame: DataFrame, **parquet_options: str) -> DataFrame:
    """Materialize ``frame`` in the shared scratch directory and clean up its shuffle files."""
    with lent_settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(frame, **parquet_options)


@contextmanager
def bucketed(
    frame: DataFrame, buckets: int, column: str, order: str | None = None
) -> Iterator[DataFrame]:
    """Yield ``frame`` as a temporary bucketed table, so joins on ``column`` do not shuffle it.

    To get one file per bucket, ``frame`` should already have ``buckets`` partitions by ``column``.
    If ``order`` is given, files are sorted by that column so range scans on it can skip data.
    """
    spark = frame.sparkSession
    table_name = f"playstar_buckets_{uuid.uuid4().hex}"
    scratch_dir = create_scratch_dir(spark, "buckets")
    try:
        with lent_settings(spark, SHUFFLE_CLEANUP_CONF):
            writer = frame.write.bucketBy(buckets, column)
            writer = writer.sortBy(order) if order else writer
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(spark, scratch_dir),
                **COMPACT_PARQUET_OPTIONS,
            )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        files.remove_temporary(spark, scratch_dir)
