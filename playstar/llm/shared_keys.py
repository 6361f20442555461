"""Find records whose key is shared by multiple owners, across a large number of small records.

Most fingerprints in a corpus are unique, and shuffling them as rows would cost many times their
size. They are shuffled as packed arrays instead, one binary value per mapper and reducer pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playstar.llm.arrays import (
    to_binary_array,
    from_binary_array,
    group_by,
    mix64,
    find_duplicate_candidates,
    lexsort_rows,
    is_run_start,
)
from playstar.operators.frames import get_shuffle_partitions

_RECORDS_PER_TASK = 1_000_000
_RECORDS_PER_BATCH = 250_000
_LARGE_BUCKET_THRESHOLD = 16
_TIE_BREAKING_BITS = 24


def shared_records(
    frame: DataFrame,
    extract: Callable[[pa.RecordBatch], Iterable[dict[str, np.ndarray]]],
    layout: list[tuple[str, str]],
    expected: int,
    report: Callable[[np.ndarray], dict | pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to records whose key has multiple owners and return rows of ``schema``.

    ``extract`` converts a batch of ``frame`` to the fields in ``layout``, which must include a
    uniformly hashed ``key`` and an ``owner``. The ``expected`` record count determines the number
    of partitions. A key that occurs many times under a single owner may be a false positive.

    To avoid skew, a mapper that already knows a key is shared sends one representative record to
    the key's partition and salts the rest. Task retries must partition records identically, so
    ``frame`` must have a deterministic row order, as a file scan does.
    ``report`` receives all records for a key in one call, unless one of them has ``is_shared`` set.
    """
    dtype = np.dtype([*layout, ("is_shared", "?")])
    n_partitions = max(
        get_shuffle_partitions(frame), math.ceil(expected / _RECORDS_PER_TASK)
    )

    def partition_records(chunks: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        records = np.zeros(sum(len(chunk["key"]) for chunk in chunks), dtype)
        for name, _ in layout:
            records[name] = np.concatenate([chunk[name] for chunk in chunks])
        records["is_shared"], is_representative = _find_shared_keys(records)
        needs_salt = records["is_shared"] & ~is_representative
        partition_keys = records["key"].astype(np.uint64)
        partition_keys[needs_salt] += mix64(np.flatnonzero(needs_salt))
        order, partition_ids, offsets = group_by(
            (partition_keys % n_partitions).astype(np.int32)
        )
        return pa.record_batch(
            {
                "task": partition_ids,
                "records": to_binary_array(records.take(order), offsets),
            }
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for chunk in (chunk for batch in batches for chunk in extract(batch)):
            buffer.append(chunk)
            if (n_buffered := n_buffered + len(chunk["key"])) >= _RECORDS_PER_BATCH:
                yield partition_records(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield partition_records(buffer)

    def reduce_partition(messages: pa.Table) -> pa.Table:
        records, _ = from_binary_array(messages["records"], dtype)
        return pa.table(report(records.compress(_find_shared_keys(records)[0])))

    messages = frame.mapInArrow(map_batches, "task int, records binary")
    return (
        messages.repartitionById(n_partitions, "task")
        .groupBy("task")
        .applyInArrow(reduce_partition, schema)
    )


def _find_shared_keys(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for records locally known to share a key and for one representative per key."""
    is_shared = records["is_shared"].copy()
    is_representative = np.ones(len(records), bool)
    candidates = find_duplicate_candidates(records["key"])
    keys = records["key"][candidates].astype(np.uint64)
    order, is_first = lexsort_rows([keys >> _TIE_BREAKING_BITS, keys])
    order = candidates[order]
    group_ids = np.cumsum(is_first) - 1
    implies_shared = is_shared[order] | (
        is_run_start(records["owner"][order]) & ~is_first
    )
    is_group_shared = np.bincount(group_ids) >= _LARGE_BUCKET_THRESHOLD
    is_group_shared[group_ids[implies_shared]] = True
    is_shared[order], is_representative[order] = is_group_shared[group_ids], is_first
    return is_shared, is_representative
