"""Distributed sort of the positions in large, block-partitioned arrays.

This is the sample sort used by :mod:`playstar.llm.suffix_array`. The overhead of one row per
position would far exceed its few bytes of data, so each block sends one packed array per key range.
Ranges are processed in waves to bound the shuffle data on disk at any time. Results are bucketed
by block, so the next step can join them to their block without a shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstar.llm.arrays import (
    to_binary_array,
    encode_sort_keys,
    from_binary_array,
    group_by,
    pack_leading_columns,
    lexsort_rows,
)
from playstar.llm.corpus import COMPACT_PARQUET_OPTIONS, SHUFFLE_CLEANUP_CONF
from playstar.session import lent_settings
from playstar.sources import files, scratch

_SAMPLES_PER_RANGE = 100
_SAMPLED_BLOCKS = 12
_RANGES_PER_SAMPLED_BLOCK = 100


@dataclass(frozen=True)
class SortLimits:
    """Limits on the positions sorted per task and the bytes shuffled per wave."""

    range_size: int
    wave_bytes: int


@dataclass(frozen=True)
class SortEntries:
    """Positions in one block that are compared with the splitters using the same sort ``keys``.

    ``fields`` holds unsigned arrays of equal length, including the keys and ``offset``. The
    ``wanted`` mask selects the entries to sort. ``extras`` computes more expensive fields, only
    for the offsets in the current wave.
    """

    keys: Sequence[str]
    fields: dict[str, np.ndarray]
    wanted: np.ndarray | bool = True
    extras: Callable[[np.ndarray], dict[str, np.ndarray]] = lambda offsets: {}

    def records(self, indices: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Return the entries at ``indices`` as a structured array, including the extra fields."""
        records = np.empty(len(indices), dtype)
        for name, values in self.fields.items():
            records[name] = values[indices]
        for name, values in self.extras(records["offset"].astype(np.intp)).items():
            records[name] = values
        return records


class BlockTable:
    """A scratch table in shared storage, bucketed by a zero-based ``block`` column."""

    def __init__(self, spark: SparkSession, num_blocks: int, num_buckets: int) -> None:
        self.spark = spark
        self.blocks = num_blocks
        self.buckets = num_buckets
        self._name = f"playstar_blocks_{uuid.uuid4().hex}"
        self._folder = scratch.create_scratch_dir(spark, "blocks")

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one new file per bucket."""
        location = files.qualify_path(self.spark, self._folder)
        writer = df.repartition(self.buckets, "block").write.bucketBy(
            self.buckets, "block"
        )
        with lent_settings(self.spark, SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(
                self._name,
                "parquet",
                "append",
                path=location,
                **COMPACT_PARQUET_OPTIONS,
            )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.spark.table(self._name)

    def drop(self) -> None:
        """Drop the table and delete its directory."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        files.remove_temporary(self.spark, self._folder)


def map_blocks(
    sources: Sequence[DataFrame], func: Callable[..., dict], schema: str
) -> DataFrame:
    """Group one or two DataFrames by block and apply ``func``, which returns the output columns."""
    first, *others = (source.groupBy("block") for source in sources)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda a, b: pa.table(func(a, b)), schema
        )
    return first.applyInArrow(lambda table: pa.table(func(table)), schema)


def sort_in_waves(
    sources: Sequence[DataFrame],
    num_blocks: int,
    build_entries: Callable[..., list[SortEntries]],
    dtype: np.dtype,
    num_entries: int,
    limits: SortLimits,
    reduce_range: Callable[[pa.Table, np.ndarray, np.ndarray], dict],
    schema: str,
) -> Iterator[DataFrame]:
    """Range-partition about ``num_entries`` entries and yield one result DataFrame per wave.

    ``build_entries`` returns a block's entry groups; splitters are sampled from the first group.
    ``reduce_range`` computes a range's result from its messages (``block`` and ``range``), its
    records, and each message's offsets into the records. Ranges are numbered in key order. An
    odd-numbered range holds only keys equal to a splitter and is spread across one task per
    occurrence of that splitter, so hot keys do not cause skew.
    """
    num_waves = max(1, math.ceil(num_entries * dtype.itemsize / limits.wave_bytes))
    tasks_per_wave = max(1, math.ceil(num_entries / num_waves / limits.range_size))
    splitters = _sample_splitters(
        sources,
        num_blocks,
        build_entries,
        dtype,
        num_entries,
        num_waves * tasks_per_wave,
    )

    def reduce_messages(messages: pa.Table) -> pa.Table:
        return pa.table(
            reduce_range(messages, *from_binary_array(messages["records"], dtype))
        )

    def run_wave(tasks: range) -> DataFrame:
        def build_messages(*tables: pa.Table) -> dict:
            return _build_shuffle_messages(
                tables[0]["block"][0].as_py(), build_entries(*tables), splitters, tasks
            )

        messages = map_blocks(
            sources, build_messages, "task int, range long, block long, records binary"
        )
        by_range = messages.repartitionById(len(tasks), "task").groupBy("task", "range")
        return by_range.applyInArrow(reduce_messages, schema)

    for wave in range(num_waves):
        yield run_wave(range(wave * tasks_per_wave, (wave + 1) * tasks_per_wave))


def pack_offsets(offsets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each message's offsets for better compression."""
    deltas = np.diff(offsets, prepend=np.uint32(0))
    deltas[bounds[:-1]] = offsets[bounds[:-1]]
    return to_binary_array(deltas, bounds)


def unpack_offsets(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_offsets` into one concatenated array of offsets."""
    deltas, bounds = from_binary_array(packed, np.uint32)
    deltas = deltas.copy()
    deltas[bounds[1:-1]] -= np.add.reduceat(deltas, bounds[:-1], dtype=np.uint32)[:-1]
    return np.cumsum(deltas, dtype=np.uint32)


def _sample_splitters(
    sources: Sequence[DataFrame],
    num_blocks: int,
    build_entries: Callable[..., list[SortEntries]],
    dtype: np.dtype,
    num_entries: int,
    num_tasks: int,
) -> np.ndarray:
    """Select ``num_tasks - 1`` evenly spaced splitters from a sample of fixed size per task.

    Strings are assigned to blocks at random, so the first few blocks are representative.
    """
    if num_tasks == 1:
        return np.zeros(0, dtype)
    num_sampled_blocks = min(
        num_blocks, _SAMPLED_BLOCKS + num_tasks // _RANGES_PER_SAMPLED_BLOCK
    )

    def sample_block(*tables: pa.Table) -> dict:
        entry_groups = build_entries(*tables)
        entries = entry_groups[0]
        rng = np.random.default_rng(tables[0]["block"][0].as_py())
        eligible = np.flatnonzero(
            np.broadcast_to(entries.wanted, len(entries.fields["offset"]))
        )
        rate = min(
            1.0,
            len(entry_groups)
            * num_tasks
            * _SAMPLES_PER_RANGE
            * num_blocks
            / num_sampled_blocks
            / num_entries,
        )
        indices = rng.choice(eligible, rng.binomial(len(eligible), rate))
        return {
            "keys": [list(entries.keys)],
            "records": [entries.records(indices, dtype).tobytes()],
        }

    sampled_sources = [
        source.filter(col("block") < num_sampled_blocks) for source in sources
    ]
    samples = map_blocks(
        sampled_sources, sample_block, "keys array<string>, records binary"
    ).toArrow()
    records = np.frombuffer(b"".join(samples["records"].to_pylist()), dtype)
    if len(records) == 0:
        return records
    order, _ = lexsort_rows([records[key] for key in samples["keys"][0].as_py()])
    return records[order[np.arange(1, num_tasks) * len(order) // num_tasks]]


def _build_shuffle_messages(
    block_id: int, entry_groups: list[SortEntries], splitters: np.ndarray, tasks: range
) -> dict:
    """Pack a block's records by key range for the tasks in one wave."""
    parts = []
    for entries in entry_groups:
        order, is_new = lexsort_rows([splitters[key] for key in entries.keys])
        bounds = [splitters[key][order] for key in entries.keys]
        task_by_range = _assign_ranges_to_tasks(is_new, block_id)
        is_in_wave = (task_by_range >= tasks.start) & (task_by_range < tasks.stop)

        # Prefilter on the leading key to exclude most entries that belong to other waves.
        leading_key = entries.fields[entries.keys[0]]
        leading_bounds = np.concatenate(
            [[0], bounds[0], [leading_key.max(initial=0)]]
        ).astype(leading_key.dtype)
        low, high = leading_bounds[
            np.minimum([tasks.start, tasks.stop], len(leading_bounds) - 1)
        ]
        candidates = np.flatnonzero(
            (leading_key >= low) & (leading_key <= high) & entries.wanted
        )
        range_ids = _range_index(
            [entries.fields[key][candidates] for key in entries.keys], bounds
        )
        is_selected = is_in_wave[range_ids]
        order, range_ids, offsets = group_by(range_ids[is_selected])
        records = entries.records(candidates[is_selected][order], splitters.dtype)
        parts.append(
            (
                task_by_range[range_ids] - tasks.start,
                range_ids,
                to_binary_array(records, offsets),
            )
        )
    task_ids, range_ids, records = zip(*parts)
    return {
        "task": np.concatenate(task_ids).astype(np.int32),
        "range": np.concatenate(range_ids),
        "block": np.full(sum(map(len, range_ids)), block_id),
        "records": pa.chunked_array(records),
    }


def _assign_ranges_to_tasks(is_new_splitter: np.ndarray, block_id: int) -> np.ndarray:
    run_starts = np.flatnonzero(is_new_splitter)
    task_ids = np.arange(2 * len(is_new_splitter) + 1) // 2
    task_ids[2 * run_starts + 1] += block_id % np.diff(
        run_starts, append=len(is_new_splitter)
    )
    return task_ids


def _range_index(keys: list[np.ndarray], bounds: list[np.ndarray]) -> np.ndarray:
    """Return each key's range id: twice the count of smaller splitters, plus 1 if any equals it."""
    if len(bounds[0]) == 0:
        return np.zeros(len(keys[0]), np.int64)
    (prefix_keys, splitter_keys), _ = pack_leading_columns(keys, bounds)
    num_below = np.searchsorted(splitter_keys, prefix_keys)
    tied = np.flatnonzero(splitter_keys.take(num_below, mode="clip") == prefix_keys)
    full_keys, splitter_keys = encode_sort_keys([key[tied] for key in keys], bounds)
    range_ids = 2 * num_below
    num_below = np.searchsorted(splitter_keys, full_keys)
    range_ids[tied] = 2 * num_below + (
        splitter_keys.take(num_below, mode="clip") == full_keys
    )
    return range_ids
