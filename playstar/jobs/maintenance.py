"""Warehouse maintenance: data repair, export and small-file compaction."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, map_from_arrays

from playstar.concurrency import map_concurrently
from playstar.functions import utc
from playstar.jobs import layout
from playstar.jobs.build import write_plain_parquet
from playstar.operators.frames import union_all
from playstar.plans.quality import row_counts
from playstar.plans.repair import repair_table
from playstar.schemas import STAR
from playstar.sources import files
from playstar.sources.warehouse import Snapshot, Warehouse, get_partition_month

TARGET_FILE_BYTES = 128 * 1024**2
SMALL_FILE_BYTES = 32 * 1024**2

logger = logging.getLogger(__name__)


def repair_star(warehouse: Warehouse) -> DataFrame:
    """Repair all five tables and return ``rows_before`` and ``rows_after`` for each."""
    with warehouse.load() as load:
        before = {name: load.read(name) for name in STAR}

        def repair(name: str) -> None:
            layout.replace_table(load, name, repair_table(name, before))

        map_concurrently(warehouse.spark, repair, STAR)
    after = {name: load.read(name) for name in STAR}
    return row_counts(before, "rows_before").join(
        row_counts(after, "rows_after"), "table_name"
    )


def export_star(warehouse: Warehouse, folder: str) -> None:
    """Export the five tables as plain Parquet under ``<folder>/<table>`` for external tools.

    All tables are read from the same snapshot and overwrite any earlier export.
    """
    spark = warehouse.spark
    if files.qualify_path(spark, folder) == files.qualify_path(spark, warehouse.root):
        raise ValueError("A warehouse cannot be copied onto itself.")
    write_plain_parquet(warehouse.read_together(STAR), Warehouse(spark, folder))


def compact_star(warehouse: Warehouse) -> DataFrame:
    """Compact small files in the five tables, skipping month partitions that have none.

    Each compaction commits as a separate load, so an interruption never loses or duplicates rows,
    and a second run is a no-op. Replaced files are deleted only in this run's temporary warehouses.
    Otherwise they are logged and retained, and :meth:`Snapshot.unused_locations` lists them.

    Returns each table's ``row_count``, ``files_before``, ``files_after`` and ``bytes_after``. File
    statistics cover all of the table's files in storage, including unused ones.
    """
    spark = warehouse.spark

    def get_file_sizes(name: str) -> dict[str, int]:
        data_dir = files.join_path(warehouse.root, "data", name)
        plain_dir = files.join_path(warehouse.root, name)
        in_use = warehouse.snapshot().locations(name)
        paths = {
            data_dir,
            plain_dir,
            *(path for path in in_use if not path.startswith(data_dir)),
        }
        return {
            file: size
            for path in paths
            for file, size in files.list_data_files(spark, path).items()
        }

    def compact_table(name: str) -> list[int]:
        files_before = get_file_sizes(name)
        while dir_sizes := _find_folders_to_compact(warehouse.snapshot(), name):
            _compact_folders(warehouse, name, dir_sizes)
        files_after = get_file_sizes(name)
        return [len(files_before), len(files_after), sum(files_after.values())]

    stats = array(*map(lit, map_concurrently(spark, compact_table, STAR))).cast(
        "array<array<long>>"
    )
    table_stats = map_from_arrays(lit(list(STAR)), stats)[col("table_name")]
    stat_columns = ["files_before", "files_after", "bytes_after"]
    counts = row_counts(warehouse.read_together(STAR))
    return counts.withColumns(
        {name: table_stats[i] for i, name in enumerate(stat_columns)}
    )


def compact(warehouse: Warehouse, name: str, order: Sequence[str] = ()) -> None:
    """Rewrite a table to compact the small files left by appends, without changing its rows.

    Sorting by ``order`` lets filters on its first column skip most files. The fact table and time
    dimension are partitioned by month and sorted by ``start_time`` by default.
    """
    if name in layout.MONTH_PARTITIONED_TABLES and not order:
        order = ["start_time"]
    with warehouse.load() as load:
        rows = load.read(name)
        partition_by = (
            load.tables[name].partition_column if name in load.tables else None
        )
        partition_cols = [partition_by] if partition_by else []
        compacted = (
            rows.orderBy(*partition_cols, *order)
            if order
            else rows.hint("rebalance", *partition_cols)
        )
        if name in layout.MONTH_PARTITIONED_TABLES:
            layout.replace_table(load, name, compacted)
        else:
            load.replace(name, compacted, partition_by)


def _find_folders_to_compact(snapshot: Snapshot, name: str) -> dict[str, int]:
    """Return the size in bytes of each directory to compact, allowing one small file per month."""
    sizes_by_dir = {
        path: list(files.list_data_files(snapshot.spark, path).values())
        for path in snapshot.locations(name)
    }
    by_month: dict[str | None, list[int]] = {}
    for location, sizes in sizes_by_dir.items():
        by_month.setdefault(get_partition_month(location), []).extend(sizes)
    all_sizes = [size for sizes in sizes_by_dir.values() for size in sizes]
    if len(all_sizes) <= max(
        1, sum(all_sizes) // SMALL_FILE_BYTES + len(by_month.keys() - {None})
    ):
        return {}

    def needs_compaction(month: str | None) -> bool:
        sizes = by_month[month]
        return month is None or len(sizes) > max(1, sum(sizes) / SMALL_FILE_BYTES)

    return {
        path: sum(sizes)
        for path, sizes in sizes_by_dir.items()
        if needs_compaction(get_partition_month(path))
    }


def _compact_folders(warehouse: Warehouse, name: str, sizes: dict[str, int]) -> None:
    spark, size = warehouse.spark, sum(sizes.values())
    with warehouse.load() as load:
        rows = spark.read.schema(load.read(name).schema).parquet(*sizes)
        metadata = load.notes(name)
        if name in layout.MONTH_PARTITIONED_TABLES:
            load.add_by_month(
                name,
                _repartition_by_month(rows, size, STAR[name].key),
                instead_of=sizes,
            )
        else:
            num_partitions = max(1, size // TARGET_FILE_BYTES)
            load.append(name, rows.repartition(num_partitions), instead_of=sizes)
        load.note(name, **metadata)
    for location in sizes:
        if files.is_temporary(spark, location):
            files.remove_temporary(spark, location)
        else:
            logger.info("No longer in use: %s", location)


def _repartition_by_month(rows: DataFrame, size: int, key: str) -> DataFrame:
    """Assign one partition to each small month and range-partition large months by time.

    ``size`` is the on-disk size of ``rows`` in bytes. Tasks sort uncompressed rows, which take
    about ten times as much space, so each partition is sized to one output file.
    """
    month = utc.month_label("start_time")
    counts = dict(rows.groupBy(month).count().collect())
    row_bytes = size / max(1, sum(counts.values()))
    small_months = sorted(
        label for label, n in counts.items() if n * row_bytes <= TARGET_FILE_BYTES
    )
    large_months = sorted(counts.keys() - small_months)
    dfs = []
    if small_months:
        partition_id = (array_position(lit(small_months), month) - 1).cast("int")
        dfs.append(
            rows.filter(month.isin(small_months)).repartitionById(
                len(small_months), partition_id
            )
        )
    if large_months:
        num_partitions = math.ceil(
            sum(counts[label] for label in large_months) * row_bytes / TARGET_FILE_BYTES
        )
        dfs.append(
            rows.filter(month.isin(large_months)).repartitionByRange(
                num_partitions, "start_time", key
            )
        )
    return union_all(dfs or [rows])
