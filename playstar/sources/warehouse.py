"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and five directories
cannot be swapped atomically. A load therefore only writes new directories, then commits one small
manifest that lists the current directories of every table::

    <root>/data/<table>/load=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/manifests/<version>.json

A table with a ``start_time`` can be partitioned by UTC month without adding a column to its schema,
so that date range reads scan only the relevant months.

An interrupted load commits nothing, and no data is ever deleted. A plain ``<root>/<table>``
directory, as written by any Spark job, is treated as that table until a load modifies the table.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playstar.functions import utc
from playstar.operators.frames import empty_frame
from playstar.session import lent_settings
from playstar.sources import files, scratch

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_MANAGED_DIRS = ("data", "manifests", "staging", "streams")
_MONTH_COLUMN = "utc_month"

logger = logging.getLogger(__name__)


class LoadConflictError(RuntimeError):
    """Raised when a concurrent load has modified a table that this load also modifies."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. ``folders`` are relative to the root unless they are full URIs.

    ``notes`` holds statistics that let the next load avoid a scan. Any table write clears them.
    """

    schema: dict
    folders: list[str]
    partition_column: str | None = None
    notes: dict[str, int] = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[object]) -> list[str]:
        """Return the directories for these partition values (dates, numbers or simple strings)."""
        dir_names = {f"{self.partition_column}={value}" for value in partitions}
        return [folder for folder in self.folders if _basename(folder) in dir_names]


class Snapshot:
    """A view of the tables at one manifest version, isolated from later loads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = {"tables": {}, "progress": {}}
        if self.version:
            manifest = json.loads(files.read_text(spark, self._manifest(self.version)))
        self.tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        # The last committed micro-batch ID for each stream.
        self.progress: dict[str, int] = manifest["progress"]

    def has(self, name: str) -> bool:
        """Return True if the table is in the manifest or exists as a plain directory."""
        return name in self.tables or self.has_plain_folder(name)

    def has_plain_folder(self, name: str) -> bool:
        """Return True if ``<root>/<name>`` exists. Other tools may be reading that directory."""
        return files.exists(self.spark, files.join_path(self.root, name))

    def notes(self, name: str) -> dict[str, int]:
        """Return the statistics recorded by the table's most recent load."""
        return self.tables[name].notes if name in self.tables else {}

    def locations(self, name: str) -> list[str]:
        """Return the table's data paths, for tools that read Parquet directly."""
        return self._locations(self._entry(name))

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        table = self._entry(name)
        if partitions is not None:
            table = replace(table, folders=table.folders_of(partitions))
        return self._read(name, table)

    def read_months(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the matching UTC months (e.g. '2025-03') and any rows not partitioned by month."""
        table = self._entry(name)
        folders = [
            f
            for f in table.folders
            if not get_partition_month(f) or predicate(get_partition_month(f))
        ]
        return self._read(name, replace(table, folders=folders))

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read(name) if self.has(name) else empty_frame(self.spark, schema)

    def unused_locations(self) -> list[str]:
        """Return the paths of superseded data, uncommitted loads and older manifests.

        These are safe to delete once no load or reader of an older snapshot is running.
        """
        referenced = {
            folder for table in self.tables.values() for folder in table.folders
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in files.list_names(
                self.spark, files.join_path(self.root, folder)
            ):
                entry = f"{folder}/{name}"
                if any(path.startswith(f"{entry}/") for path in referenced):
                    yield from find_unreferenced(entry)
                elif entry not in referenced and name not in ("_SUCCESS", "manifests"):
                    yield files.join_path(self.root, entry)

        plain_folders = (
            files.join_path(self.root, name)
            for name in self.tables
            if name not in referenced
        )
        superseded = [
            folder for folder in plain_folders if files.exists(self.spark, folder)
        ]
        old_manifests = [
            self._manifest(v) for v in self._versions() if v < self.version
        ]
        return [
            *find_unreferenced("data"),
            *find_unreferenced("staging"),
            *superseded,
            *old_manifests,
        ]

    def _latest_version(self) -> int:
        """Find the latest version, using the version hint to avoid listing old manifests."""
        version = 0
        if files.exists(self.spark, self._hint):
            # The hint file may be empty or fail its checksum while it is being rewritten.
            with suppress(ValueError, Py4JJavaError):
                version = int(files.read_text(self.spark, self._hint))
        if not (version and files.exists(self.spark, self._manifest(version))):
            return max(self._versions(), default=0)
        while files.exists(self.spark, self._manifest(version + 1)):
            version += 1
        return version

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, files.join_path(self.root, "manifests"))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    @property
    def _hint(self) -> str:
        return files.join_path(self.root, "manifests", "latest")

    def _entry(self, name: str) -> StoredTable:
        if name in self.tables:
            return self.tables[name]
        if not self.has(name):
            raise FileNotFoundError(
                f"The warehouse at {self.root} has no table '{name}'."
            )
        df = self.spark.read.parquet(files.join_path(self.root, name))
        return StoredTable(df.schema.jsonValue(), [name])

    def _read(self, name: str, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if table.partition_column:
            reader = reader.option("basePath", files.join_path(self.root, "data", name))
        return reader.parquet(*self._locations(table)).select(schema.names)

    def _locations(self, table: StoredTable) -> list[str]:
        return [
            folder if urlparse(folder).scheme else files.join_path(self.root, folder)
            for folder in table.folders
        ]

    def _manifest(self, version: int) -> str:
        return files.join_path(self.root, "manifests", f"{version:010d}.json")


class Load(Snapshot):
    """A transaction on top of a snapshot. Its writes are visible only to itself until committed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._initial_tables = dict(self.tables)
        self._initial_progress = dict(self.progress)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        self.tables[name] = self._write(name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        instead_of: Iterable[str] = (),
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows.

        The new rows replace any of the table's locations listed in ``instead_of``.
        """
        target = self._table_to_extend(name, df, partition_by)
        written = self._write(name, df.select(_column_names(target)), partition_by)
        retained_folders = self._folders_without(target, instead_of)
        self.tables[name] = replace(written, folders=retained_folders + written.folders)
        return self._read(name, written)

    def add_by_month(
        self, name: str, df: DataFrame, instead_of: Iterable[str] = ()
    ) -> DataFrame:
        """Like :meth:`append`, but partition by UTC month and sort by ``start_time``."""
        target = self._table_to_extend(name, df, None)
        with_month = df.select(
            *_column_names(target), utc.month_label("start_time").alias(_MONTH_COLUMN)
        )
        new_folders = self._write(
            name,
            with_month.sortWithinPartitions(_MONTH_COLUMN, "start_time"),
            _MONTH_COLUMN,
        ).folders
        retained_folders = self._folders_without(target, instead_of)
        self.tables[name] = StoredTable(target.schema, retained_folders + new_folders)
        return self._read(name, StoredTable(target.schema, new_folders))

    def clear(self, name: str, schema: StructType) -> None:
        """Replace the table with an empty table that has the given schema."""
        self.tables[name] = StoredTable(schema.jsonValue(), [])

    def note(self, name: str, **stats: int) -> None:
        """Record statistics for a table that this load has written."""
        self.tables[name] = replace(self.tables[name], notes=stats)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        emptied: Iterable[object] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions untouched.

        Partitions listed in ``emptied`` are cleared even if ``df`` has no rows for them.
        """
        target = self._table_to_extend(name, df, partition_by)
        written = self._write(name, df.select(_column_names(target)), partition_by)
        written_partitions = [
            _basename(folder).partition("=")[2] for folder in written.folders
        ]
        stale_folders = set(target.folders_of([*written_partitions, *emptied]))
        retained_folders = [
            folder for folder in target.folders if folder not in stale_folders
        ]
        self.tables[name] = replace(written, folders=retained_folders + written.folders)

    def adopt(self, name: str, locations: Iterable[str], schema: StructType) -> None:
        """Register existing Parquet data as the table, without copying or ever modifying it."""
        root_prefix = files.join_path(files.qualify_path(self.spark, self.root), "")
        folders = [
            files.qualify_path(self.spark, path).removeprefix(root_prefix)
            for path in locations
        ]
        self.tables[name] = StoredTable(schema.jsonValue(), folders)

    def commit(self) -> None:
        """Commit the changes atomically, preserving concurrent commits to other tables."""
        changed_tables = _changed_entries(self._initial_tables, self.tables)
        changed_progress = _changed_entries(self._initial_progress, self.progress)
        while True:
            current = Snapshot(self.spark, self.root)
            if conflicts := changed_tables.keys() & _changed_entries(
                self._initial_tables, current.tables
            ):
                raise LoadConflictError(
                    f"Another load has changed {sorted(conflicts)} meanwhile."
                )
            entries = {
                name: asdict(table)
                for name, table in (current.tables | changed_tables).items()
            }
            manifest = {
                "tables": entries,
                "progress": current.progress | changed_progress,
            }
            text = json.dumps(manifest, indent=1, sort_keys=True)
            if files.write_text_atomically(
                self.spark, self._manifest(current.version + 1), text
            ):
                break
        # Updating the hint is best effort: the load is committed, and readers do not require it.
        with suppress(Py4JJavaError):
            files.write_text(self.spark, self._hint, str(current.version + 1))
        for name, table in changed_tables.items():
            if table.folders != [name] and self.has_plain_folder(name):
                logger.warning(
                    "The plain folder '%s' in %s lacks this load.", name, self.root
                )

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> StoredTable:
        if name in _MANAGED_DIRS:
            raise ValueError(
                f"'{name}' names a folder of the warehouse, so cannot name a table."
            )
        folder = f"data/{name}/load={self.version + 1}-{uuid.uuid4().hex}"
        location = files.join_path(self.root, folder)
        with lent_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.parquet(location, partitionBy=partition_by)
        folders = [folder]
        if partition_by:
            entries = files.list_names(self.spark, location)
            folders = [
                f"{folder}/{e}" for e in entries if e.startswith(f"{partition_by}=")
            ]
        return StoredTable(df.schema.jsonValue(), folders, partition_by)

    def _folders_without(
        self, table: StoredTable, locations: Iterable[str]
    ) -> list[str]:
        excluded = set(locations)
        return [
            f
            for f, path in zip(table.folders, self._locations(table))
            if path not in excluded
        ]

    def _table_to_extend(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> StoredTable:
        if not self.has(name):
            return StoredTable(df.schema.jsonValue(), [], partition_by)
        table = self._entry(name)
        stored_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if (stored_dtypes, table.partition_column) != (dict(df.dtypes), partition_by):
            raise ValueError(
                f"Table '{name}' holds {stored_dtypes} partitioned by {table.partition_column}, "
                f"not {dict(df.dtypes)} partitioned by {partition_by}."
            )
        return table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under ``root``, which may be a path or any file system URI."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch.create_scratch_dir(spark, "warehouse"))

    def staging(self, name: str) -> Warehouse:
        """Return a nested warehouse for staging tables that a later load will register."""
        return Warehouse(self.spark, files.join_path(self.root, "staging", name))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def read_together(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables from a single consistent snapshot."""
        snapshot = self.snapshot()
        return {name: snapshot.read(name) for name in names}

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load and commit it atomically if the block exits without an exception."""
        load = Load(self.spark, self.root)
        yield load
        load.commit()


def get_partition_month(location: str) -> str | None:
    """Return the UTC month of a partition written by :meth:`Load.add_by_month`, otherwise None."""
    column, _, month = _basename(location).partition("=")
    return month if column == _MONTH_COLUMN else None


def _changed_entries(before: Mapping[str, object], after: Mapping[str, object]) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _column_names(table: StoredTable) -> list[str]:
    return StructType.fromJson(table.schema).names


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
