"""Merge-on-read tables that store changes as appends to limit write amplification."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playstar.sources import files
from playstar.sources.warehouse import Load, Snapshot

MAX_PARTS = 16


@dataclass(frozen=True)
class MergingTable:
    """A merge-on-read table whose contents are ``merge`` applied to all appended rows.

    ``merge`` must preserve the columns and return the same result on partially merged input.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, first semi-joining to ``only`` on its columns if provided."""
        rows = snapshot.read(self.name)
        return self.merge(
            rows if only is None else rows.join(only, only.columns, "left_semi")
        )

    def add(self, load: Load, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as written.

        Above ``MAX_PARTS`` parts, the newest are compacted. An older part is included only once the
        newer parts total at least half its size, so each row is rewritten O(log n) times.
        """
        written = load.append(self.name, rows)
        parts = load.locations(self.name)
        if len(parts) > MAX_PARTS:
            sizes = [
                sum(files.list_data_files(load.spark, part).values()) for part in parts
            ]
            start = len(parts) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            rows_to_compact = load.spark.read.schema(written.schema).parquet(
                *parts[start:]
            )
            load.append(
                self.name, self.merge(rows_to_compact), instead_of=parts[start:]
            )
        return written
