"""Recovery drill: interrupt a full refresh, resume it and report row counts visible to readers."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame

from playstar.jobs.build import refresh_star
from playstar.plans.quality import row_counts
from playstar.schemas import STAR
from playstar.sources.scratch import materialize
from playstar.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to abort the first run of a recovery drill."""


def run_recovery_drill(
    log: DataFrame, catalog: DataFrame, warehouse: Warehouse, fail_after_tables: int = 3
) -> DataFrame:
    """Interrupt and resume a full refresh.

    Returns ``rows_while_stopped`` and ``rows_after_restart`` for each table.
    """
    refresh_id = f"drill-{uuid.uuid4().hex}"
    staged_tables = []

    def inject_failure(name: str) -> None:
        staged_tables.append(name)
        if len(staged_tables) == fail_after_tables:
            raise SimulatedFailure

    with suppress(SimulatedFailure):
        refresh_star(log, catalog, warehouse, refresh_id, inject_failure)
    after_failure = materialize(
        row_counts(warehouse.read_together(STAR), "rows_while_stopped")
    )
    refresh_star(log, catalog, warehouse, refresh_id)
    after_restart = row_counts(warehouse.read_together(STAR), "rows_after_restart")
    return after_failure.join(after_restart, "table_name")
