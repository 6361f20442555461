"""Run all data quality checks on the star schema and report which ones failed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playstar.plans import consistency, quality
from playstar.schemas import STAR
from playstar.sources.warehouse import Warehouse

# Maps each check to the SQL predicate that identifies failures in its results.
FAILURE_CONDITIONS = {
    quality.load_summary: "check_name = 'orphan_songplays' AND row_count > 0",
    quality.primary_keys: "null_keys > 0 OR repeated_keys > 0",
    quality.foreign_keys: "orphan_rows > 0",
    quality.missing_values: "null_rows > 0",
    quality.text_lengths: "too_long_rows > 0",
    quality.column_types: "unfit_rows > 0",
    quality.calendar_fields: "wrong_rows > 0",
    consistency.duplicate_plays: "surplus_rows > 0",
    consistency.artist_mismatches: "play_count > 0",
    consistency.report_coverage: "dropped_plays > 0 OR multiplied_plays > 0",
}


def run_all_checks(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the results of every check, keyed by check name."""
    star = warehouse.read_together(STAR)
    return {check.__name__: check(star) for check in FAILURE_CONDITIONS}


def get_failed_checks(results: Mapping[str, DataFrame]) -> list[str]:
    """Return the names of the checks whose results contain a failure."""
    return [
        check.__name__
        for check, failure_condition in FAILURE_CONDITIONS.items()
        if not results[check.__name__].filter(failure_condition).isEmpty()
    ]
