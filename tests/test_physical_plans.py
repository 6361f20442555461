"""Tests that physical plans retain the optimizations needed to scale to large tables."""

from __future__ import annotations

import re

import pytest

from playstar.jobs import reporting
from playstar.models import churn
from playstar.operators import hot_keys
from playstar.plans import matching
from playstar.queries import charts, discovery, reports, star
from playstar.schemas import LOG_FEED
from playstar.sources import json_lines
from playstar.sources.tables import (
    read_archived_lines,
    read_catalog,
    read_log,
    create_scratch_warehouse,
)
from playstar.streaming import loading
from tests import made_up


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_dirs) -> str:
    return data_dirs["sf0.001"]


def operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_top_tracks_pushes_down_filter_and_prunes_columns(spark, data_dir, plan_of):
    plan = plan_of(charts.top_tracks(spark, data_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<artist:string,page:string,song:string>" in plan
    assert "TakeOrderedAndProject" in operators(plan)


def test_fact_table_avoids_shuffle_with_small_catalog(spark, data_dir, plan_of):
    operator_names = operators(plan_of(star.fact_songplays(spark, data_dir)))
    assert "BroadcastHashJoin" in operator_names and "Exchange" not in operator_names


@pytest.mark.parametrize(
    "query", [star.dim_artists, star.dim_users, reports.top_track_by_day]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query", [star.fact_songplays, reports.analytics_reports, reports.plays_wide]
)
def test_large_dimensions_avoid_broadcast_and_single_partition(
    far_spark, data_dir, plan_of, query
):
    plan = plan_of(query(far_spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_plays_are_aggregated_before_catalog_join(spark, data_dir, plan_of):
    log_df = read_log(spark, data_dir)
    catalog_df = read_catalog(spark, data_dir)
    operator_names = operators(
        plan_of(matching.unmatched_spellings(log_df, catalog_df))
    )
    join_index = next(
        i for i, name in enumerate(operator_names) if name.endswith("Join")
    )
    assert "HashAggregate" not in operator_names[join_index:]


def test_batch_date_filter_prunes_partitions_and_is_pushed_down(
    spark, warehouse, plan_of
):
    events_df = made_up.frame(spark, "ts bigint, event_month string", [(0, "1970-01")])
    with warehouse.load() as load:
        load.replace("events", events_df, "event_month")
    plan = plan_of(
        load.read("events").filter(loading.build_batch_date_filter(events_df))
    )
    assert re.search("PartitionFilters: .*1970-01", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,86399999\)", plan)


def test_filter_is_not_pushed_below_json_parsing(spark, data_dir, plan_of):
    parsed_df = json_lines.parse_lines(
        read_archived_lines(spark, data_dir, LOG_FEED), LOG_FEED
    )
    plan = plan_of(json_lines.accepted(parsed_df).filter("page = 'NextSong'"))
    assert "from_json" not in plan.partition(") Generate")[0]


def test_fact_table_is_sampled_once_per_report_and_not_for_views(
    far_spark, data_dir, monkeypatch
):
    sampled_files = []
    original_sample = hot_keys._sample

    def sample_spy(df, joins):
        sampled_files.extend(file for file in df.inputFiles() if "songplays" in file)
        return original_sample(df, joins)

    monkeypatch.setattr(hot_keys, "_sample", sample_spy)
    reporting.open_star(far_spark, create_scratch_warehouse(far_spark, data_dir).root)
    assert not sampled_files
    for query in (
        reports.analytics_reports,
        reports.plays_wide,
        charts.chart_data_from_star,
    ):
        sampled_files.clear()
        query(far_spark, data_dir)
        assert len(sampled_files) == 1


def test_plays_by_level_reads_log_directly(spark, data_dir):
    assert (
        charts.plays_by_level(spark, data_dir).inputFiles()
        == read_log(spark, data_dir).inputFiles()
    )


def test_churn_prediction_pushes_down_time_filters(
    spark, data_dirs, plan_of, monkeypatch
):
    monkeypatch.setattr(churn, "materialize", lambda df: df)
    plan = plan_of(discovery.churn_prediction(spark, data_dirs["empty"]))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 2 and all(
        "GreaterThanOrEqual(ts," in filters for filters in pushed_filters
    )
