"""Tests that skew-aware operators match their standard equivalents and balance work across tasks."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
)

from playstar.functions.rows import ascending
from playstar.functions.utc import DAY_MS
from playstar.operators import frames, hot_keys, joins, numbering, pruning, sequences
from playstar.plans import extracts
from tests import made_up
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows

ROW_COUNT = 30_000
HOT_KEY_CONDITION = "id % 3 = 0"


def largest_share(df: DataFrame, *group_cols: object) -> float:
    sizes = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(sizes) / sum(sizes)


def largest_task_share(df: DataFrame) -> float:
    return largest_share(df.select(spark_partition_id().alias("task")), "task")


@pytest.fixture(scope="module")
def facts(far_spark):
    """Build a fact table where a third of the rows are duplicates with key 7 and some keys are null."""
    return far_spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        f"if({HOT_KEY_CONDITION}, 7, nullif(id % 1000, 1)) AS key",
        f"if({HOT_KEY_CONDITION}, 0, id) AS fact",
    )


@pytest.fixture(scope="module")
def dimension(far_spark):
    """Build a dimension table with no keys >= 900, duplicate keys below 50, and null keys."""
    return far_spark.range(950).selectExpr("nullif(id % 900, 2) AS key", "id AS detail")


def test_salt_bucket_count_scales_with_key_frequency(far_spark):
    df = far_spark.range(300_000).selectExpr(
        "CASE WHEN id % 10 < 6 THEN -1 WHEN id % 100 < 40 THEN -2 ELSE id END AS key"
    )
    bucket_count = hot_keys.find_hot_keys(df, ["key"]).parts(["key"])
    actual = df.select(least("key", lit(0)), bucket_count).distinct()
    assert_rows_equal(actual, [(-1, 16), (-2, 4), (0, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(facts, dimension, how):
    expected = facts.join(dimension, "key", how)
    assert_tables_equal(joins.lookup(facts, dimension, ["key"], how), expected)


def test_salted_lookup_distributes_duplicate_rows(facts, dimension):
    assert largest_task_share(facts.join(dimension, "key")) > 0.5
    assert largest_task_share(joins.lookup(facts, dimension, ["key"])) < 0.4


def test_enrich_plays_samples_fact_table_once_and_reduces_skew(
    facts, dimension, monkeypatch
):
    original_sample, samples = hot_keys._sample, []

    def sample_spy(*args) -> DataFrame:
        samples.append(original_sample(*args))
        return samples[-1]

    monkeypatch.setattr(hot_keys, "_sample", sample_spy)
    key_exprs = ["key AS user_id", "key % 950 AS song_id", "key + 1 AS artist_id"]
    star_tables = {
        "songplays": facts.selectExpr(
            "fact AS start_time", "0 AS session_id", "0 AS level", *key_exprs
        ),
        "songs": dimension.toDF("song_id", "title"),
        "artists": dimension.toDF("artist_id", "name"),
        "users": dimension.toDF("user_id", "level"),
    }
    enriched_df = extracts.enrich_plays(star_tables)
    expected = (
        star_tables["songplays"]
        .join(star_tables["songs"], "song_id", "left")
        .join(star_tables["artists"], "artist_id", "left")
        .join(star_tables["users"].toDF("user_id", "level_user"), "user_id", "left")
    )
    assert_tables_equal(enriched_df, expected.select(enriched_df.columns))
    assert largest_task_share(enriched_df) < 0.5 < largest_task_share(expected)
    assert len(samples) == 1


def test_lookup_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        joins.lookup(facts, dimension, ["key"], "full")


@pytest.mark.parametrize(
    "key", ["id % 1000", f"if({HOT_KEY_CONDITION}, 7, id % 1000)"], ids=["even", "hot"]
)
def test_lookup_uses_requested_partition_count(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    facts = session.range(ROW_COUNT).selectExpr(f"int({key}) AS key")
    dimension = session.range(2500).selectExpr("int(id % 1000) AS key", "id AS detail")
    joined_df = joins.lookup(facts, dimension, ["key"], tasks=23)
    assert joined_df.select(spark_partition_id()).distinct().count() == 23
    assert largest_task_share(joined_df) < 0.2
    assert_tables_equal(joined_df, facts.join(dimension, "key"))


def test_fits_broadcast_respects_threshold(spark):
    assert frames.fits_broadcast(spark.range(1_000))
    assert not frames.fits_broadcast(spark.range(100_000_000))


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("256k", 2**18), ("2MB", 2**21), ("7b", 7)]
)
def test_broadcast_size_checks_work_without_jvm_access(setting, limit):
    remote_df = SimpleNamespace(
        sparkSession=SimpleNamespace(
            conf={"spark.sql.autoBroadcastJoinThreshold": setting}
        )
    )
    assert frames.broadcast_limit(remote_df) == limit and not frames.fits_broadcast(
        remote_df
    )


def test_weighted_join_multiplies_weights_without_row_explosion(far_spark):
    counts_df = far_spark.range(100_000).selectExpr("7 AS key", "1L AS weight")
    joined_df = joins.StarJoins(
        counts_df, {"key": counts_df.select("key")}
    ).weighted_join(counts_df, "key", "weight")
    assert_rows_equal(joined_df.agg(count("*"), F.sum("weight")), [(10**5, 10**10)])


@pytest.mark.parametrize(
    "hot_second", ["id * 60", "0", "NULL"], ids=["spread", "piled", "unknown"]
)
def test_row_numbers_match_global_sort(far_spark, hot_second):
    df = far_spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        f"timestamp_seconds(if({HOT_KEY_CONDITION}, {hot_second}, nullif(id % 5000, 1) * 600)) AS at",
        f"if({HOT_KEY_CONDITION}, 'hot', element_at(array('a', 'é', '', NULL), int(id % 4) + 1)) AS text",
    )
    row_number = (
        F.row_number().over(Window.orderBy(ascending("at", "text"))).cast("bigint")
    )
    expected = df.select(row_number.alias("number"), "*")
    assert_tables_equal(numbering.number_in_time_order(df, "number"), expected)


def test_row_numbering_with_many_partitions_avoids_materialization(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    monkeypatch.setattr(numbering, "materialize", None)
    df = session.range(160_000).selectExpr("timestamp_millis(id * 100) AS at", "id")
    numbered_df = numbering.number_in_time_order(df, "number")
    assert_rows_equal(
        numbered_df.selectExpr("count(*)", "count_if(number = id + 1)"),
        [(160_000, 160_000)],
    )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id BETWEEN 250 AND 349 OR id > 949"
    )
    numbers_df = numbering.number_rows(df, "number", start=5).select("number")
    assert sorted(collect_rows(numbers_df)) == [(number,) for number in range(5, 155)]


@pytest.mark.parametrize("hot_second", ["id * 60", "0"], ids=["spread", "piled"])
def test_sliced_window_matches_standard_window(far_spark, hot_second):
    df = far_spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        f"if({HOT_KEY_CONDITION}, 7, id % 1000) AS key",
        f"timestamp_seconds(if({HOT_KEY_CONDITION}, {hot_second}, id % 7 * 3000)) AS at",
        "id",
        "hash(id) % 10 AS amount",
    )
    sliced_df = sequences.slice_adaptively(df, ["key"], ["at", "id"])
    assert largest_share(sliced_df, "key", sequences.SLICE) < 0.25

    actual = sequences.apply_sliced_window(
        sliced_df,
        ["key"],
        ["at", "id"],
        before=sequences.Lag("amount"),
        after=sequences.Lead("amount"),
        total=sequences.RunningSum(col("amount")),
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    window_exprs = {
        "before": lag("amount"),
        "after": lead("amount"),
        "total": F.sum("amount"),
    }
    expected = df.withColumns(
        {name: column.over(window) for name, column in window_exprs.items()}
    )
    assert_tables_equal(actual.select(expected.columns), expected)


def test_next_greater_skips_ties_and_crosses_slices(spark):
    rows = [
        ("a", 0),
        ("a", 0),
        ("a", 5),
        ("a", DAY_MS),
        ("a", DAY_MS),
        ("b", 1),
        ("b", 1),
    ]
    df = made_up.frame(spark, "key string, ts bigint", rows)
    sliced_df = df.withColumn(
        sequences.SLICE, expr(f"if(key = 'a', ts DIV {DAY_MS}, NULL)")
    )
    actual = sequences.apply_sliced_window(
        sliced_df, ["key"], ["ts"], after=sequences.NextGreater("ts")
    )
    expected = zip(rows, [5, 5, DAY_MS, None, None, None, None])
    assert_rows_equal(
        actual.select("key", "ts", "after"),
        [(*row, next_ts) for row, next_ts in expected],
    )


def test_time_ranges_cover_all_timestamps_and_exclude_largest_gaps(spark):
    days = [20, *range(20_000, 20_100, 2), 20_500]
    rows = [(day * DAY_MS + DAY_MS - 1,) for day in days] + [(None,)]
    time_ranges = pruning.find_covering_time_ranges(
        made_up.frame(spark, "ts bigint", rows), "ts"
    )
    assert len(time_ranges) == pruning.MAX_SPANS
    assert all(
        any(start <= ts < end for start, end in time_ranges) for (ts,) in rows[:-1]
    )
    assert sum(end - start for start, end in time_ranges) < 100 * DAY_MS
