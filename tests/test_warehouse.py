"""Tests that loads are atomic, preserve snapshot isolation, and only modify files they wrote."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from playstar.jobs.maintenance import compact
from playstar.sources import files, merging, scratch
from playstar.sources.warehouse import LoadConflictError, Warehouse
from tests import made_up
from tests.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *values: made_up.frame(spark, "part string, number int", values)


def test_tables_become_visible_atomically_on_commit(warehouse, rows):
    with warehouse.load() as load:
        load.replace("left", rows(("a", 1)))
        load.replace("right", rows(("b", 2)))
        assert_rows_equal(load.read("left"), [("a", 1)])
        assert not warehouse.snapshot().has("left")
    left_df, right_df = warehouse.read_together(["left", "right"]).values()
    assert_rows_equal(left_df.union(right_df), [("a", 1), ("b", 2)])


def test_failed_load_leaves_table_unchanged(warehouse, rows):
    with warehouse.load() as load:
        load.replace("table", rows(("a", 1)))
    with pytest.raises(ZeroDivisionError), warehouse.load() as load:
        load.replace("table", rows(("b", 2)))
        raise ZeroDivisionError
    assert_rows_equal(warehouse.read("table"), [("a", 1)])


def test_snapshot_is_isolated_from_later_loads(warehouse, rows):
    with warehouse.load() as load:
        load.replace("table", rows(("a", 1)))
    old_snapshot = warehouse.snapshot()
    with warehouse.load() as load:
        load.replace("table", rows())
    assert_rows_equal(old_snapshot.read("table"), [("a", 1)])
    assert_rows_equal(warehouse.read("table"), [])


def test_append_matches_columns_by_name_and_rejects_type_mismatch(warehouse, rows):
    with warehouse.load() as load:
        load.append("table", rows(("a", 1)))
        assert_rows_equal(
            load.append("table", rows(("b", None)).select("number", "part")),
            [("b", None)],
        )
        with pytest.raises(ValueError, match="holds"):
            load.append("table", rows().selectExpr("part", "bigint(number) AS number"))
    assert_rows_equal(warehouse.read("table"), [("a", 1), ("b", None)])


def test_replace_partitions_overwrites_only_specified_partitions(warehouse, rows):
    with warehouse.load() as load:
        load.replace("table", rows(("a", 1), ("b/c", 2), ("d", 3), (None, 4)), "part")
    original_files = load.read("table", ["a"]).inputFiles()
    with warehouse.load() as load:
        load.replace_partitions(
            "table", rows(("b/c", 5), (None, 6)), "part", emptied=["d"]
        )
    assert_rows_equal(warehouse.read("table"), [("a", 1), ("b/c", 5), (None, 6)])
    assert load.read("table", ["a"]).inputFiles() == original_files


def test_concurrent_loads_of_same_table_fail_on_second_commit(warehouse, rows):
    with pytest.raises(LoadConflictError), warehouse.load() as slow_load:
        slow_load.append("table", rows(("slower", 1)))
        with warehouse.load() as fast_load:
            fast_load.append("table", rows(("faster", 2)))
    assert_rows_equal(warehouse.read("table"), [("faster", 2)])


def test_append_to_plain_parquet_table_preserves_original_directory(
    spark, warehouse, rows
):
    rows(("a", 1)).write.parquet(f"{warehouse.root}/table")
    with warehouse.load() as load:
        load.append("table", rows(("b", 2)))
    assert_rows_equal(warehouse.read("table"), [("a", 1), ("b", 2)])
    assert_rows_equal(spark.read.parquet(f"{warehouse.root}/table"), [("a", 1)])


def test_plain_parquet_directory_is_unused_only_after_replacement(warehouse, rows):
    parquet_dir = f"{warehouse.root}/table"
    rows(("a", 1)).write.parquet(parquet_dir)
    with warehouse.load() as load:
        load.append("table", rows(("b", 2)))
    assert parquet_dir not in warehouse.snapshot().unused_locations()
    compact(warehouse, "table")
    assert parquet_dir in warehouse.snapshot().unused_locations()


def test_rejects_reserved_table_name(warehouse, rows):
    with pytest.raises(
        ValueError, match="cannot name a table"
    ), warehouse.load() as load:
        load.replace("data", rows())


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="songplays"):
        warehouse.read("songplays")


def test_unused_locations_match_unreferenced_files(warehouse, rows):
    with warehouse.load() as load:
        load.replace("table", rows(("old", 0)))
    with warehouse.load() as load:
        load.replace("table", rows(("a", 1), ("b", 2)), "part")
        load.replace_partitions("table", rows(("b", 3)), "part")

    def list_parquet_files(*locations: str) -> set[Path]:
        return {
            file
            for uri in locations
            for file in Path(urlparse(uri).path).rglob("*.parquet")
        }

    snapshot = warehouse.snapshot()
    unused = snapshot.unused_locations()
    used_files = list_parquet_files(*snapshot.locations("table"))
    assert (
        list_parquet_files(*unused)
        == list_parquet_files(warehouse.root) - used_files
        != set()
    )
    assert [uri[-6:] for uri in unused if uri.endswith(".json")] == ["1.json"]


@pytest.mark.parametrize("partition_by, order", [(None, ["number"]), ("part", [])])
def test_compaction_preserves_rows_and_reduces_file_count(
    warehouse, rows, partition_by, order
):
    with warehouse.load() as load:
        for number in (1, 1, None):
            load.append("table", rows(("a", number)), partition_by)
    compact(warehouse, "table", order)
    assert_rows_equal(warehouse.read("table"), [("a", 1), ("a", 1), ("a", None)])
    assert len(warehouse.read("table").inputFiles()) == 1
    assert warehouse.snapshot().tables["table"].partition_column == partition_by


def test_finds_latest_manifest_without_directory_listing(
    warehouse, rows, tmp_path, monkeypatch
):
    for batch_id in range(4):
        with warehouse.load() as load:
            load.progress["job"] = batch_id
    version_hint_path = tmp_path / "warehouse" / "manifests" / "latest"
    version_hint_path.write_text("torn")
    assert warehouse.snapshot().version == 4
    files.write_text(warehouse.spark, str(version_hint_path), "2")
    monkeypatch.setattr(files, "list_names", None)
    assert warehouse.snapshot().progress == {"job": 3}


def test_merges_small_updates_without_rewriting_large_part(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_PARTS", 3)
    table = merging.MergingTable(
        "table", lambda df: df.groupBy("part").max().toDF("part", "number")
    )
    with warehouse.load() as load:
        table.add(load, rows(*((str(number), 0) for number in range(20_000))))
        [large_part_path] = load.locations("table")
        for number in range(1, 6):
            table.add(load, rows(("7", number)))
    assert (
        large_part_path in load.locations("table") and len(load.locations("table")) <= 3
    )
    assert_rows_equal(
        table.read(load).selectExpr("count(*)", "sum(number)"), [(20_000, 5)]
    )


def test_cleanup_only_deletes_scratch_data_from_current_run(spark, rows, tmp_path):
    materialized_df = scratch.materialize(rows(("a", 1)))
    [file, *_] = materialized_df.inputFiles()
    scratch.release(materialized_df.select("part"))
    assert files.exists(spark, file)
    scratch.release(materialized_df)
    assert not files.exists(spark, file)
    with pytest.raises(ValueError, match="not in a temporary folder"):
        files.remove_temporary(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_data_is_written_under_checkpoint_dir(spark, rows):
    checkpoint_dir = urlparse(scratch.get_checkpoint_dir(spark)).path
    materialized_df = scratch.materialize(rows(("a", 1)))
    for location in (Warehouse.temporary(spark).root, *materialized_df.inputFiles()):
        assert urlparse(location).path.startswith(checkpoint_dir)
