import itertools
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fieldreach.operators.keyed import sum_per_key
from fieldreach.storage.delimited import read_csv, write_csv
from fieldreach.storage.files import Files
from fieldreach.storage.publish import BACKUP_DIR, publish_table, replacing
from fieldreach.storage.running_table import IncrementalTable
from fieldreach.storage.scratch import get_checkpoint_dir
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_df_from_columns,
    outage,
    collect_sorted_tuples,
    list_visible_names,
)


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "\0", "#", "é😀", "\ufeff", "NULL"]
    values = [None, *map("".join, itertools.product(tokens, repeat=3))]
    df = make_df_from_columns(
        spark, first=values, number=list(range(len(values))), last=values
    ).repartition(3)
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "out"), "first string, number bigint, last string"
        ),
        df,
    )


def publish(spark, output_dir, names, **file_contents):
    with replacing(spark, str(output_dir), names) as staging_dir:
        for name, text in file_contents.items():
            Files(spark).write_text(f"{staging_dir}/{name}", text)


def contents(directory):
    return {
        name: (directory / name).read_text() for name in list_visible_names(directory)
    }


def test_publish_replaces_named_entries_and_backs_up_previous_versions(spark, tmp_path):
    publish(spark, tmp_path, ["a", "b", "c"], a="old a", b="old b", c="old c")
    publish(spark, tmp_path, ["a", "b"], a="new a")
    assert contents(tmp_path) == {"a": "new a", "c": "old c"}
    (backup_dir,) = (tmp_path / BACKUP_DIR).iterdir()
    assert contents(backup_dir) == {"a": "old a", "b": "old b"}


def test_failed_write_publishes_nothing_and_removes_staging_dir(spark, tmp_path):
    publish(spark, tmp_path, ["a"], a="old")
    with pytest.raises(InjectedFailure), replacing(
        spark, str(tmp_path), ["a"]
    ) as staging_dir:
        Files(spark).write_text(f"{staging_dir}/a", "half")
        raise InjectedFailure
    assert contents(tmp_path) == {"a": "old"}
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize("failing_move", [1, 2, 3, 4])
def test_publish_rolls_back_on_rename_failure(spark, tmp_path, failing_move):
    publish(spark, tmp_path, ["a", "b"], a="old", b="old")
    with outage(Files, "rename", on_call=failing_move):
        publish(spark, tmp_path, ["a", "b"], a="new", b="new")
    assert contents(tmp_path) == {"a": "old", "b": "old"}


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    original_df = publish_table(spark.range(5), str(tmp_path), "numbers")
    assert collect_sorted_tuples(
        publish_table(original_df.filter("id > 2"), str(tmp_path), "numbers")
    ) == [(3,), (4,)]


def open_counts_table(spark, table_dir):
    return IncrementalTable(
        spark,
        str(table_dir),
        "key string, n bigint",
        partial(sum_per_key, keys=["key"]),
    )


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_merge_accumulates_batches_and_compaction_bounds_part_count(
    spark, tmp_path, rewrite_every
):
    table = open_counts_table(spark, tmp_path)
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in range(1, 9):
        batch_df = make_df_from_columns(
            spark, key=["all", f"k{batch_id}"], n=[1, batch_id]
        )
        assert table.merge(f"day {batch_id}/8", batch_df, rewrite_every)
        assert collect_sorted_tuples(table.read()) == [
            ("all", batch_id),
            *((f"k{n}", n) for n in range(1, batch_id + 1)),
        ]
        assert len(list_visible_names(tmp_path / "parts")) <= 2 * rewrite_every


def test_compacts_only_fragmented_partitions_and_keeps_previous_snapshot_readable(
    spark, tmp_path
):
    table = IncrementalTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        partial(sum_per_key, keys=["key"]),
        F.col("key"),
    )
    table.merge(
        "first",
        make_df_from_columns(spark, key=["quiet", "busy"], n=[7, 0]),
        3,
        note="kept",
    )
    cold_partition_files = table.read(["quiet"]).inputFiles()
    for batch_id in range(20):
        snapshot_df = table.read()
        table.merge(str(batch_id), make_df_from_columns(spark, key=["busy"], n=[1]), 3)
        assert collect_sorted_tuples(snapshot_df) == [("busy", batch_id), ("quiet", 7)]
        assert (
            len(list(tmp_path.glob("parts/*/section=busy"))) <= 6
            and len(list_visible_names(tmp_path / "parts")) <= 7
        )
    assert table.read(["quiet"]).inputFiles() == cold_partition_files
    assert open_counts_table(spark, tmp_path).notes == {"note": "kept"}


def test_merge_is_idempotent_after_reopening_table(spark, tmp_path):
    batch_df = make_df_from_columns(spark, key=["a"], n=[1])
    open_counts_table(spark, tmp_path).merge("09:00-10:00", batch_df)
    initial_parts = list_visible_names(tmp_path / "parts")
    reopened_table = open_counts_table(spark, tmp_path)
    assert [
        reopened_table.merge(batch_id, batch_df)
        for batch_id in ("09:00-10:00", "b", "c", "b")
    ] == [False, True, True, False]
    assert reopened_table.batches == ("09:00-10:00", "b", "c")
    assert collect_sorted_tuples(reopened_table.read()) == [("a", 3)]
    assert set(initial_parts) < set(list_visible_names(tmp_path / "parts"))


def test_merge_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    batch_df = make_df_from_columns(spark, key=["a"], n=[1])
    open_counts_table(spark, tmp_path).merge("first", batch_df)
    with outage(Files, "rename"):
        open_counts_table(spark, tmp_path).merge("second", batch_df)
    reopened_table = open_counts_table(spark, tmp_path)
    assert collect_sorted_tuples(reopened_table.read()) == [("a", 1)]
    assert reopened_table.merge("second", batch_df)
    assert collect_sorted_tuples(reopened_table.read()) == [("a", 2)]


def make_session_stub(master, checkpoint_dir):
    stub = mock.Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_reads_checkpoint_dir_from_session_config():
    assert (
        get_checkpoint_dir(make_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_config_is_optional_only_in_local_mode():
    local_session = make_session_stub("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_stub("yarn", None))
