"""Test plain and versioned tables, shared storage and stage checkpoints."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyledger.operators.numbering import with_row_numbers
from skyledger.session import default_settings, run_in_parallel
from skyledger.storage import folders
from skyledger.storage.plain import PlainTable, publish, list_replaced_folders
from skyledger.storage.stages import StageStore
from skyledger.storage.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    inject_failure,
    list_parquet_files,
    to_tuples,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(2)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_replace_and_append(spark, table, pairs):
    table.replace(pairs(("old", 0)))
    old_snapshot = table.read()
    table.replace(pairs(("a", 1)))
    assert to_tuples(table.append(pairs(("a", 1)))) == [("a", 1)]
    assert to_tuples(VersionedTable(spark, table.path).read()) == [("a", 1), ("a", 1)]
    assert to_tuples(old_snapshot) == [("old", 0)]


def test_append_is_idempotent_per_label(table, pairs):
    for _ in range(2):
        table.append(pairs(("a", 1)), "batch-0")
        table.append(pairs(("b", 1)), "batch-1")
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(pairs(("b", 1), ("c", 2)), col("value") == 2))
    assert to_tuples(table.read()) == [("a", 1)]
    table.append(pairs(("d", 1)))
    assert_same_rows(table.read(), [("a", 1), ("d", 1)])
    assert table.superseded() == [f"{table.path}/rows/version=2"]


def test_published_output_is_plain_parquet_after_reruns_and_failures(
    spark, tmp_path, pairs
):
    path = f"{tmp_path}/table"
    publish(pairs(("old", 0)), path)
    publish(pairs(("a", 1)), path)
    with pytest.raises(Exception, match="made-up failure"):
        publish(inject_failure(pairs(("b", 1), ("c", 2)), col("value") == 2), path)
    assert (
        to_tuples(spark.read.parquet(path))
        == to_tuples(pq.read_table(path))
        == [("a", 1)]
    )
    assert to_tuples(spark.read.parquet(*list_replaced_folders(spark, path))) == [
        ("old", 0)
    ]


def test_publish_does_not_overwrite_unmanaged_directory(tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(pairs(("a", 1)), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_only_affected_partitions_are_rewritten(spark, tmp_path, pairs):
    table = PlainTable(spark, f"{tmp_path}/table", pairs().schema, "key")
    table.replace(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    initial_files = list_parquet_files(table.path)
    table.replace(
        pairs(("a", 2)), "batch-0", table.partitions_of(pairs(("b", 0), (None, 0)))
    )
    table.append(pairs(("a", 3), ("d", 1)), "batch-1")
    assert_same_rows(table.read(), [("a", 2), ("a", 3), ("c", 1), ("d", 1)])
    assert [
        file.partition("/")[0]
        for file in initial_files & list_parquet_files(table.path)
    ] == ["key=c"]
    assert "Join" not in get_executed_plan(table.read())

    files_before_replay = list_parquet_files(tmp_path)
    table.append(pairs(("a", 3), ("d", 1)), "batch-1")
    assert list_parquet_files(
        tmp_path
    ) == files_before_replay and not list_replaced_folders(spark, table.path)


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_commit_is_completed_on_reopen(
    spark, tmp_path, pairs, monkeypatch, moves
):
    def open_table():
        return PlainTable(spark, f"{tmp_path}/table", pairs().schema, "key")

    def move_until_crash(source, target):
        if next(remaining_moves, None) is None:
            raise OSError("made-up crash")
        original_move(source, target)

    open_table().replace(pairs(("a", 1), ("b", 1), ("c", 1)))
    original_move = folders.Location.move_to
    remaining_moves = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(folders.Location, "move_to", move_until_crash)
        open_table().replace(pairs(("a", 2)), "batch-0", ["key=b"])
    assert open_table().has_written("batch-0")
    assert_same_rows(open_table().read(), [("a", 2), ("c", 1)])


def test_row_numbers_are_consecutive_and_preserve_order(spark):
    df = spark.range(0, 1_000, 1, 7).where("id % 3 > 0 AND id NOT BETWEEN 100 AND 400")
    numbered_rows = sorted(to_tuples(with_row_numbers(df, "number")))
    assert [row_number for _, row_number in numbered_rows] == list(range(df.count()))


def test_discard_deletes_only_scratch_files(spark, tmp_path, pairs):
    scratch_df = folders.materialize(spark.range(1))
    output_df = publish(pairs(("a", 1)), f"{tmp_path}/t")
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, output_df)]
    folders.discard(scratch_df, output_df)
    assert [file.exists() for file in files] == [False, True]


def test_reading_unwritten_table_requires_schema(spark, table, pairs):
    assert to_tuples(VersionedTable(spark, table.path, pairs().schema).read()) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_uses_shared_root_and_cleanup_is_scoped_to_context(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(folders.materialize(spark.range(1)))
    with folders.short_lived_scratch():
        scoped_file = get_first_input_file(folders.materialize(spark.range(1)))
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_do_not_override_explicit_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {explicit_key: "3", unset_key: "3"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_stage_is_retried_twice_and_skipped_once_complete(spark, tmp_path):
    stages = StageStore(spark, str(tmp_path), pause_seconds=0)
    failures = [OSError("made-up failure")] * 5

    def run_flaky_stage():
        if failures:
            raise failures.pop()
        return spark.range(1)

    with pytest.raises(OSError):
        stages.run("flaky", run_flaky_stage)
    assert stages.attempts("flaky") == 3
    assert to_tuples(stages.run("flaky", run_flaky_stage)) == [(0,)]
    assert to_tuples(stages.run("flaky", lambda: spark.range(9))) == [(0,)]
    assert stages.attempts("flaky") == 6


def test_parallel_actions_inherit_job_group_and_finish_when_one_fails(spark):
    context, results = spark.sparkContext, []

    def fail():
        raise OSError("made-up failure")

    def capture_job_group():
        results.append(
            (spark.range(3).count(), context.getLocalProperty("spark.jobGroup.id"))
        )

    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(OSError, match="made-up failure"):
            run_in_parallel(spark, fail, capture_job_group)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(3, "nightly")]
