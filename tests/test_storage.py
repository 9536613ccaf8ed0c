"""Tests for versioned outputs, scratch tables and live tables."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from regulars.sources import folders, live_tables
from regulars.sources.tables import create_small_table
from tests.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_table(
        spark, values.items(), "key string, value bigint"
    )


def collect_as_dict(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    assert folders.list_child_names(spark, str(tmp_path / "absent")) == []
    assert folders.list_child_names(spark, str(tmp_path)) == []
    names = ["100%20", "a, b", "line\nbreak", "é😀"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(folders.list_child_names(spark, str(tmp_path))) == names


def test_scratch_tables_are_deleted_on_context_exit(spark, pairs):
    with folders.scratch_tables(spark) as materialize:
        materialized_df = materialize(pairs(a=1))
        files = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert collect_as_dict(materialized_df) == {"a": 1} and all(
            map(Path.exists, files)
        )
    assert not any(map(Path.exists, files))


def test_rolling_materializer_deletes_previous_table_only_after_successful_write(
    spark, pairs
):
    materialize = folders.make_rolling_materializer(spark)
    materialized_df = materialize(pairs(a=1))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parents[1]
    for _ in range(3):
        materialized_df = materialize(
            materialized_df.selectExpr("key", "2 * value AS value")
        )
        assert len(list(scratch_dir.iterdir())) == 1
    with pytest.raises(SparkRuntimeException, match="stopped"):
        materialize(
            materialized_df.selectExpr("key", "bigint(raise_error('stopped')) AS value")
        )
    assert collect_as_dict(materialized_df) == {"a": 8}


def test_rerun_overwrites_output_only_on_success(workspace, pairs):
    output = workspace.table("result")
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(pairs(a=1, b=2))
    output.write(pairs(c=3))
    with pytest.raises(RuntimeError), output.new_version({}) as version_dir:
        pairs(d=4).write.parquet(version_dir)
        raise RuntimeError("stopped before publishing")
    assert collect_as_dict(output.read()) == {"c": 3}


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", None])
def test_workspace_rejects_invalid_names(workspace, name):
    with pytest.raises(ValueError, match="no valid name"):
        workspace.model(name)


def test_scratch_tables_are_written_under_checkpoint_dir(spark, pairs):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = folders.materialize(pairs(a=1)).inputFiles()
    assert files and all(uri.startswith(checkpoint_uri) for uri in files)


@pytest.mark.parametrize("batches_per_snapshot", [2, 20])
def test_keyed_tables_upsert_delete_and_replay(
    workspace, pairs, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(live_tables, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    table = workspace.keyed_table("things", ["key"])
    table.create(pairs(a=1, b=2, c=3))
    table.create(pairs(ignored=0))
    table.apply(1, pairs(a=10, d=4), deletes=pairs(a=None, b=None))
    for _ in range(2):
        assert collect_as_dict(table.read(before=2)) == {"a": 10, "c": 3, "d": 4}
        table.apply(2, pairs(b=20), deletes=pairs(d=None))
    table.apply(3, pairs(c=None))
    assert table.last_batch() == 3
    assert collect_as_dict(table.read()) == {"a": 10, "b": 20, "c": None}
    keys_df = pairs(b=0, d=0, z=0).select("key")
    assert collect_as_dict(table.lookup(keys_df)) == {"b": 20}
    assert collect_as_dict(table.lookup(keys_df, before=2)) == {"d": 4}


@pytest.mark.parametrize("batches_per_snapshot", [2, 20])
def test_totals_table_batch_replay_is_idempotent(
    workspace, pairs, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(live_tables, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    totals = workspace.totals_table("sums", ["key"], count="value")
    totals.create_empty(pairs().schema)
    totals.add(1, pairs(a=2, b=1))
    totals.add(2, pairs(a=3, b=-1))
    totals.add(2, pairs(a=3, b=-1))
    totals.add(3, pairs(c=1))
    with pytest.raises(ValueError, match="already past batch 1"):
        totals.add(1, pairs(a=100))
    assert collect_as_dict(totals.read()) == {"a": 5, "c": 1}
    snapshots = list(Path(workspace.folder("tables", "sums", "snapshots")).iterdir())
    assert (len(snapshots) > 1) == (batches_per_snapshot == 2)


@pytest.mark.parametrize("batches_per_snapshot", [1, 20])
def test_last_write_wins_for_same_batch_id(
    workspace, pairs, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(live_tables, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    table = workspace.keyed_table("things", ["key"])
    table.create(pairs(a=0))
    for key in "bcdef":
        table.apply(1, pairs(**{key: 1}))
        assert collect_as_dict(table.read()) == {"a": 0, key: 1}


@pytest.mark.parametrize(
    "key", ["id", "format_string('é%03d', id)", "timestamp_seconds(id)"]
)
def test_lookup_and_compaction_prune_files_by_key(spark, workspace, monkeypatch, key):
    monkeypatch.setattr(live_tables, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(live_tables, "BATCHES_PER_SNAPSHOT", 1)

    def make_df(condition, value=0):
        return (
            spark.range(300)
            .filter(condition)
            .selectExpr(f"{key} AS key", f"{value} AS value")
        )

    table = workspace.keyed_table("things", ["key"])
    table.create(make_df("id % 2 = 0 AND id < 200"))
    initial_files = set(table.read().inputFiles())
    matched_df = table.lookup(make_df("id IN (19, 20, 78, 79, 111, 250)").select("key"))
    assert (len(initial_files), len(matched_df.inputFiles()), matched_df.count()) == (
        10,
        3,
        2,
    )

    table.apply(1, make_df("id IN (20, 21, 250)", 1), deletes=make_df("id = 78"))
    assert len(initial_files & set(table.read().inputFiles())) == 8
    unchanged_df = make_df("id % 2 = 0 AND id < 200 AND id NOT IN (20, 78)")
    assert_same_rows(
        table.read(), unchanged_df.union(make_df("id IN (20, 21, 250)", 1))
    )
