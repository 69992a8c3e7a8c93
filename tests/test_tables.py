"""Tests for table storage, atomic updates and scratch directories."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, rows_of
from tests.made_up import list_parquet_files
from wardlens.datasets import SPENDING
from wardlens.plans import silver
from wardlens.session import create_local_dataframe
from wardlens.sources import tables
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.filesystem import FileSystem
from wardlens.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_scratch_folder,
)
from wardlens.sources.tables import BY_SNAPSHOT, UNPARTITIONED, MissingTableError

COLUMNS = "snapshot_date string, n int"
EXISTING_ROWS = [("2024-1-01", 1), ("007", 2), ("a b/c=%", 3)]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def test_partition_values_round_trip_as_strings(spark, layer):
    table = layer.table("t", BY_SNAPSHOT).overwrite(
        create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
    )
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("kept", [EXISTING_ROWS[:1], []])
def test_overwrite_removes_stale_partitions(spark, layer, kept):
    table = layer.table("t", BY_SNAPSHOT).overwrite(
        create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
    )
    assert_same_rows(
        table.overwrite(create_local_dataframe(spark, kept, COLUMNS)).read(), kept
    )


def test_failed_overwrite_preserves_existing_data(spark, layer):
    table = layer.table("t", BY_SNAPSHOT).overwrite(
        create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
    )
    with pytest.raises(Exception, match="disk is full"):
        table.overwrite(table.read().filter("n < 3 OR raise_error('disk is full')"))
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED, BY_SNAPSHOT], ids=["flat", "partitioned"]
)
def test_archives_only_files_from_previous_runs(spark, layer, monkeypatch, layout):
    df = create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
    table = layer.table("t", layout).overwrite(df)
    previous_run_files = {Path(file).name for file in list_parquet_files(table.path)}
    monkeypatch.setattr(tables, "_OWN_PATHS", {})
    for update_df in (df.filter("n = 1"), df, df):
        table.update(update_df)
    archived_files = list_parquet_files(f"{layer.location}/_superseded")
    assert {Path(file).name for file in archived_files} == previous_run_files


def test_read_raises_when_table_metadata_is_missing(spark, layer):
    table = layer.table("t")
    create_local_dataframe(spark, EXISTING_ROWS, COLUMNS).write.parquet(table.path)
    with pytest.raises(MissingTableError):
        table.read()


def test_update_rewrites_only_affected_partitions_and_allows_new_columns(spark, layer):
    table = layer.table("t", BY_SNAPSHOT).overwrite(
        create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
    )
    unaffected_files = list_parquet_files(f"{table.path}/snapshot_date=007")
    update_df = create_local_dataframe(
        spark, [("2024-1-01", 5, "x")], f"{COLUMNS}, note string"
    )
    table.update(update_df, replacing=[("a b/c=%",)])
    assert_same_rows(table.read(), [("2024-1-01", 5, "x"), ("007", 2, None)])
    assert (
        list_parquet_files(f"{table.path}/snapshot_date=007")
        == unaffected_files
        != set()
    )


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED, BY_SNAPSHOT], ids=["flat", "partitioned"]
)
def test_update_is_atomic_on_crash_before_any_rename(spark, layer, monkeypatch, layout):
    old_rows = sorted(EXISTING_ROWS)
    new_rows = sorted((date, n + 10) for date, n in EXISTING_ROWS)
    original_move, outcomes = FileSystem.move, []
    for max_moves in itertools.count():
        table = layer.table(f"t{max_moves}", layout).overwrite(
            create_local_dataframe(spark, EXISTING_ROWS, COLUMNS)
        )
        moves_left = [True] * max_moves

        def move_or_crash(*args, moves_left=moves_left):
            if not moves_left:
                raise SimulatedCrash
            moves_left.pop()
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "move", move_or_crash)
            try:
                table.update(table.read().withColumn("n", col("n") + 10))
                break
            except SimulatedCrash:
                patch.undo()
                outcomes.append(sorted(rows_of(table.read())))
    assert old_rows in outcomes and new_rows in outcomes
    assert all(outcome in (old_rows, new_rows) for outcome in outcomes)


def test_external_bronze_is_read_by_column_name_in_file_order(spark, tmp_path):
    table_dir = tmp_path / SPENDING.bronze_table
    table_dir.mkdir()
    keys = {"Facility ID": ["1", "1"], "Measure ID": ["M", "M"]}
    january = {**keys, "Score": ["1.5", "9"], "snapshot_date": ["2024-01-01"] * 2}
    april = {
        "Note": ["a", "b"],
        "Score": ["2", "9"],
        **keys,
        "snapshot_date": ["2024-04-01"] * 2,
    }
    pq.write_table(pa.table(january), table_dir / "hospitals_01_2024.parquet")
    pq.write_table(pa.table(april), table_dir / "hospitals_04_2024.parquet")
    cleaned_df = silver.clean_measures(
        BronzeLayer(spark, str(tmp_path)).rows(SPENDING), SPENDING
    )
    assert_same_rows(
        cleaned_df.select("hospital_id", "snapshot_date", "score", "note"),
        [("000001", "2024-01-01", 1.5, None), ("000001", "2024-04-01", 2.0, "a")],
    )


def test_temporary_scratch_folder_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with temporary_scratch_folder(spark, "numbers") as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/rows")
    assert not Path(scratch_dir).exists()
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert df.count() == 3
    assert all(file.startswith(checkpoint_uri) for file in df.inputFiles())
