"""Tests for streaming jobs with restarts and out-of-order data."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    APRIL,
    JANUARY,
    JULY,
    bronze_table,
    make_delivery_table,
    file_path,
    make_hospital_row,
    make_score_row,
    list_parquet_files,
)
from wardlens.datasets import HOSPITALS, INFECTIONS, SPENDING, SURVEYS, Dataset
from wardlens.sources import landing
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.tables import Layer
from wardlens.streaming import jobs, live


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink()


class StreamHarness:
    """Writes input files to bronze directories and restarts the streaming job on each run."""

    def __init__(self, spark, base_dir: Path, table: live.LiveTable):
        self.folder, self.table = base_dir, table
        self.bronze = BronzeLayer(spark, str(base_dir))
        self.target = Layer(spark, str(base_dir / "live"))
        self.checkpoint = base_dir / "checkpoint"
        for dataset in table.sources:
            (base_dir / dataset.extract_name).mkdir()

    def deliver(self, dataset: Dataset, rows: pa.Table | list[dict]) -> Path:
        source_dir = self.folder / dataset.extract_name
        path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            bronze_table(dataset, rows) if isinstance(rows, list) else rows, path
        )
        return path

    def run(self):
        output = self.table.catch_up(
            self.bronze, self.target, str(self.checkpoint), buckets=3
        )
        return output.read().drop("created_at", "bucket")


TABLES_BY_QUERY = {
    "stream_hospital_latest": live.DIMENSION,
    "stream_rating_trends": live.RATING_TRENDS,
    "stream_rating_drop_alerts": live.RATING_DROPS,
    "stream_load_monitor": live.LOAD_COUNTS,
    "stream_survey_satisfaction": live.SATISFACTION,
    "stream_quality_metrics": live.QUALITY,
}


def test_late_snapshots_update_and_retract_alerts(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, live.RATING_DROPS)
    stream.deliver(
        HOSPITALS,
        [
            make_hospital_row("1", JANUARY, "4", source_row=9),
            make_hospital_row("1", JULY, "3"),
        ],
    )
    assert_same_rows(stream.run(), [("000001", JULY, JANUARY, 4.0, 3.0, True)])
    backdated_file = stream.deliver(HOSPITALS, [make_hospital_row("1", APRIL, "2")])
    os.utime(backdated_file, (1e9, 1e9))
    assert_same_rows(stream.run(), [("000001", APRIL, JANUARY, 4.0, 2.0, True)])
    stream.deliver(HOSPITALS, [make_hospital_row("1", JANUARY, None, source_row=8)])
    assert_same_rows(stream.run(), [])


def test_domains_update_independently_and_keep_lowest_source_row(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, live.QUALITY)
    columns = [
        "infections_avg_score",
        "infections_measure_count",
        "medicare_spending_score",
    ]
    stream.deliver(SPENDING, [make_score_row("1", APRIL, "A", "9", source_row=5)])
    assert_same_rows(stream.run().select(columns), [(None, None, 9.0)])
    stream.deliver(SPENDING, [make_score_row("1", APRIL, "A", "1", source_row=4)])
    stream.deliver(INFECTIONS, [make_score_row("1", APRIL, "A", "2")])
    assert_same_rows(stream.run().select(columns), [(2.0, 1, 1.0)])


def test_inputs_are_colocated_by_hospital_so_fact_shuffles_only_aggregates(
    spark, tmp_path, as_on_a_cluster
):
    stream = StreamHarness(spark, tmp_path, live.QUALITY)
    for dataset in (SPENDING, INFECTIONS, SPENDING):
        stream.deliver(
            dataset,
            [
                make_score_row(str(n % 20), APRIL, f"M{n // 20}", "1")
                for n in range(200)
            ],
        )
        stream.run()
    inputs_df = spark.read.parquet(
        f"{stream.target.location}/{live.QUALITY.name}_inputs"
    )
    rows_per_file_df = inputs_df.groupBy("hospital_id", "_metadata.file_path").count()
    assert_same_rows(rows_per_file_df.select("count"), [(20,)] * 20)


def test_quality_stream_keeps_first_row_for_skewed_null_and_blank_keys(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, live.QUALITY)
    columns = [
        "hospital_id",
        "snapshot_date",
        "infections_avg_score",
        "infections_measure_count",
    ]
    stream.deliver(INFECTIONS, [])
    assert stream.run().isEmpty()
    edge_cases = [
        make_score_row(None, APRIL, "A", "1"),
        make_score_row("2", APRIL, None, "1"),
        make_score_row(" ", APRIL, "", None),
        make_score_row("", APRIL, "", "1"),
        make_score_row("3", APRIL, "A", "1", source_row=None),
        make_score_row("3", APRIL, "B", "1", source_row=None),
        make_score_row("3", APRIL, "B", "5"),
    ]
    stream.deliver(
        INFECTIONS, [*edge_cases, *[make_score_row("1", APRIL, "A", "9")] * 10_000]
    )
    undated = bronze_table(
        INFECTIONS, [make_score_row("4", APRIL, "A", value) for value in "67"]
    )
    undated = undated.drop_columns("snapshot_date").append_column(
        "snapshot_date", [["", None]]
    )
    stream.deliver(INFECTIONS, undated)
    other_rows = [
        ("000000", APRIL, None, 1),
        ("000003", APRIL, 5.0, 2),
        ("000004", None, 6.0, 1),
    ]
    assert_same_rows(
        stream.run().select(columns), [("000001", APRIL, 9.0, 1), *other_rows]
    )
    stream.deliver(
        INFECTIONS,
        [make_score_row("1", APRIL, "AB"[n % 2], str(n)) for n in range(10_000)],
    )
    assert_same_rows(
        stream.run().select(columns), [("000001", APRIL, 0.5, 2), *other_rows]
    )


def test_deliveries_load_exactly_once_after_crash_and_malformed_files_are_logged(
    spark, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    checkpoint = tmp_path / "checkpoint"
    landing_dir.mkdir()
    bronze = BronzeLayer(spark, str(tmp_path / "bronze"))
    path = file_path(SPENDING)

    def run_ingestion() -> None:
        jobs.catch_up(jobs.load_bronze(str(landing_dir), bronze), str(checkpoint))

    pq.write_table(
        make_delivery_table([(path, "Score\n1\n2", 0)]), landing_dir / "first.parquet"
    )
    run_ingestion()
    delete_last_commit(checkpoint)
    run_ingestion()
    # Simulate a malformed file: the latest delivery has a record with too many fields.
    redeliveries = [(path, "Score\n3", -1), (path, "Score\n4,4", 1)]
    pq.write_table(
        make_delivery_table(redeliveries, first_id=2), landing_dir / "second.parquet"
    )
    run_ingestion()
    assert_same_rows(bronze.rows(SPENDING).select("score"), [("1",), ("2",)])
    log_df = bronze.delivery_log.read().select("file_id", "problem")
    assert_same_rows(log_df, [(1, None), (2, None), (3, landing.TOO_MANY_FIELDS)])


def test_batch_rewrites_only_affected_bucket_and_leaves_no_stale_files(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, live.DIMENSION)
    stream.deliver(HOSPITALS, [make_hospital_row(str(n), JANUARY) for n in range(30)])
    stream.run()
    for date in (APRIL, JULY):
        files_before = list_parquet_files(stream.target.location)
        stream.deliver(HOSPITALS, [make_hospital_row("7", date, source_row=99)])
        assert stream.run().filter(f"snapshot_date = '{date}'").count() == 1
        files_after = list_parquet_files(stream.target.location)
        assert (
            len(files_before) == len(files_after) == 6
            and len(files_before & files_after) == 4
        )
    assert not list((tmp_path / "live").glob("_*/*"))
