"""Tests for publishing, catalog registration and CSV exports."""

import csv
import io
import logging
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import APRIL, JANUARY, JULY, list_parquet_files
from wardlens.datasets import DATASETS, SCORECARD
from wardlens.session import create_local_dataframe
from wardlens.sources import catalog, export, publish
from wardlens.sources.tables import BY_SNAPSHOT

REPORTS = [
    "report_tier_distribution",
    "report_top_states",
    "report_worst_readmissions",
    "report_satisfaction_by_rating",
    "report_rating_trends",
    "report_ownership_performance",
    "report_emergency_services",
]
STORED_ROW_COUNTS_SQL = """
SELECT 'bronze', table_name, count(*) FROM bronze_origins GROUP BY ALL
UNION ALL SELECT 'silver', table_name, rows_written FROM silver_layer_run
UNION ALL SELECT 'gold', table_name, metric_value::BIGINT FROM gold_layer_run WHERE metric = 'rows'
"""


@pytest.fixture
def store(spark, layer):
    """Return a function that overwrites a table with one row per snapshot date."""

    def write_table(table_name: str, *dates: str):
        schema = "id string, snapshot_date string"
        df = create_local_dataframe(spark, [("007", date) for date in dates], schema)
        return layer.table(table_name, BY_SNAPSHOT).overwrite(df)

    return write_table


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "the target"


@pytest.fixture
def published(spark, layer, target):
    """Return a function that publishes the layer and counts rows, delivered files and failed files per table."""

    def publish_and_summarise():
        targets = {"gold": str(target)}
        publish_results = publish.publish(spark, {"gold": layer.location}, targets)
        return publish.summarise_published_tables(spark, publish_results, targets).drop(
            "layer"
        )

    return publish_and_summarise


@contextmanager
def refusing(date: str):
    """Simulate copy failures for the files of the given snapshot date."""
    original_copy = publish._copy

    def copy_or_fail(source, target, path):
        if date in path:
            raise OSError("no space left")
        original_copy(source, target, path)

    with patch.object(publish, "_copy", copy_or_fail):
        yield


def expected_report_lines(data_dir: str) -> list[tuple]:
    def format_csv_line(record) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(record)
        return buffer.getvalue()

    expected = []
    for report_number, name in enumerate(REPORTS, start=1):
        columns, rows = run_sql(data_dir, f"SELECT * FROM {name}")
        records = [[column for column, _ in columns], *rows]
        expected += [
            (report_number, line_number, format_csv_line(record))
            for line_number, record in enumerate(records)
        ]
    return expected


def test_publish_copies_only_parquet_files_and_is_idempotent(
    layer, store, published, target
):
    store("facts", JANUARY, APRIL)
    for _ in range(2):
        assert_same_rows(published(), [("facts", 2, 2, 0)])
    published_files = [
        path.relative_to(target / "gold")
        for path in target.rglob("*")
        if path.is_file()
    ]
    assert set(map(str, published_files)) == list_parquet_files(layer.location)


def test_failed_file_does_not_block_others_and_is_retried_on_next_publish(
    store, published
):
    store("facts", JANUARY, APRIL)
    with refusing(APRIL):
        assert_same_rows(published(), [("facts", 1, 1, 1)])
    assert_same_rows(published(), [("facts", 2, 2, 0)])


def test_rebuilt_table_replaces_previous_version_only_when_fully_copied(
    store, published, target
):
    for name in ("facts", "other", "emptied"):
        store(name, JANUARY)
    published()
    store("facts", APRIL, JULY)
    store("other", JANUARY, JULY)
    store("emptied")
    replaced_tables = [("other", 2, 2, 0), ("emptied", 0, 0, 0)]
    with refusing(APRIL):
        assert_same_rows(published(), [("facts", 1, 0, 1), *replaced_tables])
    assert_same_rows(published(), [("facts", 2, 2, 0), *replaced_tables])
    assert len(list_parquet_files(target / "gold" / "_superseded")) == 3


def test_publishing_empty_layer_logs_warning(published, caplog):
    with caplog.at_level(logging.WARNING):
        assert published().isEmpty()
    assert "no Parquet files" in caplog.text


def test_reregistering_table_discovers_new_partitions_without_data_loss(spark, store):
    catalog.register(spark, "registered", [store("facts", JANUARY)])
    assert spark.table("registered.facts").count() == 1
    table = store("facts", JANUARY, "2024-4-01")
    catalog.register(spark, "registered", [table])
    expected = [("007", JANUARY), ("007", "2024-4-01")]
    assert_same_rows(
        spark.sql("SELECT id, snapshot_date FROM registered.facts"), expected
    )
    spark.sql("DROP DATABASE registered CASCADE")
    assert_same_rows(table.read(), expected)


def test_register_does_not_replace_managed_table(spark, store):
    spark.range(3).write.saveAsTable("default.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register(spark, "default", [store("managed", JANUARY)])
    assert spark.table("default.managed").count() == 3


def test_export_overwrites_previous_output(spark, tmp_path):
    for rows in ([("old", 1.0)] * 3, [(' a "b",\\ é', 640.0), ("", None)]):
        report_df = create_local_dataframe(spark, rows, "name string, mean double")
        (path,) = export.export_reports(spark, {"means": report_df}, str(tmp_path))
    assert list(tmp_path.glob("[!_]*/**/*.csv")) == [Path(path)]
    assert (
        Path(path).read_text("utf-8")
        == '"name","mean"\n" a ""b"",\\ é","640.0"\n"",""\n'
    )
