"""Tests for incrementally merging new and late-arriving rows into existing tables."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    APRIL,
    JANUARY,
    JULY,
    bronze_table,
    make_hospital_row,
    make_score_row,
    list_parquet_files,
)
from wardlens import datasets
from wardlens.datasets import HOSPITALS, SPENDING
from wardlens.plans import gold, incremental, layers, measures

EXISTING_ROWS = [
    make_score_row("1", JANUARY, "A", "1", source_row=10),
    make_score_row("1", APRIL, "A", "2", source_row=20),
    make_score_row("2", APRIL, "A", "3", source_row=30),
    make_score_row("3", APRIL, "A", "4", source_row=40),
    make_score_row(None, APRIL, "A", "5", source_row=50),
]
INCOMING_ROWS = [
    make_score_row("1", APRIL, "A", "6", source_row=19),
    make_score_row("2", APRIL, "A", "99", source_row=31),
    make_score_row(None, APRIL, "A", "7", source_row=49),
    make_score_row("1", JULY, "A", "99", source_row=61),
    make_score_row("1", JULY, "A", "8", source_row=60),
]


@pytest.fixture
def spending(spark):
    return lambda rows: spark.createDataFrame(bronze_table(SPENDING, rows))


def write_silver_table(layer, table_name, bronze_df):
    silver_df = layers.with_silver_timestamp(
        layers.build_silver_rows(table_name, bronze_df)
    )
    return layers.silver_table(layer, table_name).overwrite(silver_df)


def test_hospital_upsert_updates_only_for_newer_snapshot_or_earlier_source_row(
    spark, layer
):
    existing = [
        make_hospital_row(key, APRIL, source_row=10 * i)
        for i, key in enumerate([None, *"123"], 1)
    ]
    incoming = [
        make_hospital_row(None, JULY, source_row=50),
        make_hospital_row("1", JANUARY, source_row=1),
        make_hospital_row("2", APRIL, source_row=29),
        make_hospital_row("3", APRIL, source_row=41),
        make_hospital_row("4", JANUARY, source_row=60),
    ]
    existing = spark.createDataFrame(bronze_table(HOSPITALS, existing))
    incoming = spark.createDataFrame(bronze_table(HOSPITALS, incoming))
    table = write_silver_table(layer, datasets.HOSPITAL_LATEST, existing)

    assert_same_rows(
        incremental.merge_latest_hospitals(table, incoming),
        [
            (None, "updated", 10),
            ("000002", "updated", 30),
            ("000004", "inserted", None),
        ],
    )
    assert_same_rows(
        table.read().select("hospital_id", "source_row"),
        [(None, 50), ("000001", 20), ("000002", 29), ("000003", 40), ("000004", 60)],
    )
    version = table.version()
    assert incremental.merge_latest_hospitals(table, incoming).isEmpty()
    assert table.version() == version


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(layer, spending):
    table = write_silver_table(layer, SPENDING.silver_table, spending(EXISTING_ROWS))
    january_files = list_parquet_files(f"{table.path}/snapshot_date={JANUARY}")

    assert_same_rows(
        incremental.merge_measures(table, spending(INCOMING_ROWS), SPENDING).drop(
            "measure_id"
        ),
        [
            ("000001", APRIL, "updated"),
            (None, APRIL, "updated"),
            ("000001", JULY, "inserted"),
        ],
    )
    assert incremental.merge_measures(
        table, spending(INCOMING_ROWS), SPENDING
    ).isEmpty()
    assert_same_rows(
        table.read().select("score"), [(float(value),) for value in "134678"]
    )
    assert (
        list_parquet_files(f"{table.path}/snapshot_date={JANUARY}")
        == january_files
        != set()
    )


def test_refresh_recomputes_only_affected_keys_and_is_idempotent(layer, spending):
    def build_fact(rows):
        return gold.quality_fact(
            measures.measures_from_bronze({SPENDING: spending(rows)})
        )

    table = layers.gold_table(layer, datasets.FACT_QUALITY).overwrite(
        layers.with_gold_timestamp(build_fact(EXISTING_ROWS))
    )
    january_files = list_parquet_files(f"{table.path}/snapshot_date={JANUARY}")
    inputs = [
        measures.reported({SPENDING: spending(rows)})
        for rows in (EXISTING_ROWS + INCOMING_ROWS, INCOMING_ROWS)
    ]

    assert_same_rows(
        incremental.refresh_quality_fact(table, *inputs),
        [
            ("000001", APRIL, "refreshed"),
            ("000002", APRIL, "refreshed"),
            ("000001", JULY, "inserted"),
        ],
    )
    incremental.refresh_quality_fact(table, *inputs)
    assert_same_rows(
        table.read().drop("created_at"), build_fact(EXISTING_ROWS + INCOMING_ROWS)
    )
    assert (
        list_parquet_files(f"{table.path}/snapshot_date={JANUARY}")
        == january_files
        != set()
    )
