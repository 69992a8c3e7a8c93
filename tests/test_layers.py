"""Tests for silver and gold builds on a small hospital dataset with hand-computed results."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, rows_of
from tests.made_up import (
    APRIL,
    JANUARY,
    NOON,
    bronze_table,
    make_hospital_row,
    make_score_row,
    make_survey_row,
    write_tables,
)
from wardlens import datasets
from wardlens.cli import main
from wardlens.datasets import (
    COMPLICATIONS,
    HOSPITALS,
    INFECTIONS,
    SPENDING,
    SURVEYS,
    UNPLANNED_VISITS,
)
from wardlens.plans import layers, reports
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.tables import Layer

WORSE = "Worse than the national rate"
BETTER = "Better than the national rate"
ONE_OF_SIXTEEN = {
    "count_of_mort_measures_better": "1",
    "count_of_facility_mort_measures": "16",
}
BRONZE = {
    HOSPITALS: [
        make_hospital_row("1", JANUARY, "2", facility_name="OLD NAME"),
        make_hospital_row(
            " 000001", APRIL, "4", facility_name=" ST JOHN'S ", **ONE_OF_SIXTEEN
        ),
        make_hospital_row("2", JANUARY, "5", facility_name="VALID"),
        make_hospital_row(
            "2", APRIL, "5", facility_name="WITHHELD", hospital_type="Not Available"
        ),
        make_hospital_row("3", APRIL, "3", facility_name="FIRST", hospital_type=None),
        make_hospital_row("3", APRIL, "3.5", facility_name="SECOND"),
        make_hospital_row(None, APRIL, "1"),
    ],
    COMPLICATIONS: [
        make_score_row(
            "1", APRIL, "A", "0.125", compared_to_national=f" {WORSE} ", footnote="kept"
        ),
        make_score_row("1", APRIL, "B", "0", compared_to_national=BETTER),
        make_score_row(
            "1", APRIL, "C", "Not Available", compared_to_national=WORSE.upper()
        ),
        make_score_row("01", APRIL, "C", "99"),
        make_score_row("1", APRIL, None, "99"),
        make_score_row("2", JANUARY, "A", "7"),
        make_score_row(None, APRIL, "A", "99"),
    ],
    INFECTIONS: [make_score_row("4", APRIL, "A", "2")],
    UNPLANNED_VISITS: [
        make_score_row("1", APRIL, "A", "-3", compared_to_national=f" {WORSE}")
    ],
    SPENDING: [make_score_row("1", APRIL, "A", "1.0004")],
    SURVEYS: [
        make_survey_row(
            "1", APRIL, "H_STAR_RATING", "5", number_of_completed_surveys="80"
        ),
        make_survey_row(
            "1", APRIL, "h_tidy_stars", "2", number_of_completed_surveys="90"
        ),
        make_survey_row(
            "1", APRIL, "H_TIDY_TOP", "1", number_of_completed_surveys="999"
        ),
        make_survey_row("3", APRIL, "H_START_TOP", "Not Applicable"),
    ],
}


class SmallLake:
    """Test lakehouse that builds silver and gold layers from a bronze directory."""

    def __init__(self, spark, base_dir: Path, bronze_location: str | None = None):
        self.spark = spark
        self.bronze = BronzeLayer(
            spark, bronze_location or write_tables(base_dir / "bronze", BRONZE)
        )
        self.silver, self.gold = (
            Layer(spark, str(base_dir / name)) for name in ("silver", "gold")
        )

    def build(self, resume: bool = False) -> "SmallLake":
        bronze, silver, gold = (
            layer.location for layer in (self.bronze, self.silver, self.gold)
        )
        self.silver_run = layers.build_silver(self.spark, bronze, silver, resume=resume)
        self.gold_run = layers.build_gold(self.spark, silver, gold, resume=resume)
        return self

    def rows(self, table_name: str):
        return self.gold.read(table_name).drop("created_at")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> SmallLake:
    return SmallLake(spark, tmp_path_factory.mktemp("lakehouse")).build()


def test_silver_keeps_first_row_per_key_with_all_columns(built):
    complications_df = built.silver.read(COMPLICATIONS.silver_table)
    assert {"ingested_at", "source_file", "transformed_at"} <= set(
        complications_df.columns
    )
    assert_same_rows(
        complications_df.select("hospital_id", "measure_id", "score", "footnote"),
        [
            ("000001", "A", 0.125, "kept"),
            ("000001", "B", 0.0, None),
            ("000001", "C", None, None),
            ("000002", "A", 7.0, None),
            (None, "A", 99.0, None),
        ],
    )


def test_dimension_falls_back_to_latest_valid_row(built):
    assert_same_rows(
        built.rows(datasets.DIM_HOSPITAL).select(
            "hospital_id", "hospital_name", "rating_eligible"
        ),
        [
            ("000001", "St John'S", True),
            ("000002", "Valid", True),
            ("000003", "First", False),
        ],
    )


def test_quality_fact_has_null_counts_for_subjects_without_rows(built):
    assert_same_rows(
        built.rows(datasets.FACT_QUALITY),
        [
            ("000001", APRIL, 0.062, 3, 1, 1, None, None, -3.0, 0, 0, 1.0),
            ("000002", JANUARY, 7.0, 1, 0, 0, None, None, None, None, None, None),
            ("000004", APRIL, None, None, None, None, 2.0, 1, None, None, None, None),
        ],
    )


def test_satisfaction_fact_includes_all_measure_ids_containing_star(built):
    assert_same_rows(
        built.rows(datasets.FACT_SATISFACTION),
        [("000001", APRIL, 3.5, 90.0, 2, 5.0), ("000003", APRIL, None, None, 0, None)],
    )


def test_scorecard_uses_only_latest_snapshot_and_keeps_duplicate_listings(built):
    selected_columns = [
        "mort_better_pct",
        "complications_avg_score",
        "performance_tier",
        "scorecard_date",
    ]
    assert_same_rows(
        built.rows(datasets.SCORECARD).select("hospital_id", *selected_columns),
        [
            ("000001", 0.062, 0.062, "High Performing", APRIL),
            ("000002", None, None, "Unrated", APRIL),
            ("000003", None, None, "Average", APRIL),
            ("000003", None, None, "Below Average", APRIL),
        ],
    )


def test_failed_silver_step_marks_downstream_gold_stale_and_fails_command(
    spark, tmp_path
):
    lakehouse = SmallLake(spark, tmp_path).build()
    without_scores = bronze_table(SPENDING, BRONZE[SPENDING]).drop_columns("score")
    pq.write_table(without_scores, tmp_path / "bronze" / "bronze_spending.parquet")
    bronze_arg, silver_arg, gold_arg = (
        f"--{name}={tmp_path / name}" for name in ("bronze", "silver", "gold")
    )
    assert main(["silver", bronze_arg, silver_arg, "--resume"]) == 1
    assert main(["gold", silver_arg, gold_arg, "--resume"]) == 1

    assert layers.get_step_statuses(lakehouse.silver)[SPENDING.silver_table].startswith(
        "failed"
    )
    assert lakehouse.silver.read(SPENDING.silver_table).count() == 1
    assert {
        step
        for step in layers.get_step_statuses(lakehouse.gold).items()
        if step[1] != "ok"
    } == {
        (datasets.FACT_QUALITY, f"stale: built on {SPENDING.silver_table}"),
        (datasets.SCORECARD, f"stale: built on {datasets.FACT_QUALITY}"),
    }


def test_merge_command_matches_full_rebuild(spark, tmp_path, built):
    late_arrival = {"ingested_at": NOON + timedelta(days=1)}
    initial_rows = {dataset: rows[:1] for dataset, rows in BRONZE.items()}
    lakehouse = SmallLake(
        spark, tmp_path, write_tables(tmp_path / "bronze", initial_rows)
    ).build()
    write_tables(
        tmp_path / "bronze",
        {
            dataset: [rows[0], *(row | late_arrival for row in rows[1:])]
            for dataset, rows in BRONZE.items()
        },
    )
    location_args = (
        f"--{name}={tmp_path / name}" for name in ("bronze", "silver", "gold")
    )
    assert main(["merge", *location_args, "--since=2025-10-01"]) == 0
    for table in datasets.GOLD_TABLES:
        assert_same_rows(lakehouse.rows(table), built.rows(table))


@pytest.mark.parametrize("resume", [False, True])
def test_rerun_after_bronze_changes_leaves_no_stale_rows(spark, tmp_path, resume):
    lakehouse = SmallLake(spark, tmp_path).build()
    write_tables(
        tmp_path / "bronze", {HOSPITALS: [make_hospital_row("9", JANUARY, "3")]}
    )
    lakehouse.build(resume)
    assert_same_rows(
        lakehouse.rows(datasets.FACT_RATINGS).select("hospital_id"), [("000009",)]
    )
    assert_same_rows(
        lakehouse.rows(datasets.SCORECARD).select("scorecard_date"), [(JANUARY,)]
    )
    assert lakehouse.rows(datasets.FACT_QUALITY).isEmpty()


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory, sample_dir) -> SmallLake:
    return SmallLake(spark, tmp_path_factory.mktemp("sample"), sample_dir).build()


def test_fact_files_are_sorted_by_hospital_id(sample):
    files = list(
        Path(sample.gold.location.removeprefix("file:")).glob("fact_*/*/*.parquet")
    )
    assert files
    for file in files:
        ids = pq.ParquetFile(file).read()["hospital_id"].to_pylist()
        assert ids == sorted(ids)


def test_report_totals_reconcile(sample):
    scorecard_df = sample.rows(datasets.SCORECARD)
    results = reports.build_all_reports(sample.rows)
    tables = [df.toPandas() for df in results.values()]
    tiers, _, _, by_rating, trends, ownership, emergency = tables
    tier_counts = dict(zip(tiers.performance_tier, tiers.hospital_count))
    rated_count = scorecard_df.count() - tier_counts["Unrated"]
    latest = trends.iloc[-1]

    assert sum(tier_counts.values()) == scorecard_df.count()
    assert (
        ownership.hospital_count.sum() == emergency.hospital_count.sum() == rated_count
    )
    assert by_rating.hospital_count.sum() <= latest.hospitals_rated == rated_count
    assert (
        ownership.high_performing.sum()
        == latest.high_performers
        == tier_counts["High Performing"]
    )
    assert ownership.below_average.sum() == tier_counts["Below Average"]
