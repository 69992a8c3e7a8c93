"""Data quality and coverage queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.datasets import (
    COMPLICATIONS,
    DATASETS,
    HOSPITALS,
    MEASURE_DATASETS,
    SURVEYS,
    UNPLANNED_VISITS,
    Dataset,
)
from wardlens.operators.columns import union_by_name
from wardlens.plans import audits, estimates, expectations, profiles, silver
from wardlens.queries.workspace import Inputs, main_columns, output_layer
from wardlens.session import run_all


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per snapshot to detect empty columns and sudden changes."""
    return profiles.profile_columns(Inputs(spark, data_dir, *DATASETS).bronze)


def silver_rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the bronze rows dropped during cleaning, so that bronze and silver reconcile."""
    bronze_dfs = Inputs(spark, data_dir, *DATASETS).bronze
    layer = output_layer(spark, "rejected", target)

    def write_rejected_rows(dataset: Dataset) -> None:
        layer.table(dataset.extract_name).overwrite(
            audits.find_rejected_rows(bronze_dfs[dataset], dataset)
        )

    run_all(
        spark,
        {
            dataset.extract_name: partial(write_rejected_rows, dataset)
            for dataset in DATASETS
        },
    )
    output_columns = [
        "source_row",
        "snapshot_date",
        "hospital_id",
        "reason",
        "kept_source_row",
    ]
    table_names = [dataset.extract_name for dataset in DATASETS]
    return union_by_name(
        layer.read(name).selectExpr(f"'{name}' AS table_name", *output_columns)
        for name in table_names
    )


def measure_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile measure row counts per snapshot across bronze, silver and gold, by drop reason."""
    return audits.reconcile_row_counts(
        Inputs(spark, data_dir, *MEASURE_DATASETS).bronze
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measure keys with conflicting scores, which deduplication would hide."""
    return audits.find_duplicate_key_conflicts(
        Inputs(spark, data_dir, *MEASURE_DATASETS).reported
    )


def number_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the string patterns that numeric parsing silently converts to null."""
    return profiles.profile_parse_failures(Inputs(spark, data_dir, *DATASETS).bronze)


def silver_quality_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run range, consistency and referential integrity checks on silver and write failing rows."""
    inputs = Inputs(spark, data_dir, HOSPITALS, COMPLICATIONS, SURVEYS)
    listings_df = inputs.history.select(main_columns(HOSPITALS))
    complications_df, surveys_df = (
        silver.clean_measures(inputs.bronze[dataset], dataset).select(
            main_columns(dataset)
        )
        for dataset in (COMPLICATIONS, SURVEYS)
    )
    failures_table = output_layer(spark, "audit", target).table("failed_checks")
    return expectations.run_checks(
        listings_df, complications_df, surveys_df, inputs.dimension, failures_table
    )


def hospital_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals missing entire domains in a snapshot, or with measures but no listing."""
    inputs = Inputs(spark, data_dir, *DATASETS)
    return audits.find_reporting_gaps(inputs.history, inputs.measures)


def missing_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a hospital for measure rows with a missing ID by matching on name and city."""
    inputs = Inputs(spark, data_dir, *DATASETS)
    return audits.recover_missing_ids(
        inputs.bronze_among(MEASURE_DATASETS), inputs.history
    )


def scorecard_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why hospitals are unrated or duplicated in the scorecard."""
    inputs = Inputs(spark, data_dir, HOSPITALS)
    return audits.audit_ratings(inputs.dimension, inputs.ratings)


def national_comparison_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count better/worse comparisons that the quality fact misses because of wording variants."""
    bronze_dfs = Inputs(spark, data_dir, COMPLICATIONS, UNPLANNED_VISITS).bronze
    return audits.audit_comparison_wording(
        {
            dataset: silver.cast_measures(df, dataset)
            for dataset, df in bronze_dfs.items()
        }
    )


def approx_hospital_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct reporting hospitals per domain and snapshot from persisted sketches."""
    sketches_df = estimates.build_coverage_sketches(
        Inputs(spark, data_dir, *MEASURE_DATASETS).bronze
    )
    table = output_layer(spark, "audit", target).table("coverage_sketches")
    return estimates.estimate_coverage(table.overwrite(sketches_df).read())


def approx_heavy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter facility IDs, which suggest that many sites report under one ID."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir, *DATASETS).bronze)


def audit_sample_by_stratum(
    spark: SparkSession, data_dir: str, one_in: int = 20, salt: str = "audit1"
) -> DataFrame:
    """Draw a reproducible stratified sample of hospitals, with sampling weights."""
    return estimates.draw_audit_sample(
        Inputs(spark, data_dir, HOSPITALS).dimension, one_in, salt
    )
