"""Queries for hospital change history and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.datasets import (
    COMPLICATIONS,
    HOSPITALS,
    QUALITY_DATASETS,
    SURVEYS,
    UNPLANNED_VISITS,
)
from wardlens.plans import history, identity
from wardlens.plans.layers import with_gold_timestamp
from wardlens.queries.workspace import Inputs, output_layer
from wardlens.sources.tables import TableLayout


def dim_hospital_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 dimension: one row per hospital and period of unchanged attributes."""
    versions_df = history.build_hospital_versions(
        Inputs(spark, data_dir, HOSPITALS).history
    )
    table = output_layer(spark, "gold", target).table("dim_hospital_versions")
    return table.overwrite(with_gold_timestamp(versions_df)).read().drop("created_at")


def hospital_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospitals added, removed or changed from one snapshot to the next."""
    return history.build_change_feed(Inputs(spark, data_dir, HOSPITALS).history)


def scorecard_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill a point-in-time scorecard for each snapshot, using no data from later snapshots."""
    inputs = Inputs(spark, data_dir, HOSPITALS, SURVEYS, *QUALITY_DATASETS)
    scorecards_df = history.build_point_in_time_scorecards(
        inputs.history, inputs.quality, inputs.satisfaction
    )
    layout = TableLayout(partition_by=("scorecard_date",))
    table = output_layer(spark, "gold", target).table("scorecard_history", layout)
    return table.overwrite(with_gold_timestamp(scorecards_df)).read().drop("created_at")


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospital performance tier transitions between consecutive snapshots."""
    return history.count_tier_transitions(Inputs(spark, data_dir, HOSPITALS).history)


def hospital_rating_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each hospital's ratings: first, last, rises, drops and longest high streak."""
    return history.summarise_rating_trajectories(
        Inputs(spark, data_dir, HOSPITALS).history
    )


def persistent_worse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals worse than a measure's national benchmark for 3+ consecutive snapshots."""
    return history.find_worse_streaks(
        Inputs(spark, data_dir, COMPLICATIONS, UNPLANNED_VISITS).reported
    )


def hospital_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match hospital names within a city to find likely duplicates with different IDs."""
    return identity.find_fuzzy_name_matches(
        Inputs(spark, data_dir, HOSPITALS).dimension
    )


def hospital_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs linked by phone number or address to track re-registrations and health systems."""
    return identity.build_identity_groups(Inputs(spark, data_dir, HOSPITALS).history)
