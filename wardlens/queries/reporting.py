"""Standard report queries. Each reads only the bronze tables it needs."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.datasets import (
    HOSPITALS,
    INFECTIONS,
    SURVEYS,
    TIMELY_CARE,
    UNPLANNED_VISITS,
)
from wardlens.plans import regional, reports
from wardlens.queries.workspace import Inputs, output_layer, store_star_schema
from wardlens.sources import export
from wardlens.sources.scratch import create_scratch_folder


def report_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of hospitals in each performance tier."""
    return reports.tier_distribution(Inputs(spark, data_dir, HOSPITALS).scorecard)


def report_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten states with the highest mean rating."""
    return reports.top_states(Inputs(spark, data_dir, HOSPITALS).scorecard)


def report_worst_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten rated hospitals with the worst readmission scores."""
    inputs = Inputs(spark, data_dir, HOSPITALS, INFECTIONS, UNPLANNED_VISITS)
    return reports.worst_readmissions(inputs.scorecard)


def report_satisfaction_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient satisfaction and completed survey counts across star ratings."""
    return reports.satisfaction_by_rating(
        Inputs(spark, data_dir, HOSPITALS, SURVEYS).scorecard
    )


def report_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the mean rating and the number of high performers across snapshots."""
    return reports.rating_trends(Inputs(spark, data_dir, HOSPITALS).ratings)


def report_ownership_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings and performance tiers across ownership types."""
    return reports.ownership_performance(Inputs(spark, data_dir, HOSPITALS).scorecard)


def report_emergency_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitals with and without emergency services."""
    return reports.emergency_services(
        Inputs(spark, data_dir, HOSPITALS, SURVEYS).scorecard
    )


def report_export_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the seven reports as quoted CSV files and return the lines that were written."""
    layer = output_layer(spark, "gold")
    inputs = Inputs(spark, data_dir, HOSPITALS, SURVEYS, INFECTIONS, UNPLANNED_VISITS)
    store_star_schema(layer, inputs)
    report_dfs = reports.build_all_reports(layer.read)
    paths = export.export_reports(
        spark, report_dfs, target or create_scratch_folder(spark, "reports")
    )
    return export.read_exported_lines(spark, paths)


def rating_trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving data changed each snapshot's initially reported mean rating."""
    return reports.trend_restatements(Inputs(spark, data_dir, HOSPITALS).history)


def scorecard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute scorecard metrics by state, hospital type and ownership, with all subtotals."""
    return reports.scorecard_cube(Inputs(spark, data_dir, HOSPITALS, SURVEYS).scorecard)


def timely_care_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's case-weighted timely care scores with the national scores."""
    inputs = Inputs(spark, data_dir, HOSPITALS, TIMELY_CARE)
    return regional.summarise_timely_care_by_state(inputs.measures, inputs.dimension)


def survey_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of patient survey star ratings by state, measure and snapshot."""
    inputs = Inputs(spark, data_dir, HOSPITALS, SURVEYS)
    return regional.compute_star_distribution(inputs.measures, inputs.dimension)
