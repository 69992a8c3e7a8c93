"""Queries that compare hospital scores by measure."""

from pyspark.sql import Column, DataFrame, SparkSession

from wardlens.datasets import (
    COMPLICATIONS,
    DATASETS,
    MEASURE_DATASETS,
    SPENDING,
    SURVEYS,
    UNPLANNED_VISITS,
)
from wardlens.plans import benchmarks, estimates
from wardlens.queries.workspace import Inputs


def measure_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact national benchmarks for every measure and snapshot."""
    return benchmarks.compute_national_benchmarks(
        Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    )


def measure_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each score against the hospital's national and state peers."""
    inputs = Inputs(spark, data_dir, *DATASETS)
    return benchmarks.compute_peer_ranks(inputs.measures, inputs.dimension)


def hospital_strengths_weaknesses(
    spark: SparkSession, data_dir: str, higher_is_better: Column | None = None
) -> DataFrame:
    """Return each hospital's three best and three worst measures relative to national results."""
    direction = (
        benchmarks.higher_is_better() if higher_is_better is None else higher_is_better
    )
    measures_df = Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    return benchmarks.find_strengths_and_weaknesses(measures_df, direction)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier scores for each measure, such as those with a misplaced decimal point."""
    return benchmarks.find_outliers(Inputs(spark, data_dir, *MEASURE_DATASETS).measures)


def measure_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten hospitals with the largest score change per measure and snapshot."""
    return benchmarks.find_top_movers(
        Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between measures across hospitals and snapshots."""
    return benchmarks.compute_correlations(
        Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every measure over all snapshots, within a small rank error."""
    return estimates.estimate_measure_percentiles(
        Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    )


def hospital_standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise measure scores and average them into a profile of five subject areas."""
    inputs = Inputs(spark, data_dir, *benchmarks.PROFILE_SUBJECTS)
    return benchmarks.compute_standard_scores(inputs.measures)


def spending_vs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospital quality across spending quintiles."""
    inputs = Inputs(spark, data_dir, COMPLICATIONS, UNPLANNED_VISITS, SPENDING, SURVEYS)
    return benchmarks.summarise_by_spending_quintile(
        inputs.quality, inputs.satisfaction
    )
