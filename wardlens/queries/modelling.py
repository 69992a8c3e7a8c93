"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.datasets import HOSPITALS, MEASURE_DATASETS
from wardlens.models import drop_risk, imputation, peers, ratings
from wardlens.plans.benchmarks import PROFILE_SUBJECTS, compute_standard_scores
from wardlens.plans.history import get_listing_ratings
from wardlens.queries.workspace import Inputs
from wardlens.sources.scratch import materialize


def similar_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five nearest neighbours by quality profile, for benchmarking."""
    reported_df = Inputs(spark, data_dir, *PROFILE_SUBJECTS).reported
    return peers.find_similar_hospitals(peers.get_latest_profiles(reported_df))


def hospital_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into six peer groups by quality profile."""
    reported_df = Inputs(spark, data_dir, *PROFILE_SUBJECTS).reported
    return peers.cluster_hospitals(peers.get_latest_profiles(reported_df))


def rating_trend_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating trend, adjusted for hospitals entering and leaving the rated set."""
    return ratings.compute_mix_adjusted_trend(
        get_listing_ratings(Inputs(spark, data_dir, HOSPITALS).history)
    )


def rating_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each quality domain contributes to the overall star rating."""
    return ratings.compute_rating_contributions(*_profiles_and_ratings(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on quality profiles and predict star ratings for all hospitals, including unrated."""
    return ratings.predict_ratings(*_profiles_and_ratings(spark, data_dir))


def rating_drop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which hospitals' ratings will drop in the next snapshot, and log backtest results."""
    risks_df = drop_risk.drop_risks(*_profiles_and_ratings(spark, data_dir))
    drop_risk.evaluate_backtest(risks_df)
    return risks_df


def missing_score_imputation(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 10
) -> DataFrame:
    """Impute missing scores and log the error on a holdout set of known scores."""
    measures_df = Inputs(spark, data_dir, *MEASURE_DATASETS).measures
    is_holdout = col("source_row") % hold_out_one_in == 0
    imputed_df = materialize(
        imputation.impute_scores(measures_df, is_holdout), "estimates"
    )
    imputation.evaluate_holdout_error(imputed_df)
    return imputed_df.drop("mean", "spread")


def _profiles_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir, HOSPITALS, *PROFILE_SUBJECTS)
    return compute_standard_scores(inputs.measures), get_listing_ratings(inputs.history)
