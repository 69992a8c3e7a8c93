"""Tests that compare models with dense NumPy solutions and check accuracy on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import APRIL, JANUARY, JULY, OCTOBER
from wardlens.datasets import HOSPITALS, MEASURE_DATASETS
from wardlens.models import drop_risk, imputation, peers, ratings
from wardlens.plans.benchmarks import (
    PROFILE_COLUMNS,
    PROFILE_SUBJECTS,
    compute_standard_scores,
)
from wardlens.plans.history import get_listing_ratings
from wardlens.plans.measures import MEASURE_KEY
from wardlens.queries import modelling
from wardlens.queries.workspace import Inputs
from wardlens.session import create_local_dataframe
from wardlens.sources.scratch import materialize

RATINGS_SCHEMA = "hospital_id string, snapshot_date string, rating double"
SCORES_SCHEMA = ", ".join(f"{name} double" for name in PROFILE_COLUMNS)
LABELLED_PROFILES_SQL = """
SELECT s.*, hospital_overall_rating AS rating
FROM hospital_standard_scores s LEFT JOIN hospital_listings USING (hospital_id, snapshot_date)
"""


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


@pytest.fixture(scope="module")
def labelled(large_sample_dir) -> pd.DataFrame:
    return sql_to_pandas(large_sample_dir, LABELLED_PROFILES_SQL)


@pytest.fixture(scope="module")
def latest_points(labelled) -> pd.DataFrame:
    latest_pdf = labelled[labelled.snapshot_date == labelled.snapshot_date.max()]
    return latest_pdf.set_index("hospital_id")[PROFILE_COLUMNS].fillna(0).sort_index()


@pytest.fixture(scope="module")
def odd_profiles_and_ratings(spark, odd_dir):
    inputs = Inputs(spark, odd_dir, HOSPITALS, *PROFILE_SUBJECTS)
    input_dfs = compute_standard_scores(inputs.measures), get_listing_ratings(
        inputs.history
    )
    return [materialize(df, "model-input") for df in input_dfs]


@pytest.mark.parametrize(
    "query",
    [
        modelling.similar_hospitals,
        modelling.hospital_peer_clusters,
        modelling.rating_trend_mix_adjusted,
        modelling.rating_prediction,
        modelling.rating_drop_risk,
        modelling.missing_score_imputation,
    ],
)
def test_models_return_finite_values_on_sparse_and_dirty_data(
    query, data_dir, empty_dir, result
):
    assert (len(result) == 0) == (data_dir == empty_dir)
    assert np.isfinite(result.columns[-1].to_numpy()).all()


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (4, 4), (7, 6)])
def test_no_empty_clusters_when_point_magnitudes_vary_widely(spark, distinct, clusters):
    rows = [(str(i), *[1000.0 ** (i % distinct)] * 5) for i in range(70)]
    clustered_df = peers.cluster_hospitals(
        create_local_dataframe(spark, rows, f"hospital_id string, {SCORES_SCHEMA}")
    )
    assert set(clustered_df.toPandas().cluster_id) == set(range(clusters))


def test_adjusted_trend_matches_least_squares_with_hospital_fixed_effects(spark):
    rng = random.Random(0)
    dates = [JANUARY, APRIL, JULY]
    observations = [
        (hospital, period)
        for hospital in range(30)
        for period in range(3)
        if rng.random() < 0.6
    ]
    star_ratings = [float(rng.randint(1, 5)) for _ in observations]
    design_matrix = [
        [*np.eye(3)[period], *np.eye(30)[hospital]] for hospital, period in observations
    ]
    effects = np.linalg.lstsq(np.array(design_matrix), star_ratings)[0]
    baseline = np.mean(
        [
            rating
            for (_, period), rating in zip(observations, star_ratings)
            if period == 0
        ]
    )

    rows = [
        (str(hospital), dates[period], rating)
        for (hospital, period), rating in zip(observations, star_ratings)
    ]
    rows += [("newcomer", OCTOBER, 5.0), ("0", OCTOBER, None)]
    trend_df = ratings.compute_mix_adjusted_trend(
        create_local_dataframe(spark, rows, RATINGS_SCHEMA)
    )
    assert_same_rows(
        trend_df.select("snapshot_date", "adjusted_rating"),
        [*zip(dates, (baseline + effects[:3] - effects[0]).tolist()), (OCTOBER, None)],
    )


def test_single_observation_returns_null_fit_and_neutral_prediction(spark):
    schema = f"hospital_id string, snapshot_date string, {SCORES_SCHEMA}"
    profiles_df = create_local_dataframe(spark, [("1", JULY, *[1.0] * 5)], schema)
    ratings_df = create_local_dataframe(spark, [("1", JULY, 5.0)], RATINGS_SCHEMA)
    contributions_df = ratings.compute_rating_contributions(profiles_df, ratings_df)
    assert_same_rows(contributions_df.drop("term"), [(None, 1, None)] * 6)
    assert_same_rows(
        ratings.predict_ratings(profiles_df, ratings_df), [("1", JULY, 5.0, 3.0)]
    )


def test_latest_ratings_do_not_leak_into_predictions_or_earlier_risks(
    odd_profiles_and_ratings,
):
    profiles_df, ratings_df = odd_profiles_and_ratings
    is_latest = (
        col("snapshot_date") == ratings_df.agg(F.max("snapshot_date")).first()[0]
    )
    perturbed_df = ratings_df.withColumn(
        "rating", when(is_latest, 1.0).otherwise(col("rating"))
    )
    predictions, risks = (
        [model(profiles_df, labels_df) for labels_df in (ratings_df, perturbed_df)]
        for model in (ratings.predict_ratings, drop_risk.drop_risks)
    )
    assert_same_rows(*(df.drop("actual_rating") for df in predictions))
    assert_same_rows(*(df.where(~is_latest).drop("dropped") for df in risks))


def test_drop_risks_meet_auc_and_calibration_thresholds(spark, large_sample_dir):
    risks_df = modelling.rating_drop_risk(spark, large_sample_dir)
    outcomes = risks_df.where("dropped IS NOT NULL").toPandas()
    positives = outcomes.risk[outcomes.dropped].to_numpy()
    negatives = outcomes.risk[~outcomes.dropped].to_numpy()
    auc = (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2
    assert auc >= 0.65
    assert abs(outcomes.risk.mean() - outcomes.dropped.mean()) <= 0.05
    assert drop_risk.evaluate_backtest(risks_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_drop_label_compares_consecutive_snapshots(odd_dir, odd_profiles_and_ratings):
    _, expected = run_sql(
        odd_dir,
        """WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
                         FROM hospital_listings)
           SELECT a.hospital_id, a.snapshot_date, a.hospital_overall_rating,
                  b.hospital_overall_rating < a.hospital_overall_rating
           FROM aged a LEFT JOIN aged b ON a.hospital_id = b.hospital_id AND b.age = a.age - 1
           WHERE a.age <= 2 AND a.has_overall_rating""",
    )
    assert_same_rows(
        drop_risk.drop_risks(*odd_profiles_and_ratings).drop("risk"), expected
    )


def test_held_out_scores_do_not_leak_into_imputation(spark, odd_dir):
    measures_df = Inputs(spark, odd_dir, *MEASURE_DATASETS).measures
    holdout_filter = "source_row % 10 = 0"
    perturbed_df = measures_df.withColumn(
        "score", expr(f"if({holdout_filter}, score + 50, score)")
    )
    estimates = (
        imputation.impute_scores(df, expr(holdout_filter))
        for df in (measures_df, perturbed_df)
    )
    assert_same_rows(*(df.drop("actual_score") for df in estimates))
