"""Predict the risk that a hospital's star rating drops in the next snapshot."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lag,
    lead,
    lit,
    when,
)

from wardlens.datasets import HOSPITAL_SNAPSHOT_KEY
from wardlens.models.ratings import LOWEST_RATING, prepare_features
from wardlens.operators.least_squares import linear_combination
from wardlens.operators.snapshots import snapshot_dates_subquery
from wardlens.plans.benchmarks import PROFILE_COLUMNS
from wardlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# A rating tends to revert when it is high relative to the hospital's measures or rating history.
FEATURES = ["rating", "above_own_mean", "last_change", "at_lowest", *PROFILE_COLUMNS]
# Number of risk bins in the backtest, which bounds the rows collected to the driver.
_RISK_STEPS = 1000


def drop_risks(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the risk of a rating drop for rated hospitals in the last two snapshots.

    Trains a logistic regression on the earlier snapshots. The second-to-last snapshot, where
    `dropped` is already known, serves as a backtest; the last is the forecast.
    """
    examples = materialize(_build_examples(profiles, ratings), "drop-cases")
    risk = _fit_logistic_regression(
        examples.filter("age >= 2 AND dropped IS NOT NULL")
    ).alias("risk")
    return examples.filter("age < 2").select(
        *HOSPITAL_SNAPSHOT_KEY, "rating", "dropped", risk
    )


def evaluate_backtest(risks: DataFrame) -> dict[str, float | None]:
    """Log and return ROC AUC and calibration metrics for rows with a known outcome."""
    bins = sorted(
        risks.filter("dropped IS NOT NULL")
        .groupBy(floor(col("risk") * _RISK_STEPS))
        .agg(expr("count_if(dropped)"), expr("count_if(NOT dropped)"), F.sum("risk"))
        .collect()
    )
    positives = negatives = concordant_pairs = total_risk = 0
    for _, bin_pos, bin_neg, bin_risk in bins:
        concordant_pairs += bin_pos * (negatives + bin_neg / 2)
        positives = positives + bin_pos
        negatives = negatives + bin_neg
        total_risk = total_risk + bin_risk
    num_examples = positives + negatives
    metrics = {
        "cases": num_examples,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "share_dropped": positives / num_examples if num_examples else None,
        "mean_risk": total_risk / num_examples if num_examples else None,
    }
    log.info("backtest of the drop risk: %s", metrics)
    return metrics


def _build_examples(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build labels and point-in-time features (no look-ahead) for rated listings."""
    history_window = Window.partitionBy("hospital_id").orderBy("snapshot_date")
    rating, age = col("rating"), col("age")
    has_next_rating = lead(age).over(history_window) == age - 1
    examples = (
        ratings.filter(rating.isNotNull())
        .withColumn("dates", snapshot_dates_subquery(ratings))
        .withColumn("age", expr("size(dates) - array_position(dates, snapshot_date)"))
        .drop("dates")
        .join(profiles, HOSPITAL_SNAPSHOT_KEY, "left")
        .withColumns(
            {
                "dropped": when(
                    has_next_rating, lead(rating).over(history_window) < rating
                ),
                "above_own_mean": rating - avg(rating).over(history_window),
                "last_change": coalesce(
                    rating - lag(rating).over(history_window), lit(0.0)
                ),
                "at_lowest": (rating <= LOWEST_RATING).cast("double"),
            }
        )
    )
    return prepare_features(examples)


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    num_examples, positives = train_df.selectExpr(
        "count(*)", "count_if(dropped)"
    ).first()
    if positives in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((positives + 1) / (num_examples + 2))
    examples = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("double(dropped) AS label"),
    )
    model = LogisticRegression(regParam=1 / num_examples, tol=1e-4).fit(examples)
    slopes = dict(zip(FEATURES, model.coefficients.toArray()))
    return 1 / (1 + exp(-linear_combination(model.intercept, slopes)))
