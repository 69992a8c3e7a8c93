"""Models of the overall star rating.

`ratings` always has one `rating` per hospital and snapshot, as returned by
`history.get_listing_ratings`. `profiles` has the z-scores from `benchmarks.compute_standard_scores`.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import avg, col, collect_list, count, expr, isnotnull, lit

from wardlens.datasets import HOSPITAL_SNAPSHOT_KEY
from wardlens.functions.numbers import clamp
from wardlens.functions.quoting import literal
from wardlens.functions.ratings import AVERAGE_RATING
from wardlens.operators.least_squares import fit_linear
from wardlens.operators.snapshots import latest_date, collect_snapshot_dates
from wardlens.plans.benchmarks import PROFILE_COLUMNS
from wardlens.session import create_local_dataframe
from wardlens.sources.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
# A z-score beyond this is more likely a misplaced decimal point than a real signal.
_MAX_STANDARD_SCORE = 2.5


def compute_rating_contributions(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Regress the rating on the five domain scores by ordinary least squares, over complete rows.

    The coefficients and R-squared are null if the fit is not unique or all ratings are equal.
    """
    complete_df = profiles.join(ratings, HOSPITAL_SNAPSHOT_KEY).dropna(
        subset=[*PROFILE_COLUMNS, "rating"]
    )
    fit = fit_linear(complete_df, PROFILE_COLUMNS, "rating")
    is_valid = fit.is_unique and fit.r_squared is not None
    return create_local_dataframe(
        profiles.sparkSession,
        [
            (
                term,
                value if is_valid else None,
                fit.observations,
                fit.r_squared if is_valid else None,
            )
            for term, value in {"intercept": fit.intercept, **fit.slopes}.items()
        ],
        "term string, coefficient double, observations bigint, r_squared double",
    )


def prepare_features(profiles: DataFrame) -> DataFrame:
    """Prepare z-scores for modelling: fill nulls with 0 (the mean) and clip outliers."""
    limit = _MAX_STANDARD_SCORE
    clipped = {name: clamp(col(name), -limit, limit) for name in PROFILE_COLUMNS}
    return profiles.fillna(0.0, PROFILE_COLUMNS).withColumns(clipped)


def predict_ratings(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict each hospital's rating in the latest snapshot, training only on earlier snapshots."""
    labelled_df = prepare_features(profiles).join(
        ratings, HOSPITAL_SNAPSHOT_KEY, "left"
    )
    labelled_df = materialize(labelled_df, "labelled-profiles")
    date = col("snapshot_date")
    latest = latest_date(labelled_df)
    train_df = labelled_df.filter((date < latest) & isnotnull("rating"))
    fit = fit_linear(train_df, PROFILE_COLUMNS, "rating")
    prediction = fit.predict() if fit.observations else lit(float(AVERAGE_RATING))
    return labelled_df.filter(date == latest).select(
        *HOSPITAL_SNAPSHOT_KEY,
        col("rating").alias("actual_rating"),
        clamp(prediction, LOWEST_RATING, HIGHEST_RATING).alias("predicted_rating"),
    )


def compute_mix_adjusted_trend(ratings: DataFrame) -> DataFrame:
    """Compute the mean rating per snapshot, raw and adjusted for the mix of rated hospitals.

    Fits the two-way fixed effects model `rating = hospital effect + snapshot effect`. Demeaning by
    hospital removes the hospital effects exactly and leaves one equation per snapshot, so a single
    aggregation replaces iterative fitting. The adjusted rating is null for snapshots that are not
    connected to the first one, directly or transitively, through shared hospitals.
    """
    rated_df = materialize(ratings.filter("rating IS NOT NULL"), "ratings")
    dates = collect_snapshot_dates(rated_df)
    hospital_window = Window.partitionBy("hospital_id")
    overlaps = ", ".join(
        f"sum(int(array_contains(own_dates, {literal(date)})) / size(own_dates))"
        for date in dates
    )
    equations = sorted(
        rated_df.withColumns(
            {
                "own_mean": avg("rating").over(hospital_window),
                "own_dates": collect_list("snapshot_date").over(hospital_window),
            }
        )
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("hospitals"),
            avg("rating").alias("raw_rating"),
            expr("sum(rating - own_mean) AS excess"),
            expr(f"array({overlaps}) AS overlap"),
        )
        .collect()
    )
    effects = _solve_snapshot_effects(equations)
    return create_local_dataframe(
        ratings.sparkSession,
        [
            (
                *row[:3],
                equations[0].raw_rating + effects[index] if index in effects else None,
            )
            for index, row in enumerate(equations)
        ],
        "snapshot_date string, hospitals_rated bigint, raw_rating double, adjusted_rating double",
    )


def _solve_snapshot_effects(equations: list[Row]) -> dict[int, float]:
    """Solve for the effects of the snapshots connected to the first, which is the baseline."""
    if not equations:
        return {}
    overlap = np.array([row.overlap for row in equations])
    is_connected = np.arange(len(equations)) == 0
    for _ in equations:
        is_connected = (overlap[is_connected] > 0).any(axis=0)
    free_indices = np.flatnonzero(is_connected)[1:]
    system = np.diag([row.hospitals for row in equations]) - overlap
    demeaned_sums = np.array([row.excess for row in equations])
    solution = np.linalg.solve(
        system[np.ix_(free_indices, free_indices)], demeaned_sums[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), solution.tolist()))}
