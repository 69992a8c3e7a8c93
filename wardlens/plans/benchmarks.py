"""Benchmark scores across hospitals. Inputs are deduplicated, long-format measure rows.

Each measure and snapshot has scores from every hospital, so ranks and quantiles are derived from
counts of distinct scores to avoid sorting or collecting all scores in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expr,
    lag,
    stddev_samp,
    try_divide,
    when,
)

from wardlens.datasets import (
    COMPLICATIONS,
    HOSPITAL_SNAPSHOT_KEY,
    INFECTIONS,
    SPENDING,
    SURVEYS,
    UNPLANNED_VISITS,
)
from wardlens.functions.numbers import round_half_even
from wardlens.operators.correlation import pairwise_correlations
from wardlens.operators.dedupe import top_per_key
from wardlens.operators.ordering import quantiles, value_counts, with_running_count
from wardlens.operators.skew import join_summary
from wardlens.plans.measures import MEASURE, MEASURE_KEY, MEASURE_SNAPSHOT
from wardlens.plans.regional import with_state
from wardlens.sources.scratch import materialize_in_small_tasks

# Maps each dataset in a hospital's profile to its z-score column.
PROFILE_SUBJECTS = {
    COMPLICATIONS: "complications_z",
    INFECTIONS: "infections_z",
    UNPLANNED_VISITS: "readmission_z",
    SPENDING: "spending_z",
    SURVEYS: "satisfaction_z",
}
PROFILE_COLUMNS = list(PROFILE_SUBJECTS.values())
# Margin beyond an IQR fence, so that floating-point error does not produce false outliers.
FENCE_TOLERANCE = 1e-6


def compute_national_benchmarks(measures: DataFrame) -> DataFrame:
    """Compute the exact mean, standard deviation, min, max and quartiles per measure and snapshot."""
    counts = value_counts(_non_null_scores(measures), MEASURE_SNAPSHOT, "score")
    # Shift by the group minimum to keep the variance numerically stable when scores are close.
    shifted_sum = "sum(count * (score - lowest))"
    sum_squares = "sum(count * pow(score - lowest, 2))"
    squared_deviations = (
        f"greatest({sum_squares} - pow({shifted_sum}, 2) / sum(count), 0)"
    )
    return counts.groupBy(MEASURE_SNAPSHOT).agg(
        F.sum("count").alias("hospital_count"),
        expr("sum(count * score) / sum(count) AS mean_score"),
        expr(f"sqrt(try_divide({squared_deviations}, sum(count) - 1)) AS stddev_score"),
        F.min("score").alias("min_score"),
        *quantiles("score", {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
        F.max("score").alias("max_score"),
    )


def find_outliers(
    measures: DataFrame, reach: float = 3.0, min_scores: int = 10
) -> DataFrame:
    """Find scores more than `reach` interquartile ranges outside their measure's quartiles."""
    scores = materialize_in_small_tasks(_non_null_scores(measures), "scores")
    fence_offset = reach * (col("p75") - col("p25"))
    fences = (
        compute_national_benchmarks(scores)
        .filter(f"hospital_count >= {min_scores} AND p25 < p75")
        .select(
            *MEASURE_SNAPSHOT,
            col("hospital_count").alias("count"),
            (col("p25") - fence_offset).alias("low_fence"),
            (col("p75") + fence_offset).alias("high_fence"),
        )
    )
    side = when(expr("low_fence - score") > FENCE_TOLERANCE, "low").when(
        expr("score - high_fence") > FENCE_TOLERANCE, "high"
    )
    return (
        join_summary(scores, fences, MEASURE_SNAPSHOT, spread_by="hospital_id")
        .select(*MEASURE_KEY, "score", "low_fence", "high_fence", side.alias("side"))
        .filter("side IS NOT NULL")
    )


def compute_peer_ranks(measures: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each score's national percentile and state rank, in ascending order of score."""
    scores = materialize_in_small_tasks(
        with_state(_non_null_scores(measures), dimension), "scores"
    )
    join_keys = ["score", *MEASURE_SNAPSHOT, "state"]
    counts = scores.groupBy(join_keys).count()
    ranks = with_running_count(
        counts, MEASURE_SNAPSHOT, "score", "count", "state"
    ).selectExpr(
        *join_keys,
        "count",
        "coalesce(try_divide(below, total - 1), 0) AS national_percentile",
        "CASE WHEN state IS NOT NULL THEN subgroup_below + 1 END AS state_rank",
        "CASE WHEN state IS NOT NULL THEN subgroup_total END AS state_peers",
    )
    return join_summary(scores, ranks, join_keys, spread_by="hospital_id").select(
        *MEASURE_KEY,
        "state",
        "score",
        "national_percentile",
        "state_rank",
        "state_peers",
    )


def higher_is_better() -> Column:
    """Infer whether higher is better from a measure's domain or id suffix; null if neither applies."""
    lower_is_better_domains = [
        dataset.domain for dataset in (COMPLICATIONS, UNPLANNED_VISITS, SPENDING)
    ]
    return (
        when(col("domain").isin(lower_is_better_domains), False)
        .when(col("measure_id").rlike(r"_(RATIO|MIN|LOW|WALKOUT_PCT)\z"), False)
        .when(col("measure_id").rlike(r"_(STARS|RATING|TOP|PCT)\z"), True)
    )


def find_strengths_and_weaknesses(
    measures: DataFrame, direction: Column, top_n: int = 3
) -> DataFrame:
    """Find the measures on which each hospital ranks furthest above and below the national median.

    `direction` indicates whether higher is better for each domain and measure. `standing` is the
    fraction of scores for the same measure and snapshot that are worse, with ties counted as half.
    """
    # Adding 0.0 normalises -0.0 to 0.0.
    signed_score = when(direction, col("score")).when(~direction, -col("score")) + 0.0
    signed_rows = (
        _non_null_scores(measures)
        .withColumn("merit", signed_score)
        .filter("merit IS NOT NULL")
    )
    scores = materialize_in_small_tasks(signed_rows, "scores")
    join_keys = [*MEASURE_SNAPSHOT, "merit"]
    percentile_ranks = value_counts(scores, MEASURE_SNAPSHOT, "merit").selectExpr(
        *join_keys,
        "count",
        "(below + count / 2) / total AS standing",
        "total AS peer_count",
    )
    ranked = join_summary(
        scores, percentile_ranks.filter("standing != 0.5"), join_keys, "hospital_id"
    )
    classified = ranked.withColumn(
        "side", expr("if(standing > 0.5, 'strength', 'weakness')")
    )
    most_extreme_first = [expr("if(standing > 0.5, -standing, standing)"), *MEASURE]
    top_measures = top_per_key(
        classified, [*HOSPITAL_SNAPSHOT_KEY, "side"], most_extreme_first, top_n, "place"
    )
    output_columns = [
        *HOSPITAL_SNAPSHOT_KEY,
        "side",
        "place",
        *MEASURE,
        "score",
        "standing",
        "peer_count",
    ]
    # Materialize here so the join and sorts run in small tasks regardless of the caller's settings.
    return materialize_in_small_tasks(top_measures.select(output_columns), "places")


def find_top_movers(measures: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the hospitals that changed most from their previous score, per measure and snapshot."""
    history_window = Window.partitionBy("hospital_id", "domain", "measure_id").orderBy(
        "snapshot_date"
    )
    score_changes = (
        _non_null_scores(measures)
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(history_window),
                "previous_score": lag("score").over(history_window),
            }
        )
        .withColumn("score_change", round_half_even("score - previous_score", 6))
        .filter("score_change != 0")
    )
    largest_first = [F.abs("score_change").desc(), "hospital_id"]
    return top_per_key(
        score_changes, MEASURE_SNAPSHOT, largest_first, top_n, "place"
    ).select(
        *MEASURE_SNAPSHOT,
        "place",
        "hospital_id",
        "previous_date",
        "previous_score",
        "score",
        "score_change",
    )


def compute_correlations(measures: DataFrame, min_observations: int = 30) -> DataFrame:
    """Compute the Pearson correlation per measure pair, over hospital snapshots with both scores."""
    scores = _non_null_scores(measures).withColumn(
        "measure", concat_ws(":", "domain", "measure_id")
    )
    pairs = pairwise_correlations(scores, HOSPITAL_SNAPSHOT_KEY, "measure", "score")
    return pairs.filter(col("pair_count") >= min_observations).withColumnsRenamed(
        {"variable_a": "measure_a", "variable_b": "measure_b"}
    )


def with_mean_and_stddev(
    measures: DataFrame, group_keys: Sequence[str], value: str
) -> DataFrame:
    """Add each group's `mean` and sample standard deviation (`spread`), dropping constant groups."""
    rows = materialize_in_small_tasks(measures, "values")
    group_stats = (
        rows.groupBy(*group_keys)
        .agg(
            count("*").alias("count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("spread"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .filter("varies")
    )
    return join_summary(
        rows, group_stats.drop("varies"), group_keys, spread_by="hospital_id"
    )


def compute_standard_scores(measures: DataFrame) -> DataFrame:
    """Compute the mean z-score in each of the five profile domains, per hospital and snapshot.

    Patient surveys use their star ratings. Measures with zero variance are excluded.
    """
    value = when(col("domain") == SURVEYS.domain, col("stars")).otherwise(col("score"))
    values = (
        measures.filter(
            col("domain").isin([dataset.domain for dataset in PROFILE_SUBJECTS])
        )
        .select(*MEASURE_KEY, value.alias("value"))
        .filter("value IS NOT NULL")
    )
    return (
        with_mean_and_stddev(values, MEASURE_SNAPSHOT, "value")
        .withColumn("z", expr("try_divide(value - mean, spread)"))
        .groupBy(HOSPITAL_SNAPSHOT_KEY)
        .agg(
            *(
                expr(f"avg(CASE WHEN domain = '{dataset.domain}' THEN z END) AS {name}")
                for dataset, name in PROFILE_SUBJECTS.items()
            ),
            count("*").alias("measure_count"),
        )
    )


def summarise_by_spending_quintile(
    quality: DataFrame, satisfaction: DataFrame
) -> DataFrame:
    """Compute mean outcomes per snapshot and spending quintile. Tied scores share a quintile."""
    outcomes = {
        "avg_complications": "complications_avg_score",
        "avg_readmission": "readmission_avg_score",
        "avg_satisfaction": "overall_hcahps_star_rating",
    }
    totals_by_spending = (
        quality.filter("medicare_spending_score IS NOT NULL")
        .join(satisfaction, HOSPITAL_SNAPSHOT_KEY, "left")
        .groupBy("snapshot_date", col("medicare_spending_score").alias("spending"))
        .agg(
            count("*").alias("hospitals"),
            *(F.sum(column).alias(f"{name}_sum") for name, column in outcomes.items()),
            *(
                count(column).alias(f"{name}_count")
                for name, column in outcomes.items()
            ),
        )
    )
    return (
        with_running_count(
            totals_by_spending, ["snapshot_date"], "spending", "hospitals"
        )
        .groupBy(
            "snapshot_date", expr("int(1 + 5 * below DIV total)").alias("quintile")
        )
        .agg(
            F.sum("hospitals").alias("hospital_count"),
            F.min("spending").alias("min_spending"),
            F.max("spending").alias("max_spending"),
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in outcomes
            ),
        )
    )


def _non_null_scores(measures: DataFrame) -> DataFrame:
    return measures.filter("score IS NOT NULL").select(*MEASURE_KEY, "score")
