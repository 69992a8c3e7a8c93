"""Rating reports. The seven standard reports are totally ordered, so exports are deterministic.

The `listings` column, if present, is a frequency weight: a row counts as that many identical rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from wardlens.datasets import FACT_RATINGS, SCORECARD
from wardlens.functions.dates import to_utc_date
from wardlens.functions.numbers import round_half_up
from wardlens.functions.ratings import BELOW_AVERAGE, HIGH_PERFORMING, HIGH_RATING
from wardlens.plans.gold import LISTINGS

RATING = "hospital_overall_rating"
SATISFACTION = "overall_hcahps_star_rating"


def tier_distribution(scorecard_df: DataFrame) -> DataFrame:
    """Return the count and percentage of hospitals in each performance tier."""
    tier_counts_df = (
        _with_default_weight(scorecard_df)
        .groupBy("performance_tier")
        .agg(_weighted_count("hospital_count"))
    )
    # The unpartitioned window only covers one row per tier.
    percentage = (
        100 * col("hospital_count") / F.sum("hospital_count").over(Window.partitionBy())
    )
    return tier_counts_df.withColumn(
        "percentage", round_half_up(percentage, 1)
    ).orderBy(desc("hospital_count"), "performance_tier")


def top_states(scorecard_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the states with the highest mean rating among rated hospitals."""
    state_stats_df = (
        _filter_rated(scorecard_df)
        .groupBy("state")
        .agg(
            _weighted_count("total_hospitals"),
            _weighted_mean(RATING, 2, "avg_rating"),
            _count_in_tier(HIGH_PERFORMING, "high_performing_count"),
        )
    )
    return _order_by_rating_desc(state_stats_df, "state").limit(limit)


def worst_readmissions(scorecard_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return rated hospitals with the highest readmission scores, plus their infection scores."""
    score_columns = [RATING, "readmission_avg_score", "infections_avg_score"]
    sort_order = [desc("readmission_avg_score"), "hospital_id", RATING]
    return (
        _with_default_weight(scorecard_df)
        .filter(" AND ".join(f"{column} IS NOT NULL" for column in score_columns))
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("copy", explode(expr(f"sequence(1, least({LISTINGS}, {limit}))")))
        .orderBy(sort_order)
        .limit(limit)
        .select(
            "hospital_name",
            "state",
            "hospital_type",
            *score_columns,
            "performance_tier",
        )
    )


def satisfaction_by_rating(scorecard_df: DataFrame) -> DataFrame:
    """Return mean patient satisfaction and mean completed surveys for each star rating."""
    return (
        _filter_rated(scorecard_df)
        .filter(isnotnull(SATISFACTION))
        .groupBy(RATING)
        .agg(
            _weighted_mean(SATISFACTION, 2, "avg_satisfaction_stars"),
            _weighted_mean("total_surveys_completed", 0, "avg_surveys"),
            _weighted_count("hospital_count"),
        )
        .orderBy(RATING)
    )


def ratings_by_snapshot(ratings: DataFrame) -> DataFrame:
    """Return the same rows as `rating_trends`, unsorted."""
    return (
        _filter_rated(ratings)
        .groupBy("snapshot_date")
        .agg(
            _weighted_mean(RATING, 3, "avg_rating"),
            _weighted_count("hospitals_rated"),
            _weighted_count_if(col(RATING) >= HIGH_RATING, "high_performers"),
        )
    )


def rating_trends(ratings: DataFrame) -> DataFrame:
    """Return the mean rating and number of high performers per snapshot, ordered by date."""
    return ratings_by_snapshot(ratings).orderBy("snapshot_date")


def ownership_performance(scorecard_df: DataFrame) -> DataFrame:
    """Aggregate ratings and performance tiers by ownership type."""
    ownership_stats_df = (
        _filter_rated(scorecard_df)
        .groupBy("hospital_ownership")
        .agg(
            _weighted_count("hospital_count"),
            _weighted_mean(RATING, 2, "avg_rating"),
            _count_in_tier(HIGH_PERFORMING, "high_performing"),
            _count_in_tier(BELOW_AVERAGE, "below_average"),
        )
    )
    return _order_by_rating_desc(ownership_stats_df, "hospital_ownership")


def emergency_services(scorecard_df: DataFrame) -> DataFrame:
    """Compare rating and patient satisfaction for hospitals with and without emergency services."""
    emergency_stats_df = (
        _filter_rated(scorecard_df)
        .groupBy("emergency_services")
        .agg(
            _weighted_count("hospital_count"),
            _weighted_mean(RATING, 2, "avg_rating"),
            _weighted_mean(SATISFACTION, 2, "avg_satisfaction"),
        )
    )
    return _order_by_rating_desc(emergency_stats_df, "emergency_services")


def build_all_reports(read_gold: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Return the seven standard reports keyed by name, in report number order."""
    scorecard_df = read_gold(SCORECARD)
    ratings_df = read_gold(FACT_RATINGS)
    return {
        "tier_distribution": tier_distribution(scorecard_df),
        "top_states": top_states(scorecard_df),
        "worst_readmissions": worst_readmissions(scorecard_df),
        "satisfaction_by_rating": satisfaction_by_rating(scorecard_df),
        "rating_trends": rating_trends(ratings_df),
        "ownership_performance": ownership_performance(scorecard_df),
        "emergency_services": emergency_services(scorecard_df),
    }


def trend_restatements(history_df: DataFrame) -> DataFrame:
    """Return each snapshot's rating metrics as of every UTC day on which its ratings were loaded.

    `revision` starts at 0; higher revisions are restatements caused by late-arriving rows.
    """
    daily_loads_df = (
        _filter_rated(history_df.filter("hospital_id IS NOT NULL").drop(LISTINGS))
        .groupBy("snapshot_date", to_utc_date("ingested_at").alias("load_day"))
        .agg(_weighted_count("ratings_added"), _weighted_sum(RATING).alias("stars"))
    )
    cumulative_window = Window.partitionBy("snapshot_date").orderBy("load_day")
    rated_count = F.sum("ratings_added").over(cumulative_window)
    return daily_loads_df.select(
        "snapshot_date",
        (row_number().over(cumulative_window) - 1).alias("revision"),
        "load_day",
        "ratings_added",
        rated_count.alias("hospitals_rated"),
        round_half_up(F.sum("stars").over(cumulative_window) / rated_count, 3).alias(
            "avg_rating"
        ),
    )


def scorecard_cube(scorecard_df: DataFrame) -> DataFrame:
    """Build a cube of scorecard metrics by state, hospital type and ownership, with all subtotals.

    `rolled_up` is the grouping ID that distinguishes subtotals from null values. It adds 4 when
    state is rolled up, 2 for hospital type and 1 for ownership.
    """
    dimensions = ["state", "hospital_type", "hospital_ownership"]
    # Pre-aggregate by the dimensions, because the cube expands each input row into eight.
    grouped = _with_default_weight(scorecard_df).groupBy(dimensions)
    preaggregated_df = grouped.agg(
        _weighted_count("hospitals"),
        _weighted_count_if(isnotnull(RATING), "rated"),
        _count_in_tier(HIGH_PERFORMING, "high"),
        _weighted_sum(RATING).alias("stars"),
        _weighted_count_if(isnotnull(SATISFACTION), "surveyed"),
        _weighted_sum(SATISFACTION).alias("patient_stars"),
    )
    metrics = {
        "hospital_count": F.sum("hospitals"),
        "rated_count": F.sum("rated"),
        "high_performing": F.sum("high"),
        "avg_rating": try_divide(F.sum("stars"), F.sum("rated")),
        "avg_satisfaction": try_divide(F.sum("patient_stars"), F.sum("surveyed")),
    }
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def _with_default_weight(df: DataFrame) -> DataFrame:
    return df if LISTINGS in df.columns else df.withColumn(LISTINGS, lit(1))


def _filter_rated(df: DataFrame) -> DataFrame:
    return _with_default_weight(df).filter(isnotnull(RATING))


def _weighted_count(alias: str) -> Column:
    return F.sum(LISTINGS).alias(alias)


def _weighted_count_if(condition: Column, alias: str) -> Column:
    return F.sum(when(condition, col(LISTINGS)).otherwise(0)).alias(alias)


def _weighted_sum(column: str) -> Column:
    return expr(f"sum({column} * {LISTINGS})")


def _weighted_mean(column: str, decimals: int, alias: str) -> Column:
    total_weight = expr(f"sum({LISTINGS}) FILTER (WHERE {column} IS NOT NULL)")
    return round_half_up(_weighted_sum(column) / total_weight, decimals).alias(alias)


def _count_in_tier(tier: str, alias: str) -> Column:
    return _weighted_count_if(col("performance_tier") == tier, alias)


def _order_by_rating_desc(df: DataFrame, tiebreaker: str) -> DataFrame:
    return df.orderBy(desc("avg_rating"), asc_nulls_last(tiebreaker))
