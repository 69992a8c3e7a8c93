"""Track changes to hospitals and their ratings across snapshots.

Inputs are first deduplicated to one row per hospital and snapshot, so the size of each hospital's
window partition is bounded by the number of releases.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from wardlens.datasets import COMPLICATIONS, HOSPITAL_SNAPSHOT_KEY, UNPLANNED_VISITS
from wardlens.functions.ratings import HIGH_RATING, performance_tier
from wardlens.operators.dedupe import keep_first_per_key, first_values
from wardlens.operators.snapshots import (
    snapshot_dates_subquery,
    pair_consecutive_states,
)
from wardlens.plans import gold, measures

# A change in any of these starts a new version of a hospital.
VERSIONED_COLUMNS = [
    "hospital_name",
    "address",
    "state",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
]
ABSENT = "Absent"


def deduplicate_listings(history: DataFrame) -> DataFrame:
    """Keep the first row per hospital and snapshot, dropping rows with a null hospital id."""
    return keep_first_per_key(
        _rows_with_hospital_id(history), HOSPITAL_SNAPSHOT_KEY, ["source_row"]
    )


def get_reported_ratings(history: DataFrame) -> DataFrame:
    """Return the ratings of all history rows that have a hospital id, including duplicates."""
    return _rows_with_hospital_id(history).select(
        *HOSPITAL_SNAPSHOT_KEY, "hospital_overall_rating", "source_row"
    )


def get_listing_ratings(history: DataFrame) -> DataFrame:
    """Return the nullable `rating` from the first row per hospital and snapshot."""
    deduplicated = first_values(
        get_reported_ratings(history), HOSPITAL_SNAPSHOT_KEY, "source_row"
    )
    return deduplicated.selectExpr(
        *HOSPITAL_SNAPSHOT_KEY, "hospital_overall_rating AS rating"
    )


def build_hospital_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged hospital attributes.

    `valid_to` is exclusive. Absence from a snapshot does not close a version; reverting to earlier
    values starts a new one.
    """
    history_window = _hospital_history_window()
    attributes = struct(*VERSIONED_COLUMNS)
    version_starts = (
        deduplicate_listings(history)
        .select(
            *HOSPITAL_SNAPSHOT_KEY,
            *VERSIONED_COLUMNS,
            attributes.eqNullSafe(lag(attributes).over(history_window)).alias(
                "unchanged"
            ),
            row_number().over(history_window).alias("listing_no"),
            count("*").over(Window.partitionBy("hospital_id")).alias("listings"),
        )
        .filter("NOT unchanged")
    )
    valid_to = lead("snapshot_date").over(history_window)
    next_start = coalesce(lead("listing_no").over(history_window), col("listings") + 1)
    return version_starts.select(
        "hospital_id",
        row_number().over(history_window).alias("version_no"),
        *VERSIONED_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_start - col("listing_no")).alias("snapshots_seen"),
    )


def build_change_feed(history: DataFrame) -> DataFrame:
    """Build a change feed of the hospitals added, removed or changed in each snapshot."""
    tracked_columns = sorted([*gold.DESCRIPTION_COLUMNS, "hospital_overall_rating"])
    dates = snapshot_dates_subquery(_rows_with_hospital_id(history))
    pairs = pair_consecutive_states(
        deduplicate_listings(history), dates, "hospital_id", struct(*tracked_columns)
    )
    diff_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, '', '{name}')" for name in tracked_columns
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        pairs.filter("NOT (before <=> after)")
        .withColumn("change_type", change_type)
        .selectExpr(
            *HOSPITAL_SNAPSHOT_KEY,
            "previous_date",
            "change_type",
            f"if(change_type = 'changed', array_remove(array({diff_exprs}), ''), array())"
            " AS changed_columns",
        )
    )


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count hospitals per tier transition between snapshots, treating absence as its own tier."""
    dates = snapshot_dates_subquery(_rows_with_hospital_id(history))
    tier = performance_tier(col("rating"))
    transitions = (
        pair_consecutive_states(
            get_listing_ratings(history), dates, "hospital_id", tier
        )
        .fillna(ABSENT, ["before", "after"])
        .withColumnsRenamed({"before": "from_tier", "after": "to_tier"})
        .groupBy("snapshot_date", "from_tier", "to_tier", "previous_date")
        .agg(count("*").alias("hospital_count"))
    )
    from_tier_total = F.sum("hospital_count").over(
        Window.partitionBy("snapshot_date", "from_tier")
    )
    return transitions.withColumn("share", col("hospital_count") / from_tier_total)


def summarise_rating_trajectories(history: DataFrame) -> DataFrame:
    """Summarise each hospital's rating history.

    Includes the first and last rating, upgrade and downgrade counts, and the longest streak of
    high ratings.
    """
    history_window = _hospital_history_window()
    rating, step = col("rating"), col("step")
    numbered_ratings = _with_previous_rating(history).withColumn(
        "step", row_number().over(history_window)
    )
    last_low_step = F.max(when(rating < HIGH_RATING, step).otherwise(0)).over(
        history_window
    )
    return (
        numbered_ratings.withColumn("high_run", step - last_low_step)
        .groupBy("hospital_id")
        .agg(
            count("*").alias("rated_snapshots"),
            min_by(rating, step).alias("first_rating"),
            max_by(rating, step).alias("last_rating"),
            avg(rating).alias("avg_rating"),
            expr("count_if(rating > previous_rating) AS upgrades"),
            expr("count_if(rating < previous_rating) AS downgrades"),
            expr("bigint(max(high_run)) AS longest_high_run"),
        )
    )


def rating_drops(history: DataFrame) -> DataFrame:
    """Find the snapshots in which a hospital's rating is below its previous non-null rating."""
    return (
        _with_previous_rating(history)
        .filter("rating < previous_rating")
        .selectExpr(
            *HOSPITAL_SNAPSHOT_KEY,
            "previous_date",
            "previous_rating",
            "rating",
            f"previous_rating >= {HIGH_RATING} AND rating < {HIGH_RATING} AS left_high_tier",
        )
    )


def build_point_in_time_scorecards(
    history: DataFrame, quality: DataFrame, satisfaction: DataFrame
) -> DataFrame:
    """Build the scorecard as of every snapshot in a single pass.

    Hospital attributes are forward-filled from each listing until the hospital's next listing.
    """
    ratings = gold.build_rating_fact(history)
    hospitals_as_of = (
        deduplicate_listings(history)
        .select(
            *gold.DIMENSION_COLUMNS,
            col("snapshot_date").alias("listed_on"),
            lead("snapshot_date").over(_hospital_history_window()).alias("relisted_on"),
        )
        .withColumn("dates", snapshot_dates_subquery(ratings))
        .withColumn("snapshot_date", explode("dates"))
        .filter(
            "snapshot_date >= listed_on AND coalesce(snapshot_date < relisted_on, true)"
        )
        .select(*gold.DIMENSION_COLUMNS, "snapshot_date")
    )
    return (
        gold.join_facts(
            hospitals_as_of, HOSPITAL_SNAPSHOT_KEY, ratings, quality, satisfaction
        )
        .withColumnRenamed("snapshot_date", "scorecard_date")
        .select(gold.SCORECARD_COLUMNS)
    )


def find_worse_streaks(reported_measures: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive snapshots with a worse-than-national result per hospital and measure.

    `reported_measures` holds long-format rows and may contain duplicates. Each domain has its own
    snapshot dates, and any other comparison result or a missing row ends a streak.
    """
    series_keys = ["domain", "hospital_id", "measure_id"]
    domain_filters = [
        col("domain") == dataset.domain for dataset in (COMPLICATIONS, UNPLANNED_VISITS)
    ]
    dates = coalesce(
        *(
            when(cond, snapshot_dates_subquery(reported_measures.filter(cond)))
            for cond in domain_filters
        )
    )
    worse_rows = (
        measures.deduplicate_measures(reported_measures)
        .filter("worse")
        .withColumn("dates", dates)
        .selectExpr(
            *series_keys, "size(dates) - array_position(dates, snapshot_date) AS age"
        )
    )
    # Gaps and islands: age and row number rise together in a streak, so their difference identifies it.
    streak_id = col("age") - row_number().over(
        Window.partitionBy(series_keys).orderBy("age")
    )
    return (
        worse_rows.withColumn("run", streak_id)
        .groupBy(*series_keys, "run")
        .agg(count("*").alias("run_length"), F.min("age").alias("age"))
        .filter(col("run_length") >= min_length)
        .withColumn("dates", dates)
        .selectExpr(
            *series_keys,
            "get(dates, int(size(dates) - age - run_length)) AS first_date",
            "get(dates, int(size(dates) - age - 1)) AS last_date",
            "run_length",
            "age = 0 AS ongoing",
        )
    )


def _rows_with_hospital_id(history: DataFrame) -> DataFrame:
    return history.filter("hospital_id IS NOT NULL")


def _hospital_history_window() -> WindowSpec:
    return Window.partitionBy("hospital_id").orderBy("snapshot_date")


def _with_previous_rating(history: DataFrame) -> DataFrame:
    """Return rated listings with the previous rating and its date, skipping unrated snapshots."""
    return (
        get_listing_ratings(history)
        .filter("rating IS NOT NULL")
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(_hospital_history_window()),
                "previous_rating": lag("rating").over(_hospital_history_window()),
            }
        )
    )
