"""The gold star schema: a hospital dimension, three fact tables and the scorecard that joins them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wardlens.datasets import (
    COMPLICATIONS,
    COUNT_COLUMNS,
    HOSPITAL_SNAPSHOT_KEY,
    INFECTIONS,
    MEASURE_GROUPS,
    QUALITY_DATASETS,
    SPENDING,
    SURVEYS,
    UNPLANNED_VISITS,
    Dataset,
)
from wardlens.functions.numbers import round_half_even, safe_ratio, to_number
from wardlens.functions.ratings import (
    OVERALL_STAR_MEASURE,
    is_star_measure,
    performance_tier,
)
from wardlens.operators.skew import left_join_one_to_many
from wardlens.operators.snapshots import latest_date

DESCRIPTION_COLUMNS = [
    "hospital_name",
    "address",
    "city",
    "state",
    "zip",
    "county",
    "phone",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
]
RATING_FLAGS = ["rating_eligible", "has_overall_rating"]
DIMENSION_COLUMNS = ["hospital_id", *DESCRIPTION_COLUMNS, *RATING_FLAGS]

# Columns the scorecard selects from each fact table.
RATING_FACT_COLUMNS = [
    "hospital_overall_rating",
    *(f"{group}_better_pct" for group in MEASURE_GROUPS),
]
QUALITY_FACT_COLUMNS = [
    "complications_avg_score",
    "infections_avg_score",
    "readmission_avg_score",
    "medicare_spending_score",
    "complications_worse_count",
    "readmission_worse_count",
]
SATISFACTION_FACT_COLUMNS = [
    "overall_hcahps_star_rating",
    "avg_star_rating",
    "total_surveys_completed",
]
SCORECARD_COLUMNS = [
    *DIMENSION_COLUMNS,
    *RATING_FACT_COLUMNS,
    *QUALITY_FACT_COLUMNS,
    *SATISFACTION_FACT_COLUMNS,
    "performance_tier",
    "scorecard_date",
]
# Weight column: the number of identical rows that a pre-aggregated row represents.
LISTINGS = "listings"


def build_hospital_dimension(latest_hospitals: DataFrame) -> DataFrame:
    """Build the current hospital dimension from the latest silver rows, which are unique by id."""
    return latest_hospitals.filter("hospital_id IS NOT NULL").select(DIMENSION_COLUMNS)


def build_rating_fact(history: DataFrame) -> DataFrame:
    """Return each listing's star rating, measure counts and shares of better-than-national measures."""
    shares = {
        f"{group}_better_pct": safe_ratio(
            f"count_of_{group}_measures_better", f"count_of_facility_{group}_measures"
        )
        for group in MEASURE_GROUPS
    }
    return (
        history.filter("hospital_id IS NOT NULL")
        .select(
            "source_row",
            "hospital_id",
            "hospital_name",
            "state",
            "hospital_type",
            "snapshot_date",
            "hospital_overall_rating",
            *RATING_FLAGS,
            *(to_number(name).alias(name) for name in COUNT_COLUMNS),
        )
        .withColumns(shares)
    )


def quality_fact(measures: DataFrame) -> DataFrame:
    """Aggregate the four quality domains per hospital and snapshot.

    Expects deduplicated, long-format measure rows. Equivalent to a full outer join of four
    per-domain aggregates, but with one shuffle and no join. If a domain has no rows, all its
    columns are null, including the counts.
    """
    return (
        measures.filter(
            col("domain").isin([dataset.domain for dataset in QUALITY_DATASETS])
        )
        .groupBy(HOSPITAL_SNAPSHOT_KEY)
        .agg(
            _mean_score(COMPLICATIONS).alias("complications_avg_score"),
            _count_flagged(COMPLICATIONS).alias("complications_measures_count"),
            _count_flagged(COMPLICATIONS, "worse").alias("complications_worse_count"),
            _count_flagged(COMPLICATIONS, "better").alias("complications_better_count"),
            _mean_score(INFECTIONS).alias("infections_avg_score"),
            _count_flagged(INFECTIONS).alias("infections_measure_count"),
            _mean_score(UNPLANNED_VISITS).alias("readmission_avg_score"),
            _count_flagged(UNPLANNED_VISITS, "worse").alias("readmission_worse_count"),
            _count_flagged(UNPLANNED_VISITS, "better").alias(
                "readmission_better_count"
            ),
            _mean_score(SPENDING).alias("medicare_spending_score"),
        )
    )


def _mean_score(dataset: Dataset) -> Column:
    return round_half_even(f"avg(CASE WHEN domain = '{dataset.domain}' THEN score END)")


def _count_flagged(dataset: Dataset, flag: str = "true") -> Column:
    return expr(f"sum(CASE WHEN domain = '{dataset.domain}' THEN int({flag}) END)")


def filter_star_measures(measures: DataFrame) -> DataFrame:
    """Filter long-format rows to the patient survey star measures."""
    return measures.filter(f"domain = '{SURVEYS.domain}'").filter(
        is_star_measure("measure_id")
    )


def satisfaction_fact(measures: DataFrame) -> DataFrame:
    """Aggregate star measures per hospital and snapshot from deduplicated, long-format rows.

    The overall measure is itself a star measure. It is included in the mean and extracted in the
    same aggregation to avoid a join.
    """
    overall_rating = (
        f"max(CASE WHEN measure_id = '{OVERALL_STAR_MEASURE}' THEN stars END)"
    )
    return (
        filter_star_measures(measures)
        .groupBy(HOSPITAL_SNAPSHOT_KEY)
        .agg(
            round_half_even("avg(stars)").alias("avg_star_rating"),
            F.max("case_count").alias("total_surveys_completed"),
            count("stars").alias("measures_with_rating"),
            expr(overall_rating).alias("overall_hcahps_star_rating"),
        )
    )


def scorecard(
    dimension: DataFrame,
    ratings: DataFrame,
    quality: DataFrame | None = None,
    satisfaction: DataFrame | None = None,
) -> DataFrame:
    """Return every hospital with its facts and performance tier for the latest ratings snapshot.

    There is no fallback to other snapshots, so a hospital missing from the latest one is unrated.
    Duplicate listings each produce a row. Omitted fact tables add no columns.
    """
    scorecard_date = latest_date(ratings)
    is_latest = col("snapshot_date") == scorecard_date
    facts = [
        None if fact is None else fact.filter(is_latest)
        for fact in (quality, satisfaction)
    ]
    joined = join_facts(dimension, ["hospital_id"], ratings.filter(is_latest), *facts)
    return joined.withColumn("scorecard_date", scorecard_date)


def build_weighted_scorecard(
    dimension: DataFrame,
    ratings: DataFrame,
    quality: DataFrame | None = None,
    satisfaction: DataFrame | None = None,
) -> DataFrame:
    """Build the reporting scorecard: one row per hospital and rating, weighted by `listings`.

    Pre-aggregating the listings removes hot keys, so a single unsalted join is enough.
    """
    is_latest = col("snapshot_date") == latest_date(ratings)
    facts = [
        None if fact is None else fact.filter(is_latest)
        for fact in (quality, satisfaction)
    ]
    listing_counts = (
        ratings.filter(is_latest)
        .groupBy("hospital_id", "hospital_overall_rating")
        .count()
    )
    return (
        _join_summaries(dimension, ["hospital_id"], *facts)
        .join(listing_counts, "hospital_id", "left")
        .select("*", coalesce("count", lit(1)).alias(LISTINGS), _tier())
        .drop("count")
    )


def join_facts(
    hospitals: DataFrame,
    keys: list[str],
    ratings: DataFrame,
    quality: DataFrame | None,
    satisfaction: DataFrame | None,
) -> DataFrame:
    """Add the scorecard's fact columns and performance tier to rows that are unique by `keys`."""
    with_summaries = _join_summaries(hospitals, keys, quality, satisfaction)
    summary_columns = [
        name for name in with_summaries.columns if name not in hospitals.columns
    ]
    listings = ratings.select(*keys, *RATING_FACT_COLUMNS, "source_row")
    return left_join_one_to_many(
        with_summaries, listings, keys, spread_by="source_row"
    ).select(*hospitals.columns, *RATING_FACT_COLUMNS, *summary_columns, _tier())


def _join_summaries(
    hospitals: DataFrame,
    keys: list[str],
    quality: DataFrame | None,
    satisfaction: DataFrame | None,
) -> DataFrame:
    for fact, columns in (
        (quality, QUALITY_FACT_COLUMNS),
        (satisfaction, SATISFACTION_FACT_COLUMNS),
    ):
        if fact is not None:
            hospitals = hospitals.join(fact.select(*keys, *columns), keys, "left")
    return hospitals


def _tier() -> Column:
    return performance_tier(col("hospital_overall_rating")).alias("performance_tier")
