"""Measure aggregations by state. Hospitals with no known state are grouped under a null state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from wardlens.datasets import TIMELY_CARE
from wardlens.plans.gold import filter_star_measures

_STATE_MEASURE = ["state", "measure_id", "snapshot_date"]


def with_state(measures_df: DataFrame, hospital_dim_df: DataFrame) -> DataFrame:
    """Join each hospital's current state onto deduplicated long-format measures."""
    return measures_df.join(
        hospital_dim_df.select("hospital_id", "state"), "hospital_id", "left"
    )


def summarise_timely_care_by_state(
    measures_df: DataFrame, hospital_dim_df: DataFrame
) -> DataFrame:
    """Compute case-weighted timely care scores per state, alongside the national score."""
    weight = expr(
        "CASE WHEN score IS NOT NULL AND case_count > 0 THEN case_count ELSE 0 END"
    )
    state_totals_df = (
        with_state(
            measures_df.filter(col("domain") == TIMELY_CARE.domain), hospital_dim_df
        )
        .groupBy(_STATE_MEASURE)
        .agg(
            count("*").alias("hospital_count"),
            count("score").alias("scored_count"),
            F.sum(weight).alias("total_sample"),
            F.sum(weight * col("score")).alias("points"),
        )
    )
    national_window = Window.partitionBy("measure_id", "snapshot_date")
    national_score = try_divide(
        F.sum("points").over(national_window),
        F.sum("total_sample").over(national_window),
    )
    return state_totals_df.withColumns(
        {
            "weighted_score": try_divide("points", "total_sample"),
            "national_score": national_score,
        }
    ).drop("points")


def compute_star_distribution(
    measures_df: DataFrame, hospital_dim_df: DataFrame
) -> DataFrame:
    """Count hospitals at each patient survey star rating (1-5) by state, measure and snapshot."""
    stars = col("stars")
    weight = expr("CASE WHEN case_count > 0 THEN case_count END")
    return (
        with_state(
            filter_star_measures(measures_df).filter(stars.isNotNull()), hospital_dim_df
        )
        .groupBy(_STATE_MEASURE)
        .agg(
            *(
                count_if(stars == level).alias(f"stars_{level}")
                for level in range(1, 6)
            ),
            count("*").alias("hospital_count"),
            try_divide(F.sum(weight * stars), F.sum(weight)).alias("weighted_stars"),
        )
        .withColumnRenamed("measure_id", "hcahps_measure_id")
    )
