"""Measure tables in long format: one row per domain, hospital, measure and snapshot.

This is the starting point for cross-domain transformations. Unioning the tables first replaces
one shuffle per table and a chain of outer joins with a single aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlens.datasets import SURVEYS, Dataset
from wardlens.functions.ratings import BETTER_THAN_NATION, WORSE_THAN_NATION
from wardlens.operators.columns import union_by_name
from wardlens.operators.dedupe import first_values
from wardlens.plans.silver import cast_measures

MEASURE = ["domain", "measure_id"]
MEASURE_SNAPSHOT = [*MEASURE, "snapshot_date"]
MEASURE_KEY = ["domain", "hospital_id", "measure_id", "snapshot_date"]
LONG_FACT_COLUMNS = [*MEASURE_KEY, "score", "case_count", "source_row"]


def stack(silver_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union silver measure tables in long format, dropping rows with a null `hospital_id`.

    In addition to `LONG_FACT_COLUMNS`, the result has `stars` (the patient survey star rating) and
    the flags `worse` and `better`, which require an exact match on the national comparison text.
    """
    return union_by_name(
        _to_long_format(df.filter("hospital_id IS NOT NULL"), dataset)
        for dataset, df in silver_dfs.items()
    )


def reported(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Convert bronze measure tables or streams to the `stack` schema, without deduplicating."""
    return union_by_name(
        _to_long_format(
            cast_measures(df.filter("facility_id IS NOT NULL"), dataset), dataset
        )
        for dataset, df in bronze_dfs.items()
    )


def deduplicate_measures(measures_df: DataFrame) -> DataFrame:
    """Keep the first source row per key, matching the silver deduplication rule."""
    return first_values(measures_df, MEASURE_KEY, "source_row")


def measures_from_bronze(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the same rows as `stack` on silver, computed directly from bronze in one shuffle."""
    return deduplicate_measures(reported(bronze_dfs))


def _to_long_format(df: DataFrame, dataset: Dataset) -> DataFrame:
    stars_expr, score_expr = "double(NULL)", "score"
    if dataset == SURVEYS:
        stars_expr = "patient_survey_star_rating"
        score_expr = f"coalesce({stars_expr}, hcahps_answer_percent)"
    comparison_expr = (
        "compared_to_national"
        if "compared_to_national" in dataset.source_columns
        else "''"
    )
    return df.selectExpr(
        f"'{dataset.domain}' AS domain",
        "hospital_id",
        f"{dataset.measure_column} AS measure_id",
        "snapshot_date",
        f"{score_expr} AS score",
        f"{dataset.case_count_column or 'double(NULL)'} AS case_count",
        f"{stars_expr} AS stars",
        f"{comparison_expr} <=> '{WORSE_THAN_NATION}' AS worse",
        f"{comparison_expr} <=> '{BETTER_THAN_NATION}' AS better",
        "source_row",
    )
