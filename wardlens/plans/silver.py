"""Transformations that clean raw bronze strings into typed silver rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from wardlens.datasets import HOSPITALS, Dataset
from wardlens.functions.numbers import to_number
from wardlens.functions.ratings import is_rating_eligible
from wardlens.functions.text import NOT_AVAILABLE, pad_hospital_id, strip, title_case
from wardlens.operators.columns import rename, require_columns, add_missing_columns
from wardlens.operators.dedupe import keep_first_per_key
from wardlens.operators.sieve import flag_possible_duplicates

# Source-to-silver column name mappings: one for all tables, extended for the hospital table.
RENAMES = {
    "facility_id": "hospital_id",
    "facility_name": "hospital_name",
    "city_town": "city",
}
HOSPITAL_RENAMES = {
    **RENAMES,
    "zip_code": "zip",
    "county_parish": "county",
    "telephone_number": "phone",
}
# Mostly empty hospital column that is dropped in silver.
RETIRED_COLUMN = "meets_criteria_for_promoting_interoperability_of_ehrs"
# Hospital columns that are trimmed and title-cased.
TITLE_CASE_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "state",
    "county",
    "emergency_services",
)

TYPE_WITHHELD = f"hospital_type <=> '{NOT_AVAILABLE}'"


def conform_columns(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate a bronze table's columns and apply the silver names, leaving values unchanged."""
    required = (*dataset.required_columns, "snapshot_date", "source_row")
    require_columns(bronze_df, required, dataset.extract_name)
    aligned_df = add_missing_columns(bronze_df, dataset.source_columns)
    if dataset == HOSPITALS:
        return rename(aligned_df.drop(RETIRED_COLUMN), HOSPITAL_RENAMES)
    return rename(aligned_df, RENAMES)


def clean_hospital_history(bronze_df: DataFrame) -> DataFrame:
    """Clean the hospital records of all snapshots.

    Duplicates are kept. Only rows whose type is `NOT_AVAILABLE` are dropped; null types are kept.
    """
    return with_title_case(_cast_hospitals(bronze_df))


def get_latest_hospitals(bronze_df: DataFrame) -> DataFrame:
    """Return the latest history record for each hospital, with all columns.

    Title-casing is the expensive step, so it runs after deduplication.
    """
    return with_title_case(newest_per_hospital(_cast_hospitals(bronze_df)))


def newest_per_hospital(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each hospital's row from its latest snapshot, breaking ties by lowest `source_row`."""
    return keep_first_per_key(
        rows, ["hospital_id", *within], [desc("snapshot_date"), "source_row"]
    )


def with_title_case(
    rows: DataFrame, columns: Sequence[str] = TITLE_CASE_COLUMNS
) -> DataFrame:
    """Trim and title-case the given columns."""
    trimmed_df = rows.withColumns({name: strip(name) for name in columns})
    return trimmed_df.withColumns({name: title_case(name) for name in columns})


def _cast_hospitals(bronze_df: DataFrame) -> DataFrame:
    return (
        conform_columns(bronze_df, HOSPITALS)
        .filter(f"NOT ({TYPE_WITHHELD})")
        .withColumns(
            {
                "hospital_id": pad_hospital_id("hospital_id"),
                "hospital_overall_rating": to_number("hospital_overall_rating"),
                "rating_eligible": is_rating_eligible(col("hospital_type")),
            }
        )
        .withColumn("has_overall_rating", isnotnull("hospital_overall_rating"))
    )


def measure_key(dataset: Dataset) -> list[str]:
    """Return the unique key columns of a silver measure table."""
    return ["hospital_id", dataset.measure_column, "snapshot_date"]


def cast_measures(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply row-level cleaning to a measure table. Also supports streaming DataFrames."""
    return (
        conform_columns(bronze_df, dataset)
        .filter(isnotnull(dataset.measure_column))
        .withColumns(
            {
                "hospital_id": pad_hospital_id("hospital_id"),
                **{name: to_number(name) for name in dataset.numbers},
                **{name: strip(name) for name in dataset.stripped},
            }
        )
    )


def clean_measures(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean a measure table and keep the first row per key, even if its values are null.

    Duplicate keys are detected eagerly. Only possible duplicates are sorted and shuffled.
    """
    key = measure_key(dataset)
    flagged_df = flag_possible_duplicates(
        cast_measures(bronze_df, dataset), key, "_may_repeat"
    )
    deduplicated_df = keep_first_per_key(
        flagged_df.filter("_may_repeat").drop("_may_repeat"), key, ["source_row"]
    )
    return (
        flagged_df.filter("NOT _may_repeat").drop("_may_repeat").union(deduplicated_df)
    )
