"""Data quality audits for rows that cleaning drops and for issues that it masks or misses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    when,
)

from wardlens.datasets import (
    HOSPITAL_SNAPSHOT_KEY,
    HOSPITALS,
    MEASURE_DATASETS,
    Dataset,
)
from wardlens.functions.ratings import BETTER_THAN_NATION, WORSE_THAN_NATION
from wardlens.functions.text import BLANK_ID, pad_hospital_id, strip
from wardlens.operators.columns import union_by_name
from wardlens.operators.dedupe import first_values
from wardlens.operators.sieve import flag_possible_duplicates
from wardlens.operators.skew import join_salted, join_summary
from wardlens.operators.snapshots import latest_date
from wardlens.plans.measures import MEASURE_KEY
from wardlens.plans.silver import (
    TYPE_WITHHELD,
    measure_key,
    newest_per_hospital,
    with_title_case,
)
from wardlens.sources.scratch import materialize

# Rejection reasons for bronze rows dropped during cleaning.
TYPE_NOT_AVAILABLE = "type_not_available"
NULL_MEASURE_ID = "null_measure_id"
DUPLICATE_KEY = "repeated_key"


def find_rejected_rows(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the full bronze rows excluded from silver, each with its rejection `reason`.

    `hospital_id` is the cleaned ID. For duplicates, `kept_source_row` identifies the retained row.
    Only rows that have a null measure ID or may have a duplicate key are shuffled.
    """
    df = bronze_df.withColumn("hospital_id", pad_hospital_id("facility_id"))
    if dataset == HOSPITALS:
        null_source_row = lit(None).cast(bronze_df.schema["source_row"].dataType)
        return df.filter(TYPE_WITHHELD).withColumns(
            {"kept_source_row": null_source_row, "reason": lit(TYPE_NOT_AVAILABLE)}
        )
    keys = measure_key(dataset)
    has_measure = isnotnull(dataset.measure_column)
    flagged_df = flag_possible_duplicates(df, keys, "_may_repeat")
    candidates_df = flagged_df.filter(~has_measure | col("_may_repeat")).drop(
        "_may_repeat"
    )
    kept_source_row = F.min(when(has_measure, col("source_row"))).alias(
        "kept_source_row"
    )
    duplicate_keys_df = (
        candidates_df.groupBy(keys)
        .agg(count("*").alias("count"), kept_source_row)
        .filter("count > 1")
    )
    return (
        join_salted(
            candidates_df, duplicate_keys_df, keys, spread_by="source_row", how="left"
        )
        .filter(~has_measure | (col("source_row") > col("kept_source_row")))
        .withColumn(
            "reason", when(has_measure, DUPLICATE_KEY).otherwise(NULL_MEASURE_ID)
        )
    )


def reconcile_row_counts(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Reconcile bronze, silver and gold row counts for each measure table and snapshot.

    Silver excludes duplicates and rows with a null measure ID. Gold also excludes rows with a
    null hospital ID.
    """
    keys_df = union_by_name(
        df.select(
            lit(dataset.extract_name).alias("table_name"),
            "snapshot_date",
            pad_hospital_id("facility_id").alias("hospital_id"),
            col(dataset.measure_column).alias("measure_id"),
        )
        for dataset, df in bronze_dfs.items()
    )
    return (
        keys_df.groupBy(keys_df.columns)
        .count()
        .groupBy("table_name", "snapshot_date")
        .agg(
            F.sum("count").alias("bronze_rows"),
            expr("sum(if(measure_id IS NULL, count, 0)) AS without_measure"),
            expr("sum(if(measure_id IS NULL, 0, count - 1)) AS repeats"),
            count("measure_id").alias("silver_rows"),
            expr(
                "count(measure_id) FILTER (WHERE hospital_id IS NULL) AS without_hospital"
            ),
            expr("count(measure_id, hospital_id) AS gold_rows"),
        )
    )


def find_duplicate_key_conflicts(measures_df: DataFrame) -> DataFrame:
    """Find keys with conflicting scores in long-format measures; null is a distinct score."""
    return (
        measures_df.groupBy(*MEASURE_KEY, "score")
        .agg(count("*").alias("copies"), F.min("source_row").alias("source_row"))
        .groupBy(MEASURE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_scores"),
            min_by("score", "source_row").alias("kept_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .filter("distinct_scores > 1")
    )


def find_reporting_gaps(history_df: DataFrame, measures_df: DataFrame) -> DataFrame:
    """Per snapshot, find hospitals with missing or unscored domains, or measures but no listing."""
    domains = sorted(dataset.domain for dataset in MEASURE_DATASETS)
    # Encode each domain as one bit, so a bitwise OR gives a hospital's coverage. Listings use 0.
    domain_bit_cases = " ".join(
        f"WHEN '{domain}' THEN {1 << bit}" for bit, domain in enumerate(domains)
    )
    combined_df = union_by_name(
        [
            measures_df.selectExpr(
                *HOSPITAL_SNAPSHOT_KEY,
                f"CASE domain {domain_bit_cases} END AS subject",
                "score",
            ),
            history_df.filter("hospital_id IS NOT NULL").selectExpr(
                *HOSPITAL_SNAPSHOT_KEY, "0 AS subject"
            ),
        ]
    )
    coverage_df = combined_df.groupBy(HOSPITAL_SNAPSHOT_KEY).agg(
        expr("bool_or(subject = 0) AS listed"),
        expr("bit_or(subject) AS present"),
        expr("bit_or(if(score IS NULL, 0, subject)) AS scored"),
        expr("count_if(subject > 0) AS measure_rows"),
    )

    def decode_domain_mask(mask: str) -> str:
        name_exprs = (
            f"if(getbit({mask}, {bit}) = 1, '{name}', '')"
            for bit, name in enumerate(domains)
        )
        return f"array_remove(array({', '.join(name_exprs)}), '')"

    return (
        coverage_df.withColumn(
            "ever_listed", F.max("listed").over(Window.partitionBy("hospital_id"))
        )
        .filter(f"NOT listed OR bit_count(scored) < {len(domains)}")
        .selectExpr(
            *HOSPITAL_SNAPSHOT_KEY,
            "listed",
            "ever_listed",
            f"{decode_domain_mask('~present')} AS missing_domains",
            f"{decode_domain_mask('present & ~scored')} AS unscored_domains",
            "measure_rows",
        )
    )


def recover_missing_ids(
    bronze_dfs: Mapping[Dataset, DataFrame], history_df: DataFrame
) -> DataFrame:
    """Suggest hospital IDs for measure rows that lack one, matching on name, city and snapshot.

    `hospital_id` is populated only when exactly one hospital matches.
    """
    name_and_city = ["hospital_name", "city"]
    join_keys = [*name_and_city, "snapshot_date"]
    candidates_df = (
        history_df.filter(
            f"hospital_id != '{BLANK_ID}' AND hospital_name != '' AND city != ''"
        )
        .select(*join_keys, "hospital_id")
        .distinct()
        .groupBy(join_keys)
        .agg(count("*").alias("candidates"), F.min("hospital_id").alias("candidate"))
    )
    measures_df = union_by_name(
        df.selectExpr(
            f"'{dataset.extract_name}' AS table_name",
            "source_row",
            "snapshot_date",
            "facility_id",
            "facility_name AS hospital_name",
            "city_town AS city",
        )
        for dataset, df in bronze_dfs.items()
    )
    missing_id_df = measures_df.filter(
        isnull("facility_id") | (strip("facility_id") == "")
    ).drop("facility_id")
    missing_id_df = materialize(
        with_title_case(missing_id_df, name_and_city), "unidentified"
    )
    matches_df = (
        missing_id_df.groupBy(join_keys)
        .count()
        .join(candidates_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "count",
            "coalesce(candidates, 0) AS candidate_count",
            "CASE WHEN candidates = 1 THEN candidate END AS hospital_id",
        )
    )
    return join_summary(
        missing_id_df, matches_df, join_keys, spread_by="source_row"
    ).drop(*name_and_city)


def audit_ratings(dimension_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Report why each hospital is unrated or duplicated in the scorecard, with its last rating."""
    current_df = (
        ratings_df.filter(col("snapshot_date") == latest_date(ratings_df))
        .groupBy("hospital_id")
        .agg(
            count("*").alias("rating_rows"), F.max("has_overall_rating").alias("rated")
        )
    )
    last_known_df = newest_per_hospital(
        ratings_df.filter("has_overall_rating")
    ).selectExpr(
        "hospital_id",
        "hospital_overall_rating AS last_rating",
        "snapshot_date AS last_rated_date",
    )
    status = (
        when(isnull("rating_rows"), "absent_from_latest")
        .when(col("rated"), "rated")
        .when(col("rating_eligible"), "rating_missing")
        .otherwise("not_eligible")
    )
    return (
        dimension_df.join(current_df, "hospital_id", "left")
        .join(last_known_df, "hospital_id", "left")
        .select(
            "hospital_id",
            expr("coalesce(rating_rows, 0) AS rating_rows"),
            status.alias("rating_status"),
            "last_rating",
            "last_rated_date",
        )
    )


def audit_comparison_wording(typed_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the better and worse comparison labels that exact matching finds and misses.

    `typed_dfs` holds measure tables with a national comparison, before or after deduplication.
    """
    normalized_label = lower(strip("compared_to_national"))
    is_worse = when(normalized_label == WORSE_THAN_NATION.lower(), True).when(
        normalized_label == BETTER_THAN_NATION.lower(), False
    )
    is_exact_match = col("compared_to_national").isin(
        WORSE_THAN_NATION, BETTER_THAN_NATION
    )
    comparisons_df = union_by_name(
        df.filter("hospital_id IS NOT NULL").select(
            lit(dataset.domain).alias("domain"),
            *HOSPITAL_SNAPSHOT_KEY,
            "measure_id",
            "source_row",
            is_worse.alias("is_worse"),
            is_exact_match.alias("exact"),
        )
        for dataset, df in typed_dfs.items()
    )
    return (
        first_values(comparisons_df, MEASURE_KEY, "source_row")
        .filter("is_worse IS NOT NULL")
        .withColumn("verdict", expr("if(is_worse, 'worse', 'better')"))
        .groupBy("domain", "snapshot_date", "verdict")
        .agg(
            expr("count_if(exact) AS exact_count"),
            expr("count_if(NOT exact) AS missed_count"),
            expr("count(DISTINCT if(exact, NULL, hospital_id)) AS hospitals_affected"),
        )
    )
