"""Data quality checks on the silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlens.datasets import HOSPITAL_SNAPSHOT_KEY
from wardlens.functions.quoting import identifier
from wardlens.functions.text import BLANK_ID
from wardlens.operators.columns import union_by_name
from wardlens.operators.skew import with_group_size
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table

_WELL_FORMED_ID = r"hospital_id RLIKE r'\A[0-9A-Z]{6}\z'"

# Each check is a SQL condition: true passes, false fails, and null means "not checked".
HOSPITAL_CHECKS = {
    "id_format": f"({_WELL_FORMED_ID} AND hospital_id != '{BLANK_ID}') IS TRUE",
    "listed_once": "listings = 1",
    "rating_range": "hospital_overall_rating IN (1, 2, 3, 4, 5)",
}
COMPLICATION_CHECKS = {
    "score_in_interval": "int(lower_estimate <= score) + int(score <= higher_estimate) = 2",
}
SURVEY_CHECKS = {
    "percent_range": "hcahps_answer_percent BETWEEN 0 AND 100",
    "known_hospital": "CASE WHEN hospital_id IS NOT NULL THEN known IS NOT NULL END",
}


def run_checks(
    history: DataFrame,
    complications: DataFrame,
    surveys: DataFrame,
    dimension: DataFrame,
    failures_table: Table,
) -> DataFrame:
    """Run all checks in one pass, write the failing rows, and return counts per check and snapshot.

    Each failing row is stored as JSON with its check name and snapshot date.
    """
    history_with_counts = with_group_size(
        history, HOSPITAL_SNAPSHOT_KEY, "source_row", "listings"
    )
    known_ids = dimension.selectExpr("hospital_id", "true AS known")
    outcomes = union_by_name(
        [
            _evaluate_checks(history_with_counts, history.columns, HOSPITAL_CHECKS),
            _evaluate_checks(complications, complications.columns, COMPLICATION_CHECKS),
            _evaluate_checks(
                surveys.join(known_ids, "hospital_id", "left"),
                surveys.columns,
                SURVEY_CHECKS,
            ),
        ]
    )
    # Non-failing rows have no JSON, so partial aggregation reduces them to counts before the shuffle.
    outcome_counts = materialize(
        outcomes.groupBy(outcomes.columns).count(), "check-outcomes"
    )
    failures_table.overwrite(outcome_counts.filter("NOT holds").drop("holds", "count"))
    return (
        outcome_counts.groupBy("check_name", "snapshot_date")
        .agg(
            expr("sum(if(holds IS NULL, 0, count)) AS rows_checked"),
            expr("sum(if(holds IS FALSE, count, 0)) AS rows_failed"),
        )
        .withColumn("passed", expr("rows_failed = 0"))
    )


def _evaluate_checks(
    df: DataFrame, payload_columns: list[str], checks: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in checks.items()
    )
    row_json = f"to_json(struct({', '.join(map(identifier, payload_columns))}))"
    checked = df.selectExpr(
        "*", f"stack({len(checks)}, {stack_args}) AS (check_name, holds)"
    )
    return checked.selectExpr(
        "check_name",
        "snapshot_date",
        "holds",
        f"CASE WHEN NOT holds THEN {row_json} END AS failing_row",
    )
