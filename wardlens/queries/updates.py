"""Queries that build a table as of a cutoff and then merge in the rows ingested since.

If the table already exists at `target`, the rows are merged into it without a rebuild.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardlens import datasets
from wardlens.datasets import HOSPITAL_SNAPSHOT_KEY, HOSPITALS, SURVEYS
from wardlens.operators.joins import null_safe_join
from wardlens.plans import gold, incremental, layers, measures, silver
from wardlens.queries.workspace import Inputs, main_columns, output_layer
from wardlens.sources.tables import Table

DEFAULT_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def hospital_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Upsert new rows into the latest-hospital table and report the merge action per hospital."""
    bronze = Inputs(spark, data_dir, HOSPITALS).bronze[HOSPITALS]
    table = _silver_as_of(bronze, datasets.HOSPITAL_LATEST, cutoff, target)
    changes_df = incremental.merge_latest_hospitals(
        table, bronze.filter(~_ingested_before(cutoff))
    )
    current_df = table.read().selectExpr(*main_columns(HOSPITALS))
    joined_df = null_safe_join(current_df, changes_df, ["hospital_id"], "left")
    previous_source_row = expr("if(action IS NULL, source_row, previous_source_row)")
    return joined_df.withColumn("previous_source_row", previous_source_row).fillna(
        {"action": "unchanged"}
    )


def silver_surveys_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Merge new patient survey rows into silver and report the merge action per key."""
    bronze = Inputs(spark, data_dir, SURVEYS).bronze[SURVEYS]
    table = _silver_as_of(bronze, SURVEYS.silver_table, cutoff, target)
    changes_df = incremental.merge_measures(
        table, bronze.filter(~_ingested_before(cutoff)), SURVEYS
    )
    join_keys = silver.measure_key(SURVEYS)
    current_df = table.read().select(*join_keys, *SURVEYS.numbers, "source_row")
    return null_safe_join(current_df, changes_df, join_keys, "left").fillna(
        {"action": "unchanged"}
    )


def gold_quality_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Incrementally refresh the quality fact and report which rows were affected."""
    inputs = Inputs(spark, data_dir, *datasets.QUALITY_DATASETS)
    is_before_cutoff = _ingested_before(cutoff)
    initial_dfs = {
        dataset: df.filter(is_before_cutoff) for dataset, df in inputs.bronze.items()
    }
    incremental_dfs = {
        dataset: df.filter(~is_before_cutoff) for dataset, df in inputs.bronze.items()
    }
    table = layers.gold_table(
        output_layer(spark, "gold", target), datasets.FACT_QUALITY
    )
    if not table.exists():
        table.overwrite(
            layers.with_gold_timestamp(
                gold.quality_fact(measures.measures_from_bronze(initial_dfs))
            )
        )
    changes_df = incremental.refresh_quality_fact(
        table, inputs.reported, measures.reported(incremental_dfs)
    )
    refreshed_df = (
        table.read().drop("created_at").join(changes_df, HOSPITAL_SNAPSHOT_KEY, "left")
    )
    return refreshed_df.fillna({"action": "kept"})


def _ingested_before(cutoff: datetime) -> Column:
    return col("ingested_at") < cutoff


def _silver_as_of(
    bronze: DataFrame, name: str, cutoff: datetime, target: str | None
) -> Table:
    table = layers.silver_table(
        output_layer(bronze.sparkSession, "silver", target), name
    )
    if not table.exists():
        table.overwrite(
            layers.with_silver_timestamp(
                layers.build_silver_rows(name, bronze.filter(_ingested_before(cutoff)))
            )
        )
    return table
