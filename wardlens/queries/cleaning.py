"""Queries that clean bronze data and write silver tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import datasets
from wardlens.plans import layers, run_metrics
from wardlens.queries.workspace import main_columns, output_layer
from wardlens.session import raise_first_error
from wardlens.sources.bronze import BronzeLayer


def silver_layer_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build all eight silver tables and report input and output row counts for each."""
    layer = output_layer(spark, "silver", target)
    run = layers.build_silver(spark, data_dir, layer.location)
    return run_metrics.silver_metrics(run, BronzeLayer(spark, data_dir), layer)


def silver_hospital_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the hospital records of all snapshots, retaining full history."""
    return _build_silver_table(spark, data_dir, datasets.HOSPITAL_HISTORY, target)


def silver_hospital_latest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep the latest valid record for each hospital."""
    return _build_silver_table(spark, data_dir, datasets.HOSPITAL_LATEST, target)


def silver_complications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the complication and death measures."""
    return _build_silver_table(
        spark, data_dir, datasets.COMPLICATIONS.silver_table, target
    )


def silver_surveys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the patient survey results."""
    return _build_silver_table(spark, data_dir, datasets.SURVEYS.silver_table, target)


def silver_infections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the infection measures."""
    return _build_silver_table(
        spark, data_dir, datasets.INFECTIONS.silver_table, target
    )


def silver_timely_care(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the timely and effective care measures."""
    return _build_silver_table(
        spark, data_dir, datasets.TIMELY_CARE.silver_table, target
    )


def silver_unplanned_visits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the readmission and unplanned visit measures."""
    return _build_silver_table(
        spark, data_dir, datasets.UNPLANNED_VISITS.silver_table, target
    )


def silver_spending(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the spending per patient measures."""
    return _build_silver_table(spark, data_dir, datasets.SPENDING.silver_table, target)


def _build_silver_table(
    spark: SparkSession, data_dir: str, name: str, target: str | None
) -> DataFrame:
    layer = output_layer(spark, "silver", target)
    raise_first_error(
        layers.build_silver(spark, data_dir, layer.location, [name]).errors
    )
    return layer.read(name).selectExpr(*main_columns(layers.SILVER_SOURCES[name]))
