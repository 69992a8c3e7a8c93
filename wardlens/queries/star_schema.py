"""Queries that build, register and publish the gold tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens import datasets
from wardlens.datasets import HOSPITALS, QUALITY_DATASETS, SURVEYS, Dataset
from wardlens.operators.columns import union_by_name
from wardlens.plans import gold, layers, measures, reports, run_metrics
from wardlens.plans.lakehouse import Lakehouse
from wardlens.queries.updates import DEFAULT_CUTOFF
from wardlens.queries.workspace import (
    Inputs,
    output_lakehouse,
    output_layer,
    store_gold,
    store_star_schema,
)
from wardlens.session import raise_first_error, run_all
from wardlens.sources import catalog, export, publish
from wardlens.sources.scratch import create_scratch_folder
from wardlens.sources.tables import BY_SNAPSHOT


def gold_layer_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    silver_target: str | None = None,
) -> DataFrame:
    """Build the five gold tables from the silver tables and return row and coverage metrics.

    Call `layers.get_step_statuses` afterwards to find failed steps and the tables they left stale.
    """
    silver_layer = output_layer(spark, "silver", silver_target)
    gold_layer = output_layer(spark, "gold", target)
    layers.build_silver(spark, data_dir, silver_layer.location, layers.SILVER_FOR_GOLD)
    run = layers.build_gold(spark, silver_layer.location, gold_layer.location)
    return run_metrics.table_metrics(run, gold_layer)


def gold_dim_hospital(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the hospital dimension: one row of current attributes per hospital."""
    df = Inputs(spark, data_dir, HOSPITALS).dimension
    return store_gold(output_layer(spark, "gold", target), datasets.DIM_HOSPITAL, df)


def gold_fact_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the rating fact: star ratings and shares of measures rated better, per snapshot."""
    df = Inputs(spark, data_dir, HOSPITALS).ratings
    return store_gold(output_layer(spark, "gold", target), datasets.FACT_RATINGS, df)


def gold_fact_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the quality fact: complications, infections, readmissions and spending."""
    df = Inputs(spark, data_dir, *QUALITY_DATASETS).quality
    return store_gold(output_layer(spark, "gold", target), datasets.FACT_QUALITY, df)


def gold_fact_satisfaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the patient satisfaction fact from the star rating measures."""
    df = Inputs(spark, data_dir, SURVEYS).satisfaction
    return store_gold(
        output_layer(spark, "gold", target), datasets.FACT_SATISFACTION, df
    )


def gold_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the scorecard: the latest metrics and performance tier for each hospital."""
    layer = output_layer(spark, "gold", target)
    store_star_schema(
        layer, Inputs(spark, data_dir, HOSPITALS, SURVEYS, *QUALITY_DATASETS)
    )
    return layer.read(datasets.SCORECARD).selectExpr(*gold.SCORECARD_COLUMNS)


def fact_measures_long(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the six cleaned measure tables as one long-format fact for cross-subject analysis."""
    df = Inputs(spark, data_dir, *datasets.MEASURE_DATASETS).measures
    table = output_layer(spark, "gold", target).table("fact_measures_long", BY_SNAPSHOT)
    table.overwrite(layers.with_gold_timestamp(df.select(measures.LONG_FACT_COLUMNS)))
    return table.read().select(measures.LONG_FACT_COLUMNS)


def gold_catalog_register(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "hospital_quality_preview",
) -> DataFrame:
    """Register the gold tables in a catalog database and return their row and hospital counts."""
    layer = output_layer(spark, "gold", target)
    store_star_schema(
        layer, Inputs(spark, data_dir, HOSPITALS, SURVEYS, *QUALITY_DATASETS)
    )
    tables = [layers.gold_table(layer, name) for name in datasets.GOLD_TABLES]
    catalog.register(spark, database, tables)
    return catalog.summarise_registered_tables(spark, database, datasets.GOLD_TABLES)


def publish_layers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all three layers, publish them under `target`, and summarise each published table."""
    lakehouse = output_lakehouse(spark)
    _store_release(lakehouse, Inputs(spark, data_dir, *datasets.DATASETS).bronze)
    targets = dict.fromkeys(
        lakehouse.locations, target or create_scratch_folder(spark, "published")
    )
    publish_results = publish.publish(spark, lakehouse.locations, targets)
    return publish.summarise_published_tables(spark, publish_results, targets)


def release_to_reports(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    target: str | None = None,
    database: str = "hospital_quality_released",
) -> DataFrame:
    """Publish a release as of `cutoff`, replace it with a full release, and run reports on each."""
    bronze = Inputs(spark, data_dir, *datasets.DATASETS).bronze
    lakehouse = output_lakehouse(spark)
    targets = dict.fromkeys(
        lakehouse.locations, target or create_scratch_folder(spark, "published")
    )
    published_gold = publish.get_published_layer(spark, targets["gold"], "gold")
    tables = [layers.gold_table(lakehouse.gold, name) for name in datasets.GOLD_TABLES]
    release_dfs = []
    for release_no, predicate in enumerate(
        [col("ingested_at") < cutoff, lit(True)], start=1
    ):
        _store_release(
            lakehouse, {dataset: df.filter(predicate) for dataset, df in bronze.items()}
        )
        publish.publish(spark, lakehouse.locations, targets)
        catalog.register(spark, database, tables, published_gold)
        report_dfs = reports.build_all_reports(partial(catalog.read, spark, database))
        paths = export.export_reports(
            spark, report_dfs, create_scratch_folder(spark, "reports")
        )
        exported_df = export.read_exported_lines(spark, paths)
        release_dfs.append(exported_df.selectExpr(f"{release_no} AS release_no", "*"))
    return union_by_name(release_dfs)


def _store_release(lakehouse: Lakehouse, bronze: Mapping[Dataset, DataFrame]) -> None:
    """Write the bronze DataFrames unchanged, then build silver and gold from them."""
    write_actions = {
        dataset: partial(lakehouse.bronze.extract(dataset).overwrite, df)
        for dataset, df in bronze.items()
    }
    run_all(lakehouse.spark, write_actions)
    for run in lakehouse.derive().values():
        raise_first_error(run.errors)
