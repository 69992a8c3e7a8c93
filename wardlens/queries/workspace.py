"""Shared inputs and output locations for the query entry points."""

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardlens import datasets
from wardlens.datasets import Dataset
from wardlens.plans import gold, layers, measures, silver
from wardlens.plans.lakehouse import Lakehouse
from wardlens.session import run_all
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.scratch import create_scratch_folder
from wardlens.sources.tables import Layer


class Inputs:
    """Selected bronze datasets and common DataFrames derived from them. No tables are written."""

    def __init__(self, spark: SparkSession, data_dir: str, *required_datasets: Dataset):
        self.bronze = BronzeLayer(spark, data_dir).rows_of(required_datasets)

    @cached_property
    def history(self) -> DataFrame:
        return silver.clean_hospital_history(self.bronze[datasets.HOSPITALS])

    @cached_property
    def dimension(self) -> DataFrame:
        return gold.build_hospital_dimension(
            silver.get_latest_hospitals(self.bronze[datasets.HOSPITALS])
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return gold.build_rating_fact(self.history)

    @cached_property
    def reported(self) -> DataFrame:
        return measures.reported(self.bronze_among(datasets.MEASURE_DATASETS))

    @cached_property
    def measures(self) -> DataFrame:
        return measures.deduplicate_measures(self.reported)

    @cached_property
    def quality(self) -> DataFrame | None:
        """The quality fact built from the loaded quality datasets, or None if there are none."""
        sources = self.bronze_among(datasets.QUALITY_DATASETS)
        return (
            gold.quality_fact(measures.measures_from_bronze(sources))
            if sources
            else None
        )

    @cached_property
    def satisfaction(self) -> DataFrame | None:
        sources = self.bronze_among([datasets.SURVEYS])
        return (
            gold.satisfaction_fact(measures.measures_from_bronze(sources))
            if sources
            else None
        )

    @cached_property
    def scorecard(self) -> DataFrame:
        """The weighted scorecard for reports, built from the available facts."""
        return gold.build_weighted_scorecard(
            self.dimension, self.ratings, self.quality, self.satisfaction
        )

    def bronze_among(self, requested: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        return {
            dataset: self.bronze[dataset]
            for dataset in requested
            if dataset in self.bronze
        }


def main_columns(dataset: Dataset) -> list[str]:
    """Return the subset of a dataset's silver columns included in query results."""
    if dataset == datasets.HOSPITALS:
        return [
            *gold.DIMENSION_COLUMNS,
            *dataset.numbers,
            "snapshot_date",
            "source_row",
        ]
    value_columns = [*dataset.numbers, *dataset.optional_texts]
    return [
        *silver.measure_key(dataset),
        "hospital_name",
        "city",
        *value_columns,
        "source_row",
    ]


def output_layer(spark: SparkSession, label: str, target: str | None = None) -> Layer:
    """Return the layer at `target`, defaulting to a new folder in the shared scratch space."""
    return Layer(spark, target or create_scratch_folder(spark, label))


def output_lakehouse(spark: SparkSession, target: str | None = None) -> Lakehouse:
    """Return the lakehouse at `target`, defaulting to a new folder in the shared scratch space."""
    return Lakehouse.under(spark, target or create_scratch_folder(spark, "lakehouse"))


def store_gold(layer: Layer, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a gold table and read it back without the `created_at` column."""
    table = layers.gold_table(layer, name).overwrite(layers.with_gold_timestamp(df))
    return table.read().drop("created_at")


def store_star_schema(layer: Layer, inputs: Inputs) -> None:
    """Write the dimension and facts directly from bronze, then build the scorecard from them."""

    def write_table(name: str, df: DataFrame) -> None:
        layers.gold_table(layer, name).overwrite(layers.with_gold_timestamp(df))

    dfs = (inputs.dimension, inputs.ratings, inputs.quality, inputs.satisfaction)
    tables = zip(datasets.STAR_TABLES, dfs)
    run_all(layer.spark, {name: partial(write_table, name, df) for name, df in tables})
    write_table(
        datasets.SCORECARD, layers.build_gold_rows(datasets.SCORECARD, layer.read)
    )
