"""Read the bronze layer, which stores all source columns as strings with row-level lineage."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import StructType

from wardlens.datasets import DATASETS, Dataset
from wardlens.operators.columns import normalise_names
from wardlens.operators.ordering import with_running_count
from wardlens.operators.skew import join_summary
from wardlens.session import (
    bind_to_session,
    run_all,
    clone_session,
    small_task_settings,
)
from wardlens.sources.tables import Layer, TableLayout, MissingTableError, Table

# Each load has its own partitions, so adding files to a snapshot requires no rewrite. Large loads
# are bucketed by file path to limit the data rewritten when a file is replaced.
BY_SNAPSHOT_AND_LOAD = TableLayout(
    partition_by=("snapshot_date", "load_no", "file_bucket")
)


def with_source_row(df: DataFrame) -> DataFrame:
    """Add the `source_row` column used to order duplicate records."""
    return df.withColumn("source_row", struct("file_path", "record_no"))


class BronzeLayer(Layer):
    """A folder of bronze tables written by the ingestion pipeline or an external loader.

    An external loader may provide an extract such as `bronze_spending.parquet`, or a folder named
    after the table containing Parquet files that still use the raw CSV headers as column names.
    """

    def table(self, name: str, layout: TableLayout = BY_SNAPSHOT_AND_LOAD) -> Table:
        return Table(self, name, layout, swap_name="load")

    @property
    def delivery_log(self) -> Table:
        """The audit table with one row per delivery read, whether or not it loaded successfully."""
        return self.table("delivery_log", TableLayout(partition_by=("load_no",)))

    def extract(self, dataset: Dataset) -> Table:
        """Return the table that stores an external loader's rows unchanged."""
        return super().table(dataset.extract_name)

    def path_of(self, dataset: Dataset) -> str:
        """Return the dataset's storage path."""
        for name in (
            f"{dataset.extract_name}.parquet",
            dataset.bronze_table,
            dataset.extract_name,
        ):
            if self.fs.exists(f"{self.location}/{name}"):
                return f"{self.location}/{name}"
        raise MissingTableError(
            f"no bronze table for {dataset.file_name} in {self.location}"
        )

    def version_of(self, dataset: Dataset) -> str:
        """Return a version string that changes whenever the dataset's stored rows change."""
        metadata = self.table(dataset.bronze_table).record()
        return (
            metadata["version"]
            if metadata
            else self.fs.fingerprint(self.path_of(dataset))
        )

    def snapshot_versions(self) -> dict[str, dict[str, str]]:
        """Return a version per table and snapshot that changes whenever a valid file is loaded."""
        if not self.delivery_log.exists():
            return {}
        valid_df = self.delivery_log.read().filter("problem IS NULL")
        last_load = expr("max(load_no) || ' at ' || unix_micros(max(ingested_at))")
        loads = valid_df.groupBy("table_name", "snapshot_date").agg(last_load).collect()
        return {
            name: {
                date: version
                for table_name, date, version in loads
                if table_name == name
            }
            for name in (dataset.bronze_table for dataset in DATASETS)
            if self.table(name).exists()
        }

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read all snapshots of a dataset, with a `source_row` column for ordering duplicates.

        Uses small partitions, so the data each task sorts or aggregates does not grow with the table.
        """
        read_layer = BronzeLayer(
            clone_session(self.spark, small_task_settings(self.spark)), self.location
        )
        return bind_to_session(self.spark, read_layer._stored_rows(dataset))

    def _stored_rows(self, dataset: Dataset) -> DataFrame:
        table = self.table(dataset.bronze_table)
        if table.exists():
            return with_source_row(table.read())
        path = self.path_of(dataset)
        df = self.spark.read.parquet(path, mergeSchema=path == table.path)
        if "source_row" not in df.columns:
            source_row = expr(
                "struct(_metadata.file_path, _metadata.row_index AS record_no)"
            )
            df = df.withColumn("source_row", source_row)
        return normalise_names(df)

    def numbered_rows(self, dataset: Dataset) -> DataFrame:
        """Like `rows`, but `source_row` is always numeric, which avoids sort-based aggregation.

        Row numbers computed here shift when files are added. Use them within a single analysis,
        not in a table that receives incremental merges.
        """
        df = self.rows(dataset)
        if not isinstance(df.schema["source_row"].dataType, StructType):
            return df
        df = df.withColumn("_file", col("source_row.file_path"))
        file_stats_df = df.groupBy(lit(0).alias("table"), "_file").agg(
            count("*").alias("count"), expr("max(source_row.record_no) + 1 AS extent")
        )
        offsets_df = with_running_count(file_stats_df, ["table"], "_file", "extent")
        offsets_df = offsets_df.selectExpr("_file", "count", "below AS _first")
        return (
            join_summary(df, offsets_df, ["_file"], spread_by="source_row")
            .withColumn("source_row", expr("_first + source_row.record_no"))
            .drop("_file", "_first")
        )

    def rows_of(self, datasets: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        """Call `numbered_rows` for several datasets concurrently to parallelise file listing."""
        return run_all(
            self.spark,
            {dataset: partial(self.numbered_rows, dataset) for dataset in datasets},
        )
