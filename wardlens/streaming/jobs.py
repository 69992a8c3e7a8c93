"""Streaming jobs for bronze ingestion and incremental table updates.

Releases are corrected up to a year late, so the jobs use no watermarks and never drop rows. Batch
processing is idempotent, so restarting a job from its checkpoint neither loses nor duplicates
rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from wardlens.datasets import HOSPITAL_SNAPSHOT_KEY, Dataset
from wardlens.operators.skew import reduce_hot_keys
from wardlens.operators.snapshots import collect_snapshot_dates
from wardlens.plans import ingest
from wardlens.plans.layers import with_gold_timestamp
from wardlens.session import (
    bind_to_session,
    raise_first_error,
    run_all,
    session_settings,
    clone_session,
    small_task_settings,
)
from wardlens.sources import landing
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.scratch import intermediates
from wardlens.sources.tables import (
    ALL_PARTITIONS,
    Layer,
    TableLayout,
    AtomicTableWriter,
    Table,
)
from wardlens.streaming.sources import Reader, watch

Bronze = Mapping[Dataset, DataFrame]
Transform = Callable[[DataFrame], DataFrame]

BRONZE_BYTES_PER_BUCKET = 4 * 2**30
_LOG_SCHEMA = (
    "file_path string, table_name string, snapshot_date string, problem string"
)


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the checkpoint in micro-batches, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_bronze(
    folder: str, bronze: BronzeLayer, read: Reader = watch
) -> DataStreamWriter:
    """Stream a folder's deliveries into bronze. Invalid ones are logged without failing the job."""
    read_session = clone_session(bronze.spark, landing.WHOLE_FILE_READ_SETTINGS)
    deliveries = read(read_session, folder, landing.DELIVERY_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        raise_first_error(ingest.load(bind_to_session(bronze.spark, batch_df), bronze))

    return landing.filter_snapshot_files(deliveries).writeStream.foreachBatch(
        process_batch
    )


@dataclass(frozen=True)
class LiveTable:
    """A table maintained incrementally by a stream.

    A late row can supersede one that was already aggregated, so results cannot be updated from a
    batch alone. A separate state table stores the inputs, reduced to one row per key and `origin`
    (the source file). Both tables use the same partitioning, by snapshot or by a hash `bucket` of
    the hospital ID, and each batch reads and rewrites only the affected partitions.
    """

    name: str
    sources: Sequence[Dataset]
    columns: Callable[[Dataset], Sequence[str]]
    """Returns the source columns to read for a dataset."""
    prepare: Callable[[Bronze], DataFrame]
    """Maps bronze to inputs row by row, preserving `snapshot_date` and `source_row`."""
    condense: Transform
    """Reduces inputs to one row per key and origin. It may be reapplied to its own output."""
    summarise: Transform
    """Computes the table's rows from the complete inputs of a set of partitions."""
    layout: TableLayout
    merge: Transform | None = None
    """Reduces new and existing inputs together in one shuffle by hospital and snapshot.

    Suited to inputs with few duplicates. When set, only a batch's hot hospital keys are first
    reduced with `condense`.
    """

    def catch_up(
        self,
        bronze: BronzeLayer,
        target: Layer,
        checkpoint: str,
        read: Reader = watch,
        buckets: int | None = None,
    ) -> Table:
        """Process all new data since the checkpoint, which must not be shared with other tables."""
        catch_up(self.writer(bronze, target, read, buckets), checkpoint)
        return target.table(self.name, self.layout)

    def writer(
        self,
        bronze: BronzeLayer,
        target: Layer,
        read: Reader = watch,
        buckets: int | None = None,
    ) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint and trigger to the caller.

        A new checkpoint rebuilds the table. If this library loaded bronze, the stream reads the
        delivery log, and a redelivery replaces the file's earlier rows. Otherwise it reads new
        files from the bronze folders. The first batch fixes the number of `buckets`, which by
        default is derived from the size of bronze.
        """
        if buckets is None:
            bronze_bytes = sum(
                bronze.fs.size(bronze.path_of(dataset)) for dataset in self.sources
            )
            buckets = 1 + bronze_bytes // BRONZE_BYTES_PER_BUCKET
        process_batch = partial(self._apply, target, buckets)
        if bronze.delivery_log.exists():
            return self._follow_loads(bronze, read, process_batch)

        def read_stream(dataset: Dataset) -> DataFrame:
            string_fields = ", ".join(
                f"{name} string" for name in self.columns(dataset)
            )
            schema = f"source_row bigint, {string_fields}, snapshot_date string, ingested_at timestamp"
            return read(bronze.spark, bronze.path_of(dataset), schema)

        streams = run_all(
            bronze.spark,
            {dataset: partial(read_stream, dataset) for dataset in self.sources},
        )
        return (
            self.prepare(streams)
            .withColumn("origin", lit(""))
            .writeStream.foreachBatch(process_batch)
        )

    def _follow_loads(
        self, bronze: BronzeLayer, read: Reader, process_batch: Callable
    ) -> DataStreamWriter:
        def process_log_batch(log_entries: DataFrame, batch_id: int) -> None:
            files = log_entries.selectExpr(
                "file_path AS origin", "snapshot_date"
            ).distinct()
            inputs = self.prepare(
                {dataset: bronze.rows(dataset) for dataset in self.sources}
            )
            inputs = inputs.withColumn("origin", col("source_row.file_path"))
            process_batch(_filter_by_source_files(inputs, files), batch_id, files)

        table_names = [dataset.bronze_table for dataset in self.sources]
        log_entries = read(bronze.spark, bronze.delivery_log.path, _LOG_SCHEMA)
        valid_entries = log_entries.filter(
            col("table_name").isin(table_names) & isnull("problem")
        )
        return valid_entries.writeStream.foreachBatch(process_log_batch)

    def _apply(
        self,
        target: Layer,
        buckets: int,
        batch_df: DataFrame,
        batch_id: int,
        replaced_files: DataFrame | None = None,
    ) -> None:
        """Update the output and state tables in one atomic commit that also records the batch ID."""
        table = target.table(self.name, self.layout)
        state_table = Table(target, f"{self.name}_inputs", self.layout, table.swap_name)
        properties = {"batch_no": batch_id, "buckets": buckets}
        if batch_id:
            metadata = state_table.finished_record()
            if metadata["batch_no"] >= batch_id:
                return
            properties["buckets"] = metadata["buckets"]
        add_bucket = partial(self._with_bucket, buckets=properties["buckets"])

        table_writer = AtomicTableWriter(target, table.swap_name)
        affected_partitions = ALL_PARTITIONS
        with intermediates(target.spark, "batch") as materialize:
            if self.merge:
                # Materialize delivery-log batches to avoid filtering bronze twice.
                batch_df = batch_df if replaced_files is None else materialize(batch_df)
                batch_summary = materialize(
                    add_bucket(batch_df.groupBy(HOSPITAL_SNAPSHOT_KEY).count())
                )
                inputs = add_bucket(
                    reduce_hot_keys(
                        batch_df, batch_summary, HOSPITAL_SNAPSHOT_KEY, self.condense
                    )
                )
            else:
                reduced_batch = add_bucket(self.condense(batch_df))
                inputs = batch_summary = (
                    materialize(reduced_batch) if batch_id else reduced_batch
                )
            if batch_id:
                existing_inputs = state_table.read().select(inputs.columns)
                affected_partitions = set(self.layout.partitions_of(batch_summary))
                if replaced_files is not None:
                    affected_partitions.update(
                        self.layout.partitions_of(
                            _filter_by_source_files(existing_inputs, replaced_files)
                        )
                    )
                    existing_inputs = existing_inputs.join(
                        replaced_files, "origin", "left_anti"
                    )
                inputs = existing_inputs.filter(
                    self.layout.within(affected_partitions)
                ).unionByName(inputs)
            settings = {}
            if self.merge:
                # Data shuffled by hospital is highly compressible, so limit the rows per task.
                inputs, settings = self.merge(inputs), small_task_settings(target.spark)
            elif batch_id:
                inputs = add_bucket(self.condense(inputs))
            with session_settings(inputs.sparkSession, settings):
                staging_folder = table_writer.stage(
                    state_table, inputs, affected_partitions, **properties
                )
        inputs = target.spark.read.schema(inputs.schema).parquet(staging_folder)
        table_writer.stage(
            table,
            add_bucket(
                with_gold_timestamp(self.summarise(inputs.drop("origin", "bucket")))
            ),
            affected_partitions,
        )
        table_writer.commit()

    def _with_bucket(self, df: DataFrame, buckets: int) -> DataFrame:
        if "bucket" not in self.layout.partition_by:
            return df
        return df.withColumn(
            "bucket", expr(f"int(pmod(xxhash64(hospital_id), {buckets}))")
        )


def _filter_by_source_files(df: DataFrame, files: DataFrame) -> DataFrame:
    pruned_df = df.filter(col("snapshot_date").isin(collect_snapshot_dates(files)))
    return pruned_df.join(files, "origin", "left_semi")
