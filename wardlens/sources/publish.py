"""Publish stored layers to their target storage by copying files on the executors.

Locations are paths or URIs that both Spark and `pyarrow.fs` can open: a shared mount, `hdfs://`,
`s3a://` or `gs://`. Credentials come from the executors' environment.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, every, lit

from wardlens.functions.quoting import literal
from wardlens.operators.columns import union_by_name
from wardlens.session import create_local_dataframe, pickle_module_by_value
from wardlens.sources.filesystem import ArrowLocation, connect
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Layer, AtomicTableWriter

log = logging.getLogger(__name__)
pickle_module_by_value(__name__)

_CHUNK_BYTES = 8 * 2**20
# A table is a top-level entry in its layer's folder: a subfolder or a single Parquet file.
_TABLE_KEY = ["layer", "entry"]
_FILE_SCHEMA = "layer string, entry string, relative_path string"


@dataclass(frozen=True)
class PublishResult:
    """The result of publishing one table. `error` is a sample error from its failed files."""

    layer: str
    table_name: str
    files_published: int
    files_failed: int
    error: str | None


def get_published_layer(spark: SparkSession, target: str, layer: str) -> Layer:
    """Return the `Layer` for the published tables under `target`."""
    return Layer(spark, f"{target}/{layer}")


def publish(
    spark: SparkSession, layers: Mapping[str, str], targets: Mapping[str, str]
) -> list[PublishResult]:
    """Copy every Parquet file of each layer to `<its target>/<layer name>/<relative path>`.

    Each table is copied to staging and then replaces its previous version, which is archived under
    `_superseded`. A failed file does not stop other copies, but its table does not replace an
    existing version. Up-to-date tables are skipped, so publishing again resumes an interrupted run.
    """
    sources = {name: Layer(spark, location) for name, location in layers.items()}
    destinations = {
        name: get_published_layer(spark, targets[name], name) for name in layers
    }
    writers = {
        name: AtomicTableWriter(destination, "publish")
        for name, destination in destinations.items()
    }
    for writer in writers.values():
        writer.finish()
    staging_folders = {name: writer.new_folder() for name, writer in writers.items()}
    files = materialize(
        _compare_files(
            _list_parquet_files(spark, sources),
            _list_parquet_files(spark, destinations),
        ),
        "files",
    )
    changed_tables = broadcast(
        files.filter("NOT is_current").select(_TABLE_KEY).distinct()
    )
    pending_files = files.filter("is_stored").join(
        changed_tables, _TABLE_KEY, "left_semi"
    )
    failures = _copy_files(
        pending_files,
        {name: layer.location for name, layer in sources.items()},
        staging_folders,
    )
    table_stats = files.groupBy(_TABLE_KEY).agg(
        count_if("is_stored"), every("is_current")
    )
    table_stats = {
        (layer, entry): stats for layer, entry, *stats in table_stats.collect()
    }

    receipts = []
    for name, destination in destinations.items():
        to_archive, to_install = [], []
        for entry in _list_table_entries(sources[name]):
            live_path = f"{destination.location}/{entry}"
            staged_path = f"{staging_folders[name]}/{entry}"
            target_exists = destination.fs.exists(live_path)
            source_count, is_current = table_stats.get(
                (name, entry), (0, target_exists)
            )
            failed_count, error = failures.get((name, entry), (0, None))
            published_count = (
                0 if failed_count and target_exists else source_count - failed_count
            )
            if not is_current and (published_count or not failed_count):
                if not source_count:
                    destination.fs.make_folder(staged_path)
                to_archive += [live_path] * target_exists
                to_install.append((staged_path, live_path))
            receipts.append(
                PublishResult(
                    name,
                    entry.removesuffix(".parquet"),
                    published_count,
                    failed_count,
                    error,
                )
            )
        writers[name].put_in_place(to_archive, to_install)
        destination.fs.remove_own(staging_folders[name])
    _log_publish_results(receipts, list(layers))
    return receipts


def summarise_published_tables(
    spark: SparkSession, receipts: list[PublishResult], targets: Mapping[str, str]
) -> DataFrame:
    """Return each table's current row count at the target and its published and failed file counts."""
    schema = (
        "layer string, table_name string, files_published bigint, files_failed bigint"
    )
    file_counts = [
        (r.layer, r.table_name, r.files_published, r.files_failed) for r in receipts
    ]
    count_dfs = [
        create_local_dataframe(spark, file_counts, schema).withColumn(
            "row_count", lit(0)
        )
    ]
    for name, target in targets.items():
        layer = get_published_layer(spark, target, name)
        if layer.fs.exists(layer.location):
            # No data columns are read, so one scan can count tables with different schemas.
            df = _parquet_reader(spark).schema("_ int").parquet(layer.location)
            entry_sql = f"url_decode(replace({_table_entry_sql(layer)}, '+', '%2B'))"
            count_dfs.append(
                df.groupBy(col("_metadata.file_path").alias("path"))
                .count()
                .selectExpr(
                    f"{literal(name)} AS layer",
                    f"regexp_replace({entry_sql}, '[.]parquet$', '') AS table_name",
                    "count AS row_count",
                )
            )
    metrics = ("row_count", "files_published", "files_failed")
    return (
        union_by_name(count_dfs)
        .groupBy("layer", "table_name")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .filter("files_published IS NOT NULL")
    )


def _log_publish_results(receipts: list[PublishResult], layers: list[str]) -> None:
    for result in receipts:
        if result.files_failed:
            log.error("%d files failed, such as %s", result.files_failed, result.error)
    for layer in layers:
        layer_results = [result for result in receipts if result.layer == layer]
        if not any(
            result.files_published or result.files_failed for result in layer_results
        ):
            log.warning("the %s layer has no Parquet files to publish", layer)
        log.info(
            "%s: %d files published",
            layer,
            sum(result.files_published for result in layer_results),
        )
    log.info(
        "%d files published in all", sum(result.files_published for result in receipts)
    )


def _list_table_entries(layer: Layer) -> list[str]:
    """List the tables in a layer, including those with no files."""
    names = layer.fs.children(layer.location) if layer.fs.exists(layer.location) else []
    return [
        name
        for name in sorted(names)
        if not name.startswith(("_", "."))
        and (
            name.endswith(".parquet") or layer.fs.is_folder(f"{layer.location}/{name}")
        )
    ]


def _table_entry_sql(layer: Layer) -> str:
    """Build SQL that extracts the first segment of the `path` column below the layer root."""
    return f"split_part(path, '/', {layer.location.count('/') + 2})"


def _parquet_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")


def _list_parquet_files(spark: SparkSession, layers: Mapping[str, Layer]) -> DataFrame:
    """List the Parquet files of each layer. Spark's listing skips folders such as `_staging`."""
    listings = [
        create_local_dataframe(
            spark, [], f"{_FILE_SCHEMA}, size bigint, modified timestamp"
        )
    ]
    for name, layer in layers.items():
        if layer.fs.exists(layer.location):
            files = _parquet_reader(spark).format("binaryFile").load(layer.location)
            listings.append(
                files.selectExpr(
                    f"{literal(name)} AS layer",
                    f"{_table_entry_sql(layer)} AS entry",
                    f"substr(path, {len(layer.location) + 2}) AS relative_path",
                    "length AS size",
                    "modificationTime AS modified",
                )
            )
    return union_by_name(listings)


def _compare_files(source_files: DataFrame, published_files: DataFrame) -> DataFrame:
    """Flag whether each file on either side is in the source and has an up-to-date copy."""
    join_keys = [*_TABLE_KEY, "relative_path"]
    target_files = published_files.withColumnsRenamed(
        {"size": "copy_size", "modified": "copied"}
    )
    return source_files.join(target_files, join_keys, "full").selectExpr(
        *join_keys,
        "size IS NOT NULL AS is_stored",
        "coalesce(size = copy_size AND modified <= copied, false) AS is_current",
    )


def _copy_files(
    files: DataFrame, sources: Mapping[str, str], targets: Mapping[str, str]
) -> dict[tuple[str, str], list]:
    """Copy files on the executors. Return a failure count and sample error per affected table."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_connect = cache(connect)
        for batch in batches:
            for file in batch.to_pylist():
                layer, path = file["layer"], file["relative_path"]
                try:
                    _copy(
                        cached_connect(sources[layer]),
                        cached_connect(targets[layer]),
                        path,
                    )
                except (OSError, pa.ArrowException) as error:
                    yield pa.RecordBatch.from_pylist(
                        [file | {"error": f"{layer}/{path}: {error}"}]
                    )

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select(*_TABLE_KEY, "relative_path").repartition(
        num_partitions, "relative_path"
    )
    failed_files = repartitioned.mapInArrow(
        copy_partition, f"{_FILE_SCHEMA}, error string"
    )
    failures_by_table = failed_files.groupBy(_TABLE_KEY).agg(count("*"), F.min("error"))
    return {
        (layer, entry): stats for layer, entry, *stats in failures_by_table.collect()
    }


def _copy(source: ArrowLocation, target: ArrowLocation, path: str) -> None:
    """Stream a file to a hidden path and rename it, so task retries never expose a partial file."""
    (source_fs, source_root), (target_fs, target_root) = source, target
    folder, _, name = f"{target_root}/{path}".rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    target_fs.create_dir(folder)
    with (
        source_fs.open_input_stream(f"{source_root}/{path}") as reader,
        target_fs.open_output_stream(temp_path) as writer,
    ):
        while chunk := reader.read(_CHUNK_BYTES):
            writer.write(chunk)
    target_fs.move(temp_path, f"{folder}/{name}")
