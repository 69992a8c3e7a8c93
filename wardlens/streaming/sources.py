"""Streaming Parquet sources with explicit schemas."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.scratch import create_scratch_folder, write_and_read

# A function that reads a path as a stream with a given schema, such as `watch` or `replay`.
Reader = Callable[[SparkSession, str, str], DataFrame]


def watch(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    # By default, Spark ignores newly arriving files whose modification time is over a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(spark: SparkSession, path: str, schema: str, batches: int = 3) -> DataFrame:
    """Replay an entire stored table in roughly `batches` micro-batches to test a streaming job.

    Micro-batches consist of whole files, so the schema's columns are first copied to a scratch
    folder and split into files of at most one batch each.
    """
    source_df = spark.read.schema(schema).parquet(path)
    staging_path = f"{create_scratch_folder(spark, 'replay')}/rows"
    rows_per_batch = str(math.ceil(source_df.count() / batches))
    files = write_and_read(
        source_df, staging_path, maxRecordsPerFile=rows_per_batch
    ).inputFiles()
    return watch(spark, staging_path, schema, math.ceil(len(files) / batches))
