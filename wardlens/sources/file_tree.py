"""Recursively list and read files on the executors.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, and a single
unreadable file fails the scan. This module lists every path and captures read errors per file.
"""

from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wardlens.session import create_local_dataframe, pickle_module_by_value
from wardlens.sources.filesystem import ArrowLocation, connect
from wardlens.sources.scratch import materialize

pickle_module_by_value(__name__)

# Each file is read as a single value, so its decoded text must fit in a JVM array.
MAX_FILE_BYTES = 2**30 - 2**10
_ENTRY_SCHEMA = "path string, is_unlisted boolean, size bigint, modified_micros bigint"
_CONTENT_TYPE = pa.struct({"bytes": pa.binary(), "error": pa.string()})


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the relative `path`, `size` and `modified_micros` of every file under a qualified root.

    Empty folders are listed with a trailing slash. Second-level folders are distributed across
    tasks, which traverse them recursively. No files are opened.
    """
    entries_df = create_local_dataframe(spark, [("", True, 0, 0)], _ENTRY_SCHEMA)
    entries_df = entries_df.mapInArrow(
        partial(_walk, root=root, levels=2), _ENTRY_SCHEMA
    )
    entries_df = entries_df.repartition(spark.sparkContext.defaultParallelism, "path")
    entries_df = entries_df.mapInArrow(
        partial(_walk, root=root, levels=float("inf")), _ENTRY_SCHEMA
    )
    return materialize(entries_df.drop("is_unlisted"), "listing")


def read_file_content(root: Column, path: Column) -> Column:
    """Return a struct column with the file's `bytes`, or an `error` message if the read fails."""

    def read_files(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_connect = cache(connect)
        for roots, paths in batches:
            for root_uri, relative_path in zip(roots.to_pylist(), paths.to_pylist()):
                yield pa.array(
                    [_read_file(cached_connect(root_uri), relative_path)], _CONTENT_TYPE
                )

    return arrow_udf(read_files, "struct<bytes: binary, error: string>")(root, path)


def _walk(
    batches: Iterator[pa.RecordBatch], root: str, levels: float
) -> Iterator[pa.RecordBatch]:
    fs, base_path = connect(root)
    for batch in batches:
        yield batch.filter(~batch["is_unlisted"].to_numpy(zero_copy_only=False))
        pending_folders = batch["path"].filter(batch["is_unlisted"]).to_pylist()
        while pending_folders:
            folder = pending_folders.pop()
            children = fs.get_file_info(FileSelector(f"{base_path}/{folder}"))
            entries = [] if children else [(folder, False, 0, 0)]
            for child in children:
                path = folder + child.base_name
                if child.type != FileType.Directory:
                    entries.append(
                        (path, False, child.size or 0, (child.mtime_ns or 0) // 1000)
                    )
                elif path.count("/") + 1 < levels:
                    pending_folders.append(f"{path}/")
                else:
                    entries.append((f"{path}/", True, 0, 0))
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def _read_file(location: ArrowLocation, path: str) -> tuple[bytes, str | None]:
    fs, base_path = location
    try:
        with fs.open_input_file(f"{base_path}/{path}") as file:
            if file.size() > MAX_FILE_BYTES:
                return (
                    b"",
                    f"it has {file.size()} bytes; send it in parts of under 1 GiB",
                )
            return file.read(), None
    except (OSError, pa.ArrowException) as error:
        return b"", str(error)
