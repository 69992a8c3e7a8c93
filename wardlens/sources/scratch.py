"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import (
    bind_to_session,
    session_settings,
    clone_session,
    small_task_settings,
)
from wardlens.sources.filesystem import FileSystem

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once the output is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is shared by all executors and deleted when the application exits."""
    root = _get_shared_scratch_root(spark)
    return FileSystem(spark, root).make_temporary_folder(root, f"wardlens-{label}")


def temporary_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Like `create_scratch_folder`, but scoped to a `with` block so micro-batches leak no files."""
    root = _get_shared_scratch_root(spark)
    return FileSystem(spark, root).temporary_folder(root, f"wardlens-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch Parquet and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it allows column
    pruning and gives Spark accurate size statistics.
    """
    return write_and_read(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def materialize_in_small_tasks(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, for highly compressible data that would put too many rows in one task."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    settings = small_task_settings(spark)
    with session_settings(spark, settings | _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return bind_to_session(
        spark, clone_session(spark, settings).read.schema(df.schema).parquet(path)
    )


@contextmanager
def intermediates(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted when the `with` block exits."""
    counter = count()
    with temporary_scratch_folder(spark, label) as folder:
        yield lambda df: write_and_read(df, f"{folder}/{next(counter)}")


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **write_options: str
) -> DataFrame:
    """Write a DataFrame as Parquet to a path that does not exist yet, and read it back."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**write_options).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="wardlens-")
