"""SparkSession setup and helpers."""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# These settings only affect performance; results are the same without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A build plans and compiles many short stages; these settings reduce the per-stage overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# A measure row takes a few bytes on disk, a few dozen in a shuffle and hundreds in a sort. These
# sizes give about a million rows per task, versus up to twenty million with Spark's defaults.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("wardlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings for actions run in a `with` block, then restore the original values."""
    original = {name: spark.conf.get(name, None) for name in settings}
    overrides = {
        name: value for name, value in settings.items() if original[name] != value
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with additional settings, for work that outlives a `with` block."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return task size limits for highly compressible data, keeping any lower session values."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: str(min(max_bytes, parse_bytes(spark.conf.get(name))))
        for name, max_bytes in _SMALL_TASK_BYTES.items()
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to another session. Its scans keep the original session's settings."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return spark.range(1).where("false").select(*null_columns).union(df)


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's functions with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def try_run_all(
    spark: SparkSession, actions: Mapping[str, Callable[[], object]]
) -> dict[str, BaseException]:
    """Run independent Spark actions concurrently; log any errors and return them by action name."""
    futures = _run_concurrently(spark, actions)
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in errors.items():
        log.error("%s failed: %s", name, error)
    return errors


def run_all(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and return their results. Raise if any fails."""
    return {
        key: future.result()
        for key, future in _run_concurrently(spark, actions).items()
    }


def raise_first_error(errors: Mapping[str, BaseException]) -> None:
    """Raise the first error returned by `try_run_all`, if any."""
    if errors:
        raise next(iter(errors.values()))


def _run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable]
) -> dict[Key, Future]:
    # Threads inherit the caller's job group and tags, so the jobs can be cancelled together.
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
