"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    struct,
    transform,
    unhex,
)

from wardlens.functions.quoting import identifier
from wardlens.operators.components import connected_components
from wardlens.operators.skew import join_salted
from wardlens.sources.scratch import Materializer


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(identifier(name))


def text_or_empty(name: str) -> Column:
    return coalesce(quoted_col(name), lit(""))


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once per row, even in nested lambdas."""
    return transform(array(value), func)[0]


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the ID and text into a 16-byte surrogate key that tolerates null or duplicate IDs."""
    doc_id = coalesce(quoted_col(id_column).cast("string"), lit(""))
    return unhex(md5(concat(doc_id, lit("\0"), text_or_empty(text_column))))


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *columns)


def unpack_columns(packed: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Undo `pack_columns` and add `result_columns`, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name) for name in _row_fields(packed)
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return packed.select(*columns.values())


def _row_fields(packed: DataFrame) -> list[str]:
    return packed.schema["row"].dataType.fieldNames()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` across all shuffle partitions.

    Intended for stages that are compute-heavy relative to their data size.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def with_component_id(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Label each `node` with its connected component.

    `component` is the component's minimum node, and `component_id` is its minimum `first_id`.
    """
    labeled = nodes.join(connected_components(edges), "node", "left")
    labeled = store(
        labeled.withColumn("component", coalesce("parent", "node")).drop("parent")
    )
    component_stats = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("count")
    )
    return join_salted(labeled, component_stats, ["component"], "node", store=store)
