"""Exact ranks, quantiles and lags within groups of any size.

A window over a group sorts the whole group in one task. These operators instead range-partition
rows on (group, order) into slices, so a large group spans many tasks. Windows run within a slice,
and values carried over from earlier slices come from a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, spark_partition_id, struct

from wardlens.sources.scratch import materialize

_SLICE = ["_group", "_slice"]


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
    partitioned_df = df.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Structs compare null fields as equal, which makes `_group` a null-safe join key.
    return materialize(partitioned_df, "slices").withColumn(
        "_group", struct(*group_cols)
    )


def with_running_count(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    weight_col: str,
    subgroup: str | None = None,
) -> DataFrame:
    """Add `below`, the summed weight of the group's earlier rows, and `total`, the group's weight.

    Also adds `lowest`, the group's minimum `order` value. If `subgroup` is given, the same three
    statistics are added per subgroup with a `subgroup_` prefix. `df` must be unique by group,
    subgroup and order: count duplicate values first and pass that count as the weight.
    """
    sliced_df = _range_partition(df, group_cols, [order]).withColumn(
        "_weight", col(weight_col)
    )
    keys_by_prefix = {"": ["_group"]}
    if subgroup:
        sliced_df = sliced_df.withColumn("_subgroup", struct(subgroup))
        keys_by_prefix["subgroup_"] = ["_group", "_subgroup"]
    result_df = sliced_df
    for prefix, keys in keys_by_prefix.items():
        slice_keys = [*keys, "_slice"]
        slice_window = Window.partitionBy(slice_keys).orderBy(order)
        ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
        preceding_weight = F.sum("_weight").over(slice_window) - F.sum("_weight").over(
            ties_window
        )
        result_df = (
            result_df.withColumn("_lower", preceding_weight)
            .join(_compute_slice_offsets(sliced_df, keys, order, prefix), slice_keys)
            .withColumn(f"{prefix}below", expr("_offset + _lower"))
            .drop("_offset", "_lower")
        )
    return result_df.drop(*_SLICE, "_subgroup", "_weight")


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: list[str], order: str, prefix: str
) -> DataFrame:
    """Return, per group and slice, the earlier slices' weight and the group's total and minimum."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_weight"), F.min(order).alias("lowest"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(_weight) OVER ({partition_clause} ORDER BY _slice) - _weight AS _offset",
            f"sum(_weight) OVER ({partition_clause}) AS {prefix}total",
            f"min(lowest) OVER ({partition_clause}) AS {prefix}lowest",
        )
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its `count` and running counts."""
    return with_running_count(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col, "count"
    )


def quantiles(value_col: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Build named aggregates over `value_counts` for exact, linearly interpolated quantiles."""
    aggregates = []
    for name, probability in probabilities.items():
        position = f"{probability}D * (total - 1)"
        lower = f"max(CASE WHEN below <= floor({position}) THEN {value_col} END)"
        upper = f"max(CASE WHEN below <= ceil({position}) THEN {value_col} END)"
        fraction = f"max({position} - floor({position}))"
        aggregates.append(expr(f"{lower} + {fraction} * ({upper} - {lower}) AS {name}"))
    return aggregates


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the order and value columns of the preceding row in the group."""
    # Materialize first, since the range partitioner makes an extra pass to sample its bounds.
    sliced_df = _range_partition(materialize(df, "sequence"), group_cols, order)
    current_row = struct(*order, *value_cols)
    boundaries_df = (
        sliced_df.groupBy(_SLICE)
        .agg(F.max(current_row).alias("_last"))
        .withColumn(
            "_last", lag("_last").over(Window.partitionBy("_group").orderBy("_slice"))
        )
    )
    previous_in_slice = lag(current_row).over(
        Window.partitionBy(_SLICE).orderBy(*order)
    )
    return (
        sliced_df.join(boundaries_df, _SLICE)
        .withColumn("previous", coalesce(previous_in_slice, "_last"))
        .drop(*_SLICE, "_last")
    )
