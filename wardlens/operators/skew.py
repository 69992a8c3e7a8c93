"""Joins and group aggregations that handle data skew.

Rows are salted using a column that varies within their key, and the other side of the join is
heavily replicated only for hot keys. The salt is a deterministic hash rather than a random value,
so a retried task sends its rows to the same partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc, explode, expr

from wardlens.operators.joins import null_safe_join
from wardlens.sources.scratch import Materializer, materialize

SALTS = 1024
# The Spark config key that limits the measured size of a broadcast summary, and its default.
BROADCAST_LIMIT_KEY = "spark.wardlens.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16
# Keys with fewer rows do not cause straggler tasks, whatever their share of the table.
_MIN_HOT_KEY_ROWS = 10_000


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to its per-key aggregates, with null-safe key matching.

    `summary_df` must be unique by key, with a `count` column holding the key's row count in `df`.
    It is materialized eagerly and measured. If it is small enough, it is broadcast to avoid
    shuffling `df`. Otherwise both sides are shuffled, with hot keys salted across many tasks.
    """
    summary_df = materialize(summary_df, "summary")
    size_bytes, total_rows = summary_df.agg(
        F.sum(estimate_row_bytes(summary_df)), F.sum("count")
    ).first()
    if fits_broadcast(df.sparkSession, size_bytes):
        return null_safe_join(df, broadcast(summary_df.drop("count")), keys, how)
    return _join_on_salts(df, summary_df, total_rows, keys, spread_by, how)


def join_salted(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    store: Materializer | None = None,
) -> DataFrame:
    """Like `join_summary`, for a summary that grows with the input and so is never broadcast.

    If `store` is given, it materializes the summary and determines its lifetime.
    """
    summary_df = store(summary_df) if store else materialize(summary_df, "summary")
    total_rows = summary_df.agg(F.sum("count")).first()[0]
    return _join_on_salts(df, summary_df, total_rows or 1, keys, spread_by, how)


def _join_on_salts(
    df: DataFrame,
    summary_df: DataFrame,
    total_rows: int,
    keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    # Allocate salts in proportion to each key's row count. Fewer than `SALTS` keys can have more
    # than one salt, which bounds the broadcast size.
    summary_df = summary_df.withColumn(
        "_salts", ceil(col("count") * SALTS / total_rows)
    )
    hot_keys_df = broadcast(summary_df.filter("_salts > 1").select(*keys, "_salts"))
    salt = expr(f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    salted_df = null_safe_join(df, hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = summary_df.withColumn(
        "_salt", explode(expr("sequence(0, _salts - 1)"))
    )
    replicated_df = replicated_df.drop("count").hint("merge")
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def left_join_one_to_many(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join to a table that may have any number of rows per join key.

    Adaptive query execution cannot split the right side of a left join, so this salts it and
    replicates each left row once per salt used by its matching rows.
    """
    right_df = _with_salt(right_df, spread_by)
    key_salts_df = right_df.select(*keys, "_salt").distinct()
    return (
        left_df.join(key_salts_df, list(keys), "left")
        .join(right_df, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def reduce_hot_keys(
    df: DataFrame,
    counts_df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `reduce_fn` to the rows of hot keys, and pass the rest through without a shuffle.

    `counts_df` holds the `count` of each key; matching is null-safe. At most `SALTS` keys are
    selected, which bounds the broadcast and leaves no large key with over 1 / `SALTS` of the rows.
    """
    large_keys_df = counts_df.filter(col("count") >= _MIN_HOT_KEY_ROWS)
    if not large_keys_df.count():
        return df
    hot_keys_df = broadcast(
        large_keys_df.orderBy(desc("count"), *keys).limit(SALTS).select(*keys)
    )
    hot_df, remaining_df = (
        null_safe_join(df, hot_keys_df, keys, how) for how in ("semi", "anti")
    )
    return remaining_df.unionByName(reduce_fn(hot_df))


def with_group_size(
    df: DataFrame, keys: Sequence[str], spread_by: str, name: str
) -> DataFrame:
    """Add the number of rows that share each row's key, or null if any key column is null."""
    return _with_group_value(df, keys, spread_by, name, count("*"), F.sum)


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the minimum of `value_col` over the rows that share each row's key."""
    return _with_group_value(df, keys, value_col, name, F.min(value_col), F.min)


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("_salt", expr(f"pmod(xxhash64({spread_by}), {SALTS})"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Return whether `size_bytes`, a sum of `estimate_row_bytes`, is within the broadcast limit."""
    return (size_bytes or 0) <= broadcast_limit(spark)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size, in bytes, of a row of strings, numbers and booleans."""
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "struct", "array"))
    ]
    lengths = (
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols
    )
    return expr(" + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *lengths]))


def _with_group_value(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    name: str,
    partial_agg: Column,
    combine_fn: Callable[[str], Column],
) -> DataFrame:
    df = _with_salt(df, spread_by)
    aggregates_df = (
        df.groupBy(*keys, "_salt")
        .agg(partial_agg.alias(name))
        .withColumn(name, combine_fn(name).over(Window.partitionBy(*keys)))
    )
    return df.join(aggregates_df, [*keys, "_salt"], "left").drop("_salt")
