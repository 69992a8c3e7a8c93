"""Operators for listing snapshot dates and comparing consecutive snapshots.

Snapshot dates are strings and compare lexicographically. There is one per release, so the list of
dates stays small regardless of how many rows each release has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lag, lead, sort_array, when


def latest_date(df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery, which prunes partitions in a filter."""
    return df.agg(F.max("snapshot_date")).scalar()


def snapshot_dates_subquery(df: DataFrame) -> Column:
    """Return the ascending array of distinct snapshot dates as a scalar subquery."""
    dates_df = df.select("snapshot_date").distinct()
    return dates_df.agg(sort_array(collect_list("snapshot_date"))).scalar()


def collect_snapshot_dates(df: DataFrame) -> list[str]:
    """Collect the snapshot dates in ascending order, for jobs that select partitions by date."""
    return sorted(date for (date,) in df.select("snapshot_date").distinct().collect())


def pair_consecutive_states(
    df: DataFrame, dates: Column, key: str, state: Column
) -> DataFrame:
    """Pair each key's state in every snapshot with its state in the previous snapshot.

    `df` must be unique by key and snapshot date. The result has the key, `previous_date`,
    `snapshot_date`, `before` and `after` for each pair of consecutive `dates` where the key appears
    in at least one; the state is null where the key is absent. Absences are inferred from gaps in
    each key's history, which avoids a cross join of keys and dates.
    """
    key_window = Window.partitionBy(key).orderBy("position")
    position = col("position")
    indexed_df = df.select(
        key, "snapshot_date", state.alias("state"), dates.alias("dates")
    ).select(
        key, "state", expr("int(array_position(dates, snapshot_date)) AS position")
    )
    is_consecutive = lag("position").over(key_window) == position - 1
    lagged_df = indexed_df.select(
        "*",
        when(is_consecutive, lag("state").over(key_window)).alias("state_before"),
        lead("position").over(key_window).eqNullSafe(position + 1).alias("stays"),
    )
    current_pair = (
        "struct(position, state_before AS before, state AS after, true AS occurs)"
    )
    removal_pair = "struct(position + 1 AS position, state AS before, NULL AS after, !stays AS occurs)"
    return (
        lagged_df.selectExpr(key, f"inline(array({current_pair}, {removal_pair}))")
        .withColumn("dates", dates)
        .filter("occurs AND position BETWEEN 2 AND size(dates)")
        .selectExpr(
            key,
            "get(dates, position - 2) AS previous_date",
            "get(dates, position - 1) AS snapshot_date",
            "before",
            "after",
        )
    )
