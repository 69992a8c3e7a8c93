"""Deduplication and top-N selection by key.

All of these operators reduce each key map-side, before the shuffle, so even a hot key with a third
of the table sends only a few rows per task to its reducer. Null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark plans a limit on `row_number` as a partial `WindowGroupLimit` below the exchange.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key, including any null values."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def first_values(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Like `keep_first_per_key`, but ordered by one ascending column that must be unique per key.

    If the other columns are numeric or boolean, this runs as a hash aggregate and avoids a sort.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(expr(f"min_by({name}, {order}) AS {name}") for name in value_cols)
    )
