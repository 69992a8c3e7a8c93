"""Upserts and conditional merges into stored tables, with null-safe key matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.operators.columns import union_by_name
from wardlens.operators.joins import null_safe_join
from wardlens.operators.snapshots import collect_snapshot_dates
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table


def upsert(
    table: Table,
    df: DataFrame,
    keys_df: DataFrame,
    snapshots: Sequence[str] | None = None,
) -> None:
    """Atomically replace the existing rows whose key is in `keys_df` with the rows of `df`.

    For a table partitioned by snapshot, `snapshots` lists the affected partitions. Other
    partitions are neither read nor rewritten.
    """
    if table.exists():
        unchanged_df = null_safe_join(
            _read_existing_rows(table, snapshots), keys_df, keys_df.columns, "left_anti"
        )
        df = union_by_name([unchanged_df, df])
    table.update(df, replacing=[(date,) for date in snapshots or ()])


def merge(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    update_condition: str,
    snapshots: Sequence[str] | None = None,
) -> DataFrame:
    """Insert rows with new keys, and update matched rows that satisfy `update_condition`.

    `source_df` must be unique by key and, for a table partitioned by snapshot, fall within
    `snapshots`. `update_condition` is a SQL predicate over the source columns and the target's
    `compare_cols`, which must be non-null and are exposed as `previous_<name>`. Returns the
    inserted and updated rows, including those columns. Unchanged snapshots are not rewritten.
    """
    previous_names = {name: f"previous_{name}" for name in compare_cols}
    target_df = (
        _read_existing_rows(table, snapshots)
        .select(*keys, *compare_cols)
        .withColumnsRenamed(previous_names)
    )
    joined_df = null_safe_join(source_df, target_df, keys, "left")
    changes_df = materialize(
        joined_df.filter(
            f"{previous_names[compare_cols[0]]} IS NULL OR ({update_condition})"
        ),
        "changes",
    )
    if not changes_df.isEmpty():
        changed_snapshots = (
            None if snapshots is None else collect_snapshot_dates(changes_df)
        )
        upsert(
            table,
            changes_df.drop(*previous_names.values()),
            changes_df.select(*keys),
            changed_snapshots,
        )
    return changes_df


def _read_existing_rows(table: Table, snapshots: Sequence[str] | None) -> DataFrame:
    df = table.read()
    return (
        df
        if snapshots is None
        else df.filter(col("snapshot_date").isin(list(snapshots)))
    )
