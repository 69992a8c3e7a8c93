"""Incrementally update stored tables with new and late-arriving rows.

Each job produces the same table as a full rebuild, so jobs are idempotent and loads can arrive in
any order. Updates are atomic: an interrupted job leaves either the old table or the new one.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardlens.datasets import (
    HOSPITAL_HISTORY,
    HOSPITAL_LATEST,
    HOSPITAL_SNAPSHOT_KEY,
    Dataset,
)
from wardlens.operators.merge import merge, upsert
from wardlens.operators.snapshots import collect_snapshot_dates
from wardlens.plans import gold, measures, silver
from wardlens.plans.layers import (
    SILVER_SOURCES,
    LayerRun,
    with_gold_timestamp,
    with_silver_timestamp,
    silver_table,
)
from wardlens.session import try_run_all
from wardlens.sources.bronze import BronzeLayer
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Layer, Table

_EARLIER_IN_SOURCE = "source_row < previous_source_row"
_NEWER_LISTING = (
    "snapshot_date > previous_snapshot_date"
    f" OR (snapshot_date = previous_snapshot_date AND {_EARLIER_IN_SOURCE})"
)


def merge_latest_hospitals(table: Table, bronze: DataFrame) -> DataFrame:
    """Merge rows into the silver table of latest hospital records.

    A late-arriving older snapshot never overwrites a newer one. Returns `hospital_id`, `action`
    and `previous_source_row` for the hospitals that changed.
    """
    incoming = with_silver_timestamp(silver.get_latest_hospitals(bronze))
    comparison_columns = ["snapshot_date", "source_row"]
    changes = merge(
        table, incoming, ["hospital_id"], comparison_columns, _NEWER_LISTING
    )
    return changes.select("hospital_id", _merge_action(), "previous_source_row")


def merge_measures(table: Table, bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Merge rows into a silver measure table, rewriting only the snapshots that change.

    Returns the keys that changed, each with its `action`.
    """
    keys = silver.measure_key(dataset)
    incoming = with_silver_timestamp(silver.clean_measures(bronze, dataset))
    snapshots = collect_snapshot_dates(bronze)
    changes = merge(
        table, incoming, keys, ["source_row"], _EARLIER_IN_SOURCE, snapshots
    )
    return changes.select(*keys, _merge_action())


def refresh_quality_fact(
    table: Table, reported_measures: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Recompute the quality fact for the hospitals and snapshots affected by new rows.

    Both inputs are long-format measure rows before deduplication, and `reported_measures` must
    include `new_rows`. Returns the affected keys with an `action` of `inserted` or `refreshed`.
    """
    existing = table.read().selectExpr(*HOSPITAL_SNAPSHOT_KEY, "'refreshed' AS action")
    keys_df = (
        new_rows.select(HOSPITAL_SNAPSHOT_KEY)
        .distinct()
        .join(existing, HOSPITAL_SNAPSHOT_KEY, "left")
    )
    changes = materialize(keys_df.fillna({"action": "inserted"}), "touched")
    if snapshots := collect_snapshot_dates(changes):
        keys_df = changes.select(HOSPITAL_SNAPSHOT_KEY)
        snapshot_rows = reported_measures.filter(col("snapshot_date").isin(snapshots))
        affected_rows = measures.deduplicate_measures(
            snapshot_rows.join(keys_df, HOSPITAL_SNAPSHOT_KEY, "left_semi")
        )
        upsert(
            table,
            with_gold_timestamp(gold.quality_fact(affected_rows)),
            keys_df,
            snapshots,
        )
    return changes


def merge_into_silver(bronze: BronzeLayer, layer: Layer, since: datetime) -> LayerRun:
    """Merge bronze rows ingested at or after `since` into all stored silver tables."""

    def merge_table(name: str) -> None:
        table = silver_table(layer, name)
        dataset = SILVER_SOURCES[name]
        rows = bronze.rows(dataset)
        new_rows = rows.filter(col("ingested_at") >= since)
        if name == HOSPITAL_LATEST:
            merge_latest_hospitals(table, new_rows)
        elif name != HOSPITAL_HISTORY:
            merge_measures(table, new_rows, dataset)
        elif table.finished_record() and (
            snapshots := table.layout.partitions_of(new_rows)
        ):
            # The history keeps duplicates and has no merge key, so rebuild the affected snapshots.
            cleaned = silver.clean_hospital_history(
                rows.filter(table.layout.within(snapshots))
            )
            table.update(with_silver_timestamp(cleaned), snapshots)

    steps = {name: partial(merge_table, name) for name in SILVER_SOURCES}
    return LayerRun(tuple(steps), try_run_all(layer.spark, steps))


def _merge_action() -> Column:
    return expr("if(previous_source_row IS NULL, 'inserted', 'updated') AS action")
