"""Definitions of the live tables that are incrementally updated from bronze streams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    date_diff,
    expr,
    isnotnull,
    isnull,
    lit,
)

from wardlens import datasets
from wardlens.datasets import (
    HOSPITAL_SNAPSHOT_KEY,
    HOSPITALS,
    QUALITY_DATASETS,
    SURVEYS,
    Dataset,
)
from wardlens.functions.dates import to_utc_date
from wardlens.operators.columns import union_by_name
from wardlens.operators.dedupe import keep_first_per_key, first_values
from wardlens.plans import gold, history, measures, reports, silver
from wardlens.sources.tables import BY_SNAPSHOT, TableLayout
from wardlens.streaming.jobs import Bronze, LiveTable, Transform

_BY_BUCKET = TableLayout(partition_by=("bucket",), sort_by=("hospital_id",))
_BY_SNAPSHOT_AND_BUCKET = TableLayout(
    partition_by=("snapshot_date", "bucket"), sort_by=("hospital_id",)
)
_LOAD_KEYS = ["table_name", "load_day", "snapshot_date"]
_LOAD_COUNT_COLUMNS = ["row_count", "null_id_count"]


def _get_measure_columns(dataset: Dataset) -> list[str]:
    comparison_columns = {"compared_to_national"}.intersection(dataset.source_columns)
    return [*dataset.required_columns, *comparison_columns]


def _make_deduplicator(keys: Sequence[str]) -> Transform:
    return partial(first_values, keys=[*keys, "origin"], order="source_row")


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counts))


def _select_hospital_attributes(bronze: Bronze) -> DataFrame:
    hospitals_df = silver.clean_hospital_history(bronze[HOSPITALS]).filter(
        "hospital_id IS NOT NULL"
    )
    return hospitals_df.select(*gold.DIMENSION_COLUMNS, "snapshot_date", "source_row")


def _build_rating_reports(bronze: Bronze) -> DataFrame:
    return history.get_reported_ratings(
        silver.clean_hospital_history(bronze[HOSPITALS])
    )


def _deduplicate_reports(inputs: DataFrame) -> DataFrame:
    """Keep the first report per key and origin, flagged `settled` if it needs no further deduplication.

    Both windows match the table's sort order, so they share a single sort with the write.
    """
    keys = [*_BY_SNAPSHOT_AND_BUCKET.partition_by, "hospital_id", *measures.MEASURE]
    # Normalize empty dates to null to match how they are read back from storage.
    normalized_df = inputs.withColumn(
        "snapshot_date", expr("nullif(snapshot_date, '')")
    )
    repartitioned_df = normalized_df.repartition(*HOSPITAL_SNAPSHOT_KEY)
    deduplicated_df = keep_first_per_key(
        repartitioned_df, [*keys, "origin"], [asc_nulls_last("source_row")]
    )
    is_unique_key = count("*").over(Window.partitionBy(keys)) == 1
    return deduplicated_df.withColumn(
        "settled", is_unique_key & isnotnull("source_row")
    )


def _aggregate_quality(inputs: DataFrame) -> DataFrame:
    """Build the quality fact table, deduplicating only the reports not flagged `settled`.

    A hospital's `settled` reports are co-located, so they are pre-aggregated before any shuffle.
    """
    deduplicated_df = measures.deduplicate_measures(inputs.filter("NOT settled"))
    return gold.quality_fact(inputs.filter("settled").unionByName(deduplicated_df))


def _build_load_records(bronze: Bronze) -> DataFrame:
    return union_by_name(
        df.select(
            lit(dataset.extract_name).alias("table_name"),
            to_utc_date("ingested_at").alias("load_day"),
            "snapshot_date",
            "source_row",
            lit(1).alias("row_count"),
            isnull("facility_id").cast("int").alias("null_id_count"),
        )
        for dataset, df in bronze.items()
    )


def _aggregate_daily_loads(inputs: DataFrame) -> DataFrame:
    """Sum daily load counts and add `days_late`, the days since the table first loaded the snapshot."""
    first_load_day = F.min("load_day").over(
        Window.partitionBy("table_name", "snapshot_date")
    )
    daily_counts_df = _sum_by_keys(inputs, _LOAD_KEYS, _LOAD_COUNT_COLUMNS)
    return daily_counts_df.withColumn(
        "days_late", date_diff("load_day", first_load_day)
    )


# The latest attributes for each hospital, with their snapshot date and source row.
DIMENSION = LiveTable(
    datasets.DIM_HOSPITAL,
    [HOSPITALS],
    columns=lambda dataset: dataset.source_columns,
    prepare=_select_hospital_attributes,
    condense=partial(silver.newest_per_hospital, within=["origin"]),
    summarise=silver.newest_per_hospital,
    layout=_BY_BUCKET,
)
# A hospital's row is updated without waiting for the other quality datasets' streams.
QUALITY = LiveTable(
    datasets.FACT_QUALITY,
    QUALITY_DATASETS,
    _get_measure_columns,
    prepare=lambda bronze: measures.reported(bronze).drop("case_count", "stars"),
    condense=_make_deduplicator(measures.MEASURE_KEY),
    summarise=_aggregate_quality,
    layout=_BY_SNAPSHOT_AND_BUCKET,
    merge=_deduplicate_reports,
)
SATISFACTION = LiveTable(
    datasets.FACT_SATISFACTION,
    [SURVEYS],
    _get_measure_columns,
    prepare=lambda bronze: gold.filter_star_measures(measures.reported(bronze)),
    condense=_make_deduplicator(measures.MEASURE_KEY),
    summarise=lambda inputs: gold.satisfaction_fact(
        measures.deduplicate_measures(inputs)
    ),
    layout=_BY_SNAPSHOT_AND_BUCKET,
)
RATING_TRENDS = LiveTable(
    "rating_trends",
    [HOSPITALS],
    _get_measure_columns,
    prepare=lambda bronze: _build_rating_reports(bronze).withColumn(
        gold.LISTINGS, lit(1)
    ),
    condense=lambda rows: _sum_by_keys(
        rows, ["snapshot_date", reports.RATING, "origin"], [gold.LISTINGS]
    ),
    summarise=reports.ratings_by_snapshot,
    layout=BY_SNAPSHOT,
)
# One alert per star rating drop. A late-arriving snapshot may insert, update or delete an alert.
RATING_DROPS = LiveTable(
    "rating_drops",
    [HOSPITALS],
    _get_measure_columns,
    prepare=_build_rating_reports,
    condense=_make_deduplicator(HOSPITAL_SNAPSHOT_KEY),
    summarise=history.rating_drops,
    layout=_BY_BUCKET,
)
# Row counts and null ID counts per table, snapshot and UTC load date.
LOAD_COUNTS = LiveTable(
    "load_counts",
    datasets.DATASETS,
    columns=lambda _: ["facility_id"],
    prepare=_build_load_records,
    condense=partial(
        _sum_by_keys, keys=[*_LOAD_KEYS, "origin"], counts=_LOAD_COUNT_COLUMNS
    ),
    summarise=_aggregate_daily_loads,
    layout=BY_SNAPSHOT,
)
LIVE_TABLES = {
    table.name: table
    for table in (
        DIMENSION,
        QUALITY,
        SATISFACTION,
        RATING_TRENDS,
        RATING_DROPS,
        LOAD_COUNTS,
    )
}
