"""Reports on the bronze layer's stored records and load outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from wardlens.datasets import DATASETS
from wardlens.functions.quoting import identifier, literal
from wardlens.operators.columns import union_by_name
from wardlens.plans.ingest import ORIGIN_COLUMNS, source_name
from wardlens.sources.bronze import BronzeLayer


def get_stored_records(bronze: BronzeLayer) -> DataFrame:
    """Return the records of all seven bronze tables, with non-null source values as `name=value`."""
    frames = []
    for dataset in DATASETS:
        rows = bronze.read(dataset.bronze_table)
        fields_expr = ", ".join(
            f"coalesce({literal(source_name(name) + '=')} || {identifier(name)}, '')"
            for name in sorted(set(rows.columns).difference(ORIGIN_COLUMNS))
        )
        fields_expr = f"array({fields_expr}) || coalesce(further_fields, array())"
        frames.append(
            rows.selectExpr(
                *ORIGIN_COLUMNS,
                f"{literal(dataset.bronze_table)} AS table_name",
                f"sort_array(array_remove({fields_expr}, '')) AS fields",
            )
        )
    return union_by_name(frames)


def summarise_reload_outcomes(bronze: BronzeLayer) -> DataFrame:
    """Return the load outcome and stored row count for each delivered file path."""
    delivery = struct("delivered_at", "file_id")
    deliveries_by_path = (
        bronze.delivery_log.read()
        .groupBy("file_path", "table_name", "snapshot_date")
        .agg(
            count("*").alias("deliveries"),
            F.max(delivery).alias("latest"),
            F.max(when(isnull("problem"), delivery)).alias("in_force"),
        )
    )
    outcome = (
        when(isnull("in_force"), "failed")
        .when(col("in_force") != col("latest"), "kept_old")
        .when(col("deliveries") > 1, "reloaded")
        .otherwise("loaded")
    )
    stored_rows = union_by_name(
        bronze.read(d.bronze_table).select("file_path") for d in DATASETS
    )
    return deliveries_by_path.join(
        stored_rows.groupBy("file_path").count(), "file_path", "left"
    ).select(
        "file_path",
        "table_name",
        "snapshot_date",
        outcome.alias("outcome"),
        "in_force.file_id",
        coalesce("count", lit(0)).alias("row_count"),
    )
