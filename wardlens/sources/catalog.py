"""Register stored tables in the Spark catalog so they can be queried by name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wardlens.functions.quoting import identifier, literal
from wardlens.operators.columns import union_by_name
from wardlens.sources.tables import Layer, Table


def register(
    spark: SparkSession,
    database: str,
    tables: Iterable[Table],
    published_layer: Layer | None = None,
) -> None:
    """Register tables as external tables, creating the database if it does not exist.

    If `published_layer` is given, the tables point to the files published there. Call again after
    a build or update to pick up new columns and snapshots; only catalog entries are replaced.
    A managed table of the same name raises ValueError, since dropping it would delete its data.
    """
    for table in tables:
        root = (published_layer or table.layer).location
        # Dropping a database deletes its folder, so keep it separate from the table data.
        database_location = literal(f"{root}/_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {database_location}"
        )
        name = qualified_name(database, table.name)
        schema_ddl = table.read().schema.toDDL()
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            spark.sql(f"DROP TABLE {name}")
        partition_columns = ", ".join(table.layout.partition_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        location_clause = "LOCATION " + literal(f"{root}/{table.name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partition_clause} {location_clause}"
        )
        if partition_columns:
            spark.catalog.recoverPartitions(name)


def qualified_name(database: str, table: str) -> str:
    return f"{identifier(database)}.{identifier(table)}"


def read(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(qualified_name(database, table))


def summarise_registered_tables(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Count rows and hospitals per registered table and snapshot (`ALL` for undated tables)."""
    dfs = []
    for name in table_names:
        df = read(spark, database, name)
        date_columns = [
            column
            for column in ("snapshot_date", "scorecard_date")
            if column in df.columns
        ]
        date_expr = date_columns[0] if date_columns else "'ALL'"
        dfs.append(
            df.selectExpr(
                f"{literal(name)} AS table_name",
                f"{date_expr} AS snapshot_date",
                "hospital_id",
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name", "snapshot_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("hospital_id").alias("hospital_count"),
        )
    )
