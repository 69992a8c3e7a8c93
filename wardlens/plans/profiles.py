"""Data profiling for raw values in the bronze tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    length,
    regexp_replace,
    when,
)

from wardlens.datasets import COUNT_COLUMNS, DATASETS, Dataset
from wardlens.functions.numbers import to_number
from wardlens.functions.quoting import identifier, literal
from wardlens.functions.text import NOT_AVAILABLE
from wardlens.operators.columns import union_by_name
from wardlens.plans.ingest import ORIGIN_COLUMNS

_NUMERIC_COLUMNS = {
    *COUNT_COLUMNS,
    *(name for dataset in DATASETS for name in dataset.numbers),
}


def profile_columns(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count null, `NOT_AVAILABLE` and distinct values per source column and snapshot."""
    columns = {name for df in bronze_dfs.values() for name in df.columns}
    return (
        _value_counts(
            bronze_dfs,
            columns.difference(ORIGIN_COLUMNS, ["source_row"]),
            "snapshot_date",
        )
        .groupBy("table_name", "snapshot_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr(
                f"sum(if(value = '{NOT_AVAILABLE}', count, 0)) AS not_available_count"
            ),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def profile_parse_failures(bronze_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Group strings that fail numeric parsing by pattern, e.g. `1,234` has the pattern `9,9`."""
    pattern = regexp_replace("value", "[0-9]+", "9")
    # As a filter, this predicate would be pushed down below the aggregation and parse every cell.
    parse_failed = isnotnull("value") & to_number("value").isNull()
    return (
        _value_counts(bronze_dfs, _NUMERIC_COLUMNS)
        .groupBy("table_name", "column_name", pattern.alias("shape"))
        .agg(
            F.sum(when(parse_failed, col("count"))).alias("value_count"),
            F.min(when(parse_failed, col("value"))).alias("example"),
        )
        .filter("value_count IS NOT NULL")
    )


def _value_counts(
    bronze_dfs: Mapping[Dataset, DataFrame], columns: set[str], *keys: str
) -> DataFrame:
    """Unpivot `columns` and count each `value` by `table_name`, `column_name` and `keys`.

    Every cell passes through the aggregation, so it groups by column index instead of by name.
    """
    labels, unpivoted_dfs = [], []
    for dataset, df in bronze_dfs.items():
        stack_args = []
        for name in sorted(columns.intersection(df.columns)):
            stack_args.append(f"{len(labels)}, string({identifier(name)})")
            labels.append(f"array({literal(dataset.extract_name)}, {literal(name)})")
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        unpivoted_dfs.append(df.selectExpr(*keys, stack_expr))
    return (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", *keys, "value")
        .count()
        .withColumn("label", expr(f"array({', '.join(labels)})[column_no]"))
        .selectExpr(
            "label[0] AS table_name", "label[1] AS column_name", *keys, "value", "count"
        )
    )
