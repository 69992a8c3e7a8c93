"""Helpers for validating, renaming and aligning DataFrame columns."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from wardlens.functions.quoting import identifier


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Raise `MissingColumnError` if any required columns are missing, listing all of them."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}")


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing columns as null string columns."""
    null_exprs = [
        f"string(NULL) AS {identifier(name)}"
        for name in names
        if name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns if present. On a collision, the existing column becomes `source_<name>`."""
    renames = {old: new for old, new in new_names.items() if old in df.columns}
    collisions = {new: f"source_{new}" for new in renames.values() if new in df.columns}
    return df.withColumnsRenamed({**collisions, **renames})


def normalise_names(df: DataFrame) -> DataFrame:
    """Normalise header-style column names, coalescing columns that map to the same name."""
    source_cols: dict[str, list[str]] = {}
    for name in df.columns:
        source_cols.setdefault(re.sub("[ /]", "_", name.strip().lower()), []).append(
            identifier(name)
        )
    if list(source_cols) == df.columns:
        return df
    return df.selectExpr(
        *(
            f"coalesce({', '.join(old)}) AS {identifier(new)}"
            for new, old in source_cols.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
