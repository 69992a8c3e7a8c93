"""Pairwise-complete correlations of many variables without a self-join.

Each task converts blocks of observations to a matrix and reduces it to moments per variable pair.
Only those moments are shuffled, and Spark merges them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sqrt, struct, try_divide, when

from wardlens.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MOMENT_SCHEMA = (
    "variable_a string, variable_b string, n bigint, "
    "mean_a double, mean_b double, squares_a double, squares_b double, products double"
)
_MAX_MATRIX_CELLS = 4_000_000


def pairwise_correlations(
    df: DataFrame, observation_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Compute the Pearson correlation of each variable pair over observations that have both.

    `df` must be unique by observation and variable, with no null values. The result has
    `variable_a` < `variable_b`, `pair_count` and `correlation`, which is null if either variable
    is constant over those observations.
    """
    vectors = (
        df.repartition(*observation_cols)
        .groupBy(*observation_cols)
        .agg(collect_list(struct(variable_col, value_col)).alias("entries"))
    )
    moments = vectors.select("entries").mapInArrow(
        _compute_block_moments, _MOMENT_SCHEMA
    )

    pair_cols = ["variable_a", "variable_b"]
    pair_window = Window.partitionBy(pair_cols)
    n = col("n")
    shift, sum_squares, has_variance = {}, {}, {}
    for side in "ab":
        mean = col(f"mean_{side}")
        moments = moments.withColumn(
            f"shift_{side}",
            mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window),
        )
        shift[side] = col(f"shift_{side}")
        sum_squares[side] = F.sum(
            col(f"squares_{side}") + n * shift[side] * shift[side]
        )
        has_variance[side] = (F.max(f"squares_{side}") > 0) | (
            F.min(mean) < F.max(mean)
        )
    sum_products = F.sum(col("products") + n * shift["a"] * shift["b"])
    correlation = try_divide(
        sum_products, sqrt(sum_squares["a"]) * sqrt(sum_squares["b"])
    )
    return moments.groupBy(pair_cols).agg(
        F.sum(n).alias("pair_count"),
        when(has_variance["a"] & has_variance["b"], correlation).alias("correlation"),
    )


def _compute_block_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(0)
        num_variables = len(vectors.flatten().field(0).unique())
        block_size = max(1, _MAX_MATRIX_CELLS // max(1, num_variables))
        for start in range(0, len(vectors), block_size):
            yield from _compute_pairwise_moments(
                *_to_dense_matrix(vectors.slice(start, block_size))
            )


def _to_dense_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return variable names, rarest first, and a variable x observation matrix (NaN if missing)."""
    entries = vectors.flatten()
    encoded = entries.field(0).dictionary_encode()
    codes = encoded.indices.to_numpy()
    matrix = np.full((len(encoded.dictionary), len(vectors)), np.nan)
    observations = np.repeat(
        np.arange(len(vectors)), vectors.value_lengths().to_numpy()
    )
    matrix[codes, observations] = entries.field(1).to_numpy()
    rarest_first = np.argsort(np.bincount(codes))
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False)[rarest_first],
        matrix[rarest_first],
    )


def _compute_pairwise_moments(
    names: np.ndarray, matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each variable's moments with all more frequent ones, scanning only its observations."""
    for index, name in enumerate(names[:-1]):
        x_present = ~np.isnan(matrix[index])
        y_values = matrix[index + 1 :].compress(x_present, axis=1)
        has_overlap = ~np.isnan(y_values).all(axis=1)
        y_values = y_values[has_overlap]
        y_names = names[index + 1 :][has_overlap]
        both_present = ~np.isnan(y_values)
        x_mean, x_centred = _centre_rows(
            np.broadcast_to(matrix[index, x_present], y_values.shape), both_present
        )
        y_mean, y_centred = _centre_rows(y_values, both_present)
        x_sum_squares = np.vecdot(x_centred, x_centred)
        y_sum_squares = np.vecdot(y_centred, y_centred)
        x_name = np.array([name], dtype=object)
        x_is_first = x_name < y_names
        yield pa.record_batch(
            {
                "variable_a": pa.array(
                    np.where(x_is_first, x_name, y_names), pa.string()
                ),
                "variable_b": pa.array(
                    np.where(x_is_first, y_names, x_name), pa.string()
                ),
                "n": both_present.sum(axis=1),
                "mean_a": np.where(x_is_first, x_mean, y_mean),
                "mean_b": np.where(x_is_first, y_mean, x_mean),
                "squares_a": np.where(x_is_first, x_sum_squares, y_sum_squares),
                "squares_b": np.where(x_is_first, y_sum_squares, x_sum_squares),
                "products": np.vecdot(x_centred, y_centred),
            }
        )


def _centre_rows(
    values: np.ndarray, is_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations over valid cells; a constant row gives exact zeros."""
    origin = np.take_along_axis(values, is_valid.argmax(axis=1, keepdims=True), axis=1)
    offsets = np.where(is_valid, values - origin, 0.0)
    mean_offset = offsets.sum(axis=1, keepdims=True) / is_valid.sum(
        axis=1, keepdims=True
    )
    return (origin + mean_offset).ravel(), (offsets - mean_offset) * is_valid
