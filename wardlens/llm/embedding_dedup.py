"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Distinct vectors are sorted by grid cell along the leading principal axes and split into equal-size
blocks, so a dense cell spans many blocks. Spark joins block intervals top-down and prunes pairs
whose bounding boxes are too far apart. The same recursion continues within a task for each
remaining block pair. Tasks return neighbour counts and a spanning forest, never the vector pairs.

Pruning effectiveness depends on the data. If vectors are spread evenly over many dimensions, no
block pair can be pruned and the cost is quadratic, as for any exact method.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from wardlens.llm import batches, frames, grid_join
from wardlens.operators.components import union_edges
from wardlens.operators.ordering import with_running_count
from wardlens.operators.skew import join_salted
from wardlens.sources.scratch import Materializer, intermediates, materialize

_FAN_OUT = 32
# Maximum number of vector elements per block. Each task holds two blocks in memory.
_MAX_BLOCK_ELEMENTS = 2**22


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    num_grid_axes: int = 12,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` and `kept` for each row of `vectors`.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`.
    `n_links` counts the other directly linked rows, `component_id` is the minimum id in the
    connected component, and `kept` marks the row with that id. Identical vectors and duplicate
    rows are linked to each other.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Rows with a null id can be linked but are never kept.
    Empty input produces empty output, and other columns are ignored. `num_grid_axes` and
    `block_rows` affect speed and task memory, not the result. Each vector is shuffled once per
    nearby block, so the default block size is the largest that keeps all tasks busy and fits in
    task memory.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    df = vectors.select(
        frames.quoted_col(id_column).alias("id"),
        _valid_vector_or_null(frames.quoted_col(vector_column)).alias("vector"),
    )
    digest = unhex(sha2(col("vector").cast("string"), 256))
    df = materialize(df.withColumn("digest", digest), "vectors")
    valid_df = df.filter("digest IS NOT NULL")
    with intermediates(vectors.sparkSession, "grid") as store:
        distinct_df = store(
            valid_df.groupBy("digest", "vector").agg(
                F.min("id").alias("first_id"), count("*").alias("count")
            )
        )
        axes = _principal_axes(distinct_df.select("vector"), num_grid_axes)
        block_rows = block_rows or _choose_block_size(distinct_df, len(axes))
        ordered_df = store(
            _assign_grid_blocks(distinct_df, axes, min_cosine, block_rows)
        )
        block_pairs_df = _find_candidate_block_pairs(
            ordered_df, axes.shape[1], min_cosine, store
        )
        links_df = store(_join_blocks(ordered_df, block_pairs_df, min_cosine))
        nodes_df = ordered_df.select("node", "digest", "first_id", "count").join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components_df = frames.with_component_id(
            nodes_df, links_df.select("node", "parent"), store
        ).selectExpr(
            "digest",
            "count",
            "coalesce(links, 0) + count - 1 AS n_links",
            "component_id",
        )
        clustered_df = join_salted(
            valid_df.select("id", "digest"), components_df, ["digest"], "id"
        )
    invalid_df = df.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        invalid_df.unionByName(clustered_df.drop("digest"))
        .withColumn("kept", expr("coalesce(id = component_id, false)"))
        .withColumnRenamed("id", id_column)
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _choose_block_size(distinct_df: DataFrame, width: int) -> int:
    num_blocks = 2 * math.isqrt(frames.get_shuffle_partitions(distinct_df))
    return max(
        1,
        min(math.ceil(distinct_df.count() / num_blocks), _MAX_BLOCK_ELEMENTS // width),
    )


def _assign_grid_blocks(
    distinct_df: DataFrame, axes: np.ndarray, min_cosine: float, block_rows: int
) -> DataFrame:
    """Add each vector's projected `coordinates`, grid order `rank`, `block` and `node` id."""
    project = partial(_project, axes=axes)
    cells = transform(
        "coordinates",
        lambda x: floor(x / grid_join.cosine_to_distance_threshold(min_cosine)),
    )
    projected_df = (
        distinct_df.withColumn(
            "coordinates", batches.sliced_udf(project, "array<double>")("vector")
        )
        .withColumn("place", struct(cells.alias("cells"), "coordinates", "digest"))
        .withColumns({"width": size("vector"), "one": lit(1)})
    )
    return with_running_count(
        projected_df.drop("coordinates"), ["width"], "place", "one"
    ).select(
        *distinct_df.columns,
        "width",
        "place.coordinates",
        col("below").alias("rank"),
        expr(f"below DIV {block_rows} AS block"),
        monotonically_increasing_id().alias("node"),
    )


def _principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top principal axes, as columns, of unit vectors resized to the modal dimension."""
    modal_width = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    if modal_width is None:
        return np.ones((1, 1))

    def accumulate_moments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a 1 to each vector so the same matrix product also yields the count and sums.
        moments = np.zeros((modal_width + 1, modal_width + 1))
        for batch in record_batches:
            augmented = np.pad(
                _to_unit_vectors(batch["vector"], modal_width),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": moments.ravel()[nonzero_indices]}
        )

    sums_df = (
        vectors.mapInArrow(accumulate_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    moments = np.zeros((modal_width + 1, modal_width + 1))
    moments.flat[indices] = values
    moments /= moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes]


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or pad to `width`. Resizing never increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = batches.lengths_to_offsets(lengths)[:-1]
    # Scale by the maximum absolute value first to avoid overflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    resized = np.zeros((len(vectors), width))
    clipped_lengths = np.minimum(lengths, width)
    resized[np.arange(width) < clipped_lengths[:, None]] = values[
        batches.concat_ranges(starts, clipped_lengths)
    ]
    return resized


def _project(vectors: pa.Array, axes: np.ndarray) -> pa.Array:
    coordinates = _to_unit_vectors(vectors, len(axes)) @ axes
    parent_indices = np.repeat(np.arange(len(vectors)), axes.shape[1])
    return batches.list_array(coordinates.ravel(), parent_indices, len(vectors))


def _find_candidate_block_pairs(
    ordered: DataFrame, axes: int, min_cosine: float, store: Materializer
) -> DataFrame:
    """Find block pairs `a <= b` that may contain a link, pruning top-down by bounding box."""

    def compute_bounding_boxes(
        df: DataFrame, interval_expr: str, min_column: str, max_column: str
    ) -> DataFrame:
        bounds = (
            array(*(agg_func(col(column)[axis]) for axis in range(axes))).alias(name)
            for agg_func, column, name in (
                (F.min, min_column, "low"),
                (F.max, max_column, "high"),
            )
        )
        return store(
            df.groupBy("width", expr(interval_expr).alias("stretch")).agg(*bounds)
        )

    levels = [compute_bounding_boxes(ordered, "block", "coordinates", "coordinates")]
    last_block = levels[0].agg(F.max("stretch")).first()[0] or 0
    while last_block >= _FAN_OUT ** len(levels):
        levels.append(
            compute_bounding_boxes(levels[-1], f"stretch DIV {_FAN_OUT}", "low", "high")
        )

    axis_gap = "greatest(a_low[i] - b_high[i], b_low[i] - a_high[i], 0D)"
    squared_distance = f"aggregate(sequence(0, size(a_low) - 1), 0D, (sum, i) -> sum + pow({axis_gap}, 2))"
    pairs_df = levels[-1].selectExpr("width", "0L AS a", "0L AS b").distinct()
    for boxes_df in reversed(levels):
        for side in "ab":
            child_intervals = expr(
                f"sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1)"
            )
            side_boxes_df = boxes_df.toDF("width", side, f"{side}_low", f"{side}_high")
            pairs_df = pairs_df.withColumn(side, explode(child_intervals)).join(
                side_boxes_df, ["width", side]
            )
        is_candidate = f"a <= b AND {squared_distance} <= {grid_join.cosine_to_distance_threshold(min_cosine) ** 2}D"
        pairs_df = pairs_df.filter(is_candidate).select("width", "a", "b")
    return store(pairs_df)


def _join_blocks(ordered: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked `node`, its `links` count and spanning forest `parent`, per block pair."""
    pair_blocks_df = pairs.select(
        "*", explode(array_distinct(array("a", "b"))).alias("block")
    )
    block_vectors_df = frames.repartition_by_key(
        ordered.drop("digest", "first_id"), "width", "block"
    )
    replicated_df = block_vectors_df.hint("merge").join(
        pair_blocks_df, ["width", "block"]
    )

    def join_block_pair(table: pa.Table) -> pa.Table:
        return _find_block_pair_edges(
            table.sort_by("rank").combine_chunks().to_batches()[0], min_cosine
        )

    return (
        frames.repartition_by_key(replicated_df, "width", "a", "b")
        .groupBy("width", "a", "b")
        .applyInArrow(join_block_pair, "node bigint, links bigint, parent bigint")
    )


def _find_block_pair_edges(batch: pa.RecordBatch, min_cosine: float) -> pa.Table:
    block_ids, row_counts, node_ids = (
        batch[name].to_numpy() for name in ("block", "count", "node")
    )
    unit_vectors = _to_unit_vectors(batch["vector"], batch["width"][0].as_py())
    coordinates = (
        batch["coordinates"].flatten().to_numpy().reshape(len(unit_vectors), -1)
    )
    coordinates = np.asfortranarray(coordinates)
    split = int(np.searchsorted(block_ids, block_ids[-1]))
    right = grid_join.Interval(split, unit_vectors[split:], coordinates[split:])
    left = (
        grid_join.Interval(0, unit_vectors[:split], coordinates[:split])
        if split
        else right
    )

    link_counts = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for rows, columns, adjacency in grid_join.links(left, right, min_cosine):
        link_counts[rows] += adjacency @ row_counts[columns]
        link_counts[columns] += row_counts[rows] @ adjacency
        # Skip edges within a component, which are nearly all edges in a large near-duplicate group.
        i, j = np.nonzero(adjacency & (roots[rows, None] != roots[columns]))
        roots = union_edges(roots, rows.start + i, columns.start + j)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node_ids[has_links],
            "links": link_counts[has_links],
            "parent": node_ids[roots[has_links]],
        }
    )
