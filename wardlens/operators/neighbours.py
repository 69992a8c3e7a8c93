"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree recursively partitions the space into cells, so cell size stays bounded as the input
grows. Each point first searches its own (home) cell, which gives an upper bound on its search
radius. It is then replicated only to the other cells within that radius. Identical points are
deduplicated beforehand, so they cannot overflow a cell.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
)

from wardlens.operators.dedupe import top_per_key
from wardlens.operators.skew import join_summary, left_join_one_to_many
from wardlens.session import pickle_module_by_value
from wardlens.sources.scratch import materialize

pickle_module_by_value(__name__)

POINTS_PER_CELL = 8192
# An oversized cell is bisected up to four times per pass, at the medians of a sample of its points.
_SPLITS_PER_PASS = 4
_SAMPLE_PER_CELL = 1024
_POINTS_PER_TILE = 256
_QUERY_BATCH_SIZE = 4096


def nearest_neighbours(
    df: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's `k` nearest neighbours: `key`, 1-based `place`, `peer_id`, `distance`."""
    points_df = df.select(
        col(key).alias("id"),
        array(*(col(name) + 0.0 for name in coordinate_cols)).alias("point"),
    )
    # Keep k + 1 rows per distinct point, since one of them may be the query point itself.
    representatives_df = materialize(
        top_per_key(points_df, ["point"], ["id"], k + 1, "copy"), "stand-ins"
    )
    candidates_df = _search_cells(
        representatives_df, k + 1, max(points_per_cell, k + 1)
    )
    nearest = F.slice(sort_array(flatten(collect_list("peers"))), 1, k + 1)
    neighbours_df = candidates_df.groupBy("point").agg(nearest.alias("peers"))
    peers_excluding_self = f"slice(filter(peers, peer -> peer.peer_id != id), 1, {k})"
    return (
        left_join_one_to_many(neighbours_df, points_df, ["point"], spread_by="id")
        .selectExpr("id", f"posexplode({peers_excluding_self})")
        .selectExpr(f"id AS {key}", "pos + 1 AS place", "col.peer_id", "col.distance")
    )


def _search_cells(points_df: DataFrame, k: int, points_per_cell: int) -> DataFrame:
    """Return the nearest `peers` of each distinct `point` in each of its candidate cells."""
    partitioned_df, splits_by_level = partition_into_cells(points_df, points_per_cell)
    id_type = points_df.schema["id"].dataType.simpleString()
    result_schema = f"point array<double>, peers array<struct<distance: double, peer_id: {id_type}>>"

    def search_home_cell(cell_points: pa.Table) -> pa.Table:
        queries = cell_points.filter(cell_points["copy"].to_numpy() == 1)
        peers, radii = _find_nearest_in_cell(queries["point"], cell_points, k)
        columns = {
            "point": queries["point"],
            "peers": peers,
            "home": queries["cell"],
            "reach": radii,
        }
        return pa.table(columns)

    def search_nearby_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        query_points = (
            queries["point"] if cell_points.num_rows else queries["point"][:0]
        )
        return pa.table(
            {
                "point": query_points,
                "peers": _find_nearest_in_cell(query_points, cell_points, k)[0],
            }
        )

    home_peers_df = materialize(
        partitioned_df.groupBy("cell").applyInArrow(
            search_home_cell, f"{result_schema}, home string, reach double"
        ),
        "home-peers",
    )
    queries_df = _assign_root_cell(home_peers_df.drop("peers"))
    for splits_df in splits_by_level:
        queries_df = _descend_to_child_cells(queries_df, splits_df)
    queries_df = queries_df.filter("cell != home").select("point", "cell")
    cogrouped = queries_df.groupBy("cell").cogroup(partitioned_df.groupBy("cell"))
    return home_peers_df.select("point", "peers").unionByName(
        cogrouped.applyInArrow(search_nearby_cell, result_schema)
    )


def partition_into_cells(
    points_df: DataFrame, max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each `point` to a `cell` of at most `max_rows` rows; also return each level's splits.

    No point may occur more than `max_rows` times. The splits are computed on the executors.
    """

    def compute_splits(sample: pa.Table) -> pa.Table:
        cell = sample.select(["cell", "size"])[:1].rename_columns(["cell", "count"])
        depth = min(_depth_for(cell["count"][0].as_py(), max_rows), _SPLITS_PER_PASS)
        tree = _Cells.fit(_to_matrix(sample["point"]), depth)
        return cell.append_column("axis", [[tree.axis]]).append_column(
            "cut", [[tree.cut]]
        )

    partitioned_df = _assign_root_cell(points_df.withColumn("reach", lit(0.0)))
    splits_by_level = []
    while not (
        oversized_df := partitioned_df.groupBy("cell")
        .count()
        .filter(f"count > {max_rows}")
    ).isEmpty():
        cell_points_df = join_summary(
            partitioned_df,
            oversized_df.withColumn("size", col("count")),
            ["cell"],
            "point",
        )
        sample_df = cell_points_df.filter(
            f"pmod(xxhash64(point, cell), size) < {_SAMPLE_PER_CELL}"
        )
        splits_schema = (
            "cell string, count bigint, axis array<bigint>, cut array<double>"
        )
        splits_df = materialize(
            sample_df.groupBy("cell").applyInArrow(compute_splits, splits_schema),
            "cuts",
        )
        partitioned_df = materialize(
            _descend_to_child_cells(partitioned_df, splits_df), "cells"
        )
        splits_by_level.append(splits_df)
    return partitioned_df.drop("reach", "gaps"), splits_by_level


def _assign_root_cell(points_df: DataFrame) -> DataFrame:
    """Assign points to the root `cell`. `gaps` tracks a point's per-axis distance to its cell."""
    return points_df.selectExpr(
        "*", "'' AS cell", "array_repeat(0D, size(point)) AS gaps"
    )


def _descend_to_child_cells(points_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Route each point in a split cell to the nearest child cell and any others within `reach`."""
    axis = "int(get(axis, node))"
    far_gaps = f"transform(gaps, (gap, i) -> if(i = {axis}, offset, gap))"
    crosses_split = "offset IS NOT NULL AND sqrt(reduce(far_gaps, 0D, (sum, x) -> sum + x * x)) < reach"
    near_child = "struct(coalesce(2 * node + int(offset > 0), node) AS node, gaps)"
    far_child = "struct(2 * node + int(offset <= 0) AS node, far_gaps AS gaps)"
    children = f"inline(if({crosses_split}, array({near_child}, {far_child}), array({near_child})))"
    df = join_summary(points_df, splits_df, ["cell"], "point", "left").withColumn(
        "node", lit(1)
    )
    for _ in range(_SPLITS_PER_PASS):
        df = (
            df.withColumn("offset", expr(f"get(point, {axis}) - get(cut, node)"))
            .withColumn("far_gaps", expr(far_gaps))
            .selectExpr("* EXCEPT (node, gaps, offset, far_gaps)", children)
        )
    child_cell = expr("if(cut IS NULL, cell, cell || '/' || node)")
    return df.withColumn("cell", child_cell).select(*points_df.columns)


def _depth_for(num_points: int, points_per_cell: int) -> int:
    return math.ceil(math.log2(max(1.0, num_points / points_per_cell)))


@dataclass(frozen=True)
class _Cells:
    """A median-split k-d tree. Node n splits on `axis[n]` at `cut[n]` into nodes 2n and 2n + 1."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "_Cells":
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = (
                    np.abs(node_points - node_points.mean(axis=0)).mean(axis=0).argmax()
                )
                values = node_points[:, axes[node]]
                # Keep the threshold below the maximum so that ties cannot empty the upper half.
                thresholds[node] = min(
                    np.median(values), np.nextafter(values.max(), -np.inf)
                )
            is_upper = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_upper],
                node_points[is_upper],
            )
        return cls(depth, axes, thresholds)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index, in ascending order, with the other cells within its radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        gaps = np.zeros_like(points)
        for _ in range(self.depth):
            offset = points[index, self.axis[node]] - self.cut[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(index)), self.axis[node]] = offset
            crosses_split = np.linalg.norm(far_gaps, axis=1) < radii[index]
            near_child = 2 * node + (offset > 0)
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        order = len(points) + np.argsort(index[len(points) :])
        return index[order], node[order]


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)


def _find_nearest_in_cell(
    queries: pa.ChunkedArray, cell_points: pa.Table, k: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's `k` nearest neighbours in one cell, and the resulting search radius."""
    best_distances = np.full((len(queries), k), np.inf)
    best_indices = np.zeros((len(queries), k), dtype=int)
    if len(queries):
        _fill_nearest(
            _to_matrix(queries),
            _to_matrix(cell_points["point"]),
            best_distances,
            best_indices,
        )
    found = np.isfinite(best_distances)
    ids = cell_points["id"].take(best_indices[found]).combine_chunks()
    peers = pa.StructArray.from_arrays(
        [pa.array(best_distances[found]), ids], ["distance", "peer_id"]
    )
    offsets = np.concatenate([[0], found.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, peers), best_distances.max(axis=1)


def _fill_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    best_distances: np.ndarray,
    best_indices: np.ndarray,
) -> None:
    """Fill the results in place, searching each query's own tile, then others within its radius."""
    tiles = _Cells.fit(points, _depth_for(len(points), _POINTS_PER_TILE))
    indices_by_tile = dict(_group_by_label(np.arange(len(points)), tiles.home(points)))
    k = best_distances.shape[1]

    def search_tiles(query_indices: np.ndarray, tile_ids: np.ndarray) -> None:
        for tile, tile_queries in _group_by_label(query_indices, tile_ids):
            point_indices = indices_by_tile.get(tile, np.empty(0, dtype=int))
            for batch in np.array_split(
                tile_queries, 1 + len(tile_queries) // _QUERY_BATCH_SIZE
            ):
                offsets = queries[batch, None, :] - points[None, point_indices, :]
                distances = np.sqrt(np.einsum("qpd,qpd->qp", offsets, offsets))
                candidate_distances = np.hstack([best_distances[batch], distances])
                candidate_indices = np.hstack(
                    [
                        best_indices[batch],
                        np.broadcast_to(point_indices, distances.shape),
                    ]
                )
                top_k = np.argpartition(candidate_distances, k - 1, axis=1)[:, :k]
                best_distances[batch] = np.take_along_axis(
                    candidate_distances, top_k, axis=1
                )
                best_indices[batch] = np.take_along_axis(
                    candidate_indices, top_k, axis=1
                )

    search_tiles(np.arange(len(queries)), tiles.home(queries))
    search_tiles(*tiles.within_reach(queries, best_distances.max(axis=1)))


def _group_by_label(
    items: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(items[order], starts[1:]))
