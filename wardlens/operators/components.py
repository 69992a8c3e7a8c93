"""Connected components by iterative graph contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The small-star step
is implemented as a union-find over a bounded chunk of edges, which also collapses whole chains in
one pass. No step increases the edge count, and the number of steps is logarithmic in graph size.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from wardlens.operators.skew import join_salted
from wardlens.session import pickle_module_by_value
from wardlens.sources.scratch import Materializer, intermediates, materialize

pickle_module_by_value(__name__)


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Map each `node` to its `parent`, the smallest node in its component.

    `edges` must have two non-null columns of the same type. A component's smallest node has no
    output row. Each task holds about `edges_at_once` edges in memory, and at most two iterations
    are on disk at a time.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    forest = forest.filter("node != parent")
    contract = partial(_contract_in_chunks, edges_at_once=edges_at_once)
    with ExitStack() as stack:
        while True:
            # Contract map-side too, so a high-degree node shuffles only one edge per task.
            combined = forest.mapInArrow(contract, forest.schema)
            combined = combined.repartition("node").sortWithinPartitions("node")
            with stack.pop_all():
                store = stack.enter_context(intermediates(edges.sparkSession, "forest"))
                forest = store(combined.mapInArrow(contract, forest.schema))
            if _is_flat(forest):
                return materialize(forest, "components")
            forest = _large_star(forest, store)


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find in which `root[i]` is the smallest index connected to index `i`."""
    while True:
        roots_differ = root[left] != root[right]
        if not roots_differ.any():
            return root
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]


def _large_star(forest: DataFrame, store: Materializer) -> DataFrame:
    """Run the large-star step: link each node's larger neighbours to its neighbourhood minimum."""
    symmetric_edges = forest.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    min_neighbours = symmetric_edges.groupBy("centre").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("count")
    )
    return (
        join_salted(
            symmetric_edges, min_neighbours, ["centre"], "neighbour", store=store
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, lowest) AS parent")
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    roles = forest.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
    return (
        roles.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_in_chunks(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_at_once:
            contracted = _contract_edges(pa.concat_batches(buffer))
            yield contracted[:-1]
            # In sorted input the largest node's edges may span chunks, so carry its edge over.
            buffer = [contracted[-1:]]
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return one edge from each non-root node to its smallest reachable node, sorted by node."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = union_edges(np.arange(len(nodes)), left, right)
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], schema=edges.schema
    )
