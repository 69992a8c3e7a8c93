"""Tests for the epsilon grid order join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import index_by_id, reference_components, reference_rows_by_id
from wardlens.llm import embedding_dedup, grid_join, queries
from wardlens.session import create_local_dataframe

COLUMNS = "vec_id bigint, embedding array<double>"


def brute_force_near_duplicates(
    vectors: np.ndarray, min_cosine: float
) -> dict[int, tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    groups = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        n: (n, adjacency[n].sum() - 1, group, n == group) for n, group in groups.items()
    }


def make_unit_circle_vectors(count: int) -> np.ndarray:
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, count)
    return np.column_stack([np.cos(angles), np.sin(angles)])


def test_embedding_groups_report_matches_brute_force(spark, sample_dir, tmp_path):
    sample = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    perturbed = sample[:80] + np.linspace(0, 0.8, 80)[:, None] * sample[-80:]
    vectors = np.vstack([sample, perturbed]).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = brute_force_near_duplicates(vectors.astype(float), 0.9)
    assert (
        reference_rows_by_id("embedding_groups", str(tmp_path), "embeddings")
        == expected
    )
    assert index_by_id(queries.embedding_groups(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "width, min_cosine, block_rows", [(32, 0.9, 600), (32, 0.9, None), (3, 0.995, 16)]
)
def test_clusters_and_duplicates_match_brute_force(
    spark, as_on_a_cluster, width, min_cosine, block_rows
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(40, width))[np.minimum(rng.integers(0, 60, 900), 39)]
    vectors = (centres + 0.4 * rng.normal(size=centres.shape)) * rng.uniform(
        1, 9, (900, 1)
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:3], [1, 2, 400], axis=0)])
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), COLUMNS)
    actual = embedding_dedup.near_duplicates(df, min_cosine, block_rows=block_rows)
    assert index_by_id(actual) == brute_force_near_duplicates(vectors, min_cosine)


def test_distant_block_pairs_are_pruned(spark, monkeypatch):
    pair_counts = []
    original_join_blocks = embedding_dedup._join_blocks

    def count_pairs_and_join(blocks, pairs, min_cosine):
        pair_counts.append(pairs.count())
        return original_join_blocks(blocks, pairs, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_join_blocks", count_pairs_and_join)
    vectors = make_unit_circle_vectors(1000)
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), COLUMNS)
    actual = embedding_dedup.near_duplicates(df, 0.9999, block_rows=10)
    assert index_by_id(actual) == brute_force_near_duplicates(vectors, 0.9999)
    assert pair_counts[0] < 100 * 101 / 2 / 10


def test_distant_intervals_are_pruned_without_reading_vectors():
    left = grid_join.Interval(0, None, np.array([[1.0, 0.0], [0.9, 0.1]]))
    right = grid_join.Interval(2, None, np.array([[0.0, 1.0]]))
    assert list(grid_join.links(left, right, 0.9)) == []


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1.0, 0.4]),
        (21, [1e300, 8e299]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (31, [1e-300, 0.0, 0.0]), (40, [1.0])]
    actual = embedding_dedup.near_duplicates(
        create_local_dataframe(spark, rows, COLUMNS)
    ).collect()
    expected = [(n, 0, n, True) for n in [*range(12), 40]]
    expected += [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 3, 20, False),
        (21, 1, 20, False),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert Counter(actual) == Counter(expected)
