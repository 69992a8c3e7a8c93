"""Tests for generic operators against brute-force results, with ties, nulls and heavy key skew."""

import itertools
import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.comparison import assert_same_rows, get_query_plan, rows_of
from wardlens.operators import columns, dedupe, ordering, skew, snapshots
from wardlens.operators.components import connected_components
from wardlens.operators.correlation import pairwise_correlations
from wardlens.operators.edit_join import find_candidate_pairs, find_similar_pairs
from wardlens.operators.least_squares import fit_linear
from wardlens.operators.neighbours import partition_into_cells, nearest_neighbours
from wardlens.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


@pytest.fixture
def values(chance) -> list[tuple]:
    """Return (key, id, value) rows, about half of which share one hot key."""
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (chance.choice(keys), row_id, float(chance.randrange(40)))
        for row_id in range(600)
    ]


@pytest.fixture
def frame(spark, values):
    return create_local_dataframe(spark, values, "key string, id bigint, value double")


def group_by_key(values: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in values:
        groups[row[0]].append(row)
    return groups


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_costs[j] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_column_name_variants_are_merged_and_missing_columns_are_null(spark):
    old_df = create_local_dataframe(
        spark, [("1", "x")], "`Facility ID` string, `City/Town` string"
    )
    new_df = create_local_dataframe(spark, [("2",)], "` facility_id` string")
    merged_df = columns.normalise_names(columns.union_by_name([old_df, new_df]))
    assert merged_df.columns == ["facility_id", "city_town"]
    assert_same_rows(merged_df, [("1", "x"), ("2", None)])


def test_rename_ignores_missing_columns_and_preserves_conflicting_column(frame):
    renamed_df = columns.rename(frame, {"key": "id", "absent": "value"})
    assert renamed_df.columns == ["id", "source_id", "value"]


def test_deduplication_keeps_first_row_per_key_including_nulls(spark):
    rows = [("a", 2, 5.0), ("a", 1, None), (None, 4, 1.0), (None, 3, 2.0)]
    df = create_local_dataframe(spark, rows, "key string, id bigint, value double")
    expected = [("a", 1, None), (None, 3, 2.0)]
    assert_same_rows(dedupe.keep_first_per_key(df, ["key"], ["id"]), expected)
    assert_same_rows(dedupe.first_values(df, ["key"], "id"), expected)


def test_top_rows_per_key(frame, values):
    expected = [
        (*row, rank)
        for rows in group_by_key(values).values()
        for rank, row in enumerate(sorted(rows, key=lambda row: -row[2])[:3], start=1)
    ]
    assert_same_rows(
        dedupe.top_per_key(frame, ["key"], [desc("value"), "id"], 3, "n"), expected
    )


def test_running_counts_accumulate_across_slices(frame, values):
    counts_df = ordering.value_counts(frame, ["key"], "value")
    expected = [
        (key, value, count, sum(row[2] < value for row in rows), len(rows))
        for key, rows in group_by_key(values).items()
        for value, count in Counter(row[2] for row in rows).items()
    ]
    assert_same_rows(
        counts_df.select("key", "value", "count", "below", "total"), expected
    )


def test_running_counts_within_subgroups(frame, values):
    counts_df = frame.groupBy(expr("id % 2 AS half"), "key", "value").count()
    running_counts_df = ordering.with_running_count(
        counts_df, ["half"], "value", "count", subgroup="key"
    )
    expected = set()
    for key, row_id, value in values:
        group = [row for row in values if row[1] % 2 == row_id % 2]
        counts_below = [
            sum(row[2] < value for row in rows)
            for rows in (group, group_by_key(group)[key])
        ]
        expected.add(
            (row_id % 2, key, value, *counts_below, len(group_by_key(group)[key]))
        )
    selected_columns = [
        "half",
        "key",
        "value",
        "below",
        "subgroup_below",
        "subgroup_total",
    ]
    assert_same_rows(running_counts_df.select(selected_columns), expected)


def test_quantiles_are_exact(frame, values):
    probabilities = {"least": 0.0, "low": 0.013, "half": 0.5, "high": 0.77, "most": 1.0}
    counts_df = ordering.value_counts(frame, ["key"], "value")
    expected = [
        (
            key,
            *np.quantile(
                [row[2] for row in rows], list(probabilities.values())
            ).tolist(),
        )
        for key, rows in group_by_key(values).items()
    ]
    assert_same_rows(
        counts_df.groupBy("key").agg(*ordering.quantiles("value", probabilities)),
        expected,
    )


def test_previous_row_is_found_across_slice_boundaries(frame, values):
    lagged_df = ordering.with_previous_row(frame, ["key"], ["id"], ["value"])
    expected = [
        (row[1], previous[1], previous[2])
        for rows in group_by_key(values).values()
        for previous, row in itertools.pairwise([(None, None, None), *rows])
    ]
    assert_same_rows(
        lagged_df.selectExpr("id", "previous.id AS before", "previous.value"), expected
    )


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, frame, values
):
    left_df = create_local_dataframe(
        spark, [("hot", 1), ("a", 2), ("lonely", 3), (None, 4)], "key string, n int"
    )
    joined_df = skew.left_join_one_to_many(left_df, frame, ["key"], spread_by="id")
    assert_same_rows(joined_df, left_df.join(frame, "key", "left"))
    assert max_partition_size(joined_df) < len(group_by_key(values)["hot"]) / 2


@pytest.mark.parametrize("limit", [0, 10_000], ids=["too large to broadcast", "small"])
def test_summary_join_matches_each_row_once_without_partition_skew(
    configure, frame, values, limit
):
    configure({skew.BROADCAST_LIMIT_KEY: str(limit)})
    totals_df = frame.groupBy("key").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    joined_df = skew.join_summary(
        frame, totals_df.where("key IS DISTINCT FROM 'a'"), ["key"], "id"
    )
    expected = [
        (*row, sum(value for *_, value in rows))
        for key, rows in group_by_key(values).items()
        for row in rows
        if key != "a"
    ]
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (limit == 0)
    assert_same_rows(joined_df, expected)
    assert max_partition_size(joined_df) < len(group_by_key(values)["hot"]) / 2


def test_group_sizes_and_minima(frame, values):
    with_size_df = skew.with_group_size(frame, ["key"], "id", "size")
    expected = [
        (*row, *((len(rows), rows[0][1]) if key else (None, None)))
        for key, rows in group_by_key(values).items()
        for row in rows
    ]
    assert_same_rows(
        skew.with_group_minimum(with_size_df, ["key"], "id", "least"), expected
    )


def test_consecutive_states_capture_inserts_deletes_and_reinserts(spark):
    rows = [
        ("a", "d1", 1),
        ("a", "d2", 2),
        ("a", "d5", 5),
        ("b", "d3", 3),
        ("b", "d4", 4),
    ]
    states_df = create_local_dataframe(
        spark, rows, "key string, snapshot_date string, n int"
    )
    assert_same_rows(
        snapshots.pair_consecutive_states(
            states_df, snapshots.snapshot_dates_subquery(states_df), "key", col("n")
        ),
        [
            ("a", "d1", "d2", 1, 2),
            ("a", "d2", "d3", 2, None),
            ("a", "d4", "d5", None, 5),
            ("b", "d2", "d3", None, 3),
            ("b", "d3", "d4", 3, 4),
            ("b", "d4", "d5", 4, None),
        ],
    )


@pytest.mark.parametrize("at_once", [100, 10_000], ids=["in runs", "whole partitions"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, chance, at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    nodes = chance.sample(range(100_000), 3000)
    edges = [
        *itertools.pairwise(nodes[:1000]),
        *((nodes[1000], dst) for dst in nodes[1000:2000]),
    ]
    edges += [tuple(chance.choices(nodes[2000:], k=2)) for _ in range(500)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots = {node: min(component) for node, component in components.items()}
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges, "one bigint, other bigint"), at_once
        ),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("texts_per_salt", [3, 1000], ids=["salted", "unsalted"])
def test_finds_all_pairs_within_edit_distance_threshold(spark, chance, texts_per_salt):
    stem = "".join(chance.choices("abc", k=62))
    short_texts = {
        "".join(chance.choices("abé", k=chance.randint(1, 7))) for _ in range(150)
    }
    long_texts = {
        stem[:pos] + insertion + stem[pos:]
        for pos in (0, 30)
        for insertion in ("", "x", "xy", "xyzw")
    }
    blocks = {"short": short_texts, "long": long_texts, "other": {"a", "ab"}}
    expected = [
        (block, left, right, distance)
        for block, texts in blocks.items()
        for left, right in itertools.combinations(sorted(sorted(texts), key=len), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    texts_df = create_local_dataframe(spark, rows, "town string, text string")
    assert_same_rows(find_similar_pairs(texts_df, ["town"], texts_per_salt), expected)


@pytest.mark.parametrize("size", [500, 4000])
def test_candidate_count_scales_linearly_for_long_names_with_common_prefix(
    spark, chance, size
):
    prefix = "saintmarymemorialhospital"
    names = [
        prefix + "".join(chance.choices(string.ascii_lowercase, k=47))
        for _ in range(size)
    ]
    rows = [("town", name + suffix) for name in names for suffix in ("a", "b")]
    candidates_df = find_candidate_pairs(
        create_local_dataframe(spark, rows, "town string, text string"), ["town"]
    )
    assert size <= candidates_df.count() <= 9 * size


def test_cell_sizes_stay_within_limit_for_clustered_points(spark, chance):
    points = [([chance.gauss() * 0.1 ** (n % 9), n % 2],) for n in range(6000)]
    assigned_df, levels = partition_into_cells(
        create_local_dataframe(spark, points, "point array<double>"), 10
    )
    sizes = [row["count"] for row in assigned_df.groupBy("cell").count().collect()]
    assert len(levels) >= 3 and sum(sizes) == len(points) and max(sizes) <= 10


@pytest.mark.parametrize("size", [0, 1, 3, 900])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, chance, size):
    points = [
        (
            (0.0, 0.0, 0.0)
            if i % 3 == 1
            else tuple(round(chance.gauss(), 1) for _ in "xyz")
        )
        for i in range(size)
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = create_local_dataframe(spark, rows, "id bigint, x double, y double, z double")
    actual = rows_of(
        nearest_neighbours(df, "id", ["x", "y", "z"], 5, points_per_cell=40)
    )

    assert len(
        {
            (point_id, peer_id)
            for point_id, _, peer_id, _ in actual
            if point_id != peer_id
        }
    ) == len(actual)
    for point_id, _, peer_id, distance in actual:
        assert distance == pytest.approx(math.dist(points[point_id], points[peer_id]))
    expected = [
        (point_id, rank, distance)
        for point_id, point in enumerate(points)
        for rank, distance in enumerate(
            sorted(math.dist(point, other) for other in points)[:6]
        )
        if rank
    ]
    assert_same_rows(
        [(point_id, rank, distance) for point_id, rank, _, distance in actual], expected
    )


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["a", "b", "c"])
    pdf = pdf.assign(b=pdf.a + pdf.b + 1e6, constant=0.1)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    rows = [(*index, value) for index, value in pdf.stack().dropna().items()]
    df = create_local_dataframe(spark, rows, "id bigint, name string, value double")
    expected = []
    for left, right in itertools.combinations(pdf.columns, 2):
        complete_pdf = pdf[[left, right]].dropna()
        correlation = (
            None
            if right == "constant"
            else float(complete_pdf[left].corr(complete_pdf[right]))
        )
        expected.append((left, right, len(complete_pdf), correlation))
    assert_same_rows(pairwise_correlations(df, ["id"], "name", "value"), expected)


def test_least_squares_matches_numpy_and_detects_collinear_features(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    labels = 3 + features @ [2, -1] + rng.normal(size=200)
    rows = np.column_stack([features, labels]).tolist()
    df = create_local_dataframe(spark, rows, "a double, b double, label double")
    expected, residual, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), features]), labels
    )

    fit = fit_linear(df, ["a", "b"], "label")
    assert fit.is_unique
    assert [fit.intercept, *fit.slopes.values()] == pytest.approx(expected)
    assert fit.r_squared == pytest.approx(1 - residual[0] / (200 * labels.var()))
    collinear_df = df.withColumn("c", expr("a - 2 * b"))
    assert not fit_linear(collinear_df, ["a", "b", "c"], "label").is_unique
