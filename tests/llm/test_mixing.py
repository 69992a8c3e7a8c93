"""Tests for raking (iterative proportional fitting) to target marginals, and for sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.comparison import get_query_plan
from tests.llm.corpora import index_by_id, make_documents
from wardlens.llm import mixing, queries
from wardlens.session import create_local_dataframe

COLUMNS = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"0": 1, "1": 1, "2": 1},
}


def sum_tokens_by(rows: list, column: str, weight_column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += (row.n_tokens or 0) * row[weight_column]
    return dict(totals)


@pytest.fixture(scope="module")
def docs(spark):
    """Synthetic documents where language depends on source and topic depends on language."""
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices([0, 1, 2], [2 if lang == "en" else 1, 1, 1])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return create_local_dataframe(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def mixed(docs) -> list:
    return mixing.mix(docs, TARGETS, keep_share=0.25).collect()


@pytest.mark.parametrize(
    "factor, tolerance", [("probability", 0.002), ("sampled", 0.06)]
)
def test_mix_matches_all_target_marginals(mixed, factor, tolerance):
    budget = 0.25 * sum(row.n_tokens for row in mixed)
    for column, weights in TARGETS.items():
        for category, tokens in sum_tokens_by(mixed, column, factor).items():
            share = weights[None if category is None else str(category)] / sum(
                weights.values()
            )
            assert tokens == pytest.approx(budget * share, rel=tolerance)


def test_probabilities_match_reference_raking(mixed):
    def get_cell_index(row) -> tuple:
        return (
            list(TARGETS["source"]).index(row.source),
            int(row.lang == "fr"),
            row.topic,
        )

    token_counts = np.zeros((3, 2, 3))
    for row in mixed:
        token_counts[get_cell_index(row)] += row.n_tokens
    fitted = token_counts.copy()
    for axis, weights in list(enumerate(TARGETS.values())) * 100:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        shares = np.reshape(list(weights.values()), marginals.shape) / sum(
            weights.values()
        )
        fitted *= 0.25 * token_counts.sum() * shares / marginals
    for cell, probability in {
        get_cell_index(row): row.probability for row in mixed
    }.items():
        assert probability == pytest.approx(
            fitted[cell] / token_counts[cell], abs=0.002
        )


def test_sampling_is_independent_of_partitioning(docs, mixed):
    resampled = (
        mixing.mix(docs.repartition(5), TARGETS, keep_share=0.25)
        .filter("sampled")
        .collect()
    )
    assert {row.doc_id for row in resampled} == {
        row.doc_id for row in mixed if row.sampled
    }


@pytest.mark.parametrize("cells_per_task, shuffles", [(18, False), (4, True)])
def test_raking_shuffles_only_when_cells_span_multiple_tasks(
    docs, mixed, as_on_a_cluster, monkeypatch, cells_per_task, shuffles
):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    assert index_by_id(mixing.mix(docs, TARGETS, keep_share=0.25)) == {
        row.doc_id: row for row in mixed
    }
    raking_plans = [plan for plan in plans if "AS before#" in plan]
    assert {"Exchange" in plan for plan in raking_plans} == {shuffles}


def test_fully_samples_scarce_categories_and_excludes_untargeted_ones(spark):
    sizes = [
        ("scarce", 10),
        ("a", 390),
        ("b", 400),
        ("unwanted", 200),
        ("void", None),
        ("a", -5),
    ]
    rows = [(None, source, "en", 0, tokens) for source, tokens in sizes]
    target = {"scarce": 1, "a": 3, "b": 1, "void": 1, "absent": 1}
    actual = mixing.mix(
        create_local_dataframe(spark, rows, COLUMNS), {"source": target}, 0.41
    ).collect()
    expected = {"scarce": 1, "a": 300 / 390, "b": 100 / 400, "unwanted": 0, "void": 0}
    assert len(actual) == len(rows)
    assert {row.source: row.probability for row in actual} == pytest.approx(expected)


def test_training_mix_applies_temperature_sampling(spark, large_sample_dir):
    rows = (
        queries.source_mix(spark, large_sample_dir).withColumn("all", lit(1)).collect()
    )
    budget = queries.MIX_KEEP_SHARE * sum(row.n_tokens for row in rows)
    for column, exponent in queries.MIX_TARGETS.items():
        available, scale = sum_tokens_by(rows, column, "all"), 1.0
        for _ in range(200):
            targets = {
                name: min(size, scale * size**exponent)
                for name, size in available.items()
            }
            scale *= budget / sum(targets.values())
        assert sum_tokens_by(rows, column, "probability") == pytest.approx(
            targets, rel=0.005
        )


def test_profile_counts_words_and_assigns_topic(spark):
    texts = [
        None,
        "",
        "Plain words, café!",
        "The COURT; a server-database.",
        "coach and patients",
    ]
    actual = index_by_id(
        make_documents(spark, texts).select("doc_id", mixing.profile(col("text")))
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (3, "general"),
        (5, "technology"),
        (3, "health"),
    ]
    assert [actual[n][1] for n in range(5)] == expected
