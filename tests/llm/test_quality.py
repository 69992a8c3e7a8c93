"""Tests for text metrics and the CRF against brute-force references, and for held-out accuracy."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import index_by_id, make_documents, generate_text
from wardlens.llm import quality, queries
from wardlens.llm.crf import ChainCrf
from wardlens.session import create_local_dataframe


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_label_sequence(model: ChainCrf, features: np.ndarray, labels: tuple) -> float:
    transition_score = sum(model.transitions[a, b] for a, b in pairwise(labels))
    return transition_score + np.dot(labels, features @ model.weights)


@pytest.fixture(scope="module")
def labelled(spark, large_sample_dir):
    return [
        queries.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def trained(labelled) -> ChainCrf:
    docs, labels = labelled
    return quality.train(docs, labels.filter("doc_id % 2 = 0"))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_partition_function_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(2, 7, 3))
    labellings = list(product([0, 1], repeat=7))
    scores = np.array(
        [
            [score_label_sequence(model, row, labels) for labels in labellings]
            for row in features
        ]
    )
    actual = model.viterbi(features.reshape(14, 3), np.array([0, 7, 7, 14]))
    assert actual.tolist() == [
        label for best in scores.argmax(axis=1) for label in labellings[best]
    ]
    assert model.expectations(features)[0] == pytest.approx(
        np.log(np.exp(scores).sum(1)).sum()
    )


def test_fitting_recovers_true_model_parameters():
    rng = np.random.default_rng(0)
    true_model = ChainCrf(np.array([2.0, -1.0]), np.array([[0.7, -0.7], [-0.7, 0.7]]))
    features = rng.normal(size=(1500, 4, 2))
    labellings = list(product([0, 1], repeat=4))
    scores = np.array(
        [
            [score_label_sequence(true_model, row, labels) for labels in labellings]
            for row in features
        ]
    )
    labels = np.array(labellings, bool)[
        (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    ]
    fitted_model = ChainCrf(np.zeros(2), np.zeros((2, 2))).fitted(
        features, labels, stiffness=0.1
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.15)
    assert fitted_model.transitions == pytest.approx(true_model.transitions, abs=0.15)


def test_quality_metrics_match_reference(spark, corpus_dir, corpus):
    actual = index_by_id(queries.quality_verdicts(spark, corpus_dir))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in corpus.items()
    }
    assert not any(row.kept and row.base_failed for row in actual.values())


@pytest.mark.parametrize("is_trained, least_accuracy", [(False, 0.9), (True, 0.98)])
def test_held_out_accuracy_meets_threshold(
    labelled, trained, is_trained, least_accuracy
):
    docs, labels = labelled
    held_out_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    predictions_df = quality.assess(
        held_out_df, trained if is_trained else quality.RULE_BASED_MODEL
    )
    confusion = Counter(
        predictions_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion[1, True] / (confusion[1, True] + confusion[1, False]) >= 0.995
    assert (
        confusion[0, False] / (confusion[0, True] + confusion[0, False])
        >= least_accuracy
    )


def test_labels_each_line_and_filters_by_content_ratio(spark, trained):
    content = [generate_text(seed, 40) for seed in range(4)]
    menus = [generate_text(seed, 30).replace(" ", " | ") for seed in range(10, 14)]
    texts = ["\n".join([*menus[:2], "", *content]), "\n".join([content[0], *menus])]
    actual = index_by_id(quality.assess(make_documents(spark, texts), trained))
    assert (actual[0].line_is_content, actual[0].kept) == (
        [False] * 2 + [True] * 4,
        True,
    )
    assert (actual[1].line_is_content, actual[1].kept) == ([True] + [False] * 4, False)


def test_missing_or_single_class_labels_fall_back_to_rule_based_model(spark, tmp_path):
    assert queries.quality_model(spark, str(tmp_path)) is quality.RULE_BASED_MODEL
    docs = make_documents(
        spark, ["\n".join([generate_text(n, 30)] * 5) for n in range(20)]
    )
    labels = [(n, 0) for n in range(19)] + [(19, None), (None, 1), (99, 1)]
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    assert quality.train(docs, labels) is quality.RULE_BASED_MODEL
