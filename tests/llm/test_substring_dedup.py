"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    index_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
)
from wardlens.llm import queries
from wardlens.llm.substring_dedup import remove_repeats
from wardlens.llm.suffix_array import suffix_array


def brute_force_dedup(
    texts: dict, length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = (
        d[i : i + length] for d in encoded.values() for i in range(len(d) - length + 1)
    )
    window_counts = Counter(map(hash, windows))
    expected = {}
    for doc_id, content in encoded.items():
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if window_counts[hash(content[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for flag, run in groupby(range(len(content)), mask.__getitem__)
            if flag
        ]
        kept_bytes = bytes(byte for byte, flag in zip(content, mask) if not flag)
        expected[doc_id] = kept_bytes, [(run[0], run[-1] + 1) for run in runs]
    return expected


def assert_equals_brute_force(spark, texts: list, length: int, **options):
    rows_by_id = index_by_id(
        remove_repeats(make_documents(spark, texts), length, **options)
    )
    actual = {n: (row.kept_bytes, row.removed_spans) for n, row in rows_by_id.items()}
    assert actual == brute_force_dedup(dict(enumerate(texts)), length)


@settings(max_examples=500, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12),
    st.integers(1, 6),
    st.lists(st.integers(0, 2)),
)
def test_suffixes_are_sorted(period, repeats, tail):
    symbols = period * repeats + tail + period
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    expected = {}
    for doc_id, (kept_bytes, spans) in brute_force_dedup(corpus, 200).items():
        size = len((corpus[doc_id] or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[doc_id] = (doc_id, size, size - len(kept_bytes), len(spans), digest)
    assert index_by_id(queries.repeated_passages(spark, corpus_dir)) == expected


@pytest.mark.parametrize("length, max_group", [(1, 4096), (13, 4096), (21, 2), (40, 3)])
def test_dense_overlapping_repeats_match_brute_force(spark, length, max_group):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(25)]
    parts += ["a" * 45, "abc" * 20, "é" * 12]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(80)]
    assert_equals_brute_force(spark, texts, length, max_group=max_group)


@pytest.mark.parametrize("max_group", [4096, 8])
def test_high_frequency_passages_have_exact_byte_spans(
    spark, as_on_a_cluster, max_group
):
    passage = generate_text(1, 70)
    line = generate_text(2, 22)
    texts = [
        generate_text(n % 70 + 10, 25)
        + line
        + generate_text(n % 90 + 100, 25)
        + passage
        for n in range(700)
    ]
    assert_equals_brute_force(spark, texts, 200, max_group=max_group)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    a, b, c = (generate_text(seed, 80)[:200] for seed in (1, 2, 3))
    texts = [f"1{a}2", f"3{a}4", f"5{b[:199]}6", f"7{b[:199]}8", c, c[:100], c[100:]]
    actual = index_by_id(remove_repeats(make_documents(spark, texts).coalesce(1)))
    assert [actual[n].kept_text for n in range(7)] == ["12", "34", *texts[2:]]


def test_partial_utf8_character_is_replaced_in_text_but_not_bytes(spark):
    actual = index_by_id(remove_repeats(make_documents(spark, ["abcé", "abcè"]), 4))
    assert (actual[0].kept_bytes, actual[0].kept_text) == (b"\xa9", "�")


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 80) for seed in (1, 2, 3))
    rows = [(1, a), (1, a), (2, b), (2, a), (None, c), (None, a), (None, None)]
    actual = (
        remove_repeats(make_documents_with_ids(spark, rows))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert Counter(actual) == Counter(
        (n, "" if text in (a, None) else text) for n, text in rows
    )
