"""Test SimHash fingerprints, bit-sliced comparison and duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    index_by_id,
    make_documents,
    make_documents_with_ids,
    reference_components,
    generate_text,
)
from wardlens.llm import queries, simhash


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def perturb_text(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(333))
    hashes = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    bucket_ends = np.repeat([1, 64, 65, 128, 333], [1, 63, 1, 63, 205])
    batches = simhash.find_near_pairs(np.array(hashes, np.uint64), bucket_ends, radius)
    actual = sorted(pair for left, right in batches for pair in zip(left, right))
    pairs = [(i, j) for i in range(333) for j in range(i + 1, bucket_ends[i])]
    assert actual == [
        (i, j) for i, j in pairs if (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in corpus.items()}
    groups = reference_duplicate_groups(fingerprints, 2)
    expected = {n: (n, f"{fingerprints[n]:016x}", groups[n]) for n in corpus}
    assert index_by_id(queries.simhash_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize("max_bucket", [8192, 6])
def test_splitting_oversized_buckets_preserves_components(
    spark, as_on_a_cluster, max_bucket
):
    texts = [perturb_text(generate_text(n % 2, 150), n) for n in range(400)]
    expected = reference_duplicate_groups(
        dict(enumerate(map(plain_fingerprint, texts))), 2
    )
    assert 2 < len(set(expected.values())) < 350
    actual = index_by_id(
        simhash.near_duplicates(make_documents(spark, texts), max_bucket=max_bucket)
    )
    assert {n: row.component_id for n, row in actual.items()} == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (None, d),
    ]
    rows += [(7, None), (8, " ")]
    deduplicated = simhash.drop_near_duplicates(
        make_documents_with_ids(spark, rows)
    ).collect()
    assert len(deduplicated) == 5
    assert set(deduplicated) == {(5, a), (5, b), (None, c), (None, d), (7, None)}
