"""Tests for license phrase matching and the containment join against brute-force references."""

import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    index_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
)
from wardlens.llm import license_scan, queries
from wardlens.llm.license_notices import NOTICES, PHRASES
from wardlens.session import create_local_dataframe


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_license_report(text: str | None) -> tuple:
    words = split_words(text)
    phrase_labels = {tuple(phrase.split()): label for phrase, label in PHRASES.items()}
    phrase_matches = [
        (i, label)
        for phrase, label in phrase_labels.items()
        for i in range(len(words))
        if tuple(words[i : i + len(phrase)]) == phrase
    ]
    templates = [
        (label, split_words(notice)) for label in NOTICES for notice in NOTICES[label]
    ]
    stride = max(len(notice) for _, notice in templates)
    blocks = [
        set(pairwise(words[i : i + 2 * stride + 1]))
        for i in range(0, len(words), stride)
    ]
    template_bigrams = [(label, set(pairwise(notice))) for label, notice in templates]
    scores = [
        (len(block & bigrams) / len(bigrams), label)
        for block in blocks
        for label, bigrams in template_bigrams
    ]
    notice_matches = [match for match in scores if match[0] >= 0.8]
    starts = [i for i, _ in phrase_matches]
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({label for _, label in phrase_matches})),
        ",".join(sorted({label for _, label in phrase_matches + notice_matches})),
        max(notice_matches, default=[0.0])[0],
        len(notice_matches),
    )


def test_license_report_matches_reference(spark, corpus_dir, corpus):
    expected = {
        doc_id: (doc_id, *reference_license_report(text))
        for doc_id, text in corpus.items()
    }
    assert any(row[5] != row[6] for row in expected.values())
    assert index_by_id(queries.declared_licenses(spark, corpus_dir)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    templates = [set(rng.sample(range(30), rng.randint(3, 15))) for _ in range(25)]
    blocks = [rng.sample(range(30), rng.randint(0, 28)) for _ in range(300)]
    df = create_local_dataframe(
        spark, enumerate(blocks), "block int, tokens array<int>"
    )
    scored_pairs = [
        (b, t, len(template.intersection(block)) / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
    ]
    actual = license_scan.containment_join(df, templates, threshold).collect()
    assert sorted(actual) == [pair for pair in scored_pairs if pair[2] >= threshold]


def test_detects_edited_and_wrapped_notice_at_any_offset(spark):
    notice = (
        NOTICES["bsd"][0].replace("binary", "compiled").replace(", ", ",\n * ").upper()
    )
    texts = [
        f"{generate_text(1, offset)} {notice} {generate_text(2, 50)}"
        for offset in range(1, 70)
    ]
    actual = license_scan.scan(
        make_documents(spark, [*texts, notice[: len(notice) // 2]])
    ).collect()
    assert sorted(row.labels for row in actual) == [[]] + [["bsd"]] * len(texts)


def test_phrases_match_only_whole_words_within_one_document(spark):
    texts = [
        "submit license",
        "mit licenseé",
        "the mit",
        "license",
        "MIT_License mit\n# LICENSE",
    ]
    df = make_documents_with_ids(
        spark, [*enumerate(texts), (4, texts[4]), (None, "apache license")]
    )
    actual = license_scan.scan(df.coalesce(1).sortWithinPartitions("doc_id")).collect()
    matches = [(row.doc_id, row.phrases) for row in actual if row.phrases]
    mit_row = (4, [(0, "mit"), (2, "mit")])
    assert len(actual) == 7 and sorted(matches, key=str) == [
        mit_row,
        mit_row,
        (None, [(0, "apache")]),
    ]
