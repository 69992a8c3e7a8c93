"""Test secret detection against reference regexes, and the character models on unseen strings.

All passwords, tokens and keys in this file are synthetic.
"""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpora import index_by_id, make_documents
from wardlens.llm import character_models, queries, secret_scan
from wardlens.session import create_local_dataframe

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
IDENTIFIERS = """
ConcurrentModificationException getElementsByClassName MAXIMUM_RETRY_ATTEMPTS_ALLOWED
internationalization_settings usr/local/share/applications convolutional-neural-network-2019
XMLHttpRequestEventTarget calculate_monthly_mortgage_payment Donaudampfschifffahrtsgesellschaft
AbstractSingletonProxyFactoryBean 12345678901234567890123456 ------------------------------
""".split()


def reference_secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_random_secrets(spark, model, values: list[str]) -> list[str]:
    scan_df = secret_scan.scan(
        make_documents(spark, [f"see {value}." for value in values]), model
    )
    rows = scan_df.collect()
    return [
        row.text[s.start : s.end]
        for row in rows
        for s in row.secrets
        if s.kind == "random"
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    return character_models.train(character_models.build_training_samples(docs))


def test_report_matches_reference_regexes(spark, corpus_dir, corpus):
    actual = index_by_id(queries.exposed_secrets(spark, corpus_dir))
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        entries = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_secret_spans(text)
        ]
        counts = [
            sum(entry.startswith(kind) for entry in entries)
            for kind, *_ in SECRET_RULES
        ]
        digest = hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert actual[doc_id][1:5] == (*counts, digest)
        assert set(entries) <= set(actual[doc_id].spans.split(","))
        assert bool(entries) == bool(actual[doc_id].spans)


def test_spans_use_code_point_offsets_in_any_context(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        " = ",
        ":",
        "=",
        '"',
        "'",
        " ",
        "\n",
        "😀é",
    ]
    parts += ["AKIA", "ABCDEF", "012345", "deadbeef" * 2, "secret: ", "passwd=short "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)]
    texts.append("é token=abcdefgh " * 20_000)
    actual = index_by_id(secret_scan.scan(make_documents(spark, texts), model))
    rule_spans = [
        [s for s in actual[n].secrets if s.kind != "random"] for n in range(len(texts))
    ]
    assert rule_spans == [reference_secret_spans(text) for text in texts]


def test_detects_unseen_random_keys(spark, model):
    rng = random.Random(0)
    charsets = [
        string.ascii_letters,
        string.ascii_letters + "+/",
        string.ascii_uppercase,
        "abcdef",
    ]
    keys = [
        "".join(rng.choices(charset + string.digits, k=rng.randint(24, 44)))
        for charset in charsets * 100
    ]
    detected = detect_random_secrets(spark, model, keys)
    assert set(detected) <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_does_not_flag_unseen_identifiers(spark, model):
    assert detect_random_secrets(spark, model, IDENTIFIERS) == []


def test_training_samples_determine_classification(spark):
    samples = [
        ("ab" * 50, True),
        ("xy" * 50, False),
        (None, True),
        ("é!", False),
        ("xyxy", None),
    ]
    model = character_models.train(
        create_local_dataframe(spark, samples, "value string, is_random boolean")
    )
    assert detect_random_secrets(spark, model, ["ab" * 10, "xy" * 10]) == ["ab" * 10]
