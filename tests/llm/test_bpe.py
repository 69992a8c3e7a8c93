"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import index_by_id, make_documents
from wardlens.llm import bpe, queries
from wardlens.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from wardlens.session import create_local_dataframe

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "\n",
    " ",
    "a",
    "0",
    "=",
    "é",
    "՘",
    "<|endoftext|>",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(DEFAULT_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    actual = bpe._encode_texts(pa.array(texts, pa.binary()), vocabulary, packed=False)
    assert actual.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_round_trip_report_matches_reference_tokenizer(
    spark, corpus_dir, corpus, library
):
    expected = {}
    for doc_id, text in corpus.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        contents = np.array(ids, "<u4").tobytes(), decoded.encode()
        expected[doc_id] = (
            doc_id,
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )
    assert index_by_id(queries.token_round_trip(spark, corpus_dir)) == expected


def test_encode_decode_round_trip_is_lossless(spark, vocabulary, corpus):
    decoded_df = bpe.decode(
        bpe.encode(make_documents(spark, corpus.values()), vocabulary), vocabulary
    )
    assert decoded_df.filter("NOT decoded <=> coalesce(text, '')").isEmpty()


def test_decoding_malformed_sequences_matches_reference_tokenizer(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    sequences = [truncated_ids, [64, 10**6, None, -1], [], None]
    df = create_local_dataframe(spark, enumerate(sequences), "n int, ids array<int>")
    actual = index_by_id(bpe.decode(df, vocabulary, "ids"))
    assert [actual[n].decoded for n in range(4)] == [
        library.decode(truncated_ids),
        "a",
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(tokenizer_file("word_bpe_49k.json"))
