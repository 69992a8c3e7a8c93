"""Small corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Sample document texts, keyed by `doc_id`."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def corpus(sample_texts) -> dict[int, str | None]:
    """The sample texts plus the edge-case texts, which use a separate id range."""
    return sample_texts | dict(enumerate(EDGE_CASE_TEXTS, 10**10))


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir, corpus) -> str:
    """A data directory with `corpus` as its `documents`, some with a null source or language."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", "en", "fr", None][doc_id % 4],
            "source": ["big", "big", "big", "small", None][doc_id % 5],
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in corpus.items()
    ]
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    pq.write_table(
        sample.from_pylist(rows, sample.schema), tmp_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_dir / "labels.parquet"
    )
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir) -> str:
    """A data directory whose tables have no rows."""
    tmp_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_dir / f"{name}.parquet")
    return str(tmp_dir)
