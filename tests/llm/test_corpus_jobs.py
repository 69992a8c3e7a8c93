"""Tests for invariants shared by all corpus operators, and for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, expr, lit

import corpus_pipeline
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    index_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.test_retries import fail_first_attempt
from wardlens.llm import (
    bpe,
    character_models,
    embedding_dedup,
    html_extraction,
    license_scan,
    line_dedup,
    mixing,
    quality,
    queries,
    secret_scan,
    simhash,
    substring_dedup,
)
from wardlens.llm.vocabulary import load_vocabulary
from wardlens.session import create_local_dataframe
from wardlens.sources.scratch import materialize

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EDGE_CASE_ROWS = [
    *[(1, generate_text(1, 40), "en", "a", 1)] * 2,
    (None, generate_text(2, 40), None, None, None),
    (3, None, "en", "a", None),
    (4, "", "fr", None, 0),
]
UDF_FREE_JOBS = [
    queries.source_mix,
    queries.exposed_secrets,
    queries.without_site_boilerplate,
]
JOBS = [
    *UDF_FREE_JOBS,
    queries.declared_licenses,
    queries.embedding_groups,
    queries.page_texts,
    queries.token_round_trip,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.repeated_passages,
    corpus_pipeline.run,
]
# Operators, keyed by one of their output columns.
OPERATORS = {
    "sampled": lambda df: mixing.mix(df, {"source": 0.5}, 0.5, "n_chars"),
    "labels": license_scan.scan,
    "n_links": lambda df: embedding_dedup.near_duplicates(df, id_column="doc_id"),
    "secrets": lambda df: secret_scan.scan(
        df, character_models.train(character_models.build_training_samples(df))
    ),
    "n_lines": line_dedup.drop_boilerplate_lines,
    "path": lambda df: html_extraction.extract_main_text(df, 0.25, 2, "source", "text"),
    "token_ids": lambda df: bpe.encode(df, load_vocabulary()),
    "fingerprint": simhash.near_duplicates,
    "kept": quality.assess,
    "kept_text": substring_dedup.remove_repeats,
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("made", OPERATORS)
def test_operators_preserve_edge_case_rows_with_conflicting_columns(spark, made):
    df = with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, COLUMNS)
    )
    df = df.withColumns({made: lit("stale"), "embedding": array(col("n_chars") / 2)})
    actual = OPERATORS[made](df).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    for row in actual:
        assert len(set(row.__fields__)) == len(row) and row[made] != "stale"
        assert all(
            row[name] == "mine"
            for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
            if name in row
        )


@pytest.mark.parametrize(
    "made", ["sampled", "labels", "n_links", "fingerprint", "kept_text"]
)
def test_task_retries_do_not_change_results(spark, sample_dir, made):
    docs = queries.read_table(spark, sample_dir).repartition(2, "doc_id")
    docs = docs.withColumn(
        "embedding", expr("array(sin(doc_id), cos(n_chars), tan(n_chars))")
    )
    assert index_by_id(OPERATORS[made](fail_first_attempt(docs))) == index_by_id(
        OPERATORS[made](docs)
    )


@pytest.mark.parametrize("job", UDF_FREE_JOBS)
def test_udf_free_jobs_run_no_python_on_executors(
    spark, sample_dir, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow", "RDD"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, sample_dir, name, stage
):
    df = with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, COLUMNS)
    )
    df = df.withColumns(
        dict.fromkeys(["kept", "topic", "n_lines", "n_tokens"], lit("mine"))
    )
    actual = stage(spark, df, sample_dir).collect()
    id_counts = Counter(row.doc_id for row in actual)
    if name == "source_mixing":
        assert id_counts <= Counter([1, 1, None, 3])
    else:
        expected_ids_by_stage = {
            "quality_rules": [1, 1, None],
            "simhash_near_dedup": [1, None, 3],
        }
        assert id_counts == Counter(expected_ids_by_stage.get(name, [1, 1, None, 3, 4]))
    if name != "bpe_encoding":
        assert all(
            row.__fields__ == df.columns and set(row[5:]) == {"mine"} for row in actual
        )


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir)
    snapshots = [index_by_id(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_df = materialize(stage(spark, docs, corpus_dir), "stage"), docs
        assert docs.dtypes == input_df.dtypes
        snapshots.append(index_by_id(docs))
    raw, filtered, cleaned, deduplicated, mixed = snapshots
    passed_df = queries.quality_verdicts(spark, corpus_dir).where("kept")
    assert filtered == {doc_id: raw[doc_id] for doc_id in index_by_id(passed_df)} != raw
    assert cleaned.keys() == filtered.keys() and cleaned != filtered
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert mixed.items() < deduplicated.items() < cleaned.items()

    tokenized = index_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert tokenized.keys() == mixed.keys()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in tokenized.values()
    )
