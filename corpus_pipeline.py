"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardlens.llm import bpe, frames, line_dedup, quality, queries, simhash
from wardlens.llm.batches import limit_arrow_batch_size
from wardlens.llm.vocabulary import load_vocabulary
from wardlens.sources.scratch import intermediates, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate.

    The line classifier is trained on the labelled documents in `sf_dir`.
    """
    limit_arrow_batch_size(spark)
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and recompute `n_chars`. No documents are dropped."""
    pages = frames.pack_columns(docs, source=col("source"), text=col("text"))
    cleaned = line_dedup.drop_boilerplate_lines(pages)
    return frames.unpack_columns(
        cleaned, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target proportions. A null source or language is its own category."""
    return frames.unpack_columns(queries.training_mix(docs).filter("sampled"), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    token_exprs = ("token_ids", "bigint(size(token_ids)) AS n_tokens", "round_trips")
    encoded = bpe.encode_with_round_trip_check(docs, load_vocabulary())
    return encoded.selectExpr("doc_id", "lang", "source", *token_exprs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing the output of each."""
    docs = queries.read_table(spark, sf_dir)
    with intermediates(spark, "corpus") as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), "tokens")
