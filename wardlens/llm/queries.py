"""`query(spark, data_dir)` entry points that run each corpus operator with production parameters.

`data_dir` holds the Parquet tables `documents`, `labels`, `embeddings` and `pages`. The results
are compact reports with one row per input row; the operators themselves return the texts and spans.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from wardlens.llm import (
    bpe,
    character_models,
    embedding_dedup,
    frames,
    html_extraction,
    license_scan,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
)
from wardlens.llm.crf import ChainCrf
from wardlens.llm.vocabulary import load_vocabulary
from wardlens.sources.filesystem import FileSystem

# Training mix: smoothing exponents for each marginal distribution, and the share of tokens to keep.
MIX_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIX_KEEP_SHARE = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL. Only a few queries can be expressed in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line model, falling back to the rule-based model if there is no `labels` table."""
    if not FileSystem(spark, data_dir).exists(f"{data_dir}/labels.parquet"):
        return quality.RULE_BASED_MODEL
    return quality.train(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Return each document as the struct `row`, with its topic, tokens and sampling result."""
    columns = {name: col(name) for name in ("doc_id", "source", "lang")}
    profiled_df = frames.pack_columns(
        docs, **columns, profile=mixing.profile(col("text"))
    )
    return mixing.mix(
        profiled_df.select("row", *columns, "profile.*"), MIX_TARGETS, MIX_KEEP_SHARE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    return training_mix(read_table(spark, data_dir)).drop("row")


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses; `score` is its maximum notice containment."""
    return license_scan.scan(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
        "bigint(size(notices)) AS n_block_matches",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and keep one per group."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and random-looking keys in each document."""
    docs = read_table(spark, data_dir)
    model = character_models.train(character_models.build_training_samples(docs))

    def count_secrets(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    regex_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan(docs, model).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(regex_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def without_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that are repeated in over 2% of the documents from the same source."""
    cleaned_df = line_dedup.drop_boilerplate_lines(read_table(spark, data_dir))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    vocabulary = load_vocabulary()
    encoded_df = bpe.encode(read_table(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded_df, vocabulary).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by Hamming distances of at most 2."""
    return simhash.near_duplicates(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    return quality.assess(
        read_table(spark, data_dir), quality_model(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and report the removals per document."""
    n_removed_sql = (
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return substring_dedup.remove_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {n_removed_sql} AS n_bytes",
        f"{n_removed_sql} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
