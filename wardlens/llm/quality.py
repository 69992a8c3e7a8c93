"""Document quality filtering using fixed rules and per-line content/boilerplate labels.

A linear-chain conditional random field labels a document's lines jointly, so neighbouring lines
provide context for short ones. The share of the text in content lines determines whether the
document is kept. Inference requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, posexplode, xxhash64

from wardlens.llm import batches, frames, text_statistics
from wardlens.llm.crf import ChainCrf

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Line feature weights before training. Positive values favour the content label.
_RULE_WEIGHTS = {
    "bias": 2.5,
    "few_words": -3.0,
    "odd_word_length": 0.0,
    "ends_sentence": 1.0,
    "seen_before": -1.0,
    "stutter_share": -8.0,
    "repeat_share": -1.0,
    "capital_share": -4.0,
    "digit_share": -3.0,
    "symbol_share": -35.0,
    "outcry_share": -10.0,
    "other_share": -2.0,
}
RULE_BASED_MODEL = ChainCrf(
    np.array(list(_RULE_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RUN_LINES = 4
_SEQUENCE_LINES = 16


def assess(
    docs: DataFrame,
    model: ChainCrf = RULE_BASED_MODEL,
    min_content_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add full-text quality metrics and filter flags, replacing any columns with the same names.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (count of `#*$%&|<>`);
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in 8-grams that occur more than once in the text;
    - `line_is_content`: the label of each line that contains a word;
    - `content_share`: the fraction of `word_chars` in content lines;
    - `base_failed`: fewer than 20 words, or over 30% of them repeated;
    - `kept`: not `base_failed`, and a content share of at least `min_content_share`.

    A null or empty text has no words, a share of 0, and is not kept. Rows are independent, so
    duplicate rows, null ids and empty tables pass through. Long texts are not chunked and need
    about forty times their size in memory.
    """
    fields = {name: "bigint" for name in _COUNT_COLUMNS}
    fields |= {"line_is_content": "array<boolean>", "content_share": "double"}
    result_type = (
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>"
    )
    assess_udf = batches.sliced_udf(partial(_assess_texts, model=model), result_type)
    metrics = {name: col("found")[name] for name in fields}
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (metrics["content_share"] >= min_content_share)
    packed_df = frames.pack_columns(
        docs, found=assess_udf(frames.utf8_bytes(text_column))
    )
    return frames.unpack_columns(
        packed_df, {**metrics, "base_failed": base_failed, "kept": is_kept}
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf = RULE_BASED_MODEL,
    min_content_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `assess` flags as `kept`, with the input columns unchanged."""
    packed_df = frames.pack_columns(docs, text=frames.quoted_col(text_column))
    return frames.unpack_columns(
        assess(packed_df, model, min_content_share).filter("kept"), {}
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_lines: int = 32_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ChainCrf:
    """Fit the line model to documents that `labels` marks 1 for good or 0 for bad.

    At most `sample_documents` labelled documents are sampled by id hash, and at most
    `sample_lines` of their lines are collected as feature vectors. Lines inherit their document's
    label. Short runs of lines from different documents are concatenated into sequences, so that
    the training data includes label transitions. `RULE_BASED_MODEL` is the prior for anything the
    sample does not cover, and is returned as is unless the sample contains both classes. Rows with
    null ids or labels are excluded.
    """
    texts_df = docs.select(
        frames.quoted_col(id_column).alias("id"),
        frames.utf8_bytes(text_column).alias("text"),
    )
    is_good = (frames.quoted_col(label_column).cast("int") > 0).alias("good")
    sampled_labels_df = (
        labels.select(frames.quoted_col(id_column).alias("id"), is_good)
        .filter("good IS NOT NULL")
        .join(texts_df.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"), "good")
        .limit(sample_documents)
    )
    features_udf = batches.sliced_udf(_extract_line_features, "array<array<double>>")
    sample = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .select(
            "id", "good", posexplode(features_udf("text")).alias("line", "features")
        )
        .orderBy(
            expr(f"xxhash64(id, line DIV {_RUN_LINES})"), "line", "good", "features"
        )
        .limit(sample_lines)
        .toArrow()
    )
    sample = sample[: len(sample) - len(sample) % _SEQUENCE_LINES]
    is_content = sample["good"].to_numpy().reshape(-1, _SEQUENCE_LINES)
    if is_content.all() or not is_content.any():
        return RULE_BASED_MODEL
    vectors = sample["features"].combine_chunks().flatten().to_numpy()
    return RULE_BASED_MODEL.fitted(
        vectors.reshape(*is_content.shape, -1), is_content, stiffness=1.0
    )


def _build_feature_matrix(stats: text_statistics.TextStatistics) -> np.ndarray:
    return np.column_stack([stats.line_features[name] for name in _RULE_WEIGHTS])


def _extract_line_features(texts: pa.Array) -> pa.Array:
    stats = text_statistics.compute_statistics(texts)
    vectors = pa.FixedSizeListArray.from_arrays(
        _build_feature_matrix(stats).ravel(), len(_RULE_WEIGHTS)
    )
    offsets = stats.line_offsets.astype(np.int32)
    return pa.ListArray.from_arrays(offsets, vectors.cast(pa.list_(pa.float64())))


def _assess_texts(texts: pa.Array, model: ChainCrf) -> pa.Array:
    stats = text_statistics.compute_statistics(texts)
    is_content = model.viterbi(_build_feature_matrix(stats), stats.line_offsets)
    content_chars = stats.per_text(stats.line_chars * is_content)
    return batches.struct_array(
        **stats.counts,
        line_is_content=pa.ListArray.from_arrays(
            stats.line_offsets.astype(np.int32), is_content
        ),
        content_share=content_chars / np.maximum(stats.counts["word_chars"], 1),
    )
