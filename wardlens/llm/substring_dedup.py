"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is split into excerpts by
anchor (see `excerpts`), which gives all occurrences of a window the same key. Anchors are counted
first, without their text, and only excerpts with a repeated anchor are extracted and shuffled.
Tasks sort suffixes in bounded batches. Hashes are only used for partitioning; matches are
determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
)

from wardlens.llm import batches, frames
from wardlens.llm.excerpts import WindowMatcher, remove_spans
from wardlens.operators.skew import join_salted
from wardlens.sources.scratch import Materializer, intermediates, materialize

_POSITION_COLUMNS = ["start", "key", "slot", "windows", "copies"]
_POSITION_FIELDS = "start: int, key: bigint, slot: int, windows: int, copies: int"
_EXCERPT_COLUMNS = ["doc", *_POSITION_COLUMNS, "bytes"]
_EXCERPT_BATCH_SIZE = 2048
_SPLIT_FACTOR = 12


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_group: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents and are matched against the original input. These columns are
    added, replacing any with the same names:

    - `removed_spans`: the maximal removed spans, as half-open ranges of UTF-8 bytes;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, with U+FFFD for partially removed characters.

    Null text is treated as empty. Ids may be null or duplicated; a duplicate row counts as another
    occurrence. Empty input gives empty output. Long texts are searched in segments, and a task
    needs about fifteen times a text's size in memory to slice it. Anchors with more than
    `max_group` excerpts are split using longer anchors, which bounds task memory and does not
    affect the result.
    """
    if min_bytes < 1 or max_group < 2:
        raise ValueError("min_bytes must be at least 1 and max_group at least 2")
    matcher = WindowMatcher(min_bytes)
    packed_df = frames.pack_columns(
        docs,
        doc=frames.row_key(id_column, text_column),
        text=frames.utf8_bytes(text_column),
    )
    with intermediates(docs.sparkSession, "excerpts") as store:
        excerpts_df = _find_candidate_excerpts(
            packed_df.select("doc", "text"), matcher, store
        )
        spans_df = _find_duplicate_spans(excerpts_df, matcher, max_group, store)
        spans_df = spans_df.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        spans_df = materialize(spans_df, "repeats")

    result_type = "struct<kept: binary, removed: array<struct<start: int, end: int>>>"
    result = batches.sliced_udf(remove_spans, result_type)("text", "spans")
    return frames.unpack_columns(
        packed_df.join(spans_df, "doc", "left").withColumn("result", result),
        {
            "removed_spans": col("result.removed"),
            "kept_bytes": col("result.kept"),
            "kept_text": make_valid_utf8(col("result.kept").cast("string")),
        },
    )


def _find_candidate_excerpts(
    texts_df: DataFrame, matcher: WindowMatcher, store: Materializer
) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once, with their bytes."""
    locate_udf = batches.sliced_udf(
        matcher.locate, f"array<struct<{_POSITION_FIELDS}>>"
    )
    excerpts_type = f"array<struct<{_POSITION_FIELDS}, crowd: bigint, bytes: binary>>"
    extract_udf = batches.sliced_udf(matcher.cut, excerpts_type)
    with intermediates(texts_df.sparkSession, "anchors") as store_positions:
        positions_df = store_positions(
            texts_df.select("doc", inline(locate_udf("text")))
        )
        positions_df = _filter_shared_anchors(positions_df, store_positions)
        candidates_df = positions_df.groupBy("doc").agg(
            collect_set(struct(*_POSITION_COLUMNS, "crowd")).alias("at")
        )
        excerpts = inline(extract_udf("text", sort_array("at")))
        return store(texts_df.join(candidates_df, "doc").select("doc", excerpts))


def _filter_shared_anchors(excerpts_df: DataFrame, store: Materializer) -> DataFrame:
    """Drop excerpts whose anchor occurs only once and add `crowd`, the excerpt count per anchor."""
    shared_anchors_df = (
        excerpts_df.groupBy("key")
        .agg(count("*").alias("count"), F.max("copies").alias("most_copies"))
        .filter("count > 1 OR most_copies > 1")
        .selectExpr("key", "count", "count AS crowd")
    )
    return join_salted(
        excerpts_df, shared_anchors_df, ["key"], "doc, start", store=store
    )


def _find_duplicate_spans(
    excerpts_df: DataFrame, matcher: WindowMatcher, max_group: int, store: Materializer
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover the duplicate substrings of each `doc`."""
    sortable_dfs = []
    span_dfs = []
    width = matcher.slots
    while True:
        sortable_dfs.append(
            excerpts_df.filter(f"crowd <= {max_group}").select(_EXCERPT_COLUMNS)
        )
        skewed_df = excerpts_df.filter(f"crowd > {max_group}")
        if skewed_df.isEmpty():
            break
        # Identical excerpts are known duplicates, so only one representative needs further matching.
        variants_df = store(
            skewed_df.groupBy("bytes").agg(
                F.min(struct("doc", *_POSITION_COLUMNS)).alias("speaker"),
                F.sum("copies").alias("count"),
            )
        )
        duplicates_df = variants_df.filter("count > 1").drop("speaker")
        span_dfs.append(
            join_salted(
                skewed_df, duplicates_df, ["bytes"], "doc, start", store=store
            ).selectExpr(
                "doc",
                "start",
                f"start + copies * windows + {matcher.length - 1} AS end",
            )
        )
        width = -(-width // _SPLIT_FACTOR)
        split_df = _split_excerpts(
            variants_df.select("speaker.*", "bytes"), matcher.length, width
        )
        excerpts_df = store(_filter_shared_anchors(split_df, store))

    def find_partition_spans(
        sorted_excerpts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_key(
            sorted_excerpts, "key", _EXCERPT_BATCH_SIZE
        ):
            yield matcher.repeated_spans(batch)

    partitioned_df = frames.repartition_by_key(
        reduce(DataFrame.union, sortable_dfs), "key"
    ).sortWithinPartitions("key")
    matched_spans_df = partitioned_df.mapInArrow(
        find_partition_spans, "doc binary, start int, end int"
    )
    return reduce(DataFrame.union, span_dfs, matched_spans_df)


def _split_excerpts(
    excerpts_df: DataFrame, window_length: int, width: int
) -> DataFrame:
    """Split excerpts into blocks of `width` slots, anchoring each on the bytes its windows share."""
    blocks = expr(
        f"sequence(int(slot DIV {width}), int((slot + windows - 1) DIV {width}))"
    )
    anchor_sql = (
        f"substring(bytes, (block + 1) * {width} - slot, {window_length - width + 1})"
    )
    return (
        excerpts_df.withColumn("block", explode(blocks))
        .withColumn("skipped", expr(f"greatest(block * {width} - slot, 0)"))
        .withColumn(
            "taken", expr(f"least((block + 1) * {width} - slot, windows) - skipped")
        )
        .selectExpr(
            "doc",
            f"xxhash64(block, {anchor_sql}) AS key",
            "start + skipped AS start",
            "slot + skipped AS slot",
            "taken AS windows",
            "1 AS copies",
            f"substring(bytes, skipped + 1, taken + {window_length - 1}) AS bytes",
        )
    )
