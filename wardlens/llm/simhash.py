"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Fingerprints within Hamming distance `radius` match on at least one of `radius + 1` bands, so the
distinct fingerprints are bucketed by each band. Oversized buckets are split by banding their
remaining bits, which introduces no false negatives. Each task stores its fingerprints as 64 bit
planes, so one bitwise operation updates the distances from a fingerprint to 64 others.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, from_json, lit
from xxhash import xxh64_intdigest

from wardlens.llm import batches, frames
from wardlens.operators.components import union_edges
from wardlens.operators.dedupe import keep_first_per_key
from wardlens.operators.skew import join_salted
from wardlens.sources.scratch import Materializer, intermediates, materialize

_SEED = 42
_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)
_FINGERPRINT_BATCH_SIZE = 2**16
_BLOCK_BATCH_SIZE = 2**14


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. Each shingle, including
    duplicates, is hashed with XXH64, and a bit is set if more than half of the hashes have it set.
    Text with fewer than `shingle_words` words forms one shingle. Null or blank text returns 0.
    Even very long texts are processed whole, using about 30 times their size in memory.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return batches.sliced_udf(compute, "bigint")(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket: int = 8192,
) -> DataFrame:
    """Return the ID, `fingerprint` and duplicate group (`component_id`) for each row of `docs`.

    Fingerprints within Hamming distance `radius` share an edge, and each connected component is
    labeled with its minimum ID. Null and empty texts are matched like any others. Rows with a null
    ID contribute edges but never supply the label. Duplicate rows are preserved, empty input returns
    an empty result, and other columns are ignored. `max_bucket` limits the number of fingerprints
    compared pairwise in a bucket and does not affect the result.
    """
    fingerprints = docs.select(
        frames.quoted_col(id_column).alias("id"),
        fingerprint(frames.quoted_col(text_column), shingle_words).alias("node"),
    )
    return _with_duplicate_groups(fingerprints, radius, max_bucket).select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket: int = 8192,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `near_duplicates` group, preserving all columns.

    The row with the minimum ID is kept. Null IDs sort last, and ties are broken by a hash of the text.
    """
    row_key = frames.row_key(id_column, text_column)
    fingerprints = docs.select(
        frames.quoted_col(id_column).alias("id"),
        row_key.alias("doc"),
        fingerprint(frames.quoted_col(text_column), shingle_words).alias("node"),
    )
    min_id_rows = _with_duplicate_groups(fingerprints, radius, max_bucket).filter(
        "id <=> component_id"
    )
    keys_to_keep = materialize(
        keep_first_per_key(min_id_rows, ["component"], ["doc"]).select("doc"), "keepers"
    )
    unique_docs = keep_first_per_key(
        frames.pack_columns(docs, doc=row_key), ["doc"], ["doc"]
    )
    return frames.unpack_columns(unique_docs.join(keys_to_keep, "doc", "left_semi"), {})


def _with_duplicate_groups(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    if not 0 <= radius < 64 or max_bucket < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and max_bucket at least 2 ** radius"
        )
    fingerprints = materialize(fingerprints, "fingerprints")
    with intermediates(fingerprints.sparkSession, "simhash") as store:
        distinct_nodes = store(
            fingerprints.groupBy("node").agg(
                F.min("id").alias("first_id"), count("*").alias("count")
            )
        )
        buckets = _assign_buckets(
            distinct_nodes.select("node"), radius, max_bucket, store
        )
        edges = (
            buckets.repartition("bucket")
            .sortWithinPartitions("bucket", "node")
            .mapInArrow(
                partial(_find_spanning_edges, radius=radius),
                "node bigint, other bigint",
            )
        )
        components = frames.with_component_id(distinct_nodes, edges, store).drop(
            "first_id"
        )
        return join_salted(fingerprints, components, ["node"], "id")


def _assign_buckets(
    nodes: DataFrame, radius: int, max_bucket: int, store: Materializer
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every pair within `radius` shares a bucket."""
    pending, masks, finalized = (
        nodes.selectExpr("node", "0L AS mask", "0L AS bucket"),
        [0],
        [],
    )
    while masks:
        masks_json = json.dumps(
            {mask: _extend_mask_by_band(mask, radius + 1) for mask in masks}
        )
        extended_masks = from_json(lit(masks_json), "map<string, array<bigint>>")[
            expr("string(mask)")
        ]
        members = pending.withColumn("wider", explode(extended_masks)).selectExpr(
            "node", "wider AS mask", "xxhash64(bucket, wider, node & wider) AS bucket"
        )
        oversized = store(
            members.groupBy("mask", "bucket").count().filter(f"count > {max_bucket}")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            flags = oversized.withColumn("is_full", lit(True))
            members = store(
                join_salted(members, flags, ["mask", "bucket"], "node", "left", store)
            )
            pending = members.filter("is_full")
            members = members.filter("is_full IS NULL")
        finalized.append(members.select("bucket", "node"))
    return reduce(DataFrame.union, finalized)


def _extend_mask_by_band(mask: int, num_bands: int) -> list[int]:
    """Split the unmasked bits round-robin into bands and return `mask | band` for each, as signed longs."""
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask | sum(free_bits[band::num_bands]) for band in range(num_bands)]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    bin_offsets = 256 * np.arange(8)
    for row, text in enumerate(texts.to_pylist()):
        if words := (text or b"").lower().split():
            shifted = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            byte_bins = hashes.view(np.uint8).reshape(-1, 8) + bin_offsets
            bit_counts = (
                np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
                @ _BYTE_BITS
            )
            fingerprints[row] = np.packbits(
                2 * bit_counts > len(hashes), bitorder="little"
            )
    return pa.array(fingerprints.view("<i8").ravel())


def _find_spanning_edges(
    members: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket member, preserving connectivity. Input must be sorted by bucket."""
    for batch in batches.rebatch_by_key(members, "bucket", _FINGERPRINT_BATCH_SIZE):
        bucket_ids = batch["bucket"].to_numpy()
        nodes = batch["node"].to_numpy()
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
        roots = np.arange(len(nodes))
        for left, right in find_near_pairs(nodes.view(np.uint64), bucket_ends, radius):
            roots = union_edges(roots, left, right)
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs `i < j < ends[i]` within Hamming distance `radius`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for chunk in batches.slice_by_size(block_counts, _BLOCK_BATCH_SIZE):
        probe = np.repeat(starts[chunk] - 1, block_counts[chunk])
        block = batches.concat_ranges(starts[chunk] // _LANES, block_counts[chunk])
        lanes = _lane_mask_from(probe + 1 - block * _LANES) & ~_lane_mask_from(
            ends[probe] - block * _LANES
        )
        pair_idx, lanes = _lanes_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lanes))
        yield probe[pair_idx[match_idx]], block[pair_idx[match_idx]] * _LANES + lane_idx


def _lanes_within_radius(
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes and return matching pair indices and lane masks.

    Each lane has a bit-sliced counter, initialized to overflow exactly when the Hamming distance
    exceeds `radius`. A carry-save adder processes two bit planes per iteration.
    """
    width = max(1, radius.bit_length())
    initial_count = 2**width - 1 - radius
    counter_bits = [
        np.full(len(block), _ALL_LANES * np.uint64(initial_count >> k & 1))
        for k in range(width)
    ]
    pair_idx = np.arange(len(block))
    for plane in range(0, 64, 2):
        a, b = (planes[p][block] ^ -(probe >> p & 1) for p in (plane, plane + 1))
        carry = (a & b) | ((a ^ b) & counter_bits[0])
        counter_bits[0] = counter_bits[0] ^ a ^ b
        for k in range(1, width):
            counter_bits[k], carry = counter_bits[k] ^ carry, counter_bits[k] & carry
        active_lanes = active_lanes & ~carry
        if not active_lanes.all():
            active_idx = np.flatnonzero(active_lanes)
            pair_idx, probe, block, active_lanes, *counter_bits = (
                values[active_idx]
                for values in (pair_idx, probe, block, active_lanes, *counter_bits)
            )
            if not len(pair_idx):
                break
    return pair_idx, active_lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, _LANES - 1).astype(np.uint64)
    return np.where(first_lane < _LANES, shifted, np.uint64(0))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), 1, bitorder="little"
    )
