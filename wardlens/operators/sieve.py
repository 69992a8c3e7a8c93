"""Filtering and duplicate detection for rows that are too wide to shuffle, such as whole files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

from wardlens.operators.skew import broadcast_limit, fits_broadcast, estimate_row_bytes
from wardlens.sources.scratch import intermediates, materialize

# Maximum number of 64-bit words per Bloom filter, regardless of the number of keys.
_FILTER_WORDS = 2**21
# These give the duplicate-key filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 32


def filter_by_key_flags(
    df: DataFrame, flags_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is flagged `wanted`. `flags_df` must have one row per key in `df`.

    Keys must be non-null. The smaller of the wanted and rejected key sets is broadcast if it fits.
    Otherwise a Bloom filter is built for each set, and only rows that match both are shuffled. The
    wanted range of the last key column is pushed down to the scan, which can then skip older data.
    """
    flags_df = materialize(flags_df.select(*keys, "wanted"), "verdicts")
    row_bytes = estimate_row_bytes(flags_df)
    range_key = col(keys[-1])
    is_wanted = col("wanted")
    wanted_bytes, rejected_bytes, lower_bound, upper_bound = flags_df.agg(
        *(
            coalesce(F.sum(when(condition, row_bytes)), lit(0))
            for condition in (is_wanted, ~is_wanted)
        ),
        *(agg_fn(when(is_wanted, range_key)) for agg_fn in (F.min, F.max)),
    ).first()
    df = df.filter(range_key.between(lit(lower_bound), lit(upper_bound)))
    wanted_df, rejected_df = (
        flags_df.filter(condition).select(*keys)
        for condition in (is_wanted, ~is_wanted)
    )
    if fits_broadcast(df.sparkSession, min(wanted_bytes, rejected_bytes)):
        smaller_df, how = (
            (wanted_df, "semi")
            if wanted_bytes < rejected_bytes
            else (rejected_df, "anti")
        )
        return df.join(broadcast(smaller_df), list(keys), how)

    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * _FILTER_WORDS})"
    word_index = expr(f"{bit_index} DIV 64").alias("_word")
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bloom_df = flags_df.groupBy(word_index).agg(
        expr(f"bit_or(if(wanted, {bit_mask}, 0L)) AS _wanted"),
        expr(f"bit_or(if(wanted, 0L, {bit_mask})) AS _rejected"),
    )
    candidates_df = df.select("*", word_index).join(broadcast(bloom_df), "_word")
    candidates_df = candidates_df.filter(f"_wanted & {bit_mask} != 0")
    definite_df = candidates_df.filter(f"_rejected & {bit_mask} = 0")
    ambiguous_df = candidates_df.filter(f"_rejected & {bit_mask} != 0")
    # Use an inner join: Spark would push a semi-join below the filters and shuffle every row.
    verified_df = ambiguous_df.join(wanted_df.hint("merge"), list(keys))
    return definite_df.unionByName(verified_df).select(*df.columns)


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag every row with a duplicate key (null-safe), allowing a few false positives.

    Keys are counted eagerly by shuffling their hashes, so `df` must be deterministic. The rows
    themselves are checked against a Bloom filter of the duplicate hashes without a shuffle. If the
    broadcast limit caps the filter's size, false positives rise, but there are no false negatives.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    counts_df = df.groupBy(key_hash.alias("_hash")).count()
    # The hash's low bits select the word, and each group of six high bits selects a bit within it.
    bit_positions = (
        f"int(shiftright(_hash, {58 - 6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    with intermediates(spark, "hashes") as store:
        duplicates_df = store(counts_df.filter("count > 1").select("_hash"))
        num_words = min(
            duplicates_df.count() // _KEYS_PER_WORD,
            broadcast_limit(spark) // _BYTES_PER_WORD,
        )
        word_index = expr(f"(_hash & {2**40 - 1}) % {max(num_words, 1)}")
        bloom_df = duplicates_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        bloom_df = materialize(bloom_df, "repeats")
    return (
        df.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(broadcast(bloom_df), "_word", "left")
        .withColumn(name, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == bit_mask)
        .drop("_hash", "_word", "_bits")
    )
