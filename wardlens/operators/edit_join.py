"""Exact similarity self-join for texts within edit distance 2, as an equi-join on signatures.

An edit changes at most q of a text's q-grams, so two similar texts share one of their 2q + 1 rarest
(the prefix filter of Chaudhuri et al., 2006). Q-grams are ranked by frequency within each block, so
a common substring such as "hospital" is not used as a signature for texts that have rarer q-grams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, levenshtein

from wardlens.operators.dedupe import top_per_key
from wardlens.operators.skew import join_salted
from wardlens.sources.scratch import materialize

MAX_EDITS = 2
_NGRAM_SIZE = 4


def find_similar_pairs(
    texts: DataFrame, block_cols: Sequence[str], texts_per_salt: int = 256
) -> DataFrame:
    """Find pairs of distinct texts in the same block with an edit distance of at most 2.

    `texts` must be unique by `block_cols` and `text`, with no nulls. Returns one row per pair with
    `block_cols`, `shorter`, `longer` and `edit_distance`.
    """
    return (
        find_candidate_pairs(texts, block_cols, texts_per_salt)
        .withColumn("edit_distance", levenshtein("shorter", "longer", MAX_EDITS))
        .filter("edit_distance > 0")
        .distinct()
    )


def find_candidate_pairs(
    texts: DataFrame, block_cols: Sequence[str], texts_per_salt: int = 256
) -> DataFrame:
    """Return candidate pairs of similar length, with one row per shared signature.

    Each signature gets one salt per `texts_per_salt` texts to distribute hot keys across tasks.
    """
    signatures = materialize(_build_signatures(texts, block_cols), "signatures")
    num_salts = f"ceil(bearers / {texts_per_salt})"
    join_keys = [*block_cols, "gram"]
    shorter = signatures.selectExpr(
        *join_keys, f"pmod(xxhash64(text), {num_salts}) AS salt", "text AS shorter"
    )
    longer = signatures.selectExpr(
        *join_keys, f"explode(sequence(0, {num_salts} - 1)) AS salt", "text AS longer"
    )
    return (
        shorter.hint("merge")
        .join(longer, [*join_keys, "salt"])
        .filter(f"length(longer) - length(shorter) <= {MAX_EDITS}")
        .filter(
            "struct(length(shorter), shorter AS text) < struct(length(longer), longer AS text)"
        )
        .select(*block_cols, "shorter", "longer")
    )


def _build_signatures(texts: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Select each text's rarest q-grams and keep those shared with another text.

    `bearers` is the q-gram's document frequency within its block.
    """
    padding = " " * (_NGRAM_SIZE - 1)
    starts_sql = f"sequence(1, length(text) + {_NGRAM_SIZE - 1})"
    grams_sql = (
        f"transform({starts_sql}, start -> substr(padded, start, {_NGRAM_SIZE}))"
    )
    # Every text gets the empty gram as a fallback signature. It is selected only for texts so short
    # that edits could change all of their other q-grams.
    grams = texts.selectExpr(
        *block_cols, "text", f"'{padding}' || text || '{padding}' AS padded"
    )
    grams = grams.selectExpr(
        *block_cols, "text", f"explode(array_union({grams_sql}, array(''))) AS gram"
    )
    join_keys = [*block_cols, "gram"]
    shared_grams = (
        grams.groupBy(join_keys)
        .count()
        .filter("count > 1")
        .withColumn("bearers", col("count"))
    )
    gram_counts = join_salted(
        grams, shared_grams, join_keys, spread_by="text", how="left"
    )
    rarest_first = [asc_nulls_first("bearers"), desc("gram")]
    rarest = top_per_key(
        gram_counts,
        [*block_cols, "text"],
        rarest_first,
        MAX_EDITS * _NGRAM_SIZE + 1,
        "place",
    )
    return rarest.filter("bearers IS NOT NULL").drop("place")
