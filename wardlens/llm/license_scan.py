"""License detection using an exact set-similarity join between text blocks and notice templates.

Tokens are word bigrams. Containment is the fraction of a template's tokens present in a block, so
matching tolerates changed line breaks, comment markers and small edits. Tokens are ordered by
ascending block frequency across the corpus, and candidates must pass the length, prefix and
positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Texts are read once and never shuffled.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from wardlens.llm import batches, frames
from wardlens.llm.license_notices import NOTICES, PHRASES
from wardlens.session import create_local_dataframe
from wardlens.sources.scratch import materialize

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()
_SCAN_TYPE = (
    "struct<n_words: bigint, phrases: array<struct<word: bigint, label: string>>,"
    " blocks: array<struct<word: bigint, tokens: array<int>>>>"
)


def scan(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text for licenses, returning one row per input row.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters, indexed
    from 0. Blocks overlap by half and are twice the length of the longest notice, so every notice
    fits within a single block and the cost is linear in text length.

    The output contains the ID column and:

    - `n_words`: the word count;
    - `phrases`: each phrase match, with its starting `word` index and `label`;
    - `notices`: each block that matches a notice with at least `min_containment`, with the block's
      starting `word` index, the `label`, the `template` index and the `containment`;
    - `labels`: the sorted, distinct labels from both.

    Null or empty text produces zero words and empty arrays. Duplicate rows and rows with null IDs
    are preserved, empty input produces empty output, and other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    reader = _Reader.of(notices, phrases)
    scan_result = batches.sliced_udf(reader.read, _SCAN_TYPE)(
        frames.utf8_bytes(text_column)
    )
    scanned = docs.select(
        frames.quoted_col(id_column).alias("id"), scan_result.alias("found")
    )
    scanned = scanned.select(
        "id", "found.*", monotonically_increasing_id().alias("row")
    )
    scanned = materialize(scanned, "license-blocks")

    blocks = scanned.select("row", inline("blocks"))
    matches = containment_join(blocks, reader.sets, min_containment)
    labels = lit([label for label, texts in notices.items() for _ in texts]).cast(
        "array<string>"
    )
    notice = struct(
        "word", get(labels, "template").alias("label"), "template", "containment"
    )
    matches = matches.groupBy("row").agg(
        sort_array(collect_list(notice)).alias("notices")
    )
    return (
        scanned.join(matches, "row", "left")
        .withColumn("notices", coalesce("notices", array()))
        .select(
            col("id").alias(id_column),
            "n_words",
            sort_array("phrases").alias("phrases"),
            "notices",
            sort_array(array_union("phrases.label", "notices.label")).alias("labels"),
        )
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[set[int]], min_containment: float
) -> DataFrame:
    """Join each block to every template whose containment in it is at least `min_containment`.

    Token IDs must be contiguous from 0 across all templates, and each `blocks.tokens` array must
    hold distinct IDs. The output replaces that column with `template` (an index into `templates`)
    and `containment`. Only token counts are collected and only templates are broadcast; neither
    grows with the number of blocks.
    """
    token_counts = (
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    tokens = sorted(
        set().union(*templates), key=lambda token: (frequency.get(token, 0), token)
    )
    token_rank = np.argsort(tokens).astype(np.int32)

    index = []
    for template_id, template_tokens in enumerate(templates):
        ranks = sorted(token_rank[list(template_tokens)].tolist())
        overlap = max(1, math.ceil(min_containment * len(ranks) - 1e-9))
        # Prefix filter: a block with no prefix token cannot reach the required overlap.
        prefix = ranks[: len(ranks) - overlap + 1]
        index += [
            (token, pos, template_id, overlap, ranks)
            for pos, token in enumerate(prefix)
        ]
    min_overlap = min((entry[3] for entry in index), default=1)
    schema = (
        "token int, template_place int, template int, needed int, wanted array<int>"
    )
    index = create_local_dataframe(blocks.sparkSession, index, schema)

    block_ranks = sort_array(
        transform("tokens", lambda token: get(lit(token_rank), token))
    )
    prefix = expr(f"slice(tokens, 1, greatest(size(tokens) - {min_overlap} + 1, 0))")
    other_columns = [name for name in blocks.columns if name != "tokens"]
    return (
        blocks.filter(size("tokens") >= min_overlap)
        .withColumn("tokens", block_ranks)
        .select("*", posexplode(prefix).alias("block_place", "token"))
        .join(broadcast(index), "token")
        # Length and positional filters: enough tokens must remain on both sides.
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - block_place, size(wanted) - template_place) >= needed"
        )
        .withColumn("shared", array_intersect("wanted", "tokens"))
        # Emit each pair only for its rarest shared token to avoid a deduplication step.
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .select(
            *other_columns,
            "template",
            expr("size(shared) / size(wanted) AS containment"),
        )
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class _Reader:
    """Tokenizes texts, keeping only the words and bigrams used by the phrases and templates."""

    vocabulary: pa.Array
    phrases: list[tuple[list[int], str]]
    pair_keys: pa.Array
    sets: list[set[int]]
    stride: int

    @classmethod
    def of(
        cls, notices: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ) -> "_Reader":
        vocab: dict[bytes, int] = {}
        bigrams: dict[int, int] = {}

        def encode_words(text: str) -> list[int]:
            return [vocab.setdefault(word, len(vocab)) for word in _split_words(text)]

        sequences = [(encode_words(phrase), label) for phrase, label in phrases.items()]
        templates = [encode_words(text) for texts in notices.values() for text in texts]
        if any(len(words) < 2 for words in templates) or not all(
            words for words, _ in sequences
        ):
            raise ValueError("a notice needs two words, and a phrase one")
        token_sets = [
            {bigrams.setdefault(a << 32 | b, len(bigrams)) for a, b in pairwise(words)}
            for words in templates
        ]
        stride = max(map(len, templates), default=1)
        words = pa.array(list(vocab), pa.binary())
        keys = pa.array(list(bigrams), pa.int64())
        return cls(words, sequences, keys, token_sets, stride)

    def read(self, texts: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
        words = batches.find_runs(data, offsets, data != ord(" "))
        word_offsets = np.searchsorted(words.starts, offsets)
        word_ids = _lookup_indices(words.values, self.vocabulary)
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions]
        text_idx = words.text_no[positions]
        word_pos = positions - word_offsets[text_idx]
        next_is_adjacent = np.append(
            (np.diff(positions) == 1) & (np.diff(text_idx) == 0), False
        )

        matches, labels = self._phrase_starts(word_ids, next_is_adjacent)
        phrases = batches.struct_array(
            word=word_pos[matches], label=pa.array(labels, pa.string())
        )
        starts = np.flatnonzero(next_is_adjacent)
        tokens = _lookup_indices(
            pa.array(word_ids[starts] << 32 | word_ids[starts + 1]), self.pair_keys
        )
        starts = starts[tokens >= 0]
        tokens = tokens[tokens >= 0]
        return batches.struct_array(
            n_words=np.diff(word_offsets),
            phrases=batches.list_array(phrases, text_idx[matches], len(texts)),
            blocks=self._blocks(text_idx[starts], word_pos[starts], tokens, len(texts)),
        )

    def _phrase_starts(
        self, word_ids: np.ndarray, next_is_adjacent: np.ndarray
    ) -> tuple[np.ndarray, list[str]]:
        matches = []
        for sequence, label in self.phrases:
            starts = np.flatnonzero(word_ids == sequence[0])
            for step, expected_id in enumerate(sequence[1:]):
                starts = starts[next_is_adjacent[starts + step]]
                starts = starts[word_ids[starts + step + 1] == expected_id]
            matches += [(pos, label) for pos in starts.tolist()]
        matches.sort()
        return np.array([pos for pos, _ in matches], int), [
            label for _, label in matches
        ]

    def _blocks(
        self,
        text_idx: np.ndarray,
        word_pos: np.ndarray,
        tokens: np.ndarray,
        n_texts: int,
    ) -> pa.Array:
        """Assign each token to the block that starts in its stride and to the previous block."""
        base = np.column_stack([text_idx, word_pos // self.stride, tokens])
        entries = np.unique(np.vstack([base, base[base[:, 1] > 0] - [0, 1, 0]]), axis=0)
        text_idx, block_idx, tokens = entries.T
        starts = batches.run_starts(text_idx, block_idx)
        offsets = np.append(starts, len(tokens)).astype(np.int32)
        blocks = batches.struct_array(
            word=block_idx[starts] * self.stride,
            tokens=pa.ListArray.from_arrays(offsets, tokens.astype(np.int32)),
        )
        return batches.list_array(blocks, text_idx[starts], n_texts)


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
