"""Byte-level BPE encoding and decoding, using a pair occurrence index to apply merges.

Each task processes its partition a few megabytes at a time and splits the texts into pretokens.
The distinct pretokens form a single linked list of tokens, and an index maps each mergeable pair
to its positions. Merges are applied in ascending rank order, each to all its positions at once,
and newly formed pairs are indexed under their later ranks. No shuffle is required.
"""

import heapq
import re
from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wardlens.llm import batches, frames
from wardlens.llm.vocabulary import SPACE, Vocabulary

# English contraction suffixes that form a separate pretoken with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_BATCH_BYTES = 4 * 2**20
_TOMBSTONE = -1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    result_column: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add its ids as `result_column`, replacing it if it exists.

    The ids match the `tokenizers` library without added special tokens. As in that library, a
    special token that appears in a text maps to its id. The result is an array or, if `packed`, a
    binary value of little-endian uint32s, the format used by training shards. Null and empty texts
    produce no tokens. Rows are independent, so duplicate rows, null ids and empty DataFrames pass
    through. Very long texts are not split, and need about fifteen times their size in memory.
    """
    return_type = "binary" if packed else "array<int>"
    encode_texts = partial(_encode_texts, vocabulary=vocabulary, packed=packed)
    encode_udf = batches.sliced_udf(encode_texts, return_type, _BATCH_BYTES)
    return docs.withColumn(result_column, encode_udf(_to_valid_utf8(text_column)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    result_column: str = "decoded",
) -> DataFrame:
    """Add the text decoded from an array of token ids or packed ids, including special tokens.

    Null input decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as
    at the end of a truncated sequence, is replaced with U+FFFD.
    """
    decode_udf = batches.sliced_udf(
        partial(_decode_ids, spellings=vocabulary.token_bytes), "string"
    )
    return df.withColumn(result_column, decode_udf(frames.quoted_col(ids_column)))


def encode_with_round_trip_check(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` as `encode` does, plus `round_trips`: whether they decode to the input text.

    Decoding in the same UDF avoids a second Python worker per task and a second transfer of the
    ids. This also uses smaller slices than `encode`, trading some speed for lower memory usage.
    """

    def encode_and_compare(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(texts, vocabulary, packed=False)
        decoded = _decode_ids(ids, vocabulary.token_bytes).cast(texts.type)
        return batches.struct_array(token_ids=ids, round_trips=pc.equal(decoded, texts))

    return_type = "struct<token_ids: array<int>, round_trips: boolean>"
    round_trip_udf = batches.sliced_udf(encode_and_compare, return_type)
    result_columns = {name: col("found")[name] for name in ("token_ids", "round_trips")}
    return frames.unpack_columns(
        frames.pack_columns(docs, found=round_trip_udf(_to_valid_utf8(text_column))),
        result_columns,
    )


def _to_valid_utf8(text_column: str) -> Column:
    return make_valid_utf8(frames.text_or_empty(text_column)).cast("binary")


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary, packed: bool) -> pa.Array:
    data, offsets = batches.flatten_bytes(texts)
    boundaries = np.append(_find_pretoken_starts(data, offsets, vocabulary), len(data))
    pretokens = batches.binary_array(data, boundaries).dictionary_encode()
    tokens = _encode_pretokens(pretokens.dictionary, vocabulary).take(pretokens.indices)
    ids = tokens.values.to_numpy()
    id_offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    if packed:
        return batches.binary_array(ids.astype("<u4").view(np.uint8), 4 * id_offsets)
    return pa.ListArray.from_arrays(id_offsets, ids)


def _find_pretoken_starts(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the starting byte offset of each pretoken. Merges never cross these boundaries.

    A pretoken is a special token, a contraction, or a run of letters, numbers, other symbols or
    whitespace. The last whitespace character before a non-whitespace character is split off, and
    is attached to the next run if it is a space.
    """
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = np.append(vocabulary.character_classes[code_points], np.uint8(SPACE))
    # Apart from character classes, the rules only match ASCII, so the leading byte is enough.
    lead_bytes = np.append(data[char_offsets], np.zeros(3, np.uint8))
    special_spans = np.searchsorted(
        char_offsets,
        _find_special_token_spans(data, offsets, vocabulary).astype(np.int32),
    )
    forced_split = np.zeros(len(lead_bytes), bool)
    forced_split[np.searchsorted(char_offsets, offsets.astype(np.int32))] = True
    forced_split[special_spans] = True

    num_chars = len(char_offsets)
    is_start = np.zeros(num_chars + 1, bool)
    is_start[1:] = char_classes[1:] != char_classes[:-1]
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~forced_split[1 : num_chars + 1]
    )
    is_start[1:] &= ~(is_last_space & (lead_bytes[:num_chars] == ord(" ")))
    is_start[:-1] |= is_last_space | forced_split[:num_chars]
    apostrophes = np.flatnonzero((lead_bytes[:num_chars] == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + i] == ord(letter)) & ~forced_split[matches + i]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    is_start[
        batches.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return char_offsets[is_start[:-1]]


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    spans = []
    if vocabulary.special_tokens:
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        for start, end in pairwise(offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(data.data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _encode_pretokens(pretokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the list of token ids for each pretoken."""
    data, offsets = batches.flatten_bytes(pretokens)
    # Insert a tombstone as a separator before each pretoken and after the last one.
    tokens = np.insert(vocabulary.byte_tokens[data], offsets, _TOMBSTONE)
    separators = offsets + np.arange(len(offsets))
    for special_token, special_id in vocabulary.special_tokens.items():
        if (index := pc.index(pretokens, special_token).as_py()) >= 0:
            tokens[separators[index] : separators[index + 1]] = _TOMBSTONE
            tokens[separators[index] + 1] = special_id
    _PairIndex(tokens, vocabulary.merges).merge_all()
    live_positions = np.flatnonzero(tokens != _TOMBSTONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(live_positions, separators).astype(np.int32),
        tokens[live_positions],
    )


class _PairIndex:
    """Applies BPE merges in place to a linked list of tokens, tombstoning removed tokens."""

    def __init__(self, tokens: np.ndarray, merges: np.ndarray):
        self.tokens, self.merges = tokens, merges
        self.following = np.arange(1, len(tokens) + 1)
        self.preceding = np.arange(-1, len(tokens) - 1)
        keys = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self._file(
            np.flatnonzero((tokens[:-1] != _TOMBSTONE) & (tokens[1:] != _TOMBSTONE))
        )

    def merge_all(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            self._merge(
                np.concatenate(self.positions.pop(rank)), *self.merges[rank].tolist()
            )

    def _merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        tokens, following = self.tokens, self.following
        # Lazily drop index entries invalidated by earlier merges.
        positions = positions[
            (tokens[positions] == left_id) & (tokens[following[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        removed_positions = following[positions]
        tokens[positions], tokens[removed_positions] = merged_id, _TOMBSTONE
        # Neighbours removed by this merge are already tombstones, so no pair is indexed twice.
        prev_positions = self.preceding[positions]
        prev_positions = prev_positions[tokens[prev_positions] != _TOMBSTONE]
        following[positions] = next_positions = following[removed_positions]
        self.preceding[next_positions] = positions
        self._file(
            np.concatenate(
                [prev_positions, positions[tokens[next_positions] != _TOMBSTONE]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.following[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank, skipping unmergeable pairs."""
        keys = (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self.following[positions]]
        )
        order = keys.argsort()
        keys, positions = keys[order], positions[order]
        starts = batches.run_starts(keys)
        key_indices = self.keys.searchsorted(keys[starts])
        mergeable = np.flatnonzero(self.keys[key_indices] == keys[starts])
        bounds = [*starts.tolist(), len(positions)]
        for pair, rank in zip(
            mergeable.tolist(), self.ranks[key_indices[mergeable]].tolist()
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[bounds[pair] : bounds[pair + 1]])


def _decode_ids(sequences: pa.Array, spellings: pa.Array) -> pa.Array:
    if pa.types.is_nested(sequences.type):
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = batches.lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
    else:
        data, offsets = batches.flatten_bytes(sequences)
        if (offsets % 4).any():
            raise ValueError("packed ids take four bytes each")
        ids, offsets = data.view("<u4"), offsets // 4
    is_unknown = (ids < 0) | (ids >= len(spellings))
    data, token_offsets = batches.flatten_bytes(
        spellings.take(pa.array(ids, mask=is_unknown))
    )
    texts = batches.binary_array(data, token_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
