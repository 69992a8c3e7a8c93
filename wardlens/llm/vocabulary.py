"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

DEFAULT_FILE = "byte_bpe_50k.json"
OTHER, LETTER, NUMBER, SPACE = range(4)

# Bytes that a vocabulary file maps to their own code point. The rest map to U+0100 and up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """Encoding and decoding tables, small enough (a few MB) to be serialised with the tasks."""

    token_bytes: pa.Array
    byte_tokens: np.ndarray
    merges: np.ndarray
    special_tokens: dict[bytes, int]
    character_classes: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    `merges` has one (left, right, result) row of token IDs per rank. Raises ValueError if the file
    requires more than plain byte-level BPE, such as a normaliser or end-of-word suffixes.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
    ids = spec["model"]["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) for token, token_id in ids.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in special_tokens.items()}

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)
    merge_ranks = np.full(max(id_to_bytes) + 1, -1)
    merge_ranks[merges[:, 2]] = np.arange(len(merges))
    if (merge_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} uses a token before the merge that makes it")
    return Vocabulary(
        token_bytes=pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(merge_ranks))], pa.binary()
        ),
        byte_tokens=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        merges=merges,
        special_tokens=special_tokens,
        character_classes=_character_classes(),
    )


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["model"]["type"] == "BPE"
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(spec["model"].get, _MODEL_OPTIONS))
        and not any(
            token[option] for token in spec["added_tokens"] for option in _TOKEN_OPTIONS
        )
    )


def _character_classes() -> np.ndarray:
    """Return the character class of every Unicode code point.

    Python and `tokenizers` use different Unicode versions, so classes come from the library's regex
    engine. Otherwise texts in recently added scripts would be split differently.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}+",
        NUMBER: r"\p{N}+",
        SPACE: r"\s+",
    }.items():
        splitter = Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes
