"""Exact word, symbol and repetition statistics for a batch of texts, per text and per line."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlens.llm import batches

REPEAT_WINDOW = 8

# Byte classes to count. A non-ASCII character counts once, as a letter.
_BYTE_CLASSES = {
    "uncounted": batches.WHITESPACE + bytes(range(0x80, 0xC0)),
    "letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "outcry": b"!?",
    "other": bytes(range(0x100)),
}
_BYTE_CLASS_LOOKUP = (
    np.array([batches.byte_lookup_table(b) for b in _BYTE_CLASSES.values()])
    .argmax(0)
    .astype(np.uint8)
)
_IS_WORD_BYTE = ~batches.byte_lookup_table(batches.WHITESPACE)
_ENDS_SENTENCE = batches.byte_lookup_table(b".?\"'")


class TextStatistics(NamedTuple):
    """Counts for each text and features for each non-blank line."""

    counts: dict[str, np.ndarray]
    line_features: dict[str, np.ndarray]
    line_chars: np.ndarray
    line_offsets: np.ndarray

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return _segment_sums(line_values, self.line_offsets)


def compute_statistics(texts: pa.Array) -> TextStatistics:
    """Compute statistics for UTF-8 texts, treating nulls as empty.

    Words are split on ASCII whitespace and lines on line feeds.
    """
    data, offsets = batches.flatten_bytes(texts)
    words = batches.find_runs(data, offsets, _IS_WORD_BYTE[data])
    in_line = data != ord("\n")
    lines = batches.find_runs(data, offsets, in_line)
    word_offsets = np.searchsorted(words.starts, np.append(lines.starts, len(data)))
    non_blank = np.flatnonzero(np.diff(word_offsets))
    word_offsets = np.append(word_offsets[non_blank], len(words.starts))
    line_offsets = np.searchsorted(lines.text_no[non_blank], np.arange(len(texts) + 1))

    bin_ids = np.repeat(
        len(_BYTE_CLASSES) * np.arange(len(lines.starts)), lines.lengths
    )
    bin_ids += _BYTE_CLASS_LOOKUP[data[in_line]]
    histogram = np.bincount(bin_ids, minlength=len(_BYTE_CLASSES) * len(lines.starts))
    class_counts = dict(
        zip(_BYTE_CLASSES, histogram.reshape(-1, len(_BYTE_CLASSES))[non_blank].T)
    )
    char_count = lines.lengths[non_blank] - class_counts["uncounted"]

    word_ids = _run_ids_per_text(words)
    repeat_count = _segment_sums(_repeated_window_mask(word_ids), word_offsets)
    repeats_previous_word = np.diff(word_ids, prepend=-1) == 0
    repeats_previous_word[word_offsets[:-1]] = False
    # IDs are assigned in order of appearance, so a line is new only if it raises the running max.
    is_duplicate = (
        np.diff(np.maximum.accumulate(_run_ids_per_text(lines)), prepend=-1) == 0
    )[non_blank]
    word_count = np.diff(word_offsets)
    last_word = word_offsets[1:] - 1
    counts = {
        "n_words": word_count,
        "word_chars": char_count,
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": repeat_count,
    }
    features = {
        "bias": np.ones(len(non_blank)),
        "few_words": 1 / word_count,
        "odd_word_length": np.minimum(
            np.abs(np.log1p(char_count / word_count) - np.log(6)), 1
        ),
        "ends_sentence": _ENDS_SENTENCE[
            data[(words.starts + words.lengths - 1)[last_word]]
        ],
        "seen_before": is_duplicate,
        "stutter_share": _segment_sums(repeats_previous_word, word_offsets)
        / word_count,
        "repeat_share": repeat_count / word_count,
        **{
            f"{name}_share": count / np.maximum(char_count, 1)
            for name, count in class_counts.items()
        },
    }
    counts = {
        name: _segment_sums(values, line_offsets) for name, values in counts.items()
    }
    return TextStatistics(counts, features, char_count, line_offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(batches.lengths_to_offsets(values)[offsets])


def _run_ids_per_text(runs: batches.ByteRuns) -> np.ndarray:
    """Assign each run an ID that is shared only by identical runs in the same text."""
    return batches.factorize(
        runs.text_no * len(runs.starts) + batches.factorize(runs.values)
    )


def _repeated_window_mask(ids: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated window of `REPEAT_WINDOW` words.

    Window IDs are built by prefix doubling. A window that crosses a text boundary is always unique.
    """
    word_count, width = len(ids), 1
    while width < REPEAT_WINDOW:
        ids = batches.factorize(ids[:-width] * word_count + ids[width:])
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    return batches.coverage_mask(word_count, starts, starts + REPEAT_WINDOW)
