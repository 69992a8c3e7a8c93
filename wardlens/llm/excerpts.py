"""Task-local kernels for substring deduplication.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the n-gram with
the smallest hash, so identical windows have the same anchor at the same offset. The window's slot
encodes that offset: slot 0 ends with the anchor and the last slot starts with it. An excerpt is a
run of adjacent windows that share an anchor and therefore occupy consecutive slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm import batches
from wardlens.llm.suffix_array import suffix_array

_WINDOW_BATCH_SIZE = 2**16
_SYMBOL_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowMatcher:
    """Finds duplicate windows of `length` bytes."""

    length: int

    @property
    def slots(self) -> int:
        """Number of possible anchor positions in a window.

        More slots produce fewer excerpts, but shorter anchors that collide more often across texts.
        """
        return max(1, 2 * self.length // 3)

    def locate(self, texts: pa.Array) -> pa.Array:
        """Return each text's excerpts: start, anchor hash, first slot, window count and copy count.

        Consecutive identical excerpts are collapsed into one entry and counted in `copies`.
        """
        data, offsets = batches.flatten_bytes(texts)
        chunks = [
            self._anchor_runs(
                data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1], offset
            )
            for offset in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE)
        ]
        key, anchor, start, end = np.hstack([np.empty((4, 0), np.int64), *chunks])
        text_idx = np.searchsorted(offsets, anchor, "right") - 1
        start = np.maximum(start, offsets[text_idx])
        n_windows = np.minimum(end, offsets[text_idx + 1] - self.length + 1) - start
        slot = self.slots - 1 - (anchor - start)
        copies = self._fold_periods(data, start, n_windows, (text_idx, key, slot))
        keep_mask = (n_windows > 0) & (copies > 0)
        excerpts = batches.struct_array(
            start=(start - offsets[text_idx])[keep_mask].astype(np.int32),
            key=key[keep_mask],
            slot=slot[keep_mask].astype(np.int32),
            windows=n_windows[keep_mask].astype(np.int32),
            copies=copies[keep_mask].astype(np.int32),
        )
        return batches.list_array(excerpts, text_idx[keep_mask], len(texts))

    def _anchor_runs(self, data: np.ndarray, base: int) -> np.ndarray:
        """Find runs of windows that share an anchor in a chunk starting at offset `base`.

        Returns four rows: anchor hashes, anchor positions, run starts and run ends.
        """
        hashes = _hash_ngrams(data, self.length - self.slots + 1)
        minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(self.slots):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        start = batches.run_starts(minimizers)
        anchor = (minimizers[start] & _LOW_32_BITS_MASK).astype(np.int64)
        end = np.append(start[1:], len(minimizers))
        return np.stack(
            [hashes[anchor].view(np.int64), anchor + base, start + base, end + base]
        )

    def _fold_periods(
        self,
        data: np.ndarray,
        start: np.ndarray,
        n_windows: np.ndarray,
        group_keys: tuple,
    ) -> np.ndarray:
        """Return copy counts that collapse the identical excerpts of periodic text.

        Periodic text yields one excerpt per period. The first gets the total count, the rest get 0.
        """
        copies = np.ones(len(start), np.int64)
        heads = batches.run_starts(
            n_windows, start - n_windows * np.arange(len(start)), *group_keys
        )
        sizes = np.diff(heads, append=len(start))
        is_candidate = (sizes > 1) & (n_windows[heads] > 0)
        for head, size in zip(
            heads[is_candidate].tolist(), sizes[is_candidate].tolist()
        ):
            period = n_windows[head]
            run = data[start[head] : start[head] + size * period + self.length - 1]
            periodic_length = (
                np.argmax(np.append(run[period:] != run[:-period], True)) + period
            )
            n_copies = max(1, (periodic_length - self.length + 1) // period)
            copies[head], copies[head + 1 : head + n_copies] = n_copies, 0
        return copies

    def cut(self, texts: pa.Array, locations: pa.Array) -> pa.Array:
        """Slice each excerpt in `locations` from its text and add it as the `bytes` field."""
        data, offsets = batches.flatten_bytes(texts)
        text_idx = pc.list_parent_indices(locations).to_numpy()
        excerpts = locations.flatten()
        fields = {field.name: excerpts.field(field.name) for field in excerpts.type}
        start = offsets[text_idx] + fields["start"].to_numpy()
        end = start + fields["windows"].to_numpy() + self.length - 1
        content = data.tobytes()
        slices = [content[a:b] for a, b in zip(start.tolist(), end.tolist())]
        fields["bytes"] = pa.array(slices, pa.binary())
        return batches.list_array(batches.struct_array(**fields), text_idx, len(texts))

    def repeated_spans(self, excerpts: pa.RecordBatch) -> pa.RecordBatch:
        """Return the byte ranges of each `doc` covered by windows that repeat in `excerpts`."""
        encoded = excerpts["bytes"].dictionary_encode()
        dict_idx = encoded.indices.to_numpy()
        data, offsets = batches.flatten_bytes(encoded.dictionary)
        slot = np.zeros(len(encoded.dictionary), np.int64)
        slot[dict_idx] = excerpts["slot"].to_numpy()
        copies = excerpts["copies"].to_numpy()
        is_repeated = self._repeated_windows(
            data, offsets, slot, np.bincount(dict_idx, copies)
        )

        start, end = batches.run_bounds(is_repeated, offsets)
        run_offsets = np.searchsorted(start, offsets)
        run_counts = np.diff(run_offsets)[dict_idx]
        run_idx = batches.concat_ranges(run_offsets[dict_idx], run_counts)
        row_idx = np.repeat(np.arange(len(excerpts)), run_counts)
        shift = (excerpts["start"].to_numpy() - offsets[dict_idx])[row_idx]
        extension = (
            ((copies - 1) * excerpts["windows"].to_numpy())[row_idx] + self.length - 1
        )
        return pa.record_batch(
            {
                "doc": excerpts["doc"].take(row_idx),
                "start": (start[run_idx] + shift).astype(np.int32),
                "end": (end[run_idx] + shift + extension).astype(np.int32),
            }
        )

    def _repeated_windows(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        slot: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return a mask over `data` marking the start of each window with total weight >= 2.

        Excerpts are padded to align their anchors with symbol boundaries. Identical windows then
        have boundaries at the same offsets, so only suffixes that start at a boundary need sorting.
        Windows are compared by the few bytes before a boundary plus the longest common prefix (LCP)
        with adjacent entries in the suffix array.
        """
        step = min(_SYMBOL_BYTES, self.length)
        lengths = np.diff(offsets)
        symbol_counts = -(-(slot % step + lengths) // step)
        starts = batches.lengths_to_offsets(symbol_counts)[:-1] * step + slot % step
        padded = np.zeros(symbol_counts.sum() * step + self.length, np.uint8)
        padded[batches.coverage_mask(len(padded), starts, starts + lengths)] = data

        order = suffix_array(_symbol_ranks(padded, step, symbol_counts.sum()))
        excerpt_idx = np.repeat(np.arange(len(lengths)), symbol_counts)[order]
        boundary = order * step
        has_window = (
            boundary - starts[excerpt_idx] < lengths[excerpt_idx] - self.length + step
        )
        boundary = boundary[has_window]
        excerpt_idx = excerpt_idx[has_window]
        lcp = _common_prefix_lengths(sliding_window_view(padded, self.length)[boundary])

        is_repeated = np.zeros(len(data), bool)
        rel_pos = boundary - starts[excerpt_idx]
        max_start = lengths[excerpt_idx] - self.length
        prefix_id = np.zeros(len(boundary), np.int64)
        for lookback in range(step):
            valid = np.flatnonzero(
                (rel_pos >= lookback) & (rel_pos - lookback <= max_start)
            )
            lcp_interval = np.cumsum(lcp < self.length - lookback)
            window_id = batches.factorize(
                (lcp_interval * len(boundary) + prefix_id)[valid]
            )
            matches = valid[
                np.bincount(window_id, weights[excerpt_idx[valid]])[window_id] > 1
            ]
            is_repeated[offsets[excerpt_idx[matches]] + rel_pos[matches] - lookback] = (
                True
            )
            prefix_id = batches.factorize(
                prefix_id * 256 + padded[boundary - lookback - 1]
            )
        return is_repeated


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove `spans` from each text, returning the remaining bytes and the merged spans."""
    data, offsets = batches.flatten_bytes(texts)
    base = offsets[pc.list_parent_indices(spans).to_numpy()]
    start, end = (base + field.to_numpy() for field in spans.flatten().flatten())
    is_removed = batches.coverage_mask(len(data), start, end)
    start, end = batches.run_bounds(is_removed, offsets)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    removed_before = batches.lengths_to_offsets(end - start)[
        np.searchsorted(start, offsets)
    ]
    start, end = (
        (bound - offsets[text_idx]).astype(np.int32) for bound in (start, end)
    )
    return batches.struct_array(
        kept=batches.binary_array(data[~is_removed], offsets - removed_before),
        removed=batches.list_array(
            batches.struct_array(start=start, end=end), text_idx, len(texts)
        ),
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from 1 to `width` elements by doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for power, step in enumerate(_doubling_steps(width)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**power, 2**64))
            + hashes[step:]
        )
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_MULTIPLIER)


def _symbol_ranks(data: np.ndarray, width: int, count: int) -> np.ndarray:
    symbols = pa.Array.from_buffers(pa.binary(width), count, [None, pa.py_buffer(data)])
    return pc.rank(symbols, tiebreaker="dense").to_numpy().astype(np.int64)


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
