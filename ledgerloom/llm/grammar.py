"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. This variant batches replacements: each
pass replaces every occurrence that is more frequent than the two pairs it overlaps, as it would take priority anyway.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)

# A rule stores three values (two symbols and a length), so it only saves space if it replaces more than three pairs.
MIN_PAIR_COUNT = 4
# Stop once a pass shrinks the sequence by less than this fraction, which keeps the total work linear.
MIN_COMPRESSION_GAIN = 0.03
SEEK_INTERVAL = 256


class Grammar(NamedTuple):
    """Symbols below `first_rule` are token ids. Symbol first_rule + r expands to left[r] right[r] (lengths[r] tokens).

    `marks` is the seek index: the uncompressed offset of every SEEK_INTERVAL-th symbol in `sequence`.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop), expanding only the symbols between the enclosing seek points."""
        if stop <= start or not len(self.sequence):
            return np.empty(0, "<u4")
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.sequence[first * SEEK_INTERVAL : last * SEEK_INTERVAL]
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        used = np.zeros(len(sizes), bool)
        used[symbols] = True
        offsets = lengths_to_offsets(sizes * used)
        ids = self._spell(np.flatnonzero(used), offsets, sizes).take(
            concat_ranges(offsets.take(symbols), sizes.take(symbols))
        )
        base_offset = int(self.marks[first])
        return ids[start - base_offset : stop - base_offset]

    def _spell(
        self, symbols: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Expand each symbol into token ids at its offset. The stored lengths locate each rule's right half."""
        ids = np.empty(offsets[-1], "<u4")
        offsets = offsets[symbols]
        while len(symbols):
            ids[offsets] = symbols
            is_rule = symbols >= self.first_rule
            rules = symbols[is_rule] - self.first_rule
            offsets = offsets[is_rule]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[self.left[rules]]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    sequence = ids.astype(np.int32)
    first_rule = int(sequence.max(initial=0)) + 1
    sizes = np.ones(first_rule, np.int64)
    left = sequence[:0]
    right = sequence[:0]
    while len(sequence) > 1:
        prev_length = len(sequence)
        sequence, new_left, new_right = _replace_pairs(sequence, len(sizes))
        sizes = np.concatenate([sizes, sizes[new_left] + sizes[new_right]])
        left = np.concatenate([left, new_left])
        right = np.concatenate([right, new_right])
        if len(sequence) > (1 - MIN_COMPRESSION_GAIN) * prev_length:
            break
    seek_offsets = lengths_to_offsets(sizes.take(sequence))[:-1:SEEK_INTERVAL]
    return Grammar(first_rule, left, right, sizes[first_rule:], sequence, seek_offsets)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the left and right symbols of each new rule."""
    pairs, positions = sort_with_indices(
        sequence[:-1] * np.int64(next_symbol) + sequence[1:]
    )
    counts = np.diff(run_offsets(pairs))
    frequency = np.empty(len(pairs), np.int32)
    frequency[positions] = np.repeat(counts.astype(np.int32), counts)

    local_maxima = np.flatnonzero(_is_local_maximum(frequency).take(positions))
    pairs = pairs.take(local_maxima)
    positions = positions.take(local_maxima)
    offsets = run_offsets(pairs)
    use_counts = np.diff(offsets)
    frequent = np.flatnonzero(use_counts >= MIN_PAIR_COUNT)
    positions = positions.take(concat_ranges(offsets[frequent], use_counts[frequent]))
    sequence[positions] = np.repeat(
        np.arange(next_symbol, next_symbol + len(frequent), dtype=np.int32),
        use_counts[frequent],
    )
    sequence[positions + 1] = -1
    return sequence.compress(sequence >= 0), *np.divmod(
        pairs[offsets[frequent]], next_symbol
    )


def _is_local_maximum(frequency: np.ndarray) -> np.ndarray:
    """Flag local maxima. Ties go to even positions, so selected pairs never overlap and single-symbol runs halve."""
    priority = 2 * frequency
    priority[::2] += 1
    is_maximum = frequency >= MIN_PAIR_COUNT
    is_maximum[1:] &= priority[1:] > priority[:-1]
    is_maximum[:-1] &= priority[:-1] > priority[1:]
    return is_maximum
