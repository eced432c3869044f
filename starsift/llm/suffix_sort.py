"""Blockwise suffix sorting of a byte array using a difference cover (Kärkkäinen, TCS 2007).

Only the suffixes at positions in the cover are fully ranked. The rest are sorted one bucket at a
time, comparing at most their first `PERIOD` bytes. For any two positions, a shift smaller than
`PERIOD` moves both into the cover, so one rank comparison breaks a tie regardless of the common
prefix length.
"""

from collections.abc import Iterator

import numpy as np

from starsift.llm.arrays import lengths_to_offsets, run_start_mask, slices_by_size

# Every residue modulo the period is a difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (1, 2, 3, 4, 8, 12, 20)

_BUCKET_SUFFIXES = 1 << 15
# Tie-breaking keys occupy the low five bytes; the high bytes hold the index of the tied run.
_KEY_BYTES = 5
_RANK_BASE = 1 << 32


class SuffixSorter:
    """Sorts the suffixes of a byte array and compares their first `depth` bytes for equality."""

    def __init__(self, data: np.ndarray, depth: int):
        size = len(data) + PERIOD
        padded = np.concatenate([data, np.zeros(2 * PERIOD + 8, np.uint8)])
        self._words = np.ndarray(size + PERIOD, ">u8", padded, strides=(1,)).astype(
            np.uint64
        )

        in_cover = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
        shifted_in_cover = in_cover[
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
        ]
        self._shifts = (
            (shifted_in_cover[:, None] & shifted_in_cover[None]).argmax(axis=2).ravel()
        )

        self._depth = depth
        self._named_depth = max(0, depth - PERIOD + 1) // PERIOD * PERIOD
        self._ranks, self._names = self._rank_sample(
            np.flatnonzero(np.resize(in_cover, size)), size
        )

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in buckets partitioned by first byte."""
        first_bytes = (self._words[suffixes] >> np.uint64(56)).astype(np.uint8)
        suffixes = suffixes[np.argsort(first_bytes, kind="stable")]
        sizes = np.bincount(first_bytes)
        offsets = lengths_to_offsets(sizes)
        rng = np.random.default_rng(0)
        for bucket in slices_by_size(sizes, _BUCKET_SUFFIXES):
            order, is_run_start, tied = self._by_period(
                suffixes[offsets[bucket.start] : offsets[bucket.stop]]
            )
            while len(tied):
                starts = np.flatnonzero(is_run_start[tied])
                lengths = np.diff(starts, append=len(tied))
                tied_suffixes = order[tied]
                pivots = np.repeat(
                    tied_suffixes[starts + rng.integers(lengths)], lengths
                )
                shift = self._shift(tied_suffixes, pivots)
                pivot_side = (
                    np.sign(
                        self._ranks[tied_suffixes + shift] - self._ranks[pivots + shift]
                    )
                    + 1
                )
                tied = _break_ties(
                    order, is_run_start, tied, pivot_side.astype(np.uint64)
                )
            yield order

    def agreeing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the suffix pairs whose first `depth` bytes match."""
        pairs = np.arange(len(left))
        if self._named_depth:
            shift = self._shift(left, right)
            pairs = np.flatnonzero(
                self._names[left + shift] == self._names[right + shift]
            )
        left = left[pairs]
        right = right[pairs]
        diff_bits = np.zeros(len(pairs), np.uint64)
        head_offsets = range(0, min(PERIOD, self._depth), 8)
        tail_offsets = range(self._named_depth, self._depth, 8)
        for offset in {*head_offsets, *tail_offsets}:
            words = self._words[offset:]
            unused_bits = np.uint64(8 * max(0, offset + 8 - self._depth))
            diff_bits |= (words[left] ^ words[right]) >> unused_bits
        return pairs[diff_bits == 0]

    def _shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._shifts[(left & PERIOD - 1) * PERIOD + (right & PERIOD - 1)]

    def _by_period(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort by the first `PERIOD` bytes; return the order, run-start mask and tied indices."""
        order = suffixes[np.argsort(self._words[suffixes])]
        is_run_start = run_start_mask(self._words[order])
        tied = np.flatnonzero(_tie_mask(is_run_start))
        for offset in range(8, PERIOD, _KEY_BYTES):
            unused_bits = np.uint64(64 - 8 * min(_KEY_BYTES, PERIOD - offset))
            tied = _break_ties(
                order,
                is_run_start,
                tied,
                self._words[offset:][order[tied]] >> unused_bits,
            )
        return order, is_run_start, tied

    def _rank_sample(
        self, sample: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank the sampled suffixes by prefix doubling.

        Returns their full ranks and their ranks by the first `_named_depth` bytes.
        """
        order, is_run_start, tied = self._by_period(sample)
        ranks = prefix_ranks = np.zeros(size, np.int32)
        changed, depth = np.arange(len(order)), PERIOD
        while True:
            ranks[order[changed]] = np.maximum.accumulate(
                changed * is_run_start[changed]
            )
            if not len(tied):
                return ranks, prefix_ranks
            if depth == self._named_depth:
                prefix_ranks = ranks.copy()
            step = (
                min(depth, self._named_depth - depth)
                if depth < self._named_depth
                else depth
            )
            shifted = order[tied] + step
            keys = np.where(
                shifted < size, ranks.take(shifted, mode="clip"), size - 1 - shifted
            )
            changed = tied
            tied = _break_ties(
                order, is_run_start, tied, (keys + _RANK_BASE).view(np.uint64)
            )
            depth += step


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _break_ties(
    order: np.ndarray, is_run_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
):
    """Sort each tied run by its keys in place, and return the indices that are still tied."""
    keys |= np.cumsum(is_run_start[tied], dtype=np.uint64) << np.uint64(8 * _KEY_BYTES)
    key_order = np.argsort(keys, kind="stable")
    order[tied] = order[tied[key_order]]
    is_run_start[tied] = is_new_run_start = run_start_mask(keys[key_order])
    return tied[_tie_mask(is_new_run_start)]
