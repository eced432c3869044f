"""Anchors (minimizers): keys shared by identical byte windows and by most adjacent windows.

A window's anchor is the minimum hash of its n-grams, as in winnowing (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Hashes only select candidate windows for comparison, so collisions affect
performance but not correctness.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import parent_indices, ranges, run_start_mask, mix_bits

_WINDOWS_IN_CACHE = 1 << 15


class AnchorRuns(NamedTuple):
    """Byte ranges of adjacent windows that share an anchor.

    A run can contain duplicate windows only if `recurs` is set.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram: int
) -> AnchorRuns:
    """Group the windows of concatenated texts into same-anchor runs of at most `window_size`."""
    num_windows = max(len(data) - window_size + 1, 0)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = is_run_start[start_limits] = True

    anchors = [np.zeros(0, np.uint64)]
    recurs = [np.zeros(0, bool)]
    for chunk_start in range(0, num_windows, _WINDOWS_IN_CACHE):
        chunk_end = min(chunk_start + _WINDOWS_IN_CACHE, num_windows)
        hashes = _gram_hashes(data[chunk_start : chunk_end + window_size - 1], gram)
        min_hashes = _sliding_minimum(hashes, window_size - gram + 1)
        is_run_start[chunk_start:chunk_end] |= run_start_mask(min_hashes)
        starts = np.flatnonzero(is_run_start[chunk_start:chunk_end])
        anchors.append(min_hashes[starts])
        anchor_repeats = (hashes[window_size - gram :] == min_hashes) & ~is_run_start[
            chunk_start:chunk_end
        ]
        recurs.append(np.logical_or.reduceat(anchor_repeats, starts))

    starts = np.flatnonzero(is_run_start[:num_windows])
    lengths = np.diff(starts, append=num_windows)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    split_counts = -(-lengths // window_size) * (starts < start_limits[text_idx])
    run_idx = parent_indices(split_counts)
    split_offsets = ranges(0, split_counts) * window_size
    local_starts = (starts - offsets[text_idx])[run_idx] + split_offsets
    return AnchorRuns(
        text_idx[run_idx],
        local_starts,
        local_starts
        + np.minimum(lengths[run_idx] - split_offsets, window_size)
        + window_size
        - 1,
        np.concatenate(anchors)[run_idx].view(np.int64),
        np.concatenate(recurs)[run_idx],
    )


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    span = min(gram, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - span + 1, "<u8", padded, strides=(1,))
    hashes = mix_bits(words << np.uint64(64 - 8 * span))
    while span < gram:
        step = min(span, gram - span)
        combined = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93)
        combined += hashes[step:]
        hashes, span = mix_bits(combined), span + step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
