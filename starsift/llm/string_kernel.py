"""A support vector machine on words, with a subsequence kernel and Nyström landmarks.

The kernel (Lodhi et al., JMLR 2002) counts the subsequences that two words share, weighting each by
a factor of `DECAY` per skipped character, so a word with inserted characters stays similar to the
original. Subsequences are hashed so that the landmark weights can be merged into one lookup table,
which makes the cost of computing a margin independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 3
DECAY = 0.7

_HASH_BITS = 22
_WORDS_IN_CACHE = 512
_WORDS_PER_BLOCK = 4096
_BOUNDARY = ord(" ")
_NEWTON_STEPS = 30


class SparseFeatures(NamedTuple):
    """Sparse L2-normalized word vectors; `hashes[starts[i]:starts[i + 1]]` belong to `rows[i]`."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class KernelMachine:
    """An SVM decision function, stored as one weight per subsequence hash in the landmarks."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        weight_table = np.zeros(1 << _HASH_BITS, np.float32)
        weight_table[self.hashes] = self.weights
        margins = np.full(len(words), self.bias, np.float32)
        for batch in features(words):
            margins[batch.rows] += np.add.reduceat(
                weight_table[batch.hashes] * batch.values, batch.starts[:-1]
            )
        return margins


class Landmarks:
    """Words against which the kernel is evaluated, indexed by their subsequences."""

    def __init__(self, words: pa.Array):
        batches = [
            (np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.float32))
        ]
        batches += [
            (f.hashes, np.repeat(f.rows, np.diff(f.starts)), f.values)
            for f in features(words)
        ]
        hashes, landmark_ids, values = map(np.concatenate, zip(*batches))
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._owners = landmark_ids[order]
        self._values = values[order]
        self._count = len(words)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the normalized kernel matrix between `words` and the landmarks."""
        is_landmark_hash = np.zeros(1 << _HASH_BITS, bool)
        is_landmark_hash[self._hashes] = True
        matrix = np.zeros((len(words), self._count), np.float32)
        for batch in features(words):
            shared_indices = np.flatnonzero(is_landmark_hash[batch.hashes])
            match_starts = np.searchsorted(self._hashes, batch.hashes[shared_indices])
            match_counts = (
                np.searchsorted(self._hashes, batch.hashes[shared_indices], "right")
                - match_starts
            )
            rows = np.searchsorted(batch.starts, shared_indices, "right") - 1
            match_indices = ranges(match_starts, match_counts)
            flat_indices = (
                np.repeat(rows, match_counts) * self._count
                + self._owners[match_indices]
            )
            products = (
                np.repeat(batch.values[shared_indices], match_counts)
                * self._values[match_indices]
            )
            sums = np.bincount(flat_indices, products, len(batch.rows) * self._count)
            matrix[batch.rows] = sums.reshape(-1, self._count)
        return matrix

    def machine(self, coefficients: np.ndarray, bias: float) -> KernelMachine:
        hashes, inverse_indices = np.unique(self._hashes, return_inverse=True)
        weights = np.bincount(
            inverse_indices, coefficients[self._owners] * self._values
        )
        return KernelMachine(hashes, weights.astype(np.float32), float(bias))


def features(words: pa.Array) -> Iterator[SparseFeatures]:
    """Yield hashed subsequence features in batches of equal-length words.

    Each word is padded with a boundary character at both ends.
    """
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    gap_bits = MAX_SKIPPED.bit_length()
    decays = (DECAY ** np.arange(1 << gap_bits)).astype(np.float32)
    for length in np.unique(lengths[lengths + 2 >= SUBSEQUENCE_LENGTH]).tolist():
        char_indices = _subsequence_indices(length + 2)
        skip_counts = (
            char_indices[-1] - char_indices[0] + 1 - SUBSEQUENCE_LENGTH
        ).astype(np.uint32)
        word_indices = np.flatnonzero(lengths == length)
        for rows in np.split(
            word_indices, range(_WORDS_IN_CACHE, len(word_indices), _WORDS_IN_CACHE)
        ):
            characters = np.full((length + 2, len(rows)), _BOUNDARY, np.uint32)
            characters[1:-1] = code_points[
                np.add.outer(np.arange(length), offsets[rows])
            ]
            keys = np.zeros((char_indices.shape[1], len(rows)), np.uint32)
            for positions in char_indices:
                characters = characters * np.uint32(0x9E3779B1) + np.uint32(1)
                characters ^= characters >> np.uint32(15)
                keys += characters[positions]
            keys = (
                keys >> np.uint32(32 - _HASH_BITS) << np.uint32(gap_bits)
            ) | skip_counts[:, None]
            keys = np.sort(np.ascontiguousarray(keys.T)).ravel()

            hashes = keys >> np.uint32(gap_bits)
            values = decays.take(keys & len(decays) - 1)
            starts = np.arange(len(rows) + 1) * char_indices.shape[1]
            is_run_start = run_start_mask(hashes)
            is_run_start[starts[:-1]] = True
            # Sum the values of duplicate subsequences within a word into the first entry.
            duplicate_indices = np.flatnonzero(~is_run_start)
            np.add.at(
                values,
                np.maximum.accumulate(
                    (duplicate_indices - 1) * is_run_start[duplicate_indices - 1]
                ),
                values[duplicate_indices],
            )
            values[duplicate_indices] = 0
            values = values.reshape(len(rows), -1)
            values /= np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
            yield SparseFeatures(rows, starts, hashes, values.ravel())


def fit_machine(
    words: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmark_words: pa.Array,
) -> KernelMachine:
    """Minimize the squared hinge loss in the span of the landmarks using Newton's method.

    `labels` must be +1 or -1.
    """
    landmarks = Landmarks(landmark_words)
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel(landmark_words).astype(np.float64)
    )
    above_tolerance = eigenvalues > 1e-4
    whitening = (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)
    design_matrix = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    blocks = [
        slice(start, start + _WORDS_PER_BLOCK)
        for start in range(0, len(words), _WORDS_PER_BLOCK)
    ]
    for block in blocks:
        design_matrix[block, :-1] = landmarks.kernel(words[block]) @ whitening

    coefficients = np.zeros(design_matrix.shape[1], np.float32)
    violations = np.zeros(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        prev_violations = violations
        violations = labels * (design_matrix @ coefficients) < 1
        if np.array_equal(prev_violations, violations):
            break
        hessian = np.eye(len(coefficients))
        rhs = np.zeros(len(coefficients))
        for block in blocks:
            active_indices = block.start + np.flatnonzero(violations[block])
            active_rows = design_matrix[active_indices]
            weighted_features = active_rows.T * sample_weights[active_indices].astype(
                np.float32
            )
            hessian += weighted_features @ active_rows
            rhs += weighted_features @ labels[active_indices].astype(np.float32)
        coefficients = np.linalg.solve(hessian, rhs).astype(np.float32)
    return landmarks.machine(whitening @ coefficients[:-1], coefficients[-1])


def _subsequence_indices(length: int) -> np.ndarray:
    """Return subsequence character indices for a string of `length`, one subsequence per column."""
    tail_offsets = combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
    patterns = np.array([(0, *offsets) for offsets in tail_offsets])
    indices = (np.arange(length)[:, None, None] + patterns).reshape(
        -1, SUBSEQUENCE_LENGTH
    )
    return indices[indices[:, -1] < length].T
