"""Logistic context mixing on byte arrays, based on Mahoney's PAQ and lpaq compressors.

Each predictor looks up a hashed context and outputs the logit of the next bit. A mixer computes a
weighted sum of the logits, using the weight set selected by a gate, and an adaptive map refines the
result. The mixer and map are trained online by gradient descent on the coding cost. A single
(context, byte) lookup returns the logits for all eight bits, and a gate is selected per nibble.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from starsift.llm import arrays

# Context length in bytes for each predictor. One extra predictor uses the whole snippet prefix.
ORDERS = (0, 1, 2, 3, 5)
PREDICTORS = len(ORDERS) + 1

_LOGIT_STEP = 0.1
_LOGIT_LIMIT = 12
_PRIOR = 0.3
# One gate per combination of snippet type, nibble position and subset of predictors whose context
# is known.
_NUM_GATES = 4 << PREDICTORS
_MIXER_SIZE = PREDICTORS * _NUM_GATES * 4
_MAP_COLUMNS = 2 * _LOGIT_LIMIT + 1
_MAP_SIZE = 256 * _MAP_COLUMNS
_LEARNING_RATE = 0.05
_BYTES_PER_STEP = 2048
_BYTES_IN_CACHE = 8192
_HASHED_BYTES = 1 << 16


class ByteEvents(NamedTuple):
    """Bytes to predict, each with its snippet index, seam flag and a context hash per predictor."""

    snippet: np.ndarray
    at_seam: np.ndarray
    byte: np.ndarray
    contexts: np.ndarray


def iter_byte_events(
    snippets: pa.Array, at_seam: np.ndarray, batch_size: int = _HASHED_BYTES
) -> Iterator[ByteEvents]:
    """Yield batched events for the last byte of seam snippets and all but the first of the rest."""
    for rows in arrays.slices_by_size(arrays.value_lengths(snippets), _HASHED_BYTES):
        data, offsets = arrays.flatten_bytes(snippets[rows])
        padded = np.concatenate([np.zeros(8, np.uint8), data])
        histories = np.ndarray(len(data), ">u8", padded, strides=(1,))
        prefix_hashes = (arrays.ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
        prefix_hashes = np.cumulative_sum(
            arrays.mix_bits(arrays.mix_bits(prefix_hashes)), include_initial=True
        )
        counts = np.where(at_seam[rows], 1, np.diff(offsets) - 1)
        snippet_indices = arrays.parent_indices(counts)
        shifts = offsets[1:] - np.cumsum(counts)

        for start in range(0, len(snippet_indices), batch_size):
            snippet = snippet_indices[start : start + batch_size]
            positions = shifts[snippet] + start + np.arange(len(snippet))
            snippet_starts = offsets[snippet]
            prefix_lengths = (positions - snippet_starts).astype(np.uint64)
            history = histories[positions].astype(np.uint64)
            contexts = np.empty((PREDICTORS, len(positions)), np.uint64)
            seam_mask = at_seam[rows][snippet]
            for predictor, order in enumerate(ORDERS):
                sentinel_bit = np.uint64(1) << 8 * np.minimum(prefix_lengths, order)
                contexts[predictor] = history & sentinel_bit - 1 | sentinel_bit
            contexts[-1] = prefix_hashes[positions] - prefix_hashes[snippet_starts]
            contexts <<= np.uint64(4)
            contexts |= 2 * np.arange(PREDICTORS, dtype=np.uint8)[:, None] + seam_mask
            arrays.mix_bits(arrays.mix_bits(contexts))
            contexts &= ~np.uint64(255)
            yield ByteEvents(snippet + rows.start, seam_mask, data[positions], contexts)


def distinct_keys(snippets: pa.Array, at_seam: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct event keys: context hashes with the byte in the low bits."""

    def deduplicate(keys: np.ndarray) -> np.ndarray:
        keys.sort()
        return keys[arrays.run_start_mask(keys)]

    key_batches = (
        deduplicate((events.contexts | events.byte).ravel())
        for events in iter_byte_events(snippets, at_seam)
    )
    return deduplicate(np.concatenate([np.zeros(0, np.uint64), *key_batches]))


class Predictors(ABC):
    """Base class for models that supply the mixer's input logits."""

    @abstractmethod
    def look_up(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's eight logits, packed in an int64, and its known-context nibble count."""

    def predict(self, events: ByteEvents) -> tuple[np.ndarray, np.ndarray]:
        """Return each predictor's logit for each bit, and the gate index for each nibble."""
        logits, known = self.look_up((events.contexts | events.byte).ravel())
        gates = 2 * events.at_seam[:, None] + np.arange(2)
        for nibbles in known.reshape(PREDICTORS, -1, 1):
            gates = 2 * gates + (nibbles > np.arange(2))
        return (
            logits.view(np.int8).reshape(PREDICTORS, -1, 8) * np.float32(_LOGIT_STEP),
            gates,
        )


@dataclass(frozen=True)
class ContextCounts(Predictors):
    """Complete byte counts for a set of contexts, stored as sorted keys and prefix sums."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "ContextCounts":
        order = np.argsort(keys)
        return cls(keys[order], arrays.lengths_to_offsets(counts[order]))

    def holds(self, query_keys: np.ndarray) -> np.ndarray:
        """Return whether each key's context is present in this table."""
        return np.less(*self._span(query_keys))

    def look_up(
        self, query_keys: np.ndarray, leave_one_out: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute packed logits and known-context nibble counts from the byte counts.

        `leave_one_out` excludes the current occurrence, so training text looks unseen to the mixer.
        """
        logits = np.empty((len(query_keys), 8), np.int8)
        known = np.zeros(len(query_keys), np.int8)
        for start in range(0, len(query_keys), _BYTES_IN_CACHE):
            batch = slice(start, start + _BYTES_IN_CACHE)
            low, high = self._span(query_keys[batch])
            for bit_index, shift in enumerate(range(7, -1, -1)):
                prefix = query_keys[batch] >> shift
                middle = np.searchsorted(self.keys, (prefix | 1) << shift)
                is_one = prefix & 1 == 1
                zeros = np.maximum(
                    self.totals[middle] - self.totals[low] - (leave_one_out & ~is_one),
                    0,
                )
                ones = np.maximum(
                    self.totals[high] - self.totals[middle] - (leave_one_out & is_one),
                    0,
                )
                logit = np.log((ones + _PRIOR) / (zeros + _PRIOR)).clip(
                    -_LOGIT_LIMIT, _LOGIT_LIMIT
                )
                logits[batch, bit_index] = np.rint(logit / _LOGIT_STEP)
                if bit_index % 4 == 0:
                    known[batch] += zeros + ones > 0
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
        return logits.view(np.int64).ravel(), known

    def _span(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_keys = query_keys | 255
        return np.searchsorted(self.keys, max_keys ^ 255), np.searchsorted(
            self.keys, max_keys, "right"
        )


class PrecomputedPredictions(Predictors):
    """Precomputed lookup results, which must cover every key that will be queried."""

    def __init__(self, keys: np.ndarray, logits: np.ndarray, known: np.ndarray):
        self._keys = pd.Index(keys)
        self._logits = logits
        self._known = known

    def look_up(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self._keys.get_indexer(query_keys)
        return self._logits[rows], self._known[rows]


class Mixer:
    """Logistic mixer whose gated weights and adaptive map are views of one parameter vector."""

    def __init__(self, parameters: np.ndarray | None = None):
        if parameters is None:
            parameters = np.repeat([1.5 / PREDICTORS, 0], [_MIXER_SIZE, _MAP_SIZE])
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[:_MIXER_SIZE].reshape(PREDICTORS, _NUM_GATES, 4)
        self._map = self.parameters[_MIXER_SIZE:]
        prefixes = (np.arange(256)[:, None] + 256) >> np.arange(8, -1, -1)
        self._bits = (prefixes[:, 1:] & 1).astype(np.float32)
        self._map_rows = (prefixes[:, :-1] * _MAP_COLUMNS).astype(np.int32)

    def cost(
        self, predictors: Predictors, snippets: pa.Array, at_seam: np.ndarray
    ) -> np.ndarray:
        """Return the coding cost of each snippet's events, in bits."""
        bits = np.zeros(len(snippets))
        for events in iter_byte_events(snippets, at_seam, _BYTES_IN_CACHE):
            mixed, map_indices = self._mix(*predictors.predict(events), events.byte)
            error_logits = (mixed + self._map.take(map_indices)) * (
                1 - 2 * self._bits.take(events.byte, axis=0)
            )
            log_loss = np.einsum("ij->i", np.log2(1 + np.exp(error_logits)))
            first, last = events.snippet[[0, -1]]
            bits[first : last + 1] += np.bincount(events.snippet - first, log_loss)
        return bits

    def learn(
        self,
        predictors: Predictors,
        snippets: pa.Array,
        at_seam: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Train on the snippets in order, taking one AdaGrad step per mini-batch.

        Returns each parameter's sum of squared gradients, a measure of how much it was trained.
        """
        squared_grad_sum = np.zeros(len(self.parameters))
        for events in iter_byte_events(snippets, at_seam, _BYTES_PER_STEP):
            inputs, gates = predictors.predict(events)
            mixed, map_indices = self._mix(inputs, gates, events.byte)
            bits, weight = (
                self._bits.take(events.byte, axis=0),
                weights[events.snippet, None],
            )
            error, refined_error = (
                weight * (bits - 1 / (1 + np.exp(-logits)))
                for logits in (mixed, mixed + self._map.take(map_indices))
            )
            weight_indices = (4 * gates[..., None] + np.arange(4)).ravel()
            weight_grads = [
                np.bincount(weight_indices, (error * x).ravel(), 4 * _NUM_GATES)
                for x in inputs
            ]
            map_grad = np.bincount(
                map_indices.ravel(), refined_error.ravel(), _MAP_SIZE
            )
            gradient = np.concatenate([*weight_grads, map_grad])
            squared_grad_sum += gradient**2
            self.parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1)
        return squared_grad_sum

    def _mix(self, inputs: np.ndarray, gates: np.ndarray, byte: np.ndarray):
        """Return each bit's mixed logit and its map index, keyed by bit prefix and rounded logit."""
        gate_weights = self._weights.take(gates, axis=1).reshape(inputs.shape)
        mixed = np.einsum("pij,pij->ij", gate_weights, inputs).clip(
            -_LOGIT_LIMIT, _LOGIT_LIMIT
        )
        columns = (mixed + np.float32(_LOGIT_LIMIT + 0.5)).astype(np.int32)
        return mixed, self._map_rows.take(byte, axis=0) + columns
