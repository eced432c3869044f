"""Arrow and NumPy helpers for executor-side processing of texts stored in a contiguous buffer."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing uses tens of times the input size in memory, so cap it regardless of Spark batch size.
SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 16


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text i consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def slices_by_size(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches so that the values of `column` total up to `limit` in size."""
    pending, pending_size = [], 0
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_batch_slices(batch[column], limit)):
            chunk_size = (
                value_lengths(chunk[column]).sum() + _BYTES_PER_ROW * chunk.num_rows
            )
            if pending and pending_size + chunk_size > limit:
                yield pa.concat_batches(pending)
                pending, pending_size = [], 0
            pending.append(chunk)
            pending_size += chunk_size
    if pending:
        yield pa.concat_batches(pending)
    _release_memory()


def iter_batch_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield `slices_by_size` for one Spark batch, then release unused memory."""
    yield from slices_by_size(value_lengths(values), limit)
    _release_memory()


def encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of words, dropping empty strings."""
    words = word_lists.flatten()
    non_empty = value_lengths(words) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    counts = sums(non_empty, lengths_to_offsets(value_lengths(word_lists)))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def tokenize_lowercase(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and return the words as bytes."""
    as_strings = texts.cast(pa.binary()).view(pa.string())
    words = encode_words(pc.ascii_split_whitespace(pc.ascii_lower(as_strings)))
    return words._replace(distinct=words.distinct.view(pa.binary()))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values in place."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def _release_memory() -> None:
    """Release freed memory that allocators retain, as workers outlive tasks and the JVM needs it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
