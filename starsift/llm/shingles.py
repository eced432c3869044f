"""Build word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.arrays import tokenize_lowercase, run_start_mask, mix_bits


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = tokenize_lowercase(texts)
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles never cross into the next one and short texts fill a shingle.
    pad_width = width - 1
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], pad_width), 0
    )
    shingles = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        mix_bits(shingles)

    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + pad_width * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        sorted_hashes = np.sort(shingles[start : start + count].view(np.int64))
        yield sorted_hashes[run_start_mask(sorted_hashes)]


def prefix(shingles: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Return the first `length` shingles under a seeded global ordering; seed 0 is hash order."""
    if seed == 0:
        return shingles[:length]
    sort_keys = mix_bits(mix_bits(shingles.view(np.uint64) + np.uint64(seed)))
    return shingles[np.argsort(sort_keys)[:length]]
