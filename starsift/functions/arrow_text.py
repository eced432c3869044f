"""Vectorized tokenization and n-gram extraction, run with Arrow inside a task.

Texts have few distinct words relative to their length, so each batch is split on whitespace once
and dictionary-encoded. String operations then run only on the distinct tokens.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_NGRAM_LENGTH = 3
MIN_WORD_LENGTH = 2
_WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


class TermOccurrences(NamedTuple):
    """Dictionary-encoded terms: `values[codes[i]]` occurs in the text at index `rows[i]`."""

    rows: np.ndarray
    codes: np.ndarray
    values: pa.Array


class TermCounts(NamedTuple):
    """A sparse document-term matrix, sorted by row and then by code."""

    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def lower(values: pa.Array) -> pa.Array:
    """Apply full Unicode lowercasing. Arrow's per-character mapping is wrong for two letters."""
    mask = pc.match_substring_regex(values, "[İΣ]")
    lowered = pa.array(
        [value.lower() for value in values.filter(mask).to_pylist()], values.type
    )
    return pc.replace_with_mask(pc.utf8_lower(values), mask, lowered)


def pieces(
    texts: pa.Array, split_fn: Callable = pc.utf8_split_whitespace
) -> TermOccurrences:
    """Split texts on whitespace, preserving token order. Null texts produce no tokens."""
    token_lists = split_fn(texts)
    encoded = token_lists.flatten().dictionary_encode()
    rows = to_numpy(pc.list_parent_indices(token_lists))
    return TermOccurrences(rows, to_numpy(encoded.indices), encoded.dictionary)


def words(texts: pa.Array, stop_words: pa.Array) -> TermOccurrences:
    """Extract lowercase words (letters, numbers, underscores) in order, excluding stop words."""
    tokens = pieces(texts, pc.ascii_split_whitespace)
    splits = pc.split_pattern_regex(lower(tokens.values), _WORD_SEPARATOR)
    flat = splits.flatten()
    mask = (to_numpy(pc.utf8_length(flat)) >= MIN_WORD_LENGTH) & ~to_numpy(
        pc.is_in(flat, stop_words)
    )
    encoded = flat.filter(mask).dictionary_encode()

    # A whitespace-delimited token can contain any number of words, usually zero or one.
    words_by_token = group_by_text(
        to_numpy(pc.list_parent_indices(splits))[mask], len(splits), encoded.indices
    )
    nonempty_indices = np.flatnonzero(np.diff(words_by_token.offsets)[tokens.codes])
    word_codes = words_by_token.take(tokens.codes[nonempty_indices])
    rows = tokens.rows[nonempty_indices][to_numpy(pc.list_parent_indices(word_codes))]
    return TermOccurrences(rows, to_numpy(word_codes.flatten()), encoded.dictionary)


def iter_ngrams(
    tokens: TermOccurrences, starts: np.ndarray, longest: int
) -> Iterator[tuple[np.ndarray, TermOccurrences]]:
    """Yield (start indices, n-grams) for n from 2 to `longest`, dropping starts that don't fit."""
    rows = np.append(tokens.rows, -1)
    vocab_size = len(tokens.values)
    codes = tokens.codes[starts]
    values = tokens.values
    for offset in range(1, longest):
        in_bounds = rows[starts + offset] == rows[starts]
        starts = starts[in_bounds]
        pairs = (
            codes[in_bounds].astype(np.int64) * vocab_size
            + tokens.codes[starts + offset]
        )
        encoded = pa.array(pairs).dictionary_encode()
        prefix, last = np.divmod(to_numpy(encoded.dictionary), vocab_size)
        space = pa.scalar(" ", values.type)
        values = pc.binary_join_element_wise(
            values.take(prefix), tokens.values.take(last), space
        )
        codes = to_numpy(encoded.indices)
        yield starts, TermOccurrences(rows[starts], codes, values)


def terms(
    texts: pa.Array, stop_words: pa.Array, longest: int = MAX_NGRAM_LENGTH
) -> TermOccurrences:
    """Extract n-grams of up to `longest` words within each text, after removing stop words."""
    unigrams = words(texts, stop_words)
    parts = [
        unigrams,
        *(
            ngrams
            for _, ngrams in iter_ngrams(
                unigrams, np.arange(len(unigrams.rows)), longest
            )
        ),
    ]
    code_offsets = np.cumsum([0, *(len(part.values) for part in parts[:-1])])
    return TermOccurrences(
        np.concatenate([part.rows for part in parts]),
        np.concatenate(
            [part.codes + offset for part, offset in zip(parts, code_offsets)]
        ),
        pa.concat_arrays([part.values for part in parts]),
    )


def filter_to_vocabulary(
    occurrences: TermOccurrences, vocabulary: pa.Array
) -> TermOccurrences:
    """Drop out-of-vocabulary terms and re-encode the rest by vocabulary index."""
    codes = to_numpy(pc.index_in(occurrences.values, vocabulary).fill_null(-1))[
        occurrences.codes
    ]
    in_vocab = codes >= 0
    return TermOccurrences(occurrences.rows[in_vocab], codes[in_vocab], vocabulary)


def count(occurrences: TermOccurrences) -> TermCounts:
    """Count the occurrences of each term in each text."""
    vocab_size = len(occurrences.values)
    keys, counts = np.unique(
        occurrences.rows * vocab_size + occurrences.codes, return_counts=True
    )
    return TermCounts(*np.divmod(keys, vocab_size), counts)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_by_text(rows: np.ndarray, text_count: int, values: pa.Array) -> pa.ListArray:
    """Group flat values into one list per text. Values must be sorted by `rows`."""
    offsets = np.searchsorted(rows, np.arange(text_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
