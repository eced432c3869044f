"""SentencePiece encoding and decoding using unigram Viterbi over a double-array trie.

Each text is encoded as the piece sequence with the highest total log score. Out-of-vocabulary bytes
and literal whitespace markers fall back to byte pieces, so encoding is lossless. Encoding runs
within each partition and needs no shuffle. Pieces never cross word boundaries, so the distinct
words in a batch are each encoded once, in a single vectorized pass.

Edge cases: nulls are preserved in both directions, and an empty text has no pieces. Texts and words
are never truncated. Score ties are broken in favor of the sequence with the longer last piece.
Decoding skips control pieces and null or unknown ids, and replaces invalid UTF-8 with U+FFFD. Every
row is processed regardless of its id, including duplicates. Empty input produces an empty result.
Other columns pass through, except that a column with the same name as the output is overwritten.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from starsift.llm import arrays
from starsift.llm.piece_model import PieceModel

_LATTICE_BYTES = 128 << 10
_DECODE_BATCH_PIECES = 1 << 16
_SPACE = ord(" ")


def encode(docs_df: DataFrame, model: PieceModel, name: str = "token_ids") -> DataFrame:
    """Encode `text` and add the piece ids as column `name`."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _convert_in_slices(
            partial(encode_texts, model), texts, arrays.SLICE_BYTES
        )

    return docs_df.withColumn(
        name, arrow_udf(encode_batch, "array<int>")(col("text").cast("binary"))
    )


def decode(docs_df: DataFrame, model: PieceModel, name: str = "text") -> DataFrame:
    """Decode `token_ids` and add the text as column `name`."""
    decode_slice = partial(
        _decode_ids, pa.array(model.surfaces, pa.binary()), model.dummy_prefix
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _convert_in_slices(decode_slice, ids, _DECODE_BATCH_PIECES)

    decoded_bytes = arrow_udf(decode_batch, "binary")("token_ids")
    return docs_df.withColumn(name, make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_verify(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `token_ids` and `round_trip` (whether the ids decode to `text`) per row."""
    decode_slice = partial(
        _decode_ids, pa.array(model.surfaces, pa.binary()), model.dummy_prefix
    )

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = _convert_in_slices(
            partial(encode_texts, model), texts, arrays.SLICE_BYTES
        )
        round_trip_ok = pc.equal(
            _convert_in_slices(decode_slice, ids, _DECODE_BATCH_PIECES), texts
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, round_trip_ok], ["token_ids", "round_trip"]
        )

    round_trip_udf = arrow_udf(
        encode_and_verify_batch, "token_ids array<int>, round_trip boolean"
    )
    verified_df = docs_df.select(
        "doc_id", round_trip_udf(col("text").cast("binary")).alias("both")
    )
    return verified_df.select("doc_id", "both.*")


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Return the piece ids for each text. `texts` must not contain nulls."""
    data, offsets = arrays.flatten_bytes(texts)
    if model.dummy_prefix:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
    is_space = data == _SPACE
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
    ids_by_word = _viterbi(model, words.dictionary).take(words.indices)
    text_offsets = ids_by_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, offsets)
    ]
    return arrays.to_list_array(ids_by_word.values, text_offsets)


def _convert_in_slices(
    convert: Callable[[pa.Array], pa.Array], values: pa.Array, limit: int
) -> pa.Array:
    """Apply `convert` to the non-null values in size-limited slices, preserving nulls."""
    non_null_values = values.drop_null()
    chunks = list(
        arrays.slices_by_size(arrays.value_lengths(non_null_values), limit)
    ) or [slice(0, 0)]
    converted = pa.concat_arrays([convert(non_null_values[chunk]) for chunk in chunks])
    if not values.null_count:
        return converted
    null_mask = values.is_null().to_numpy(zero_copy_only=False)
    return converted.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))


def _build_lattice(
    model: PieceModel, data: np.ndarray, positions: np.ndarray, word_ends: np.ndarray
) -> list[np.ndarray]:
    """Return the lattice edges' starts, ends and piece ids, plus the maximum end per position.

    Each edge is a matching piece that does not extend past the end of its word.
    """
    trie, chunk_start = model.trie, positions[0]
    single_byte_ids = model.byte_ids[data[positions]]
    max_ends = positions + 1
    edges = [(positions, positions + 1, single_byte_ids)]
    starts = positions
    states = np.zeros(len(positions), np.int32)
    length = 0
    while len(starts):
        next_states = trie.base[states] + data[length:][starts]
        matched_indices = np.flatnonzero(trie.check[next_states] == states)
        starts = starts[matched_indices]
        states = next_states[matched_indices]
        length = length + 1
        ids = trie.value[states]
        terminal_indices = np.flatnonzero(ids >= 0)
        piece_starts = starts[terminal_indices]
        if length == 1:
            single_byte_ids[piece_starts - chunk_start] = ids[terminal_indices]
        else:
            edges.append((piece_starts, piece_starts + length, ids[terminal_indices]))
            max_ends[piece_starts - chunk_start] = piece_starts + length
        active_indices = np.flatnonzero(
            starts + length < word_ends[starts - chunk_start]
        )
        starts = starts[active_indices]
        states = states[active_indices]
    return [*map(np.concatenate, zip(*edges)), max_ends]


def _viterbi(model: PieceModel, words: pa.Array) -> pa.Array:
    """Return each word's highest-scoring piece ids, building the lattice in bounded chunks.

    A position that no piece spans is a cut point. Every path goes through it, so the segments
    between cut points are independent and are processed together in vectorized steps.
    """
    data, offsets = arrays.flatten_bytes(words)
    best_scores = np.full(len(data) + 1, -np.inf)
    is_cut = np.ones(len(data) + 1, bool)
    backpointers, best_ids = np.zeros((2, len(data) + 1), np.int32)
    prev_max_end = 0
    for chunk_start in range(0, len(data), _LATTICE_BYTES):
        positions = np.arange(chunk_start, min(chunk_start + _LATTICE_BYTES, len(data)))
        word_ends = offsets[np.searchsorted(offsets, positions, "right")]
        starts, ends, ids, max_ends = _build_lattice(model, data, positions, word_ends)
        running_max_ends = np.maximum.accumulate(np.append(prev_max_end, max_ends))
        is_cut[positions], prev_max_end = (
            running_max_ends[:-1] == positions,
            running_max_ends[-1],
        )

        depths = positions - np.maximum.accumulate(
            np.where(is_cut[positions], positions, chunk_start)
        )
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts - chunk_start]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        scores = model.log_scores[ids]
        for step in starmap(
            slice, pairwise(arrays.lengths_to_offsets(np.bincount(depths)).tolist())
        ):
            edge_starts, edge_ends = starts[step], ends[step]
            path_scores = scores[step] + np.where(
                is_cut[edge_starts], 0, best_scores[edge_starts]
            )
            (improved,) = (path_scores > best_scores[edge_ends]).nonzero()
            edge_ends = edge_ends[improved]
            best_scores[edge_ends] = path_scores[improved]
            backpointers[edge_ends], best_ids[edge_ends] = (
                edge_starts[improved],
                ids[step][improved],
            )

    is_piece_end = np.zeros(len(data) + 1, bool)
    cursors = np.flatnonzero(is_cut)[1:]
    while len(cursors):
        is_piece_end[cursors] = True
        cursors = backpointers[cursors]
        cursors = cursors[~is_cut[cursors]]
    piece_ends = np.flatnonzero(is_piece_end)
    return arrays.to_list_array(
        best_ids[piece_ends], np.searchsorted(piece_ends, offsets, "right")
    )


def _decode_ids(
    surfaces: pa.Array, dummy_prefix: bool, sequences: pa.Array
) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    decoded_pieces = surfaces.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
    )
    data, piece_offsets = arrays.flatten_bytes(decoded_pieces.fill_null(b""))
    offsets = piece_offsets[arrays.lengths_to_offsets(arrays.value_lengths(sequences))]
    if dummy_prefix and len(data):
        has_prefix = (np.diff(offsets) > 0) & (
            data.take(offsets[:-1], mode="clip") == _SPACE
        )
        data = np.delete(data, offsets[:-1][has_prefix])
        offsets = offsets - arrays.lengths_to_offsets(has_prefix)
    return arrays.to_binary_array(data, offsets)
