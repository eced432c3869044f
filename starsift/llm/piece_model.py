"""Load a SentencePiece vocabulary from a model file into a double-array trie."""

import struct
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np

WHITE_SPACE_MARKER = "▁".encode()

# Field numbers and enum values from the public SentencePiece protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_ALGORITHM, _UNIGRAM = 3, 1
_NORMALISER_RULES, _NORMALISER_DUMMY_PREFIX = 2, 3
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
# Penalty that SentencePiece subtracts from the minimum score for out-of-vocabulary text.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class DoubleArray:
    """A double-array trie over byte strings.

    A byte transitions from `state` to `base[state] + byte` if `check` at that index equals `state`.
    The root is state 0. `value` holds the value of the key ending at each state, or -1 if none does.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArray":
        labels_by_prefix = defaultdict(set)
        for key in values:
            for length, byte in enumerate(key):
                labels_by_prefix[key[:length]].add(byte)

        states, bases, parents = {b"": 0}, {}, {}
        # `free_mask` is a bitmask of the unused states, starting at `first_free`.
        free_mask = -1
        first_free = 256
        pending = deque([b""])
        while pending:
            key = pending.popleft()
            labels = sorted(labels_by_prefix.get(key, ()))
            if not labels:
                continue
            candidate_mask = -1
            for label in labels:
                candidate_mask &= free_mask >> label - labels[0]
            base = bases[states[key]] = (
                first_free
                + (candidate_mask & -candidate_mask).bit_length()
                - 1
                - labels[0]
            )
            for label in labels:
                child = key + bytes([label])
                free_mask ^= 1 << base + label - first_free
                states[child], parents[base + label] = base + label, states[key]
                pending.appendleft(child)
            shift = (free_mask & -free_mask).bit_length() - 1
            free_mask = free_mask >> shift
            first_free = first_free + shift

        def to_dense_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            dense = np.full(max(states.values()) + 256, default, np.int32)
            dense[list(entries)] = list(entries.values())
            return dense

        terminal_values = {states[key]: value for key, value in values.items()}
        return cls(
            to_dense_array(bases, 0),
            to_dense_array(parents, -1),
            to_dense_array(terminal_values, -1),
        )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id.

    Whitespace markers are replaced with spaces. Control pieces have an empty surface form.
    """

    surfaces: list[bytes]
    log_scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArray
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model that uses byte fallback, splits on whitespace and has no normalization rules.

        Unigram scores are used as is. Other model types only rank their pieces, so their log
        probabilities are derived from those ranks using Zipf's law.
        """
        fields = list(_fields(Path(path).read_bytes()))
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_MODEL_TRAINER, _MODEL_NORMALISER)
        )
        pieces = [
            dict(_fields(piece))
            for field_number, piece in fields
            if field_number == _MODEL_PIECE
        ]

        surfaces, surface_to_id, byte_ids = [], {}, {}
        for piece_id, piece in enumerate(pieces):
            piece_type, surface = piece.get(_PIECE_KIND, _NORMAL), b""
            if piece_type == _BYTE:
                surface = bytes([int(piece[_PIECE_TEXT][1:-1], 16)])
                byte_ids[surface[0]] = piece_id
            elif piece_type in (_NORMAL, _USER_DEFINED):
                surface = piece[_PIECE_TEXT].replace(WHITE_SPACE_MARKER, b" ")
                surface_to_id[surface] = piece_id
            surfaces.append(surface)
        has_multiword_pieces = any(
            b" " in surface.lstrip(b" ") for surface in surface_to_id
        )
        if (
            len(byte_ids) < 256
            or has_multiword_pieces
            or normalizer_spec.get(_NORMALISER_RULES)
        ):
            raise ValueError(
                f"{path} lacks byte fallback, joins words or rewrites text"
            )

        ids = list(surface_to_id.values())
        if trainer_spec.get(_TRAINER_ALGORITHM, _UNIGRAM) == _UNIGRAM:
            scores = np.array(
                [pieces[piece_id].get(_PIECE_SCORE, 0.0) for piece_id in ids]
            )
        else:
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
        log_scores = np.full(
            len(pieces), scores.min(initial=0) - _FALLBACK_PENALTY, np.float64
        )
        log_scores[ids] = scores
        return cls(
            surfaces,
            log_scores,
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            DoubleArray.build(surface_to_id),
            bool(normalizer_spec.get(_NORMALISER_DUMMY_PREFIX, True)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for each varint, float and bytes field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            value, offset = _read_varint(message, offset)
            if tag & 7 == 2:
                value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            return value, offset
