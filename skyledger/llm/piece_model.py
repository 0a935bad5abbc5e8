"""Parsing of SentencePiece model files into the arrays used for matching and lattice search."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import lengths_to_offsets

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Piece types and model types defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class Merges:
    """The sequence of BPE merges that builds each piece from its characters.

    A piece's states start at ``first_state[id]``. Each state holds the ids of its leftmost and
    rightmost symbols and the score of the next merge. ``pairs`` holds the sorted, packed keys of
    all mergeable id pairs.
    """

    first_state: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[Piece]) -> "Merges":
        ids = {
            piece.text: id for id, piece in enumerate(pieces) if piece.kind == NORMAL
        }
        scores = {text: pieces[id].score for text, id in ids.items()}
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("a piece holds a character that is no piece itself")
        histories = [
            (
                [
                    (ids[left], ids[right], score)
                    for left, right, score in _trace_merges(piece.text, scores)
                ]
                if piece.kind == NORMAL
                else [(id, id, -np.inf)]
            )
            for id, piece in enumerate(pieces)
        ]
        pairs = sorted(
            (ids[text[:split]] << 32 | ids[text[split:]], score)
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        return cls(
            lengths_to_offsets(np.array(list(map(len, histories)))),
            *map(np.array, zip(*(state for history in histories for state in history))),
            *map(np.array, zip(*pairs, (2**63 - 1, -np.inf))),
        )

    def reachable(self) -> np.ndarray:
        """Return a mask of the pieces whose text merges into that piece. BPE emits no others."""
        return self.leftmost[self.first_state[1:] - 1] == np.arange(
            len(self.first_state) - 1
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces.

        A segmentation is the BPE encoding if and only if this holds for every adjacent pair. Both
        merge histories are replayed, highest score first and leftmost on ties, stopping early if a
        merge across the boundary takes priority.
        """
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(active):
            keys = self.rightmost[left] << 32 | self.leftmost[right]
            idx = np.searchsorted(self.pairs, keys)
            cross_score = np.where(
                self.pairs[idx] == keys, self.pair_scores[idx], -np.inf
            )
            left_score = self.next_score[left]
            right_score = self.next_score[right]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[active[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate


class PieceModel:
    """A BPE or unigram vocabulary. Pieces are stored as UTF-8, with spaces in place of U+2581."""

    def __init__(
        self, pieces: Sequence[Piece], model_type: int, add_space: bool = True
    ):
        kinds = np.array([piece.kind for piece in pieces])
        if model_type not in (UNIGRAM, BPE) or set(kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are read"
            )
        surfaces = [_surface_bytes(piece) for piece in pieces]
        self.add_space = add_space
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.unknown_id = kinds.tolist().index(UNKNOWN)
        self.merges = Merges.of(pieces) if model_type == BPE else None

        # Fallback piece id for each byte of an out-of-vocabulary character.
        self.fallback = np.full(256, self.unknown_id)
        for id in np.flatnonzero(kinds == BYTE):
            self.fallback[surfaces[id][0]] = id
        is_normal = kinds == NORMAL
        scores = np.array([piece.score for piece in pieces])
        self.scores = np.where(is_normal, scores, scores.min() - 10)
        self.lengths = np.where(is_normal, list(map(len, surfaces)), 1)
        self.is_character = np.array([len(piece.text) == 1 for piece in pieces])

        # Any text that starts with a piece sorts between that piece's lower and upper bounds.
        self.sought = np.flatnonzero(
            is_normal & self.merges.reachable() if self.merges else is_normal
        )
        vocab = [surfaces[id] for id in self.sought]
        width = int(self.lengths.max())
        self.lower_bounds = np.array(vocab, f"S{width}")
        self.upper_bounds = np.array(
            [piece.ljust(width, b"\xff") for piece in vocab], f"S{width}"
        )
        self.inner_byte_pairs = np.zeros(2**16, bool)
        self.inner_byte_pairs[
            [a << 8 | b for piece in vocab for a, b in pairwise(piece)]
        ] = True

    @classmethod
    def from_bytes(cls, data: bytes) -> "PieceModel":
        """Parse a ``.model`` file, rejecting models that normalize their input before matching."""
        # Field numbers come from the published sentencepiece_model.proto.
        fields = list(_fields(data))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        charsmap = normalizer.get(2)
        trims_whitespace = normalizer.get(4, True)
        escapes_whitespace = normalizer.get(5, True)
        whitespace_as_suffix = trainer.get(24)
        if (
            charsmap
            or trims_whitespace
            or not escapes_whitespace
            or whitespace_as_suffix
        ):
            raise ValueError(
                "only models that keep the text as it is, spaces leading, are read"
            )
        pieces = [
            Piece(
                entry[1].decode(),
                *struct.unpack("<f", entry.get(2, bytes(4))),
                entry.get(3, 1),
            )
            for entry in (
                dict(_fields(value)) for number, value in fields if number == 1
            )
        ]
        return cls(pieces, trainer.get(3, UNIGRAM), bool(normalizer.get(3, 1)))


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    surface = {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}.get(piece.kind, piece.text)
    return surface.replace(SPACE_MARK, " ").encode()


def _trace_merges(
    text: str, scores: dict[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first symbol, last symbol and next merge score at each BPE step of ``text``."""
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield symbols[0], symbols[-1], best_score
        if best_score == -np.inf:
            return
        idx = pair_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    pos = 0
    while pos < len(message):
        key, pos = _read_varint(message, pos)
        number, wire_type = divmod(key, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, pos = message[pos], pos + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, pos
