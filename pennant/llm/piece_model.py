"""Load a SentencePiece model into sorted lookup tables for batched Viterbi search."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from pennant.llm import arrays

SPACE_MARK = "▁"
KEY_FACTOR = np.uint64(0xD1342543DE82EF95)

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _DUMMY_PREFIX = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# SentencePiece's decoded text for the unknown piece, and its penalty relative to the lowest piece score.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece unigram or BPE model.

    `keys` and the fields after it have one entry per piece, sorted by key. Two sentinel entries follow:
    one for an unknown character, and a final one (index -1) for no matching piece.

    Attributes:
        surfaces: Decoded bytes, indexed by token id.
        byte_ids: Token id of each byte; empty if the model has no byte fallback.
        merge_scores: Scores of the BPE merges that build each piece, in order; None for unigram models.
        first_parts: Leftmost part of each piece before each merge and after the last one.
        last_parts: Rightmost part of each piece at the same steps.
    """

    file: bytes
    dummy_prefix: bool
    surfaces: pa.Array
    byte_ids: np.ndarray
    texts: pa.Array
    keys: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray
    merge_scores: np.ndarray | None = None
    first_parts: np.ndarray | None = None
    last_parts: np.ndarray | None = None

    @property
    def unknown(self) -> int:
        """The index of the entry for an unknown character."""
        return len(self.keys) - 2

    @classmethod
    def read(cls, path: Path | str) -> "PieceModel":
        """Read a `.model` file."""
        model_bytes = Path(path).read_bytes()
        messages = [
            (field_number, dict(_fields(payload)))
            for field_number, payload in _fields(model_bytes)
        ]
        pieces = [
            message for field_number, message in messages if field_number == _PIECES
        ]
        specs = dict(messages)
        names = [piece[_TEXT].decode() for piece in pieces]
        kinds = [p.get(_KIND, _NORMAL) for p in pieces]
        model_type = specs.get(_TRAINER, {}).get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                f"{path} is not a unigram or BPE model without user-defined or unused pieces."
            )

        ids = {
            name: token_id
            for token_id, name in enumerate(names)
            if kinds[token_id] == _NORMAL
        }
        scores = {
            name: struct.unpack("<f", pieces[ids[name]].get(_SCORE, bytes(4)))[0]
            for name in ids
        }
        merge_histories = (
            {name: _trace_merges(name, scores) for name in ids}
            if model_type == _BPE
            else {}
        )
        reachable_pieces = [
            name
            for name in ids
            if not merge_histories or merge_histories[name][-1][1] == name
        ]
        keys = _keys(pa.array(reachable_pieces))
        texts = [reachable_pieces[i] for i in np.argsort(keys)]
        return cls(
            model_bytes,
            bool(specs.get(_NORMALISER, {}).get(_DUMMY_PREFIX, True)),
            pa.array(map(_surface_bytes, names, kinds)),
            np.flatnonzero(np.array(kinds) == _BYTE),
            pa.array(texts),
            np.append(np.sort(keys), np.ones(2, np.uint64)),
            np.array([*map(ids.get, texts), kinds.index(_UNKNOWN), -1], np.int32),
            np.array([*map(len, texts), 1, 0]),
            np.array(
                [
                    *map(scores.get, texts),
                    min(scores.values()) - _UNKNOWN_PENALTY,
                    -np.inf,
                ],
                np.float32,
            ),
            *(_build_merge_tables(texts, merge_histories) if merge_histories else ()),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]


def _surface_bytes(name: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(name[1:-1], 16)])
    return (
        {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}
        .get(kind, name.replace(SPACE_MARK, " "))
        .encode()
    )


def _keys(texts: pa.Array) -> np.ndarray:
    """Compute a polynomial hash of each text, so a concatenation's key can be derived from its parts' keys."""
    characters, offsets = arrays.code_points(texts)
    exponents = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(characters)) - 1
    )
    return np.add.reduceat(
        arrays.mix64(characters) * KEY_FACTOR ** exponents.astype(np.uint64),
        offsets[:-1],
    )


def _trace_merges(text: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Run BPE on a piece's text, recording (merge score, first part, last part) before each merge.

    The last entry holds the final state, with a score of -inf.
    """
    parts, history = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((best_score, parts[0], parts[-1]))
        if best_score == -np.inf:
            return history
        i = pair_scores.index(best_score)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _build_merge_tables(
    texts: list[str], histories: dict[str, list]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    index_by_text = {text: i for i, text in enumerate(texts)}
    shape = (len(texts) + 2, max(map(len, texts)))
    merge_scores = np.full(shape, -np.inf, np.float32)
    first_parts, last_parts = np.full((2, *shape), len(texts), np.int32)
    for i, text in enumerate(texts):
        for step, (score, first, last) in enumerate(histories[text]):
            merge_scores[i, step] = score
            first_parts[i, step], last_parts[i, step] = (
                index_by_text[first],
                index_by_text[last],
            )
    return merge_scores, first_parts, last_parts
