"""Hash tokens to keys, assign the keys to shards, and serialize them for the shuffle.

Shuffling one row per token would take many times the size of the text, so each task emits one row of parallel
arrays per shard. Keys are uniformly distributed and range-partitioned, so sorting by key also sorts by shard.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennant.llm import arrays

# Key of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN_KEY = 0x5DEECE66D5DEECE6

# Arrays default to int64. The exceptions are shard-local indices, weights and sums of weights.
_ARRAY_DTYPES = dict.fromkeys(["context_at", "word_at", "users", "used"], "<i4")
_ARRAY_DTYPES |= dict.fromkeys(["openings", "parents", "weights"], "<f4")
_ARRAY_DTYPES |= dict.fromkeys(["base", "model"], "<f8")

# Small enough for the arrays of one lookup batch to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 13


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context (previous token) key, its own key, and per-text offsets. All keys are even.

    Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.
    """
    tokens, sizes = [], []
    for chunk in arrays.slice_texts(texts):
        hashes, offsets = arrays.word_hashes(pc.ascii_lower(texts[chunk]))
        tokens.append(
            np.insert((hashes >> 2 << 1).view(np.int64), offsets[1:], _END_TOKEN_KEY)
        )
        sizes.append(np.diff(offsets) + 1)
    tokens = np.concatenate(tokens)
    return np.roll(tokens, 1), tokens, arrays.sizes_to_offsets(np.concatenate(sizes))


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair to a key. Pair keys are always odd."""
    return (arrays.mix64(contexts * 0x5851F42D4C957F2D + words) >> 1 | 1).view(np.int64)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each key."""
    return (keys >> 32) * num_shards >> 31


class KeyIndex:
    """Index of sorted keys by their leading bits. Keys are uniform, so few lookups need a binary search."""

    def __init__(self, keys: np.ndarray):
        self._least, max_key = keys[[0, -1]].tolist() if len(keys) else (0, 0)
        self._shift = max(
            (max_key - self._least).bit_length() - len(keys).bit_length() - 1, 0
        )
        self._firsts = arrays.sizes_to_offsets(
            np.bincount((keys - self._least) >> self._shift)
        ).astype(np.int32)
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of each probe key, or `len(self)` if it is not found."""
        indices = np.empty(len(probes), np.int64)
        for start in range(0, len(probes), _LOOKUP_BATCH_SIZE):
            indices[start : start + _LOOKUP_BATCH_SIZE] = self._find(
                probes[start : start + _LOOKUP_BATCH_SIZE]
            )
        return indices

    def _find(self, probes: np.ndarray) -> np.ndarray:
        indices = self._firsts.take(
            (probes - self._least) >> self._shift, mode="clip"
        ).astype(np.int64)
        indices += self._keys.take(indices) < probes
        unresolved = np.flatnonzero(self._keys.take(indices) < probes)
        indices[unresolved] = np.searchsorted(self._keys, probes[unresolved])
        return np.maximum(indices, (self._keys.take(indices) != probes) * len(self))


def pack(shard_ids: np.ndarray, sender: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack one row per shard with `shard`, `sender` and its slice of each column. `shard_ids` must be sorted."""
    starts = arrays.run_starts(shard_ids)
    encoded = encode(np.append(starts, len(shard_ids)), **columns)
    return pa.record_batch(
        {"shard": shard_ids[starts], "sender": np.full(len(starts), sender), **encoded}
    )


def pack_single_row(shard: int, **columns: np.ndarray) -> pa.Table:
    """Pack a shard's arrays, which may differ in length, into a single row."""
    row = {"shard": [shard], "sender": [shard]}
    for name, values in columns.items():
        row |= encode(np.array([0, len(values)]), **{name: values})
    return pa.table(row)


def packed_schema(*names: str) -> str:
    """Return the DDL schema for packed rows with the given array columns."""
    return ", ".join(
        ["shard long", "sender long", *(f"{name} binary" for name in names)]
    )


def encode(offsets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Split each column at `offsets` and encode each slice as byte planes (all first bytes, all second bytes, ...).

    Spark copies a binary value in one operation but an array element by element, and byte planes compress well.
    High bytes that are zero across the column are omitted; a one-byte header stores the remaining byte width.
    """
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    encoded = {}
    for name, values in columns.items():
        values = np.ascontiguousarray(values, _get_dtype(name))
        width = (
            int(values.view(f"<u{values.itemsize}").max(initial=1)).bit_length() + 7
        ) // 8
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].copy()
        plane_arrays = (
            pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(p)]
            )
            for p in planes
        )
        encoded[name] = pc.binary_join_element_wise(bytes([width]), *plane_arrays, b"")
    return encoded


def unpack(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Decode the named columns, concatenating each column's arrays in sender order."""
    order = np.argsort(rows["sender"].to_numpy(), kind="stable")
    columns = []
    for name in names:
        data, _ = arrays.raw_bytes(_combine_chunks(rows[name]))
        widths = _read_widths(rows[name])
        sizes = lengths(rows, name)
        header_idx = arrays.sizes_to_offsets(widths + 1)[:-1]
        segment_sizes = np.repeat(sizes, widths + 1)
        segment_sizes[header_idx] = 1
        offsets = arrays.sizes_to_offsets(segment_sizes)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        values = np.zeros((sizes.sum(), _get_dtype(name).itemsize), np.uint8)
        for byte in range(widths.max(initial=0)):
            has_byte = widths[order] > byte
            selection = (
                slice(None) if has_byte.all() else np.repeat(has_byte, sizes[order])
            )
            values[:, byte][selection] = arrays.raw_bytes(
                segments.take(header_idx[order[has_byte]] + 1 + byte)
            )[0]
        columns.append(values.view(_get_dtype(name)).ravel())
    return columns


def lengths(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return the number of elements in each row's packed array."""
    return (pc.binary_length(rows[name]).to_numpy() - 1) // _read_widths(rows[name])


def _read_widths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.raw_bytes(_combine_chunks(pc.binary_slice(column, 0, 1)))[0]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _get_dtype(name: str) -> np.dtype:
    return np.dtype(_ARRAY_DTYPES.get(name, "<i8"))
