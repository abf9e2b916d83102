"""Arrow batches as NumPy arrays: the helpers that the tasks of several operators share."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

# Tasks work on about this much text at a time, which bounds their memory and suits the processor's caches.
SLICE_BYTES = 1 << 18


def text_or_empty(text: Column | str) -> Column:
    """The text as valid UTF-8; null is empty."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column with one value per text, which `function` computes for a slice of whole texts at a time."""

    @arrow_udf(result)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in slice_texts(texts, slice_bytes)]
        )

    return per_text(text_or_empty(text))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items, each no larger than `limit` plus its last item."""
    filled = sizes_to_offsets(sizes)[:-1] // limit
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(sizes)]
    return map(slice, cuts, cuts[1:])


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of texts with about `limit` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several items starts if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The item that each position falls in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is several times faster than the hash table of `np.unique`."""
    values = np.sort(values)
    return values[run_starts(values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers. Sorting them with their places in spare bits beats `np.argsort`."""
    bits = len(values).bit_length()
    if values.max(initial=0) >> (63 - bits):
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


def find(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The index of each probe in the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(probes.shape, -1)
    index = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return np.where(keys[index] == probes, index, -1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values, cut into one list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread unsigned 64-bit ones, one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts end to end, and their offsets."""
    characters = np.frombuffer(
        str(raw_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return characters, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def gram_hashes(characters: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to `longest`, a 32-bit hash of the characters from every position on.

    The high bits are the well-mixed ones.
    """
    hashes = np.ones(len(characters), np.uint32)
    for skipped in range(longest):
        following = characters[skipped:]
        hashes = (hashes[: len(following)] + following) * np.uint32(0x9E3779B1)
        yield hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the texts' offsets. ASCII white space parts words."""
    data, offsets = raw_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[: len(data)])
    sizes = np.flatnonzero(in_word & ~continues[1 : len(data) + 1]) + 1 - starts

    # Words are read eight bytes at a time, each such chunk hashed with the number of bytes from it on.
    eight_bytes = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def chunk_hashes(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(eight_bytes[places] << 8 * (8 - np.minimum(remaining, 8))) + remaining
        )

    hashes = chunk_hashes(starts, sizes)
    long = np.flatnonzero(sizes > 8)
    chunks = (sizes[long] - 1) // 8
    words = np.repeat(long, chunks)
    skipped = 8 * concat_ranges(np.ones_like(chunks), chunks)
    np.add.at(
        hashes, words, chunk_hashes(starts[words] + skipped, sizes[words] - skipped)
    )
    return hashes, np.searchsorted(starts, offsets)
