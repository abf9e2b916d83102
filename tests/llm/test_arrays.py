"""Tests for word hashing, array packing round trips, stable sorting and key lookups."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.llm.arrays import mix64, stable_argsort, word_hashes
from pennant.llm.shards import KeyIndex, lengths, pack, unpack, pack_single_row

TEXT_FRAGMENTS = [
    "a",
    "é",
    "\0",
    "12345678",
    "87654321",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized_texts = [text.encode().split() for text in texts]
    words = [word for tokens in tokenized_texts for word in tokens]
    assert np.diff(offsets).tolist() == list(map(len, tokenized_texts))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_unpack_orders_arrays_by_sender():
    keys = np.array([-(2**63), 7, 2**63 - 1])
    weights = np.array([0.5, -2.0, 8.0])
    batches = [
        pack(np.array([0, 0, 4]), sender, keys=keys // sender, weights=weights * sender)
        for sender in (2, 1)
    ]
    unpacked_keys, unpacked_weights = unpack(
        pa.Table.from_batches(batches), "keys", "weights"
    )
    assert unpacked_keys.tolist() == [
        *keys,
        *keys // 2,
    ] and unpacked_weights.tolist() == [*weights, *weights * 2]


def test_small_integers_are_packed_without_high_bytes():
    counts = np.arange(1000)
    row = pack_single_row(0, counts=counts)
    assert len(row["counts"][0].as_py()) <= 2 * len(counts) + 1
    assert unpack(row, "counts")[0].tolist() == counts.tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1)), min_size=1
    )
)
def test_unpack_handles_mixed_integer_widths(parts):
    rows = pa.concat_tables(
        pack_single_row(sender, counts=np.array(part, np.int64))
        for sender, part in enumerate(parts)
    )
    assert lengths(rows, "counts").tolist() == list(map(len, parts))
    assert unpack(rows[::-1], "counts")[0].tolist() == [
        count for part in parts for count in part
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 62))
def test_argsort_is_stable_with_and_without_unused_high_bits(numbers, shift_bits):
    values = np.array(numbers, np.int64) >> shift_bits
    assert stable_argsort(values).tolist() == sorted(
        range(len(values)), key=values.item
    )


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 50)
        | st.integers(2**63 - 50, 2**63 - 1)
        | st.integers(0, 2**63 - 1)
    )
)
def test_key_index_handles_skewed_keys(probes):
    keys = sorted(set(probes[1::2]))
    positions = KeyIndex(np.array(keys, np.int64)).find(np.array(probes, np.int64))
    assert positions.tolist() == [
        keys.index(probe) if probe in keys else len(keys) for probe in probes
    ]


def test_key_index_handles_bulk_lookups():
    probes = (mix64(np.arange(50_000)) >> 1).view(np.int64)
    keys = np.sort(probes[::2])
    positions = KeyIndex(keys).find(probes)
    assert (keys[positions[::2]] == probes[::2]).all() and (
        positions[1::2] == len(keys)
    ).all()
