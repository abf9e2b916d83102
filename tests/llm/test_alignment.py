"""Tests that banded alignment matches the full edit distance computation."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.llm.alignment import within_edit_distance
from tests.llm.texts import edit_distance, edited

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_matches_full_edit_distance_at_every_threshold(first, second):
    distance = edit_distance(first, second)
    for max_edits in range(16):
        assert within_edit_distance(np.array(first), np.array(second), max_edits) == (
            distance <= max_edits
        )


def test_wider_band_finds_match_far_from_main_diagonal():
    rng = random.Random(1)
    shared = rng.choices(range(1000), k=500)
    first = [-1] * 90 + shared
    second = edited(rng, shared, 10, range(1000)) + [-2] * 90
    distance = edit_distance(first, second)
    assert within_edit_distance(np.array(first), np.array(second), distance)
    assert not within_edit_distance(np.array(first), np.array(second), distance - 1)
