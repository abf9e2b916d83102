"""Banded alignment: compute edit distances using only the diagonals reachable within a maximum distance."""

import numpy as np


def align_banded(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align a batch of patterns to their regions and return the minimum edit distances and end offsets.

    `lengths` gives the unpadded length of each row of `patterns`. `regions` has (band width - 1) more
    columns than `patterns`. An alignment may start and end on any diagonal in the band.
    """
    band_width = regions.shape[1] - patterns.shape[1] + 1
    diagonals = np.arange(band_width, dtype=np.int32)
    distances = np.zeros((len(patterns), band_width), np.int32)
    for row in range(lengths.max(initial=0)):
        next_distances = distances + (
            regions[:, row : row + band_width] != patterns[:, row, None]
        )
        np.minimum(
            next_distances[:, :-1], distances[:, 1:] + 1, out=next_distances[:, :-1]
        )
        next_distances = (
            np.minimum.accumulate(next_distances - diagonals, axis=1) + diagonals
        )
        distances = np.where(row < lengths[:, None], next_distances, distances)
    return distances.min(axis=1), distances.argmin(axis=1) + lengths


def within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_distance`.

    Narrow bands are tried first, so for similar sequences the cost scales with the actual distance.
    """
    first, second = sorted((first, second), key=len, reverse=True)
    length_diff = len(first) - len(second)
    if length_diff > max_distance:
        return False
    first = first.tolist()
    second = second.tolist()
    band_limit = length_diff + 128
    while _banded_distance(first, second, min(band_limit, max_distance)) > max_distance:
        if band_limit >= max_distance:
            return False
        band_limit *= 8
    return True


def _banded_distance(longer: list[int], shorter: list[int], band_limit: int) -> int:
    """Return the exact edit distance if it is at most `band_limit`, otherwise an upper bound.

    `longer` indexes the matrix rows and must be at least as long as `shorter`. Each column's band is stored
    as bit vectors of deltas between adjacent cells and shifts down one row per column. See Hyyrö,
    "A bit-vector algorithm for computing Levenshtein and Damerau edit distances". As in the paper, `vp`/`vn`
    and `hp`/`hn` mark positive/negative vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    length_diff = len(longer) - len(shorter)
    upper_width = (band_limit - length_diff) // 2
    lower_width = upper_width + length_diff
    bottom_row_bit = 1 << (upper_width + lower_width)
    final_diagonal_bit = 1 << (upper_width + length_diff)
    band_mask = 2 * bottom_row_bit - 1

    # Map each symbol to its bitmask of matching band rows and the column where that mask was last updated.
    match_masks: dict[int, tuple[int, int]] = {}
    vp = band_mask >> upper_width << upper_width
    vn = (1 << upper_width) - 1
    distance = length_diff
    for column in range(-lower_width, len(shorter)):
        if column + lower_width < len(longer):
            next_symbol = longer[column + lower_width]
            mask, last_column = match_masks.get(next_symbol, (0, column))
            match_masks[next_symbol] = (
                mask >> (column - last_column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = match_masks.get(shorter[column], (0, column))
        matches = mask >> (column - last_column)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        hp, hn = vn | (band_mask ^ (d0 | vp)), d0 & vp
        vp = hn | (band_mask ^ (d0 >> 1 | hp))
        vn = d0 >> 1 & hp
        distance += not d0 & final_diagonal_bit
    return distance
