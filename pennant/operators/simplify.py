"""Douglas-Peucker (1973) line simplification, using vertical distance."""

import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    date_from_unix_date,
    inline,
    sort_array,
    struct,
    unix_date,
)

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An integer below this limit multiplied by any date span is exactly representable as a double.
_EXACT_LIMIT = 2**24


def simplify_lines(
    points: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """Simplify each series, keeping the points needed to stay within `tolerance` of all original points.

    A series has at most one point per date, so the date range bounds the size of the collected array.
    """

    @arrow_udf("array<boolean>")
    def compute_keep_mask(days: pa.Array, values: pa.Array) -> pa.Array:
        offsets = days.offsets.to_numpy() - days.offsets[0].as_py()
        keep_mask = douglas_peucker_mask(
            days.flatten().to_numpy(), values.flatten().to_numpy(), offsets, tolerance
        )
        return pa.ListArray.from_arrays(offsets, pa.array(keep_mask))

    point = struct(unix_date(date_col).alias("day"), col(value_col).alias("value"))
    lines = points.groupBy(*series_keys).agg(
        sort_array(collect_list(point)).alias("point")
    )
    with_mask = lines.withColumn(
        "needed", compute_keep_mask("point.day", "point.value")
    )
    simplified = with_mask.select(
        *series_keys, inline(arrays_zip("point", "needed"))
    ).filter("needed")
    return simplified.select(
        *series_keys,
        date_from_unix_date("point.day").alias(date_col),
        col("point.value").alias(value_col)
    )


def douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated lines, where line i is `offsets[i]:offsets[i + 1]`.

    Each pass splits every segment of every line at its farthest point, taking the earliest on ties. Distances
    are scaled by the segment's length before comparison, so rounding from division cannot affect ties.
    """
    numbers = np.append(y, tolerance)
    if not np.all((numbers == np.floor(numbers)) & (np.abs(numbers) < _EXACT_LIMIT)):
        x, y, tolerance = (
            x.astype(object),
            np.array([Fraction(v) for v in y]),
            Fraction(tolerance),
        )
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    while not keep_mask.all():
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.cumsum(keep_mask) - 1
        left = anchors[segment_ids]
        right = anchors[np.minimum(segment_ids + 1, len(anchors) - 1)]
        span = x[right] - x[left]
        scaled_distances = np.abs(
            (y - y[left]) * span - (y[right] - y[left]) * (x - x[left])
        )
        max_distances = np.maximum.reduceat(scaled_distances, anchors)[segment_ids]
        splits = np.flatnonzero(
            ~keep_mask
            & (scaled_distances == max_distances)
            & (scaled_distances > span * tolerance)
        )
        if not splits.size:
            break
        _, first_indices = np.unique(segment_ids[splits], return_index=True)
        keep_mask[splits[first_indices]] = True
    return keep_mask
