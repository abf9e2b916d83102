"""Top-row selection per key, using aggregates rather than windows so that rows are pruned map-side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pennant.operators.joins import join_lookup


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    least: bool = False
) -> DataFrame:
    """Return the greatest (or `least`) row per key according to `order_by`, with nulls sorting lowest.

    The other columns break any remaining ties, so the result never depends on the input row order.
    """
    value_cols = [name for name in df.columns if name not in keys]
    order_cols = {term for term in order_by if isinstance(term, str)}
    sort_key = struct(
        *order_by, *(name for name in value_cols if name not in order_cols)
    )
    top_row = F.min(sort_key) if least else F.max(sort_key)
    return df.groupBy(*keys).agg(*(top_row[name].alias(name) for name in value_cols))


def max_rows_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with the maximum non-null value of `column` per key, including ties and duplicates."""
    maxima = df.groupBy(*keys).agg(F.max(column).alias(column))
    return join_lookup(df, maxima, [*keys, column], "left_semi").select(df.columns)
