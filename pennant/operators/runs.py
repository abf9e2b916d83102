"""Runs of consecutive equal values in ordered series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, lag, struct


def with_run_number(
    df: DataFrame, series_keys: Sequence[str], order_by: str, same: Sequence[str]
) -> DataFrame:
    """Add a `run` column that increments whenever the `same` columns differ from the previous row.

    Each series is sorted in a single task, so aggregate it first, for example to one row per date.
    """
    window = Window.partitionBy(*series_keys).orderBy(order_by)
    value = struct(*same)
    with_start_flag = df.withColumn("run", ~value.eqNullSafe(lag(value).over(window)))
    return with_start_flag.withColumn("run", count_if("run").over(window))
