"""Detection of hot keys, which have too many rows for one task, and skew-aware plan selection.

Sampling the key columns is far cheaper than the shuffle it can avoid. The sample only chooses between plans
that give the same result, and the more rows a key has, the more likely it is to be detected.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    octet_length,
    size,
    struct,
)

from pennant.session import get_broadcast_bytes, group_rows, get_task_rows
from pennant.sources.scratch import checkpoint_with_metrics

# Expected number of sampled rows for a key that fills exactly one task.
SAMPLES_PER_TASK = 32

_ROW_OVERHEAD_BYTES = 32

Job = Callable[[DataFrame], DataFrame]


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size in bytes of a row with these columns."""
    return (
        octet_length(struct(*columns).cast("string")).cast("long")
        + _ROW_OVERHEAD_BYTES
        + 8 * len(columns)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are too large for one task, with the estimated number of `tasks` each needs."""
    return (
        _sample_keys(rows, keys)
        .withColumn("tasks", ceil("tasks"))
        .filter(col("tasks") > 1)
    )


def estimate_count_and_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the estimated row count and whether any key is hot."""
    total_tasks, max_tasks = (
        _sample_keys(rows, keys).agg(F.sum("tasks"), F.max("tasks")).first()
    )
    return int((total_tasks or 0) * group_rows(rows.sparkSession)), (max_tasks or 0) > 1


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed for `spark.pennant.taskRows` rows each, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(row_count / get_task_rows(spark) / num_cores))


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[Column | str],
    row_count: int,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Hash-partition by `keys`, or range-partition if `in_order`, with a partition count based on `row_count`.

    Spark sizes partitions by compressed bytes and caps their number, which leaves millions of rows in each.
    """
    spark = rows.sparkSession
    repartition = rows.repartitionByRange if in_order else rows.repartition
    return (
        repartition(estimate_task_count(spark, row_count), *keys)
        if row_count > get_task_rows(spark)
        else repartition(*keys)
    )


def repartition_large_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan by all columns if its partitions are too large to sort; otherwise return it unchanged."""
    row_count = scan.count()
    is_within_limit = (
        row_count <= get_task_rows(scan.sparkSession) * scan.rdd.getNumPartitions()
    )
    return (
        scan
        if is_within_limit
        else repartition_by_row_count(scan, scan.columns, row_count)
    )


def gather(
    rows: DataFrame,
    keys: Sequence[str],
    job: Job | None = None,
    hot_job: Job | None = None,
    *,
    in_order: bool = False,
    regroup: bool = False,
) -> DataFrame:
    """Repartition by `keys` and run `job`, so that its finer-grained aggregations and windows share one shuffle.

    The job must process each key independently. Rows with hot keys skip the repartition and are passed to
    `hot_job` (by default `job`), whose first aggregation reduces them map-side. If there are too many hot keys
    to broadcast, all rows go to `hot_job`. Set `regroup`, for a job that outputs few rows per key, to get a
    result partitioned by `keys` whether or not any key is hot.

    Without a job, return the repartitioned rows, or the input unchanged if any key is hot.
    """
    row_count, has_hot_keys = estimate_count_and_skew(rows, keys)
    if not has_hot_keys:
        repartitioned = repartition_by_row_count(
            rows, keys, row_count, in_order=in_order
        )
        return job(repartitioned) if job else repartitioned
    if job is None:
        return rows
    hot_job = hot_job or job
    key_aliases = [f"_hot_{key}" for key in keys]
    hot_keys, size_bytes = checkpoint_with_metrics(
        find_hot_keys(rows, keys).select(*keys).toDF(*key_aliases),
        F.sum(estimate_row_bytes(key_aliases)),
    )
    if (size_bytes or 0) > get_broadcast_bytes(rows.sparkSession):
        result = hot_job(rows)
    else:
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, key_aliases)
        ]
        regular_df, hot_df = (
            rows.join(hot_keys.hint("broadcast"), join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        result = job(
            repartition_by_row_count(regular_df, keys, row_count, in_order=in_order)
        ).unionByName(hot_job(hot_df))
    return (
        repartition_by_row_count(result, keys, row_count, in_order=in_order)
        if regroup
        else result
    )


def adaptive_count_distinct(
    rows: DataFrame, keys: Sequence[str], column: str
) -> Column:
    """Return an aggregate for `rows.groupBy(keys)` that counts the distinct non-null values of `column` exactly.

    If every group is small, its values are shuffled as a set, which is over twice as fast as shuffling them
    individually. If any key is hot, the count is distributed across many tasks instead.
    """
    if find_hot_keys(rows, keys).isEmpty():
        return size(collect_set(column)).cast("long")
    return count_distinct(column)


def _sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the keys and estimate the fractional number of `tasks` that each key's rows would fill."""
    max_group_rows = group_rows(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_TASK / max_group_rows)
    sample = rows.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(
        (count("*") / (fraction * max_group_rows)).alias("tasks")
    )
