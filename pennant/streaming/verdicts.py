"""Streaming validation of snapshots whose rows arrive across multiple micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from pennant.operators.joins import join_lookup
from pennant.plans.quality.verdicts import validate_counts, team_counts
from pennant.schemas import RAW_SCHEMA, SNAPSHOT_KEY, VALIDATION_RESULTS_SCHEMA
from pennant.sources.tables import Partition, partition_by_date, locate_partitions
from pennant.sources.warehouse import Warehouse
from pennant.streaming.job import StreamJob

_COUNTS_SCHEMA = """
    feed_id bigint, snapshot_name string, team string, total_rows bigint, null_issues bigint, batch_id bigint"""


def verdict_stream(warehouse: Warehouse) -> StreamJob:
    """Maintain `live_verdicts` for every non-empty snapshot. A late row can change a PASS to a FAIL.

    An exact distinct team count must retain every name indefinitely, which would make Spark's state as large
    as the data. Per-team counts are stored in a table instead, partitioned by batch ID so that a replay
    overwrites them. Each batch reads only the affected dates and buckets and revalidates its snapshots.
    """
    spec = warehouse.spec
    date_partition = warehouse.by_name_date
    counts_table = warehouse.table(
        "snapshot_counts",
        _COUNTS_SCHEMA,
        date_partition,
        warehouse.by_feed,
        Partition("batch_id", "bigint"),
    )
    week_partition = partition_by_date(
        "name_week", trunc(date_partition.derived, "week")
    )
    results_table = warehouse.table(
        "live_verdicts", VALIDATION_RESULTS_SCHEMA, week_partition, warehouse.by_feed
    )

    def filter_snapshot_rows(df: DataFrame) -> DataFrame:
        return df.filter(col("snapshot_name").startswith(spec.prefix))

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.overwrite_partitions(
            team_counts(batch_df).withColumn("batch_id", lit(batch_id))
        )
        affected_keys = locate_partitions(
            batch_df.select(SNAPSHOT_KEY).distinct(), counts_table, results_table
        )
        counts_df = join_lookup(
            counts_table.read_partitions_of(affected_keys),
            affected_keys,
            SNAPSHOT_KEY,
            "left_semi",
        )
        sum_aggs = (F.sum(name).alias(name) for name in ("total_rows", "null_issues"))
        results_df = validate_counts(
            affected_keys.rows,
            counts_df.groupBy(*SNAPSHOT_KEY, "team").agg(*sum_aggs),
            spec,
        )
        results_table.replace(results_df, SNAPSHOT_KEY, keys=affected_keys)

    return StreamJob(
        RAW_SCHEMA, filter_snapshot_rows, "append", validate_batch, results_table
    )
