"""Write validation results to a warehouse's validation log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.joins import find_missing_keys, join_lookup
from pennant.plans.quality.discovery import list_snapshots
from pennant.plans.quality.verdicts import validate_snapshot_rows
from pennant.schemas import SNAPSHOT_KEY
from pennant.sources.tables import locate_partitions
from pennant.sources.warehouse import Warehouse


def replace_log(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Revalidate all snapshots, replace the log with the results, and return the new log.

    The results are written as a new log version. The report reads the previous one until the run is published.
    """
    snapshots = list_snapshots(warehouse.catalog.read(), warehouse.spec)
    results = validate_snapshot_rows(snapshots, warehouse.raw.read(), warehouse.spec)
    warehouse.log_of(warehouse.log_edition + 1).overwrite(
        results.withColumn("validated_at", timestamp_ntz_lit(run_time))
    )
    return warehouse.log.read()


def append_to_log(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Validate snapshots not yet in the log and append the results; skip the write if there are none.

    Returns the unpublished results for `run_time`, so a retry with the same run time gets the results logged
    by the first attempt and can resume its work.
    """
    snapshots = list_snapshots(warehouse.catalog.read(), warehouse.spec).select(
        SNAPSHOT_KEY
    )
    unvalidated = locate_partitions(
        find_missing_keys(snapshots, warehouse.log.read()), warehouse.raw
    )
    if unvalidated.size:
        raw = join_lookup(
            warehouse.raw.read_partitions_of(unvalidated),
            unvalidated,
            SNAPSHOT_KEY,
            "left_semi",
        )
        results = validate_snapshot_rows(unvalidated.rows, raw, warehouse.spec)
        warehouse.log.append(
            results.withColumn("validated_at", timestamp_ntz_lit(run_time))
        )
    return warehouse.log.read_pending().filter(
        col("validated_at") == timestamp_ntz_lit(run_time)
    )
