"""Spark session setup for the CLI, and the library's tuning settings.

The library works with any session and leaves its SQL settings unchanged.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.pennant.broadcastBytes"
GROUP_ROWS = "spark.pennant.groupRows"
TASK_ROWS = "spark.pennant.taskRows"
SCAN_BYTES = "spark.pennant.scanBytes"
BUCKET_FEEDS = "spark.pennant.bucketFeeds"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Standings compress about 25:1, so use smaller input partitions than Spark's default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    # Streaming queries keep per-team state, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# Maximum number of small files per scan task, matching the ratio of Spark's default sizes.
_FILES_PER_TASK = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("pennant").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def group_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS, "50000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_scan_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum on-disk bytes per task when scanning the history."""
    return int(spark.conf.get(SCAN_BYTES, str(16 << 20)))


def get_bucket_feeds(spark: SparkSession) -> int:
    """Return the target number of feeds per bucket directory in a new warehouse."""
    return int(spark.conf.get(BUCKET_FEEDS, "2000"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session with the SQL and storage settings of `spark`, capping file splits at `get_scan_bytes`."""
    # Creating a session rebinds `RDD.toDF` to it process-wide, so restore the original.
    original_to_df = RDD.toDF
    scan_session = spark.newSession()
    RDD.toDF = original_to_df
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    limits = {
        "spark.sql.files.maxPartitionBytes": get_scan_bytes(spark),
        "spark.sql.files.openCostInBytes": get_scan_bytes(spark) // _FILES_PER_TASK,
    }
    for name, max_bytes in limits.items():
        scan_session.conf.set(
            name, min(max_bytes, _parse_byte_size(spark.conf.get(name)))
        )
    return scan_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as 4096, 128k or 32MB, to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
