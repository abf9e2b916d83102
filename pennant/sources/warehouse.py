"""The warehouse tables maintained by the daily jobs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit, translate

from pennant import schemas
from pennant.functions.names import parse_name_date, snapshot_name
from pennant.functions.times import timestamp_ntz_lit
from pennant.session import get_bucket_feeds
from pennant.sources.dataset import table_path
from pennant.sources.paths import find_last_glob_match, to_sql_literal
from pennant.sources.releases import EDITION, Release
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import (
    Partition,
    Table,
    partition_by_bucket,
    partition_by_date,
)
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

_STORED_RAW_SCHEMA = f"{schemas.RAW_SCHEMA}, payload_id bigint, landed_at timestamp_ntz"


@dataclass(frozen=True)
class Warehouse:
    """One directory per table under `root`, named so that a Parquet warehouse can also be read as a dataset.

    Attributes:
        buckets: The number of feed hash buckets per day. Replacing one feed's data for a day rewrites one
            bucket. The count is fixed after the first write; `open` detects or chooses it.
        archives: Existing read-only Parquet files that provide each table's initial data, keyed by table name.
        format: The file format of the tables, such as parquet or orc.
        namespace: If set, the database in the session catalog where the tables can be queried by name.
    """

    spark: SparkSession
    root: str
    spec: SnapshotSpec = DEFAULT_SPEC
    buckets: int = 1
    archives: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    namespace: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, feeds: DataFrame | None = None, **options
    ) -> "Warehouse":
        """Open the warehouse at `root`, reusing its bucket count or, if it is new, deriving one from `feeds`.

        `feeds` is any DataFrame with a `feed_id` column. Each bucket holds about `spark.pennant.bucketFeeds`
        feeds, so bucket size stays roughly constant however many feeds the warehouse is created for.
        """
        bucket_path = find_last_glob_match(
            spark, f"{root}/*/bucket_of_*"
        ) or find_last_glob_match(spark, f"{root}/*/*/bucket_of_*")
        if bucket_path:
            num_buckets = int(bucket_path.rpartition("_")[2].partition("=")[0])
        else:
            feed_count = (
                0
                if feeds is None
                else feeds.agg(approx_count_distinct("feed_id")).first()[0]
            )
            num_buckets = max(1, math.ceil(feed_count / get_bucket_feeds(spark)))
        return cls(spark, root, buckets=num_buckets, **options)

    def table(
        self, name: str, schema: str, *partitions: Partition, release: int | None = None
    ) -> Table:
        """Return the table called `name` in this warehouse."""
        path = table_path(self.root, name, self.format)
        return Table(
            self.spark,
            path,
            schema,
            partitions,
            self.archives.get(name),
            self.format,
            release,
        )

    def register(self, name: str, table: Table) -> None:
        """Register `table` as `name` in the warehouse's namespace, if it has one."""
        if self.namespace:
            location = to_sql_literal(f"{self.root}/_namespace")
            statement = (
                f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}"
            )
            self.spark.sql(statement, {"name": self.namespace})
            table.register(f"{self.namespace}.{name}")

    @property
    def by_feed(self) -> Partition:
        """The partition column that buckets rows by `feed_id`."""
        return partition_by_bucket("feed_id", self.buckets)

    @property
    def last_release(self) -> Release:
        """The latest published release, which the report reads."""
        return Release.last(self.spark, self.root)

    @property
    def raw(self) -> Table:
        """The rows of every stored snapshot, with their source payload where known."""
        return self.table(
            "raw_snapshots",
            _STORED_RAW_SCHEMA,
            self.by_name_date,
            self.by_feed,
            release=0,
        )

    @property
    def raw_archive(self) -> Table:
        """The rows of snapshots archived from the raw table."""
        return self.table(
            "archived_snapshots",
            _STORED_RAW_SCHEMA,
            self.by_name_date,
            self.by_feed,
            release=0,
        )

    @property
    def by_name_date(self) -> Partition:
        """The partition column for the date parsed from the snapshot name."""
        name_col = col("snapshot_name")
        prefix = self.spec.prefix

        def build_pushdown_filter(dates: list[Column]) -> Column:
            return name_col.isin([snapshot_name(date, prefix) for date in dates])

        return Partition(
            "name_date",
            "date",
            parse_name_date(name_col, prefix),
            build_pushdown_filter,
        )

    @property
    def catalog(self) -> Table:
        """Each feed's tables and their columns. Empty snapshots are recorded only here."""
        return self.table(
            "snapshot_catalog", schemas.CATALOG_SCHEMA, self.by_feed, release=0
        )

    @property
    def log(self) -> Table:
        """The snapshot validation results, which incremental loads also use to track processed snapshots."""
        return self.log_of(self.log_edition)

    @property
    def log_edition(self) -> int:
        """The number of times the log has been replaced. An edition counts once its first write has succeeded."""
        log_dir = table_path(self.root, "validation_log", self.format)
        success_marker = find_last_glob_match(
            self.spark, f"{log_dir}/{EDITION}=*/_SUCCESS"
        )
        return (
            int(success_marker.split("/")[-2].partition("=")[2])
            if success_marker
            else 0
        )

    def log_of(self, edition: int) -> Table:
        """Return the given edition of the validation log. Only the first edition includes the archive."""
        log = self.table(
            "validation_log", schemas.LOG_SCHEMA, release=self.last_release.number + 1
        )
        return replace(
            log.own() if edition else log, path=f"{log.path}/{EDITION}={edition:06d}"
        )

    @property
    def history(self) -> Table:
        """The loaded standings, both published and pending."""
        schema = f"{schemas.HISTORY_SCHEMA}, payload_id bigint"
        partitions = (partition_by_date("snapshot_date"), self.by_feed)
        return self.table(
            "standings_history",
            schema,
            *partitions,
            release=self.last_release.number + 1,
        )

    @property
    def landing(self) -> Table:
        """The payloads fetched by the daily runs."""
        return self.table(
            "standings_payloads",
            schemas.PAYLOADS_SCHEMA,
            partition_by_date("snapshot_date"),
        )

    @property
    def rejected_payloads(self) -> Table:
        """The full payloads rejected during ingestion, with all their rule violations."""
        violations_ddl = "violations array<struct<rule: string, observed: bigint, blocking: boolean>>"
        landed_on = partition_by_date("landed_on", col("landed_at").cast("date"))
        return self.table(
            "rejected_payloads",
            f"{schemas.PAYLOADS_SCHEMA}, {violations_ddl}",
            landed_on,
            self.by_feed,
        )

    @property
    def failures(self) -> Table:
        """The number of failed payloads or snapshots per run, step and feed."""
        schema = "run_time timestamp_ntz, step string, feed_id bigint, failures bigint"
        by_run = Partition(
            "run",
            "string",
            translate(col("run_time").cast("string"), " :", "T"),
            per_write=True,
        )
        return self.table(
            "run_failures", schema, by_run, Partition("step", "string", per_write=True)
        )

    def record_failures(
        self, failed_feeds: DataFrame, step: str, run_time: datetime
    ) -> None:
        """Write a step's (feed_id, failures) rows for troubleshooting the run."""
        failures_df = failed_feeds.withColumns(
            {"run_time": timestamp_ntz_lit(run_time), "step": lit(step)}
        )
        self.failures.overwrite_partitions(failures_df)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *archived_tables: str,
    feeds: DataFrame | None = None,
    named: bool = False,
) -> Warehouse:
    """Create a warehouse sized for `feeds` in the shared scratch directory.

    Each of `archived_tables` uses the matching table in `data_dir` as its archive. If `named` is true, the
    warehouse gets a new namespace.
    """
    archives = {name: table_path(data_dir, name) for name in archived_tables}
    root = scratch_folder(spark, "warehouse")
    namespace = root.rpartition("/")[2].replace("-", "_") if named else None
    return Warehouse.open(spark, root, feeds, archives=archives, namespace=namespace)
