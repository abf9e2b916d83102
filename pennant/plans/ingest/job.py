"""Ingest job: store valid landed payloads as raw snapshots and quarantine the rest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct

from pennant.functions.names import snapshot_name
from pennant.operators.picks import top_row_per_key
from pennant.plans.ingest.documents import validate_payloads
from pennant.schemas import (
    FEED_DAY_KEY,
    PAYLOADS_SCHEMA,
    REQUIRED_COLUMNS,
    SNAPSHOT_KEY,
)
from pennant.session import run_concurrently
from pennant.sources.dataset import repartition_small_scan
from pennant.sources.scratch import pin
from pennant.sources.tables import (
    STORED_IN,
    collect_source_partitions,
    locate_partitions,
)
from pennant.sources.warehouse import Warehouse
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

LANDING_ORDER = ["landed_at", "payload_id"]

_INGESTED_COLUMNS = [*REQUIRED_COLUMNS, "snapshot_date", "season"]


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ingest run.

    Attributes:
        stored_snapshots: Number of daily snapshots inserted or replaced in the raw table.
        failed_feeds: Number of rejected payloads (`failures`) per `feed_id`.
    """

    stored_snapshots: int
    failed_feeds: DataFrame


def read_landed(spark: SparkSession, source: str) -> DataFrame:
    """Read payloads from the Parquet files at `source`, repartitioning as needed to parse on all cores."""
    return repartition_small_scan(
        spark.read.schema(PAYLOADS_SCHEMA).parquet(source), "payload_id"
    )


def ingest_folder(
    spark: SparkSession,
    source: str,
    target: str,
    season: int = DEFAULT_SPEC.season,
    expected_teams: int = DEFAULT_SPEC.expected_teams,
) -> IngestResult:
    """Ingest the payloads landed at `source` into the warehouse at `target`."""
    spec = SnapshotSpec(season=season, expected_teams=expected_teams)
    warehouse = Warehouse.open(
        spark, target, spark.read.schema(PAYLOADS_SCHEMA).parquet(source), spec=spec
    )
    return ingest(warehouse, read_landed(spark, source))


def ingest(warehouse: Warehouse, payloads: DataFrame) -> IngestResult:
    """Validate all payloads, then store the latest accepted one for each feed and day.

    Rejected payloads never overwrite a snapshot or block other payloads. The operation is idempotent.
    """
    return store_judged(warehouse, pin(validate_payloads(payloads, warehouse.spec)))


def store_judged(warehouse: Warehouse, judged: DataFrame) -> IngestResult:
    """Run the write step of `ingest` on payloads that are already validated and checkpointed."""
    rejected = judged.filter(~col("accepted"))
    stored_row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: _store_snapshots(
            warehouse, select_daily_payloads(judged, warehouse.spec)
        ),
        lambda: warehouse.rejected_payloads.replace(
            rejected, on=["feed_id", *LANDING_ORDER]
        ),
    )
    failed_feeds = rejected.groupBy("feed_id").agg(count("*").alias("failures"))
    return IngestResult(stored_row_count // warehouse.spec.expected_teams, failed_feeds)


def select_daily_payloads(
    judged: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, *, first: bool = False
) -> DataFrame:
    """Return the latest (or `first`) accepted payload per feed and day, with its snapshot name and season."""
    accepted = judged.filter("accepted").select(
        *FEED_DAY_KEY, "league_id", *LANDING_ORDER, "rows"
    )
    return top_row_per_key(
        accepted, FEED_DAY_KEY, LANDING_ORDER, least=first
    ).withColumns(
        {
            "snapshot_name": snapshot_name(col("snapshot_date"), spec.prefix),
            "season": lit(spec.season),
        }
    )


def _store_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> int:
    raw, catalog = warehouse.raw, warehouse.catalog
    snapshots = locate_partitions(snapshots, raw, catalog)

    # Replace an existing snapshot only with a payload that landed later, regardless of ingestion order.
    landing_order = struct(*LANDING_ORDER)
    existing = (
        raw.read_partitions_of(snapshots)
        .groupBy(SNAPSHOT_KEY)
        .agg(F.max(landing_order).alias("stored"), collect_source_partitions())
    )
    upserts = snapshots.rows.join(existing, SNAPSHOT_KEY, "left").filter(
        isnull("stored") | (landing_order > col("stored"))
    )
    row_count = raw.upsert(
        upserts.select("*", inline("rows"), lit(None).alias("tied_games")), SNAPSHOT_KEY
    )

    # Update the catalog last, so a load never sees an entry for a snapshot whose rows are not yet written.
    catalog_key = ["feed_id", "table_name"]
    columns = lit(_INGESTED_COLUMNS)
    existing_entries = catalog.read_partitions_of(snapshots).withColumn(
        STORED_IN, array(STORED_IN)
    )
    entries = (
        snapshots.rows.select(SNAPSHOT_KEY)
        .toDF(*catalog_key)
        .join(existing_entries, catalog_key, "left")
    )
    changed = entries.filter(~col("column_names").eqNullSafe(columns))
    catalog.upsert(changed.withColumn("column_names", columns), catalog_key)
    return row_count
