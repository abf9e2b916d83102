"""Discover each feed's snapshot tables in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from pennant.functions.names import parse_name_date, trailing_date
from pennant.operators.ranking import Ranking
from pennant.schemas import SNAPSHOT_KEY
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

NAME_ORDER = Ranking(group=["feed_id"], by="snapshot_name", member=SNAPSHOT_KEY)


def list_snapshots(catalog: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Return (feed_id, snapshot_name, column_names) for tables whose name starts with the snapshot prefix."""
    snapshots = catalog.filter(col("table_name").startswith(spec.prefix))
    return snapshots.select(
        "feed_id", col("table_name").alias("snapshot_name"), "column_names"
    )


def with_name_date(
    snapshots: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add `snapshot_date` parsed from the snapshot name, dropping rows where it can't be parsed."""
    dated = snapshots.withColumn(
        "snapshot_date", parse_name_date(col("snapshot_name"), spec.prefix)
    )
    return dated.dropna(subset="snapshot_date")


def filter_unvalidated(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Return the snapshots with no entry in the validation log."""
    return snapshots.join(
        log.select(SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"
    )


def describe_snapshots(
    catalog: DataFrame, log: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each snapshot's rank by name within its feed, its parsed date and whether it is unvalidated."""
    name = col("snapshot_name")
    ranked = NAME_ORDER.apply(list_snapshots(catalog, spec).select(SNAPSHOT_KEY))
    logged_keys = log.select(SNAPSHOT_KEY).distinct().withColumn("logged", lit(True))
    return ranked.join(logged_keys, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        col("rank").alias("name_position"),
        trailing_date(name).alias("snapshot_date"),
        parse_name_date(name, spec.prefix).isNotNull().alias("well_named"),
        isnull("logged").alias("is_new"),
    )
