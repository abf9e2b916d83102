"""Builders for synthetic test data, with defaults for the columns a test doesn't specify."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pennant import SnapshotSpec, Warehouse, schemas

TWO_TEAM_SPEC = SnapshotSpec(expected_teams=2)
RUN_TIME = datetime(2026, 8, 1, 6)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)

VALID_RECORDS = [("Ants", 3.0, 1.0), ("Bees", 1.0, 3.0)]
REVISED_RECORDS = [("Ants", 4.0, 1.0), ("Cats", 1.0, 4.0)]
INCOMPLETE_RECORDS = [("Ants", 3.0, 1.0)]

STORED_COLUMNS = ["team", "wins", "losses", "win_pct", "snapshot_date", "season"]


def july(day: int) -> date:
    return date(2026, 7, day)


def july_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of July 2026."""
    return datetime(2026, 7, 1) + timedelta(hours=hours)


def make_snapshot_name(day: int) -> str:
    return f"raw_snapshot_202607{day:02d}"


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame via Arrow so that downstream jobs don't need Python workers to read it."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(table, schema)


def make_entry(team: str | None, wins: float, losses: float) -> dict:
    values = {"wins": wins, "losses": losses, "winPercent": wins / (wins + losses)}
    stats = [
        {"name": name, "value": value, "displayValue": str(value)}
        for name, value in values.items()
    ]
    return {"team": {"displayName": team}, "stats": stats}


def make_document(*groups: list) -> str:
    return json.dumps(
        {"children": [{"standings": {"entries": entries}} for entries in groups]}
    )


def make_payload(
    payload_id: int,
    records: list | str | None = VALID_RECORDS,
    day: int = 1,
    **overrides,
) -> dict:
    """Build a payload row for feed 1 from (team, wins, losses) records or raw payload text."""
    text = (
        make_document([make_entry(*record) for record in records])
        if isinstance(records, list)
        else records
    )
    row = {
        "payload_id": payload_id,
        "league_id": 1,
        "feed_id": 1,
        "snapshot_date": july(day),
    }
    return {
        **row,
        "landed_at": july_hour(payload_id),
        "http_status": 200,
        "payload": text,
        **overrides,
    }


def make_history_row(
    team: str | None, wins: float, losses: float, day: int | None = 1, **overrides
) -> dict:
    row = {
        "feed_id": 1,
        "league_id": 1,
        "team": team,
        "wins": float(wins),
        "losses": float(losses),
    }
    dates = {
        "snapshot_date": day and july(day),
        "season": 2026,
        "ingested_at": july_hour(24 * (day or 1)),
    }
    return {
        **row,
        "win_pct": wins / (wins + losses) if wins + losses else 0.0,
        **dates,
        **overrides,
    }


def build_raw_rows(snapshot_name: str, records: list, feed_id: int = 1) -> list[dict]:
    return [
        make_history_row(*record, feed_id=feed_id, snapshot_name=snapshot_name)
        for record in records
    ]


def write_raw_snapshots(
    warehouse: Warehouse, snapshots: dict[tuple[int, str], list]
) -> None:
    """Write {(feed_id, name): records} to the raw table and catalog, bypassing ingest validation."""
    rows = [
        row
        for (feed_id, name), records in snapshots.items()
        for row in build_raw_rows(name, records, feed_id)
    ]
    warehouse.raw.replace(
        make_df(warehouse.spark, warehouse.raw.schema, rows), on=schemas.SNAPSHOT_KEY
    )
    catalog_rows = [
        {"feed_id": key[0], "table_name": key[1], "column_names": STORED_COLUMNS}
        for key in snapshots
    ]
    warehouse.catalog.replace(
        make_df(warehouse.spark, schemas.CATALOG_SCHEMA, catalog_rows),
        on=["feed_id", "table_name"],
    )


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))
