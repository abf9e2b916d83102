"""Fetch each feed's current standings and write the responses to the landing table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, xxhash64

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.joins import join_lookup
from pennant.plans.ingest.documents import is_fetch_successful
from pennant.schemas import PAYLOADS_SCHEMA
from pennant.sources.tables import Table
from pennant.sources.web import ResponseSource


def standings_url(feeds: DataFrame) -> Column:
    """A feed's `standings_url` if the table has that column, else standings.json in its logo folder."""
    if "standings_url" in feeds.columns:
        return col("standings_url")
    return concat("logo_base", lit("/standings.json"))


def with_endpoints(feeds: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add each feed's `standings_url`, which is null for a feed without an endpoint."""
    return feeds.join(endpoints, "feed_id", "left")


def fetch_standings(
    feeds: DataFrame, source: ResponseSource, landing: str | Table, run_time: datetime
) -> DataFrame:
    """Fetch standings from `source` and append one payload per feed to the `landing` directory or table.

    Failed requests are also written, so that ingest quarantines them and the health monitor counts them.
    URLs are deduplicated before fetching, and a rerun skips feeds already landed for this `run_time`.

    Returns one row per feed with its `http_status`, `payload_bytes` and whether the fetch `succeeded`.
    """
    table = (
        landing
        if isinstance(landing, Table)
        else Table(feeds.sparkSession, landing, PAYLOADS_SCHEMA)
    )
    is_current_run = col("landed_at") == timestamp_ntz_lit(run_time)
    requests = feeds.select("feed_id", "league_id", standings_url(feeds).alias("url"))
    requests = requests.join(
        table.read().filter(is_current_run), "feed_id", "left_anti"
    )
    responses = join_lookup(
        requests, source(requests.select("url").dropna().distinct()), ["url"], "left"
    )
    payload_columns = {
        "payload_id": xxhash64("feed_id", timestamp_ntz_lit(run_time)),
        "snapshot_date": lit(run_time.date()),
        "landed_at": timestamp_ntz_lit(run_time),
        "payload": col("body"),
    }
    table.append(responses.withColumns(payload_columns))
    result_columns = [
        octet_length("payload").cast("long").alias("payload_bytes"),
        is_fetch_successful().alias("succeeded"),
    ]
    landed = table.read().filter(is_current_run)
    return landed.select(
        "feed_id",
        "league_id",
        "snapshot_date",
        "landed_at",
        "http_status",
        *result_columns
    )
