"""Detect revisions between payloads delivered for the same feed and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    explode,
    get,
    struct,
    when,
)

from pennant.plans.ingest.job import LANDING_ORDER
from pennant.schemas import FEED_DAY_KEY, MEASURE_COLUMNS


def find_revised_teams(validated: DataFrame) -> DataFrame:
    """Return the teams that differ between a day's first and last accepted payloads, with measure deltas.

    The history keeps the first and the raw table the last, so these are the rows that a merge would correct.
    """
    payload = struct(*LANDING_ORDER, "rows")
    first_last_aggs = F.min(payload).alias("first"), F.max(payload).alias("last")
    daily_payloads = (
        validated.filter("accepted").groupBy(FEED_DAY_KEY).agg(*first_last_aggs)
    )
    teams = daily_payloads.filter(col("first.rows") != col("last.rows")).withColumn(
        "team", explode(array_union("first.rows.team", "last.rows.team"))
    )

    def get_team_row(version: str) -> Column:
        return get(
            f"{version}.rows",
            array_position(f"{version}.rows.team", col("team")).cast("int") - 1,
        )

    old = get_team_row("first")
    new = get_team_row("last")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return teams.filter(~old.eqNullSafe(new)).select(
        *FEED_DAY_KEY,
        "team",
        change_type.alias("change_type"),
        col("first.payload_id").alias("first_payload_id"),
        col("last.payload_id").alias("last_payload_id"),
        *((new[name] - old[name]).alias(f"{name}_change") for name in MEASURE_COLUMNS),
    )
