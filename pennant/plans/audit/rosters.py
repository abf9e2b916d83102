"""Detection of added, removed and renamed teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from pennant.operators.joins import join_lookup
from pennant.plans.days import filter_dated_rows
from pennant.schemas import FEED_DAY_KEY, FEED_TEAM_KEY
from pennant.sources.scratch import pin


def detect_roster_changes(history: DataFrame) -> DataFrame:
    """Return the team names added to or removed from a feed between consecutive snapshots."""
    return _detect_changes(_collect_team_dates(history))


def build_rename_chains(history: DataFrame) -> DataFrame:
    """Return one row per feed and team name, with the team's current name and its number of distinct names.

    A rename is inferred when exactly one name is removed and one is added between consecutive snapshots.
    The current name is the most recently seen of the linked names, with ties broken by ascending name.
    """
    team_dates = _collect_team_dates(history)
    names = team_dates.select(
        *FEED_TEAM_KEY,
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date")
    )
    aliases = _group_linked_names(_detect_changes(team_dates)).withColumn(
        "team", explode("linked")
    )
    current_name = min_by("team", struct(-unix_date("last_date"), "team"))
    chains = (
        aliases.join(names, FEED_TEAM_KEY)
        .groupBy("feed_id", "linked")
        .agg(current_name.alias("current_team"))
    )
    rename_mapping = chains.select(
        "feed_id",
        explode("linked").alias("team"),
        "current_team",
        size("linked").alias("name_count"),
    )
    return names.join(rename_mapping, FEED_TEAM_KEY, "left").withColumns(
        {
            "current_team": coalesce("current_team", "team"),
            "name_count": coalesce("name_count", lit(1)).cast("long"),
        }
    )


def _collect_team_dates(history: DataFrame) -> DataFrame:
    """Collect the distinct `dates` per feed and team. Array size is bounded by the number of calendar days."""
    dated_rows = filter_dated_rows(history)
    return pin(
        dated_rows.groupBy(FEED_TEAM_KEY).agg(
            collect_set("snapshot_date").alias("dates")
        )
    )


def _detect_changes(team_dates: DataFrame) -> DataFrame:
    feed_days = team_dates.select("feed_id", explode("dates").alias("day"))
    calendars = feed_days.groupBy("feed_id").agg(
        sort_array(collect_set("day")).alias("calendar")
    )
    # Most names appear on every date of their feed. Skip them, as they cannot have been added or removed.
    candidates = join_lookup(team_dates, calendars, ["feed_id"]).filter(
        size("dates") < size("calendar")
    )

    def build_date_pair(day: Column, index: Column) -> Column:
        return struct(
            day.alias("snapshot_date"),
            get("calendar", index - 1).alias("previous_date"),
        )

    date_pairs = candidates.select(
        *FEED_TEAM_KEY, "dates", inline(transform("calendar", build_date_pair))
    )
    is_present = array_contains("dates", col("snapshot_date"))
    was_present = array_contains("dates", col("previous_date"))
    change_type = when(is_present, "added").otherwise("removed")
    return date_pairs.filter(is_present != was_present).select(
        *FEED_DAY_KEY, "team", "previous_date", change_type.alias("change_type")
    )


def _group_linked_names(changes: DataFrame) -> DataFrame:
    """Return one row per feed and connected component of its rename graph, with the names in `linked`."""
    is_added = col("change_type") == "added"
    rename_candidates = changes.groupBy(FEED_DAY_KEY).agg(
        ((count_if(is_added) == 1) & (count_if(~is_added) == 1)).alias("one_for_one"),
        array(F.min("team"), F.max("team")).alias("link"),
    )
    # A feed has at most one edge per date, so its edges fit in one row regardless of the number of teams.
    edges = (
        rename_candidates.filter("one_for_one")
        .groupBy("feed_id")
        .agg(collect_set("link").alias("links"))
    )

    def merge_components(acc: Column, edge: Column) -> Column:
        overlapping = F.filter(acc, lambda component: arrays_overlap(component, edge))
        disjoint = F.filter(acc, lambda component: ~arrays_overlap(component, edge))
        return concat(disjoint, array(array_union(flatten(overlapping), edge)))

    components = aggregate(
        "links", array().cast("array<array<string>>"), merge_components
    )
    return edges.select("feed_id", explode(components).alias("linked"))
