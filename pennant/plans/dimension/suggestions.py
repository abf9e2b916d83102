"""Helpers for keeping the manually maintained code mapping in sync with the team names in the history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower, struct, upper

from pennant.operators.joins import join_lookup
from pennant.operators.nearest import find_nearest_names
from pennant.schemas import FEED_TEAM_KEY
from pennant.sources.scratch import pin


def suggest_mappings(history: DataFrame, codes: DataFrame) -> DataFrame:
    """For each unmapped team, suggest the closest mapped name in its feed by case-insensitive edit distance.

    Ties are broken by ascending name. Feeds without a mapping get no suggestions.
    """
    lowercase_name = lower("team").alias("text")
    teams = history.groupBy(FEED_TEAM_KEY).agg(count("*").alias("history_rows"))
    unmapped = pin(
        teams.join(codes, FEED_TEAM_KEY, "left_anti").select("*", lowercase_name)
    )
    candidates = codes.select(
        "feed_id", lowercase_name, struct("team", "code").alias("choice")
    )
    best_matches = find_nearest_names(unmapped, candidates, "feed_id")
    return join_lookup(unmapped, best_matches, ["feed_id", "text"], "left").select(
        *FEED_TEAM_KEY,
        "history_rows",
        col("choice.team").alias("suggested_team"),
        col("choice.code").alias("suggested_code"),
        col("distance").alias("edit_distance"),
    )


def find_mapping_issues(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Return mapping entries that do not fail the build but are probably wrong, one row per `fault`.

    `shared_code` means several teams in a feed have the same display code. `unused_name` means the name
    never appears in the feed's history, for example because it is misspelled.
    """
    entries = codes.withColumn("team_code", upper("code"))
    duplicate_codes = (
        entries.groupBy("feed_id", "team_code").count().filter(col("count") > 1)
    )
    duplicate_code_entries = join_lookup(
        entries, duplicate_codes, ["feed_id", "team_code"], "left_semi"
    )
    unused_entries = entries.join(
        history.select(FEED_TEAM_KEY).distinct(), FEED_TEAM_KEY, "left_anti"
    )
    issues = duplicate_code_entries.withColumn("fault", lit("shared_code")).unionByName(
        unused_entries.withColumn("fault", lit("unused_name"))
    )
    return issues.select(*FEED_TEAM_KEY, "code", "fault")
