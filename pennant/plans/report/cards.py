"""The report's cards: team counts, leaders and freshness.

Rows are pre-aggregated to one record per team, and every card is an aggregate of those records. This takes
one scan and no join, regardless of the number of cards on a page or the size of a league.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    max_by,
    size,
    struct,
)

from pennant.operators.joins import join_lookup
from pennant.operators.picks import max_rows_per_key
from pennant.operators.ranking import Ranking
from pennant.plans.report.selection import (
    BOUND_COLUMNS,
    SAVED_SELECTION,
    Selection,
    within_bounds,
)
from pennant.schemas import FEED_DAY_KEY, LEAGUE_TEAM_KEY, MEASURE_COLUMNS
from pennant.sources.scratch import pin

RECORD_COLUMNS = ["wins", "losses", "snapshot_date", "ingested_at"]


def team_records(rows: DataFrame, scope: str = "league_id") -> DataFrame:
    """Return the independent maxima of wins, losses, date and ingest time per `scope` and team."""
    return rows.groupBy(scope, "team").agg(
        *(F.max(name).alias(name) for name in RECORD_COLUMNS)
    )


def freshness_card_aggs() -> list[Column]:
    """Return aggregates for the latest date and ingest time of team records. That ingest may be for another date."""
    return [
        F.max("snapshot_date").alias("latest_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]


def leader_card_aggs(measure: str, secondary: str | None = None) -> list[Column]:
    """Return aggregates over team records for the max `measure`, the leaders' max `secondary`, and their name.

    All teams tied at the maximum are leaders and the name that sorts first is shown, so in a tie the name
    and the `secondary` total may come from different teams.
    """
    max_col = f"most_{measure}"
    extra_aggs = (
        [F.max(struct(measure, secondary))[secondary].alias(f"{max_col}_{secondary}")]
        if secondary
        else []
    )
    leader_name = F.min(struct(-col(measure), "team"))["team"]
    return [
        F.max(measure).alias(max_col),
        *extra_aggs,
        leader_name.alias(f"{max_col}_team"),
    ]


def build_standings_cards(
    history: DataFrame, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Build each league's standings cards: team count over all selected dates, most wins and losses, freshness."""
    records = team_records(selection.apply(history))
    cards = records.groupBy("league_id").agg(
        count("*").alias("team_count"),
        *leader_card_aggs("wins"),
        *leader_card_aggs("losses"),
        *freshness_card_aggs(),
    )
    return _fill_missing_leagues(history, cards, "team_count")


def build_trends_cards(
    history: DataFrame, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Build each league's trends cards: freshness, team count on the latest selected date, and leaders' records."""
    return _fill_missing_leagues(
        history,
        build_selected_trends_cards(selection.apply(history)),
        "latest_team_count",
    )


def build_selected_trends_cards(rows: DataFrame) -> DataFrame:
    """Build the same cards as `build_trends_cards` from pre-filtered rows, omitting leagues with no rows."""
    # A team appears on its league's latest date only if that is also its own latest date. Pre-aggregate
    # teams by their latest date, keeping the team count and the partial aggregates for the leader cards.
    by_last_date = (
        team_records(rows)
        .groupBy("league_id", "snapshot_date")
        .agg(
            count("*").alias("teams"),
            F.max("ingested_at").alias("ingested_at"),
            *leader_card_aggs("wins", "losses"),
            *leader_card_aggs("losses", "wins"),
        )
    )
    return by_last_date.groupBy("league_id").agg(
        *freshness_card_aggs(),
        max_by("teams", "snapshot_date").alias("latest_team_count"),
        *merged_leader_card_aggs("wins", "losses"),
        *merged_leader_card_aggs("losses", "wins"),
    )


def merged_leader_card_aggs(measure: str, secondary: str) -> list[Column]:
    """Return aggregates that merge partial `leader_card_aggs` results from several groups of teams."""
    max_col, secondary_col, team_col = (
        f"most_{measure}{suffix}" for suffix in ("", f"_{secondary}", "_team")
    )
    return [
        F.max(max_col).alias(max_col),
        F.max(struct(max_col, secondary_col))[secondary_col].alias(secondary_col),
        F.min(struct(-col(max_col), team_col))[team_col].alias(team_col),
    ]


def build_cards_by_selection(history: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute team count, freshness and the leaders' records for every saved selection in one scan.

    The history is aggregated once per *scope* (a league with its date and percentage bounds), however many
    selections share it. Each scope yields one partial aggregate per team listed by any of its selections and
    one for all remaining teams. Each selection then merges the partials that match its team filter.
    """
    team_list = coalesce("teams", array())
    scope = struct("league_id", *BOUND_COLUMNS).alias("scope")
    is_exclusion = (col("inverted") | (size(team_list) == 0)).alias("excludes")
    filters = selections.select(
        "selection_id", scope, array_compact(team_list).alias("teams"), is_exclusion
    )
    scopes = filters.groupBy("scope").agg(F.min("selection_id").alias("scope_id"))
    filters = pin(filters.join(scopes, "scope").drop("scope"))
    exploded = filters.select(
        "selection_id",
        "scope_id",
        "excludes",
        explode(array_distinct("teams")).alias("name"),
    )

    scoped_df = join_lookup(
        history, scopes.select("scope_id", "scope.*"), ["league_id"]
    )
    records = team_records(
        scoped_df.filter(within_bounds(*map(col, BOUND_COLUMNS))), "scope_id"
    )
    listed_teams = exploded.select(
        "scope_id", "name", col("name").alias("team")
    ).distinct()
    by_name = records.join(listed_teams, ["scope_id", "team"], "left").groupBy(
        "scope_id", "name"
    )
    leader_aggs = *leader_card_aggs("wins", "losses"), *leader_card_aggs(
        "losses", "wins"
    )
    partials = pin(
        by_name.agg(
            count("*").alias("team_count"), *freshness_card_aggs(), *leader_aggs
        )
    )

    listed = exploded.filter("NOT excludes").join(partials, ["scope_id", "name"])
    unlisted = (
        filters.filter("excludes")
        .join(partials, "scope_id")
        .filter("name IS NULL OR NOT array_contains(teams, name)")
    )
    cards = (
        listed.unionByName(unlisted.drop("teams"))
        .groupBy("selection_id")
        .agg(
            F.sum("team_count").alias("team_count"),
            *(F.max(name).alias(name) for name in ("latest_date", "last_ingested_at")),
            *merged_leader_card_aggs("wins", "losses"),
            *merged_leader_card_aggs("losses", "wins"),
        )
    )
    return (
        filters.select("selection_id")
        .join(cards, "selection_id", "left")
        .fillna(0, "team_count")
    )


def get_top_team_rows(rows: DataFrame, top: int = 1) -> DataFrame:
    """Return all rows of each league's `top` teams, ranked separately by max wins and max losses, including ties."""
    maxima = pin(
        team_records(rows).unpivot(
            LEAGUE_TEAM_KEY, ["wins", "losses"], "ranked_by", "best"
        )
    )
    keys = ["league_id", "ranked_by"]
    if top == 1:
        leaders = max_rows_per_key(maxima, keys, "best")
    else:
        leaders = (
            Ranking(keys, "best", LEAGUE_TEAM_KEY, descending=True)
            .apply(maxima)
            .filter(col("rank") <= top)
        )
    leader_rows = join_lookup(
        rows, leaders.select(*LEAGUE_TEAM_KEY, "ranked_by"), LEAGUE_TEAM_KEY
    )
    return leader_rows.select(*keys, "team", *FEED_DAY_KEY, *MEASURE_COLUMNS)


def _fill_missing_leagues(
    history: DataFrame, cards: DataFrame, count_col: str
) -> DataFrame:
    """Add a row with a zero count and null card values for each league with no selected rows."""
    return (
        history.select("league_id")
        .distinct()
        .join(cards, "league_id", "left")
        .fillna(0, count_col)
    )
