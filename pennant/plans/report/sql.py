"""DuckDB SQL equivalents of the report's exact queries, over views named after the input tables."""

from pennant.plans.ingest.sql import INGEST_SNAPSHOTS

SELECTED = "SELECT * FROM standings_history WHERE snapshot_date >= DATE '2026-06-12'"

# Flag the rows of teams that lead their `scope` in wins or losses. Requires a `scoped` CTE.
MARKED_LEADERS = """
SELECT *, max(wins) OVER one_team = max(wins) OVER all_teams AS leads_wins,
       max(losses) OVER one_team = max(losses) OVER all_teams AS leads_losses,
       snapshot_date = max(snapshot_date) OVER all_teams AS is_latest
FROM scoped WINDOW all_teams AS (PARTITION BY scope), one_team AS (PARTITION BY scope, team)"""

CARDS = f"""
SELECT scope, count(*) AS row_count, count(DISTINCT team) AS teams,
       count(DISTINCT team) FILTER (is_latest) AS latest_teams,
       max(snapshot_date) AS latest_date, max(ingested_at) AS last_ingested_at,
       max(wins) AS most_wins, max(losses) FILTER (leads_wins) AS most_wins_losses,
       min(team) FILTER (leads_wins) AS most_wins_team,
       max(losses) AS most_losses, max(wins) FILTER (leads_losses) AS most_losses_wins,
       min(team) FILTER (leads_losses) AS most_losses_team
FROM ({MARKED_LEADERS}) GROUP BY scope"""

BY_LEAGUE = f"WITH scoped AS (SELECT *, league_id AS scope FROM ({SELECTED}))"

STANDINGS_PAGE_CARDS = f"""
{BY_LEAGUE}
SELECT league_id, coalesce(teams, 0) AS team_count, most_wins, most_wins_team, most_losses,
       most_losses_team, latest_date, last_ingested_at
FROM (SELECT DISTINCT league_id FROM standings_history) LEFT JOIN ({CARDS}) ON scope = league_id"""

TRENDS_PAGE_CARDS = f"""
{BY_LEAGUE}
SELECT league_id, latest_date, last_ingested_at, coalesce(latest_teams, 0) AS latest_team_count,
       most_wins, most_wins_losses, most_wins_team, most_losses, most_losses_wins, most_losses_team
FROM (SELECT DISTINCT league_id FROM standings_history) LEFT JOIN ({CARDS}) ON scope = league_id"""

TOP_TEAMS_HISTORY = f"""
{BY_LEAGUE}
SELECT league_id, ranked_by, team, feed_id, snapshot_date, wins, losses, win_pct
FROM (SELECT *, unnest(['wins', 'losses']) AS ranked_by FROM ({MARKED_LEADERS}))
WHERE if(ranked_by = 'wins', leads_wins, leads_losses)"""

LAST_INGESTED = f"""
FROM ({SELECTED})
QUALIFY max(ingested_at) OVER (PARTITION BY league_id, snapshot_date)
      = max(ingested_at) OVER (PARTITION BY league_id)"""

# Requires a `kept` CTE containing the rows to plot.
SCATTER_POINTS = """
WITH points AS (
    SELECT league_id, team, sum(wins) AS wins, sum(losses) AS losses, sum(win_pct) AS win_pct
    FROM kept GROUP BY league_id, team),
shares AS (
    SELECT *, least(1, (0.5 - win_pct) / (0.5 - 0.499)) AS blue,
           (win_pct - 0.5) / (max(win_pct) OVER (PARTITION BY league_id) - 0.5) AS red
    FROM points),
shaded AS (
    SELECT *, if(win_pct <= 0.5, [17 * blue, 141 * blue, 255 * blue], [214 * red, 69 * red, 80 * red]) AS rgb
    FROM shares)
SELECT league_id, team, wins, losses, win_pct,
       '#' || array_to_string([printf('%02X', round(round(c, 6))::INTEGER) FOR c IN rgb], '') AS colour
FROM shaded"""

LATEST_STANDINGS_SCATTER = f"WITH kept AS ({LAST_INGESTED}) FROM ({SCATTER_POINTS})"

SINGLE_DATE_SCATTER = f"""
WITH kept AS (
    FROM ({LAST_INGESTED})
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY league_id) AND 1 = row_number() OVER (
        PARTITION BY league_id, feed_id, team, snapshot_date
        ORDER BY ingested_at, wins DESC, losses DESC, win_pct DESC))
FROM ({SCATTER_POINTS})"""

LANDED_PAGE_PREVIEW = f"""
WITH standings_history AS (
    FROM ({INGEST_SNAPSHOTS})
    JOIN (SELECT payload_id, landed_at AS ingested_at FROM standings_payloads) USING (payload_id))
FROM ({TRENDS_PAGE_CARDS}) WHERE latest_date IS NOT NULL"""

TEAM_TREND = f"""
SELECT league_id, team, snapshot_date, sum(wins) AS wins, sum(losses) AS losses, sum(win_pct) AS win_pct,
       count(*) AS row_count
FROM ({SELECTED}) GROUP BY league_id, team, snapshot_date"""

SELECTOR_BOUNDS = """
SELECT league_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS date_count, min(win_pct) AS low_win_pct, max(win_pct) AS high_win_pct
FROM standings_history GROUP BY league_id"""

SELECTOR_MEMBERS = f"""
SELECT league_id, team, row_number() OVER (PARTITION BY league_id ORDER BY team) AS list_position
FROM ({SELECTED}) GROUP BY league_id, team"""

ROWS_BY_SELECTION = """
SELECT * FROM report_selections JOIN standings_history USING (league_id)
WHERE (date_from IS NULL OR snapshot_date >= date_from) AND (date_to IS NULL OR snapshot_date <= date_to)
  AND (pct_low IS NULL OR win_pct >= pct_low) AND (pct_high IS NULL OR win_pct <= pct_high)
  AND (coalesce(len(teams), 0) = 0 OR coalesce(list_contains(teams, team), false) <> inverted)"""

SELECTED_HISTORY = f"""
SELECT selection_id, feed_id, team, snapshot_date, wins, losses, win_pct FROM ({ROWS_BY_SELECTION})"""

SELECTION_CARDS = f"""
WITH scoped AS (SELECT *, selection_id AS scope FROM ({ROWS_BY_SELECTION}))
SELECT selection_id, coalesce(c.teams, 0) AS team_count, latest_date, last_ingested_at,
       most_wins, most_wins_losses, most_wins_team, most_losses, most_losses_wins, most_losses_team
FROM report_selections LEFT JOIN ({CARDS}) c ON scope = selection_id"""

SUMMARIZE_HISTORY = """
SELECT league_id, snapshot_date, count(*) AS row_count, count(DISTINCT team) AS team_count,
       sum(wins) AS total_wins, sum(losses) AS total_losses, avg(win_pct) AS avg_win_pct,
       min(win_pct) AS min_win_pct, max(win_pct) AS max_win_pct
FROM standings_history WHERE snapshot_date IS NOT NULL
GROUP BY league_id, snapshot_date HAVING max(win_pct) > 0.7"""

STANDINGS_AS_OF = """
SELECT as_of, feed_id, team, snapshot_date, wins, losses, win_pct, ingested_at
FROM (SELECT *, unnest([DATE '2026-05-01', DATE '2026-06-01', DATE '2026-07-01']) AS as_of
      FROM standings_history)
WHERE snapshot_date IS NOT NULL AND ingested_at < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, feed_id, team
    ORDER BY snapshot_date DESC, ingested_at, wins DESC, losses DESC, win_pct DESC) = 1"""

REFRESH_TEAM_SUMMARY = """
SELECT league_id, team, count(*) AS row_count, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, max(wins) AS max_wins, max(losses) AS max_losses,
       avg(win_pct) AS avg_win_pct, max(ingested_at) AS last_ingested_at
FROM standings_history GROUP BY league_id, team"""
