"""DuckDB SQL equivalents of the trend queries, over views named after the input tables."""

DATED = "SELECT * FROM standings_history WHERE snapshot_date IS NOT NULL"

TEAM_DAYS = f"""
SELECT feed_id, team, snapshot_date, max(wins) AS wins, max(losses) AS losses
FROM ({DATED}) GROUP BY feed_id, team, snapshot_date"""

DAILY_RESULTS = f"""
SELECT *, lag(snapshot_date) OVER series AS previous_date, wins - lag(wins) OVER series AS wins_gained,
       losses - lag(losses) OVER series AS losses_gained
FROM ({TEAM_DAYS}) WINDOW series AS (PARTITION BY feed_id, team ORDER BY snapshot_date)"""

ROLLING_FORM = f"""
WITH days AS ({TEAM_DAYS})
SELECT d.feed_id, d.team, d.snapshot_date, b.snapshot_date AS base_date,
       d.wins - b.wins AS wins_gained, d.losses - b.losses AS losses_gained,
       CASE WHEN wins_gained >= 0 AND losses_gained >= 0
            THEN wins_gained / nullif(wins_gained + losses_gained, 0) END AS form_pct
FROM days d ASOF LEFT JOIN days b
    ON d.feed_id = b.feed_id AND d.team = b.team AND d.snapshot_date - 7 >= b.snapshot_date"""

LONGEST_STREAKS = f"""
WITH played AS (
    SELECT *, CASE WHEN wins_gained > 0 AND losses_gained = 0 THEN 'winning'
                   WHEN losses_gained > 0 AND wins_gained = 0 THEN 'losing' END AS kind
    FROM ({DAILY_RESULTS}) WHERE NOT (wins_gained = 0 AND losses_gained = 0)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, team ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY feed_id, team, kind ORDER BY snapshot_date) AS island
    FROM played)
SELECT feed_id, team, kind, sum(if(kind = 'winning', wins_gained, losses_gained)) AS games,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM islands WHERE kind IS NOT NULL GROUP BY feed_id, team, kind, island
QUALIFY row_number() OVER (PARTITION BY feed_id, team, kind ORDER BY games DESC, first_date) = 1"""

RECORD_VALIDITY_INTERVALS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, team ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY feed_id, team, wins, losses ORDER BY snapshot_date) AS island
    FROM ({TEAM_DAYS}))
SELECT feed_id, team, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY feed_id, team ORDER BY min(snapshot_date)) AS valid_to,
       wins, losses, count(*) AS days_seen
FROM islands GROUP BY feed_id, team, wins, losses, island"""

TREND_GAP_FILL = f"""
WITH days AS ({TEAM_DAYS}),
calendar AS (
    SELECT feed_id, team,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM days GROUP BY feed_id, team)
SELECT c.*, snapshot_date AS source_date, wins, losses, snapshot_date < calendar_date AS is_filled
FROM calendar c ASOF JOIN days d
    ON c.feed_id = d.feed_id AND c.team = d.team AND calendar_date >= snapshot_date"""

WIN_PACE_LINES = f"""
WITH days AS (
    SELECT *, snapshot_date - max(snapshot_date) OVER (PARTITION BY feed_id, team) AS x FROM ({TEAM_DAYS}))
SELECT feed_id, team, count(*) AS day_count, max(snapshot_date) AS last_date,
       CASE WHEN day_count > 1 THEN regr_slope(wins, x) END AS wins_per_day,
       regr_intercept(wins, x) + 28 * wins_per_day AS projected_wins
FROM days GROUP BY feed_id, team"""

DAILY_LEAGUE_TABLE = f"""
WITH teams AS (
    SELECT league_id, snapshot_date, team, max(wins) AS wins, max(losses) AS losses, max(win_pct) AS win_pct
    FROM ({DATED}) GROUP BY league_id, snapshot_date, team)
SELECT *, rank() OVER (one_day ORDER BY win_pct DESC) AS league_rank,
       (max(wins - losses) OVER one_day - (wins - losses)) / 2 AS games_behind
FROM teams WINDOW one_day AS (PARTITION BY league_id, snapshot_date)"""

WEEKLY_STANDINGS = f"""
WITH week_ends AS (
    SELECT league_id, team, date_trunc('week', snapshot_date)::DATE AS week_start, snapshot_date,
           wins, losses, win_pct
    FROM ({DATED})
    QUALIFY row_number() OVER (PARTITION BY league_id, team, week_start
                               ORDER BY snapshot_date DESC, wins DESC, losses DESC, win_pct DESC) = 1),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY league_id, week_start ORDER BY win_pct DESC) AS league_rank
    FROM week_ends)
SELECT w.*, p.league_rank - w.league_rank AS rank_gain
FROM ranked w LEFT JOIN ranked p
    ON w.league_id = p.league_id AND w.team = p.team AND w.week_start = p.week_start + 7"""

LEAD_SPELLS = f"""
WITH leaders AS (
    SELECT DISTINCT league_id, team, snapshot_date,
           dense_rank() OVER (PARTITION BY league_id ORDER BY snapshot_date) AS date_no
    FROM ({DATED}) QUALIFY wins = max(wins) OVER (PARTITION BY league_id, snapshot_date)),
islands AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, snapshot_date) = 1 AS alone,
           date_no - row_number() OVER (PARTITION BY league_id, team ORDER BY snapshot_date) AS island
    FROM leaders)
SELECT league_id, team, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS dates_led, count(*) FILTER (alone) AS dates_alone
FROM islands GROUP BY league_id, team, island"""

ELIMINATION_NUMBERS = f"""
SELECT *, max(wins) OVER (PARTITION BY feed_id) AS leader_wins,
       greatest(162 - wins - losses, 0) AS games_left,
       CASE WHEN wins < leader_wins THEN greatest(wins + games_left + 1 - leader_wins, 0) END
           AS elimination_number
FROM (FROM ({TEAM_DAYS}) QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY feed_id))"""
