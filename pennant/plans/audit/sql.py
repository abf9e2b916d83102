"""DuckDB SQL equivalents of the audits, run against views named after the input tables."""

from pennant.plans.ingest.sql import ACCEPTED_ROWS
from pennant.plans.quality.sql import NAME_DATE, SNAPSHOTS, VALIDATION_RESULTS
from pennant.plans.trends.sql import DAILY_RESULTS, DATED

MISSING_SNAPSHOT_DAYS = f"""
WITH newest AS (SELECT max(snapshot_date) FROM standings_history),
expected AS (
    SELECT feed_id,
           unnest(generate_series(min(snapshot_date), (FROM newest), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM ({DATED}) GROUP BY feed_id),
missing AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY feed_id ORDER BY snapshot_date))::INTEGER
              AS island
    FROM expected ANTI JOIN standings_history USING (feed_id, snapshot_date))
SELECT feed_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*) AS missing_days,
       max(snapshot_date) = (FROM newest) AS is_open
FROM missing GROUP BY feed_id, island"""

BACKFILL_PLAN = f"""
WITH options AS (
    SELECT feed_id, name_date AS snapshot_date, if(status = 'PASS', 1, 3) AS cost FROM ({VALIDATION_RESULTS})
    UNION SELECT feed_id, snapshot_date, 2 FROM ({ACCEPTED_ROWS})
    UNION SELECT feed_id, snapshot_date, 3 FROM standings_payloads)
SELECT feed_id, snapshot_date, coalesce(['load', 'ingest', 'repair'][min(cost)], 'request') AS action
FROM (SELECT feed_id, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS snapshot_date
      FROM ({MISSING_SNAPSHOT_DAYS}))
LEFT JOIN options USING (feed_id, snapshot_date) GROUP BY feed_id, snapshot_date"""

SNAPSHOT_LINEAGE_AUDIT = f"""
WITH stored AS (SELECT feed_id, name_date AS snapshot_date, true AS in_catalog FROM ({SNAPSHOTS})),
logged AS (
    SELECT feed_id, {NAME_DATE} AS snapshot_date, max(status) AS verdict FROM validation_log GROUP BY ALL),
loaded AS (SELECT DISTINCT feed_id, snapshot_date, true AS in_history FROM standings_history)
SELECT feed_id, snapshot_date, in_catalog IS NOT NULL AS is_stored, in_history IS NOT NULL AS is_loaded,
       verdict,
       CASE WHEN is_loaded THEN if(verdict = 'PASS', 'loaded', 'loaded_unchecked')
            WHEN verdict IS NULL THEN 'pending' WHEN verdict = 'FAIL' THEN 'failed'
            ELSE if(is_stored, 'stranded', 'lost') END AS state
FROM stored FULL JOIN logged USING (feed_id, snapshot_date) FULL JOIN loaded USING (feed_id, snapshot_date)
WHERE snapshot_date IS NOT NULL"""

RAW_HISTORY_RECONCILIATION = f"""
WITH stored AS (
    SELECT feed_id, {NAME_DATE} AS day, team, wins, losses, win_pct, snapshot_date AS stated
    FROM raw_snapshots),
loaded AS (SELECT feed_id, snapshot_date AS day, team, wins, losses, win_pct FROM standings_history),
matches AS (
    SELECT feed_id, day, count(*) AS pairs
    FROM (SELECT * EXCLUDE stated FROM stored INTERSECT ALL FROM loaded) GROUP BY ALL)
SELECT feed_id, day AS snapshot_date, raw_rows, history_rows, raw_rows - coalesce(pairs, 0) AS only_raw,
       history_rows - coalesce(pairs, 0) AS only_history, only_raw = 0 AND only_history = 0 AS in_sync,
       misdated_rows
FROM (SELECT feed_id, day, count(*) AS raw_rows,
             count(*) FILTER (stated IS DISTINCT FROM day) AS misdated_rows
      FROM stored GROUP BY feed_id, day)
JOIN (SELECT feed_id, day, count(*) AS history_rows FROM loaded GROUP BY ALL) USING (feed_id, day)
LEFT JOIN matches USING (feed_id, day)"""

LOAD_DELAY_PROFILE = f"""
WITH loads AS (
    SELECT league_id, feed_id, snapshot_date, min(ingested_at) AS loaded_at FROM ({DATED}) GROUP BY ALL),
delays AS (
    SELECT league_id, date_diff('microsecond', snapshot_date::TIMESTAMP, loaded_at) / 3.6e9 AS hours,
           EXISTS (FROM loads o WHERE o.league_id = l.league_id AND o.feed_id = l.feed_id
                   AND o.snapshot_date > l.snapshot_date AND o.loaded_at < l.loaded_at) AS backfill
    FROM loads l)
SELECT league_id, count(*) AS load_count,
       list_sort(list(hours))[(load_count + 1) // 2] AS median_hours,
       list_sort(list(hours))[(95 * load_count + 99) // 100] AS p95_hours,
       max(hours) AS max_hours, count(*) FILTER (backfill) AS backfill_count
FROM delays GROUP BY league_id"""

CUMULATIVE_TOTAL_VIOLATIONS = f"""
WITH steps AS ({DAILY_RESULTS})
SELECT feed_id, team, snapshot_date, 'wins_fell' AS rule, wins_gained AS observed
FROM steps WHERE wins_gained < 0
UNION ALL
SELECT feed_id, team, snapshot_date, 'losses_fell', losses_gained FROM steps WHERE losses_gained < 0
UNION ALL
SELECT feed_id, team, snapshot_date, 'too_many_games', wins_gained + losses_gained
FROM steps WHERE wins_gained + losses_gained > 2 * (snapshot_date - previous_date)
UNION ALL
SELECT feed_id, team, snapshot_date, 'pct_mismatch', max(abs(win_pct - wins / (wins + losses))) AS gap
FROM ({DATED}) WHERE wins + losses > 0 GROUP BY feed_id, team, snapshot_date HAVING gap > 0.0015"""

FROZEN_SNAPSHOTS = f"""
WITH contents AS (
    SELECT feed_id, snapshot_date, count(DISTINCT team) AS team_count,
           list_sort(list(DISTINCT struct_pack(team, wins, losses))) AS content
    FROM ({DATED}) GROUP BY feed_id, snapshot_date),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY feed_id, content ORDER BY snapshot_date) AS island
    FROM contents)
SELECT feed_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS date_count,
       team_count
FROM islands GROUP BY feed_id, content, team_count, island HAVING count(*) > 1"""

ROSTER_CHANGES = f"""
WITH rosters AS (SELECT feed_id, snapshot_date, list(DISTINCT team) AS names FROM ({DATED}) GROUP BY ALL),
steps AS (
    SELECT *, lag(snapshot_date) OVER feed AS previous_date, lag(names) OVER feed AS previous_names
    FROM rosters WINDOW feed AS (PARTITION BY feed_id ORDER BY snapshot_date))
SELECT feed_id, snapshot_date, team, previous_date,
       if(list_contains(names, team), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS team FROM steps)
WHERE list_contains(names, team) <> list_contains(previous_names, team)"""

TEAM_RENAME_CHAINS = f"""
WITH RECURSIVE swaps AS (
    FROM ({ROSTER_CHANGES}) WINDOW step AS (PARTITION BY feed_id, snapshot_date)
    QUALIFY count(*) OVER step = 2 AND count(DISTINCT change_type) OVER step = 2),
links AS (
    SELECT feed_id, a.team AS alias, b.team AS further
    FROM swaps a JOIN swaps b USING (feed_id, snapshot_date)),
names AS (
    SELECT feed_id, team, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM ({DATED}) GROUP BY feed_id, team),
reached AS (
    SELECT feed_id, team, team AS alias FROM names
    UNION SELECT feed_id, team, further FROM reached JOIN links USING (feed_id, alias))
SELECT n.*, first(a.team ORDER BY a.last_date DESC, a.team) AS current_team, count(*) AS name_count
FROM names n JOIN reached r USING (feed_id, team) JOIN names a ON a.feed_id = r.feed_id AND a.team = r.alias
GROUP BY ALL"""
