"""DuckDB SQL equivalents of the load queries, run over views named after the input tables."""

from pennant.plans.ingest.sql import (
    ACCEPTED_ROWS,
    FETCHED_RESPONSES,
    REPLACE_RAW_SNAPSHOTS,
)
from pennant.plans.quality.sql import RUN_TIME, SNAPSHOTS, VALIDATION_RESULTS
from pennant.plans.report.sql import STANDINGS_PAGE_CARDS

NEW_VALIDATION_RESULTS = f"SELECT * FROM ({VALIDATION_RESULTS}) ANTI JOIN validation_log USING (feed_id, snapshot_name)"

ELIGIBLE_ROWS = f"""
SELECT feed_id, name_date AS snapshot_date, team, league_id, wins, losses, win_pct, season,
       {RUN_TIME} AS ingested_at
FROM chosen JOIN raw_snapshots USING (feed_id, snapshot_name)"""

UNLOADED_ELIGIBLE_ROWS = (
    f"FROM ({ELIGIBLE_ROWS}) ANTI JOIN standings_history USING (feed_id, snapshot_date)"
)

QUALITY_GATE = "QUALIFY bool_and(status = 'PASS') OVER (PARTITION BY feed_id)"

LOAD_HISTORY_FULL = f"WITH chosen AS (FROM ({VALIDATION_RESULTS}) {QUALITY_GATE}) {UNLOADED_ELIGIBLE_ROWS}"

LOAD_HISTORY_INCREMENTAL = f"WITH chosen AS (FROM ({NEW_VALIDATION_RESULTS}) {QUALITY_GATE}) {UNLOADED_ELIGIBLE_ROWS}"

LOAD_HISTORY_FIRST_RUN = f"WITH chosen AS (FROM ({VALIDATION_RESULTS}) WHERE status = 'PASS') {ELIGIBLE_ROWS}"

LOAD_HISTORY_RESTART = f"""
WITH passes AS (FROM (FROM validation_log UNION ALL BY NAME {NEW_VALIDATION_RESULTS}) WHERE status = 'PASS'),
chosen AS (FROM ({SNAPSHOTS}) s SEMI JOIN passes USING (feed_id, snapshot_name) WHERE s.name_date IS NOT NULL)
{UNLOADED_ELIGIBLE_ROWS}"""

LOAD_RUN_SUMMARY = f"""
WITH snapshots AS ({SNAPSHOTS}), judged AS ({NEW_VALIDATION_RESULTS}), inserted AS ({LOAD_HISTORY_INCREMENTAL})
SELECT feed_id,
       (SELECT count(*) FROM snapshots WHERE feed_id = f.feed_id) AS found_snapshots,
       (SELECT count(DISTINCT snapshot_name) FROM validation_log WHERE feed_id = f.feed_id) AS seen_before,
       (SELECT count(*) FROM judged WHERE feed_id = f.feed_id) AS new_snapshots,
       (SELECT count(*) FROM judged WHERE feed_id = f.feed_id AND status = 'PASS') AS new_passed,
       (SELECT count(*) FROM judged WHERE feed_id = f.feed_id AND status = 'FAIL') AS new_failed,
       (SELECT count(*) FROM inserted WHERE feed_id = f.feed_id) AS rows_inserted
FROM (SELECT DISTINCT feed_id FROM snapshot_catalog) f"""

MERGE_HISTORY_CORRECTIONS = f"""
WITH wanted AS ({LOAD_HISTORY_FIRST_RUN}),
loaded AS (FROM standings_history SEMI JOIN wanted USING (feed_id, snapshot_date))
SELECT feed_id, snapshot_date, team,
       CASE WHEN count(l.wins) = 0 THEN 'insert' WHEN w.wins IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       w.wins, w.losses, w.win_pct, count(l.wins) AS old_rows
FROM wanted w FULL JOIN loaded l USING (feed_id, snapshot_date, team)
GROUP BY feed_id, snapshot_date, team, w.wins, w.losses, w.win_pct
HAVING old_rows <> 1
    OR count(*) FILTER (w.wins = l.wins AND w.losses = l.losses AND w.win_pct = l.win_pct) = 0"""

DEDUPLICATE_HISTORY = """
SELECT feed_id, snapshot_date, team, league_id, wins, losses, win_pct, season, ingested_at,
       count(*) OVER same_key AS copies
FROM standings_history WHERE snapshot_date IS NOT NULL
WINDOW same_key AS (PARTITION BY feed_id, snapshot_date, team)
QUALIFY row_number() OVER (
    same_key
    ORDER BY ingested_at, wins DESC, losses DESC, win_pct DESC, season DESC NULLS LAST, league_id DESC) = 1"""

DAILY_REFRESH = f"""
WITH stored AS MATERIALIZED ({REPLACE_RAW_SNAPSHOTS}),
listed AS (
    SELECT feed_id, table_name FROM snapshot_catalog
    UNION SELECT feed_id, snapshot_name FROM stored WHERE payload_id IS NOT NULL),
after_the_load AS (
    WITH raw_snapshots AS (FROM stored), snapshot_catalog AS (SELECT *, NULL AS column_names FROM listed)
    FROM standings_history
    UNION ALL BY NAME FROM ({LOAD_HISTORY_INCREMENTAL})
    UNION ALL BY NAME FROM validation_log
    UNION ALL BY NAME FROM ({NEW_VALIDATION_RESULTS}))
SELECT feed_id, count(team) AS history_rows, count(DISTINCT snapshot_date) AS loaded_dates,
       max(snapshot_date) AS latest_date, max(ingested_at) AS last_ingested_at, max(wins) AS most_wins,
       count(status) AS log_rows, count(*) FILTER (status = 'FAIL') AS failed_rows
FROM after_the_load GROUP BY feed_id"""

LIVE_DAILY_RUNS = f"""
WITH runs AS (SELECT unnest(['2026-08-09 06:00:00', '2026-08-09 18:00:00', {RUN_TIME}]::TIMESTAMP[]) AS run_time),
standings_payloads AS MATERIALIZED (SELECT *, row_number() OVER () AS payload_id FROM ({FETCHED_RESPONSES})),
accepted AS MATERIALIZED (
    SELECT *, 'raw_snapshot_' || strftime(snapshot_date, '%Y%m%d') AS snapshot_name,
           landed_at = min(landed_at) OVER one_day AS is_first, landed_at = max(landed_at) OVER one_day AS is_last
    FROM ({ACCEPTED_ROWS}) WINDOW one_day AS (PARTITION BY feed_id, snapshot_date))
SELECT feed_id, snapshot_date, team, a.league_id, a.wins, a.losses, a.win_pct, a.season,
       a.landed_at AS ingested_at, z.wins AS raw_wins, z.losses AS raw_losses
FROM (FROM accepted ANTI JOIN validation_log USING (feed_id, snapshot_name)
      ANTI JOIN standings_history USING (feed_id, snapshot_date) WHERE is_first) a
LEFT JOIN (FROM accepted WHERE is_last) z USING (feed_id, snapshot_date, team)"""

LEAGUE_OVERVIEW = f"""
SELECT league_id, (SELECT count(*) FROM standings_history WHERE league_id = l.league_id) AS history_rows,
       log_rows, failed_rows, coalesce(team_count, 0) AS team_count, c.* EXCLUDE (league_id, team_count)
FROM (SELECT league_id, count(status) AS log_rows, count(*) FILTER (status = 'FAIL') AS failed_rows
      FROM feeds LEFT JOIN validation_log USING (feed_id) GROUP BY league_id) l
LEFT JOIN ({STANDINGS_PAGE_CARDS}) c USING (league_id)"""

PUBLISH_REPORT = f"""
WITH loaded AS (FROM standings_history UNION ALL BY NAME FROM ({LOAD_HISTORY_FULL}))
SELECT unnest(['logged', 'loaded']) AS stage, * FROM ({LEAGUE_OVERVIEW})
UNION ALL SELECT 'published', *
FROM (WITH standings_history AS (FROM loaded), validation_log AS ({VALIDATION_RESULTS}) {LEAGUE_OVERVIEW})"""

ARCHIVE_RAW_SNAPSHOTS = f"""
WITH counted AS (
    SELECT s.feed_id, s.snapshot_name, s.name_date, count(r.feed_id) AS total, count(h.feed_id) AS loaded
    FROM ({SNAPSHOTS}) s LEFT JOIN raw_snapshots r USING (feed_id, snapshot_name)
    LEFT JOIN (SELECT DISTINCT feed_id, snapshot_date, team, wins, losses, win_pct FROM standings_history) h
        ON h.feed_id = r.feed_id AND h.snapshot_date = s.name_date AND h.team = r.team AND h.wins = r.wins
        AND h.losses = r.losses AND h.win_pct = r.win_pct
    GROUP BY ALL)
SELECT feed_id, snapshot_name,
       CASE WHEN name_date IS NULL THEN 'undated' WHEN name_date >= DATE '2026-07-13' THEN 'recent'
            WHEN loaded < total THEN 'unloaded' ELSE 'archived' END AS outcome,
       if(outcome = 'archived', 0, total) AS stored_rows, total - stored_rows AS archived_rows
FROM counted"""
