"""DuckDB SQL equivalents of the snapshot quality queries, over views named after the input tables."""

RUN_TIME = "TIMESTAMP '2026-08-10 06:00:00'"

NAME_DATE = """CASE WHEN regexp_full_match(snapshot_name, 'raw_snapshot_[0-9]{8}')
    THEN CAST(try_strptime(snapshot_name[14:], '%Y%m%d') AS DATE) END"""

SNAPSHOTS = f"""
SELECT feed_id, snapshot_name, column_names, {NAME_DATE} AS name_date
FROM (SELECT feed_id, table_name AS snapshot_name, column_names FROM snapshot_catalog)
WHERE starts_with(snapshot_name, 'raw_snapshot_')"""

VALIDATION_RESULTS = f"""
SELECT *, CASE WHEN total_rows = 30 AND distinct_teams = 30 AND null_issues = 0 AND name_date IS NOT NULL
          THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT s.feed_id, s.snapshot_name, name_date, count(r.feed_id) AS total_rows,
           count(DISTINCT [team]) FILTER (r.feed_id IS NOT NULL) AS distinct_teams,
           count(r.feed_id) FILTER (team IS NULL OR wins IS NULL OR losses IS NULL OR win_pct IS NULL)
               AS null_issues
    FROM ({SNAPSHOTS}) s LEFT JOIN raw_snapshots r USING (feed_id, snapshot_name)
    GROUP BY ALL)"""

DISCOVER_SNAPSHOTS = f"""
SELECT feed_id, snapshot_name,
       row_number() OVER (PARTITION BY feed_id ORDER BY snapshot_name) AS name_position,
       CAST(try_strptime(regexp_extract(snapshot_name, '_([0-9]{{8}})$', 1), '%Y%m%d') AS DATE)
           AS snapshot_date,
       name_date IS NOT NULL AS well_named,
       NOT EXISTS (FROM validation_log l WHERE l.feed_id = s.feed_id AND l.snapshot_name = s.snapshot_name)
           AS is_new
FROM ({SNAPSHOTS}) s"""

VALIDATE_SNAPSHOTS = f"SELECT * EXCLUDE (name_date), {RUN_TIME} AS validated_at FROM ({VALIDATION_RESULTS})"

STORED_SNAPSHOT_VIOLATIONS = f"""
WITH figures AS (
    SELECT s.feed_id, s.snapshot_name, count(DISTINCT team) AS team_count,
           count(r.feed_id) FILTER (wins IS NULL OR isnan(wins)) AS null_wins,
           count(r.feed_id) FILTER (losses IS NULL OR isnan(losses)) AS null_losses,
           count(r.feed_id) FILTER (win_pct IS NULL OR isnan(win_pct)) AS null_win_pct,
           count(*) FILTER (wins < 1) AS low_wins,
           count(*) FILTER (losses < 1) AS low_losses,
           count(r.feed_id) - count(DISTINCT [team]) FILTER (r.feed_id IS NOT NULL) AS duplicate_team,
           count(*) FILTER (NOT isnan(win_pct) AND (win_pct < 0 OR win_pct > 1)) AS win_pct_range
    FROM ({SNAPSHOTS}) s LEFT JOIN raw_snapshots r USING (feed_id, snapshot_name)
    GROUP BY ALL)
SELECT * FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (feed_id, snapshot_name)) INTO NAME rule VALUE observed)
WHERE observed <> CASE rule WHEN 'team_count' THEN 30 ELSE 0 END"""

ROWS_WITH_NULLS = """
SELECT feed_id, snapshot_name, team, wins, losses, win_pct,
       concat_ws(',', if(team IS NULL, 'team', NULL), if(wins IS NULL, 'wins', NULL),
                 if(losses IS NULL, 'losses', NULL), if(win_pct IS NULL, 'win_pct', NULL)) AS null_columns
FROM raw_snapshots WHERE null_columns <> ''"""

STALE_VALIDATION_RESULTS = f"""
SELECT * EXCLUDE (name_date, logged), if(status = 'PASS', 'repaired', 'spoiled') AS finding
FROM ({VALIDATION_RESULTS})
JOIN (SELECT feed_id, snapshot_name, max(status) AS logged FROM validation_log GROUP BY ALL)
    USING (feed_id, snapshot_name)
WHERE status <> logged"""

FAILURE_GATE = """
SELECT feed_id, count(*) FILTER (status = 'PASS') AS pass_count,
       count(*) FILTER (status = 'FAIL') AS fail_count, fail_count > 0 AS blocked,
       coalesce(list_sort(list(DISTINCT snapshot_name) FILTER (status = 'FAIL')), []) AS failed_snapshots
FROM validation_log GROUP BY feed_id"""

SUMMARIZE_VALIDATION_LOG = """
SELECT league_id, status, count(*) AS log_rows, count(DISTINCT (feed_id, snapshot_name)) AS snapshot_count,
       sum(total_rows)::BIGINT AS total_rows, sum(distinct_teams)::BIGINT AS distinct_teams,
       sum(null_issues)::BIGINT AS null_issues, max(validated_at) AS last_validated_at
FROM validation_log LEFT JOIN feeds USING (feed_id) GROUP BY league_id, status"""

SCHEMA_DRIFT_REPORT = f"""
WITH layouts AS (
    SELECT feed_id, snapshot_name, [c FOR c IN column_names IF c IS NOT NULL] AS layout FROM ({SNAPSHOTS})),
steps AS (
    SELECT *, lag(snapshot_name) OVER feed AS previous_name, lag(layout) OVER feed AS before
    FROM layouts WINDOW feed AS (PARTITION BY feed_id ORDER BY snapshot_name))
SELECT feed_id, snapshot_name, previous_name,
       list_sort(list_distinct([c FOR c IN layout IF NOT list_contains(before, c)])) AS added_columns,
       list_sort(list_distinct([c FOR c IN before IF NOT list_contains(layout, c)])) AS removed_columns
FROM steps WHERE layout <> before"""

UNION_SNAPSHOTS_EVOLVING = f"""
SELECT feed_id, snapshot_name,
       if(list_contains(column_names, 'team'), team, NULL) AS team,
       if(list_contains(column_names, 'wins'), wins, NULL) AS wins,
       if(list_contains(column_names, 'losses'), losses, NULL) AS losses,
       if(list_contains(column_names, 'win_pct'), win_pct, NULL) AS win_pct,
       if(list_contains(column_names, 'snapshot_date'), snapshot_date, NULL) AS snapshot_date,
       if(list_contains(column_names, 'season'), season, NULL) AS season,
       if(list_contains(column_names, 'tied_games'), tied_games, NULL) AS tied_games
FROM ({SNAPSHOTS}) JOIN raw_snapshots USING (feed_id, snapshot_name)"""

UNION_SNAPSHOTS_STRICT = f"""
{UNION_SNAPSHOTS_EVOLVING}
WHERE feed_id IN (
    SELECT feed_id FROM ({SNAPSHOTS}) GROUP BY feed_id
    HAVING count(DISTINCT list_sort(list_distinct(column_names))) = 1)"""
