"""DuckDB SQL equivalents of the ingest queries, run against views named after the input tables."""

# Each feed's response as of each run. Requires a `runs` table of run times.
FETCHED_RESPONSES = """
SELECT feed_id, league_id, run_time::DATE AS snapshot_date, run_time AS landed_at, http_status, body AS payload
FROM (FROM feeds LEFT JOIN feed_endpoints USING (feed_id), runs)
ASOF LEFT JOIN (
    FROM standings_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY url, fetched_at)
) ON url = standings_url AND fetched_at <= run_time"""

FETCH_LIVE_STANDINGS = f"""
WITH runs AS (SELECT TIMESTAMP '2026-08-10 06:00:00' AS run_time)
SELECT * EXCLUDE payload, strlen(payload) AS payload_bytes, http_status IS NOT DISTINCT FROM 200 AS succeeded
FROM ({FETCHED_RESPONSES})"""

IS_PARSEABLE = """coalesce(
    http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"""

ENTRIES = f"""
SELECT payload_id, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
FROM (SELECT payload_id,
             json_extract(CASE WHEN {IS_PARSEABLE} THEN payload END, '$.children[*].standings.entries[*]')
                 AS entries
      FROM standings_payloads)"""

PAYLOAD_STATS_LONG = f"""
WITH stats AS (
    SELECT payload_id, entry_no, entry ->> '$.team.displayName' AS team,
           generate_subscripts(json_extract(entry, '$.stats[*]'), 1) AS stat_no,
           unnest(json_extract(entry, '$.stats[*]')) AS stat
    FROM ({ENTRIES})),
named AS (
    SELECT *, stat ->> 'name' AS stat_name, NOT json_exists(stat, '$.value') AS from_display,
           CASE WHEN from_display THEN stat ->> 'displayValue' ELSE stat ->> 'value' END AS figure
    FROM stats)
SELECT payload_id, entry_no, stat_name, team,
       CASE WHEN regexp_full_match(figure, '[0-9.eE+-]+') THEN TRY_CAST(figure AS DOUBLE) END AS stat_value,
       stat ->> 'displayValue' AS display_value, from_display
FROM named WHERE stat_name IS NOT NULL
QUALIFY stat_no = max(stat_no) OVER (PARTITION BY payload_id, entry_no, stat_name)"""

FLATTEN_STANDINGS = f"""
SELECT payload_id, entry_no, feed_id, snapshot_date, any_value(entry ->> '$.team.displayName') AS team,
       max(stat_value) FILTER (stat_name = 'wins') AS wins,
       max(stat_value) FILTER (stat_name = 'losses') AS losses,
       max(stat_value) FILTER (stat_name = 'winPercent') AS win_pct, 2026::BIGINT AS season
FROM ({ENTRIES}) JOIN standings_payloads USING (payload_id)
LEFT JOIN ({PAYLOAD_STATS_LONG}) USING (payload_id, entry_no)
GROUP BY payload_id, entry_no, feed_id, snapshot_date"""

INGEST_VIOLATION_REPORT = f"""
WITH figures AS (
    SELECT payload_id, count(DISTINCT team) AS team_count,
           count(entry_no) - count(team) AS unnamed_team,
           count(entry_no) - count(wins) AS null_wins,
           count(entry_no) - count(losses) AS null_losses,
           count(entry_no) - count(win_pct) AS null_win_pct,
           count(*) FILTER (wins < 1) AS low_wins,
           count(*) FILTER (losses < 1) AS low_losses,
           count(entry_no) - count(DISTINCT [team]) FILTER (entry_no IS NOT NULL) AS duplicate_team,
           count(*) FILTER (win_pct < 0 OR win_pct > 1) AS win_pct_range
    FROM (SELECT payload_id FROM standings_payloads WHERE {IS_PARSEABLE})
    LEFT JOIN ({FLATTEN_STANDINGS}) USING (payload_id)
    GROUP BY payload_id)
SELECT *, rule <> 'win_pct_range' AS blocking
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE payload_id) INTO NAME rule VALUE observed)
WHERE observed <> CASE rule WHEN 'team_count' THEN 30 ELSE 0 END
UNION ALL
SELECT payload_id, if(http_status = 200, 'unreadable', 'bad_status'), nullif(http_status, 200), true
FROM standings_payloads WHERE NOT {IS_PARSEABLE}"""

ACCEPTED_ROWS = f"""
SELECT * FROM ({FLATTEN_STANDINGS})
JOIN (SELECT payload_id, league_id, landed_at FROM standings_payloads) USING (payload_id)
WINDOW payload AS (PARTITION BY payload_id)
QUALIFY count(*) OVER payload = 30
    AND count(DISTINCT team) FILTER (wins >= 1 AND losses >= 1 AND win_pct IS NOT NULL) OVER payload = 30"""

PAYLOAD_REVISIONS = f"""
WITH accepted AS (
    SELECT *, first_value(payload_id) OVER (one_day ORDER BY landed_at, payload_id) AS first_payload_id,
           first_value(payload_id) OVER (one_day ORDER BY landed_at DESC, payload_id DESC) AS last_payload_id
    FROM ({ACCEPTED_ROWS}) WINDOW one_day AS (PARTITION BY feed_id, snapshot_date))
SELECT feed_id, snapshot_date, team,
       CASE WHEN a.wins IS NULL THEN 'added' WHEN z.wins IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       first_payload_id, last_payload_id, z.wins - a.wins AS wins_change,
       z.losses - a.losses AS losses_change, z.win_pct - a.win_pct AS win_pct_change
FROM (FROM accepted WHERE payload_id = first_payload_id) a
FULL JOIN (FROM accepted WHERE payload_id = last_payload_id) z
    USING (feed_id, snapshot_date, team, first_payload_id, last_payload_id)
WHERE [wins_change, losses_change, win_pct_change] IS DISTINCT FROM [0, 0, 0]"""

INGEST_SNAPSHOTS = f"""
SELECT feed_id, snapshot_date, team, league_id, payload_id,
       'raw_snapshot_' || strftime(snapshot_date, '%Y%m%d') AS snapshot_name, wins, losses, win_pct, season
FROM ({ACCEPTED_ROWS})
QUALIFY rank() OVER (PARTITION BY feed_id, snapshot_date ORDER BY landed_at DESC, payload_id DESC) = 1"""

REPLACE_RAW_SNAPSHOTS = f"""
WITH ingested AS ({INGEST_SNAPSHOTS})
SELECT feed_id, snapshot_name, league_id, team, wins, losses, win_pct, snapshot_date, season, payload_id
FROM (FROM ingested UNION ALL BY NAME FROM raw_snapshots ANTI JOIN ingested USING (feed_id, snapshot_name))"""
