"""DuckDB SQL equivalents of the streams' final output tables, over views named after the input tables."""

from pennant.plans.ingest.sql import ACCEPTED_ROWS, IS_PARSEABLE
from pennant.plans.quality.sql import NAME_DATE
from pennant.plans.report.sql import BY_LEAGUE, CARDS

FIRST_ACCEPTED_DAYS = f"""
SELECT feed_id, snapshot_date, team, league_id, wins, losses, win_pct, season, landed_at AS ingested_at,
       payload_id
FROM ({ACCEPTED_ROWS})
QUALIFY rank() OVER (PARTITION BY feed_id, snapshot_date ORDER BY landed_at, payload_id) = 1"""

LIVE_VALIDATION_RESULTS = f"""
SELECT feed_id, snapshot_name, count(*) AS total_rows, count(DISTINCT [team]) AS distinct_teams,
       count(*) FILTER (team IS NULL OR wins IS NULL OR losses IS NULL OR win_pct IS NULL) AS null_issues,
       if(total_rows = 30 AND distinct_teams = 30 AND null_issues = 0 AND {NAME_DATE} IS NOT NULL,
          'PASS', 'FAIL') AS status
FROM raw_snapshots WHERE starts_with(snapshot_name, 'raw_snapshot_') GROUP BY feed_id, snapshot_name"""

LATEST_STANDINGS = """
SELECT feed_id, team, snapshot_date, wins, losses, win_pct, ingested_at
FROM standings_history WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, team
    ORDER BY snapshot_date DESC, ingested_at, wins DESC, losses DESC, win_pct DESC) = 1"""

LEADER_CARDS = f"""
{BY_LEAGUE}
SELECT scope AS league_id, most_wins, most_wins_losses, most_wins_team, latest_date, last_ingested_at,
       row_count
FROM ({CARDS})"""

FEED_HEALTH = f"""
SELECT league_id, date_trunc('hour', landed_at) AS hour_start, count(*) AS payload_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_fetches,
       count(*) FILTER (http_status = 200 AND NOT {IS_PARSEABLE}) AS unreadable_count,
       count(*) FILTER (landed_at::DATE > snapshot_date) AS late_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM standings_payloads GROUP BY league_id, hour_start"""

FEED_SILENCES = """
SELECT feed_id, landed_at AS silent_from,
       lead(landed_at) OVER (PARTITION BY feed_id ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT feed_id, landed_at FROM standings_payloads WHERE http_status = 200)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM standings_payloads))
      > silent_from + INTERVAL 36 HOUR"""
