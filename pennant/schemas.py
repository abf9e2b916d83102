"""Explicit input table schemas and the key columns shared across jobs. Schemas are never inferred."""

MEASURE_COLUMNS = ["wins", "losses", "win_pct"]
REQUIRED_COLUMNS = ["team", *MEASURE_COLUMNS]

SNAPSHOT_KEY = ["feed_id", "snapshot_name"]
FEED_DAY_KEY = ["feed_id", "snapshot_date"]
FEED_TEAM_KEY = ["feed_id", "team"]
LEAGUE_DAY_KEY = ["league_id", "snapshot_date"]
LEAGUE_TEAM_KEY = ["league_id", "team"]

FEEDS_SCHEMA = "feed_id bigint, league_id bigint, feed_name string, logo_base string"

ENDPOINTS_SCHEMA = "feed_id bigint, standings_url string"

PAYLOADS_SCHEMA = """
    payload_id bigint, league_id bigint, feed_id bigint, snapshot_date date,
    landed_at timestamp_ntz, http_status int, payload string"""

CATALOG_SCHEMA = "feed_id bigint, table_name string, column_names array<string>"

RAW_SCHEMA = """
    feed_id bigint, league_id bigint, snapshot_name string, team string, wins double, losses double,
    win_pct double, snapshot_date date, season bigint, tied_games double"""

VALIDATION_RESULTS_SCHEMA = """
    feed_id bigint, snapshot_name string, total_rows bigint, distinct_teams bigint,
    null_issues bigint, status string"""

LOG_SCHEMA = f"{VALIDATION_RESULTS_SCHEMA}, validated_at timestamp_ntz"

HISTORY_SCHEMA = """
    feed_id bigint, snapshot_date date, team string, league_id bigint, wins double, losses double,
    win_pct double, season bigint, ingested_at timestamp_ntz"""

TEAM_CODES_SCHEMA = "feed_id bigint, team string, code string"

RESPONSES_SCHEMA = "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string"

SELECTIONS_SCHEMA = """
    selection_id bigint, league_id bigint, date_from date, date_to date, pct_low double,
    pct_high double, teams array<string>, inverted boolean"""

INPUT_TABLES = {
    "feeds": FEEDS_SCHEMA,
    "feed_endpoints": ENDPOINTS_SCHEMA,
    "standings_responses": RESPONSES_SCHEMA,
    "standings_payloads": PAYLOADS_SCHEMA,
    "snapshot_catalog": CATALOG_SCHEMA,
    "raw_snapshots": RAW_SCHEMA,
    "validation_log": LOG_SCHEMA,
    "standings_history": HISTORY_SCHEMA,
    "team_codes": TEAM_CODES_SCHEMA,
    "logo_responses": RESPONSES_SCHEMA,
    "report_selections": SELECTIONS_SCHEMA,
}
