"""DuckDB SQL equivalents of the dimension jobs, run against views named after the input tables."""

DATA_URI = r"""'data:image/svg+xml;utf8,' || list_reduce(
    [' ', '=', ':', '/', ';', ',', '(', ')'],
    lambda encoded, mark: replace(encoded, url_encode(mark), mark),
    url_encode(trim(regexp_replace(body, '[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+', ' ', 'g'), ' ')))"""

LOGO_DATA_URIS = f"""
SELECT *, length(data_uri) AS uri_length, length(data_uri) > 32766 AS too_long
FROM (SELECT response_id, url, {DATA_URI} AS data_uri
      FROM logo_responses WHERE http_status < 400 AND body IS NOT NULL)"""

REQUESTS_WITH_RESPONSES = f"""
SELECT *
FROM (SELECT feed_id, team, code, logo_variant,
             logo_base || '/' || logo_variant || '/' || code || '_' || logo_variant[1] || '.svg' AS url
      FROM (SELECT *, unnest(['light', 'dark']) AS logo_variant FROM team_codes JOIN feeds USING (feed_id)))
LEFT JOIN (FROM logo_responses
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1)
    USING (url)
LEFT JOIN ({LOGO_DATA_URIS}) USING (url, response_id)"""

FETCH_LOGOS = f"""
SELECT feed_id, team, logo_variant, url, http_status, strlen(body) AS body_bytes,
       CASE WHEN response_id IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 OR body IS NULL THEN 'error' ELSE 'ok' END AS outcome
FROM ({REQUESTS_WITH_RESPONSES})"""

DIMENSION_BUILD_VIOLATIONS = f"""
WITH logos AS ({REQUESTS_WITH_RESPONSES})
SELECT feed_id, 'entry_count' AS rule, '' AS url, count(team) AS observed
FROM feeds LEFT JOIN team_codes USING (feed_id) GROUP BY feed_id HAVING count(team) <> 30
UNION SELECT feed_id, 'unavailable', url, http_status FROM logos WHERE data_uri IS NULL
UNION SELECT feed_id, 'too_long', url, uri_length FROM logos WHERE too_long"""

BUILD_TEAM_DIMENSION = f"""
SELECT feed_id, team, upper(code) AS team_code,
       max(data_uri) FILTER (logo_variant = 'light') AS logo_url,
       max(data_uri) FILTER (logo_variant = 'dark') AS logo_url_dark
FROM ({REQUESTS_WITH_RESPONSES}) ANTI JOIN ({DIMENSION_BUILD_VIOLATIONS}) USING (feed_id)
GROUP BY feed_id, team, code"""

LATEST_STANDINGS_WITH_LOGOS = f"""
SELECT league_id, feed_id, snapshot_date, team, wins, losses, win_pct, team_code, logo_url, logo_url_dark
FROM (FROM standings_history QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY league_id))
LEFT JOIN ({BUILD_TEAM_DIMENSION}) USING (feed_id, team)"""

CODE_MAPPING_ISSUES = """
SELECT *, 'shared_code' AS fault FROM team_codes QUALIFY count(*) OVER (PARTITION BY feed_id, upper(code)) > 1
UNION ALL
SELECT *, 'unused_name' FROM team_codes ANTI JOIN standings_history USING (feed_id, team)"""

REFRESH_TEAM_DIMENSION = f"""
WITH first_answers AS (
    FROM logo_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) = 1),
a AS (WITH logo_responses AS (FROM first_answers) {BUILD_TEAM_DIMENSION}), z AS ({BUILD_TEAM_DIMENSION})
SELECT z.*, CASE WHEN a.team IS NULL THEN 'added'
                 WHEN a.logo_url = z.logo_url AND a.logo_url_dark = z.logo_url_dark THEN 'unchanged'
                 ELSE 'changed' END AS state
FROM z LEFT JOIN a USING (feed_id, team)
UNION ALL SELECT *, 'kept' FROM a ANTI JOIN z USING (feed_id)"""
