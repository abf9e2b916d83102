"""Fetch team logos and encode them as data URIs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    when,
)

from pennant.functions.uris import data_uri, logo_url
from pennant.operators.joins import join_lookup
from pennant.operators.picks import top_row_per_key
from pennant.schemas import FEED_TEAM_KEY
from pennant.sources.scratch import pin
from pennant.sources.tables import Table
from pennant.sources.web import HTTP_RESPONSE_SCHEMA, ResponseSource

VARIANTS = ["light", "dark"]

# Maximum string length that a report can display without truncation.
MAX_URI_LENGTH = 32766

CACHE_TTL = timedelta(days=7)


def is_usable_response() -> Column:
    """Return whether a response has a body and an HTTP status below 400."""
    return (col("http_status") < 400).eqNullSafe(True) & isnotnull("body")


def build_logo_requests(feeds: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per mapped team and `logo_variant`, with its `url`. Teams of unknown feeds are ignored."""
    teams = join_lookup(codes, feeds.select("feed_id", "logo_base"), ["feed_id"])
    variants = teams.withColumn("logo_variant", explode(lit(VARIANTS)))
    url = logo_url(col("logo_base"), col("code"), col("logo_variant"))
    return variants.select(*FEED_TEAM_KEY, "code", "logo_variant", url.alias("url"))


def fetch_responses(
    requests: DataFrame,
    source: ResponseSource,
    cache_path: str | None = None,
    ttl: timedelta = CACHE_TTL,
) -> DataFrame:
    """Fetch the response for each distinct requested URL.

    If `cache_path` is set, usable responses are cached there and reused until `ttl` expires. Missing or
    oversized logos are always refetched so that upstream fixes are picked up.
    """
    urls = requests.select("url").distinct()
    if cache_path is None:
        return source(urls)
    cache = Table(
        requests.sparkSession,
        cache_path,
        f"{HTTP_RESPONSE_SCHEMA}, obtained_at timestamp",
    )
    now = F.now()
    within_limit = length(data_uri(col("body"))) <= MAX_URI_LENGTH
    unexpired = (
        cache.read()
        .filter(col("obtained_at") > now - ttl)
        .join(urls, "url", "left_semi")
    )
    cache_hits = pin(
        top_row_per_key(unexpired, ["url"], ["obtained_at"])
        .filter(within_limit)
        .drop("obtained_at")
    )
    fetched = pin(source(urls.join(cache_hits, "url", "left_anti")))
    cache.append(fetched.filter(is_usable_response()).withColumn("obtained_at", now))
    return fetched.unionByName(cache_hits)


def classify_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each request as missing, timeout, error or ok, and include its HTTP status and body size."""
    outcome = (
        when(isnull("http_status"), "timeout")
        .when(is_usable_response(), "ok")
        .otherwise("error")
    )
    body_bytes = octet_length("body").cast("long")
    results = responses.select(
        "url", "http_status", body_bytes.alias("body_bytes"), outcome.alias("outcome")
    )
    request_outcomes = join_lookup(requests, results, ["url"], "left").fillna(
        "missing", "outcome"
    )
    return request_outcomes.select(*FEED_TEAM_KEY, "logo_variant", *results.columns)


def with_data_uri(responses: DataFrame) -> DataFrame:
    """Replace `body` with `data_uri`, `uri_length` and `too_long`, all null for an unusable response."""
    return (
        responses.withColumn(
            "data_uri", when(is_usable_response(), data_uri(col("body")))
        )
        .withColumn("uri_length", length("data_uri").cast("long"))
        .withColumn("too_long", col("uri_length") > MAX_URI_LENGTH)
        .drop("body")
    )
