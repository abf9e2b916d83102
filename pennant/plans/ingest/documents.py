"""Parse and validate standings payloads.

Each payload stays in a single row through validation, so none of these transformations requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    map_contains_key,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from pennant.functions.parsing import (
    bind_once,
    decimal_number,
    is_json_object,
    parse_json_object,
)
from pennant.plans.quality.rules import evaluate_rules, build_rule_metrics, violation
from pennant.schemas import MEASURE_COLUMNS
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

# Only the fields in use are parsed. Stats are maps, to distinguish a missing key from an explicit null.
DOCUMENT_SCHEMA = """
    children: array<struct<standings: struct<entries: array<struct<
        team: struct<displayName: string>,
        stats: array<map<string, string>>
    >>>>>"""


def is_fetch_successful() -> Column:
    """Return whether the HTTP status is 200. Any other status, including null, is a failure."""
    return col("http_status").eqNullSafe(200)


def readable() -> Column:
    """Return whether the payload is a JSON object. Checks syntax only, at a third of the cost of parsing."""
    return is_json_object(col("payload"))


def parse_team_entries() -> Column:
    """Parse team entries in document order. Returns null for a failed fetch or a payload that isn't a JSON object."""

    def extract_entries(document: Column) -> Column:
        groups = F.filter(document["children"]["standings"]["entries"], isnotnull)
        return when(document.isNotNull(), coalesce(F.flatten(groups), array()))

    return when(
        is_fetch_successful(),
        bind_once(parse_json_object(col("payload"), DOCUMENT_SCHEMA), extract_entries),
    )


def with_team_rows(payloads: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `rows`, an array of (team, wins, losses, win_pct), which is null for an unparseable payload."""

    def get_last_stat(entry: Column, name: str) -> Column:
        return try_element_at(
            F.filter(entry["stats"], lambda stat: stat["name"] == name), lit(-1)
        )

    def build_team_row(entry: Column) -> Column:
        measures = (
            bind_once(get_last_stat(entry, stat), _stat_value).alias(measure)
            for measure, stat in zip(MEASURE_COLUMNS, spec.stat_names)
        )
        return struct(entry["team"]["displayName"].alias("team"), *measures)

    # Spark inlines a projected expression into every filter on it, which would parse each payload several
    # times. Generator output is never inlined, so wrap the expression in explode(array(...)).
    return payloads.withColumn(
        "rows", explode(array(transform(parse_team_entries(), build_team_row)))
    )


def validate_payloads(
    payloads: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the parsed `rows`, all rule `violations` and an `accepted` flag to each payload.

    The raw text is retained only for rejected payloads, which need it for quarantine.
    """
    rows = col("rows")
    distinct_team_count = size(array_distinct(array_compact(rows["team"])))
    metrics = build_rule_metrics(
        size(rows),
        distinct_team_count,
        lambda predicate: size(F.filter(rows, predicate)),
        spec,
    )
    violations = (
        when(~is_fetch_successful(), array(violation("bad_status", col("http_status"))))
        .when(rows.isNull(), array(violation("unreadable", lit(None))))
        .otherwise(evaluate_rules(metrics, spec))
    )
    return (
        with_team_rows(payloads, spec)
        .withColumn("violations", violations)
        .withColumn("accepted", ~array_contains("violations.blocking", True))
        .withColumn("payload", when(~col("accepted"), col("payload")))
    )


def flatten(parsed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Explode each parsed payload's `rows` into one typed row per team entry, numbered from 1."""
    entries = parsed.select(
        "payload_id", "feed_id", "snapshot_date", posexplode("rows").alias("at", "row")
    )
    return entries.select(
        "payload_id",
        _entry_no(),
        "feed_id",
        "snapshot_date",
        "row.*",
        lit(spec.season).cast("long").alias("season"),
    )


def explode_stats(payloads: DataFrame) -> DataFrame:
    """Return one row per team entry and stat name, keeping the last occurrence of a duplicate name."""
    entries = payloads.select(
        "payload_id", posexplode(parse_team_entries()).alias("at", "entry")
    )
    entries = entries.select(
        "payload_id",
        _entry_no(),
        col("entry.team.displayName").alias("team"),
        reverse("entry.stats").alias("last_first"),
    ).withColumn("names", transform("last_first", lambda stat: stat["name"]))
    named_stats = entries.withColumn(
        "stat_name", explode(array_distinct("names"))
    ).dropna(subset="stat_name")
    stat = get("last_first", array_position("names", col("stat_name")).cast("int") - 1)
    return named_stats.select(
        "payload_id",
        "entry_no",
        "stat_name",
        "team",
        _stat_value(stat).alias("stat_value"),
        stat["displayValue"].alias("display_value"),
        (~map_contains_key(stat, "value")).alias("from_display"),
    )


def _stat_value(stat: Column) -> Column:
    """Parse a stat's `value`, falling back to `displayValue` if the key is missing. An explicit null stays null."""
    text = when(map_contains_key(stat, "value"), stat["value"]).otherwise(
        stat["displayValue"]
    )
    return decimal_number(text)


def _entry_no() -> Column:
    return (col("at") + 1).cast("long").alias("entry_no")
