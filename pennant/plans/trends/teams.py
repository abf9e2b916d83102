"""Per-team time series. Every function takes the output of `aggregate_team_days`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from pennant.operators.picks import top_row_per_key
from pennant.operators.runs import with_run_number
from pennant.operators.simplify import simplify_lines
from pennant.plans.days import (
    TEAM_DAY,
    TOTAL_COLUMNS,
    team_date_window,
    period_win_pct,
    with_deltas,
)
from pennant.schemas import FEED_TEAM_KEY


def compute_rolling_form(team_days: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each day's deltas from the team's latest snapshot at least `lookback_days` earlier, however old."""
    date_window = Window.partitionBy(FEED_TEAM_KEY).orderBy(unix_date("snapshot_date"))
    baseline_window = date_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days
    )
    deltas = team_days.select(
        *TEAM_DAY,
        last("snapshot_date").over(baseline_window).alias("base_date"),
        *(
            (col(name) - last(name).over(baseline_window)).alias(f"{name}_gained")
            for name in TOTAL_COLUMNS
        ),
    )
    return deltas.withColumn(
        "form_pct", period_win_pct(col("wins_gained"), col("losses_gained"))
    )


def find_longest_streaks(team_days: DataFrame) -> DataFrame:
    """Find each team's longest winning and losing streaks by game count, keeping the earliest on ties.

    A day counts as winning if only wins increased and as losing if only losses increased. Days with no change
    are skipped, and any other change ends the streak.
    """
    won = col("wins_gained")
    lost = col("losses_gained")
    streak_kind = when((won > 0) & (lost == 0), "winning").when(
        (lost > 0) & (won == 0), "losing"
    )
    game_days = (
        with_deltas(team_days)
        .filter((won != 0) | (lost != 0))
        .withColumn("kind", streak_kind)
    )
    streaks = (
        with_run_number(game_days, FEED_TEAM_KEY, "snapshot_date", same=["kind"])
        .dropna(subset="kind")
        .groupBy(*FEED_TEAM_KEY, "kind", "run")
        .agg(
            F.sum(won + lost).alias("games"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    return top_row_per_key(
        streaks, [*FEED_TEAM_KEY, "kind"], ["games", -col("run")]
    ).drop("run")


def build_validity_intervals(team_days: DataFrame) -> DataFrame:
    """Collapse each run of an unchanged win-loss record into an SCD Type 2 interval, [`valid_from`, `valid_to`).

    Missing dates don't close an interval, and each team's last interval has a null `valid_to`.
    """
    date_window = team_date_window()
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record = struct(*TOTAL_COLUMNS)
    numbered = team_days.withColumns(
        {
            "day_no": row_number().over(date_window),
            "day_count": count("*").over(unbounded_window),
            "unchanged": record.eqNullSafe(
                struct(*(lag(name).over(date_window) for name in TOTAL_COLUMNS))
            ),
        }
    )
    next_start = coalesce(lead("day_no").over(date_window), col("day_count") + 1)
    return numbered.filter(~col("unchanged")).select(
        *FEED_TEAM_KEY,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(date_window).alias("valid_to"),
        *TOTAL_COLUMNS,
        (next_start - col("day_no")).alias("days_seen"),
    )


def forward_fill_gaps(team_days: DataFrame) -> DataFrame:
    """Return one row per calendar date from a team's first snapshot to its last, forward-filling missing dates."""
    days_to_next = coalesce(
        datediff(lead("snapshot_date").over(team_date_window()), "snapshot_date"),
        lit(1),
    )
    exploded = team_days.withColumn("reach", days_to_next).withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    return exploded.select(
        *FEED_TEAM_KEY,
        date_add("snapshot_date", col("age")).alias("calendar_date"),
        col("snapshot_date").alias("source_date"),
        *TOTAL_COLUMNS,
        (col("age") > 0).alias("is_filled"),
    )


def fit_pace_lines(team_days: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Fit a least-squares line of wins over time per team and project it `horizon_days` past the last snapshot."""
    epoch_day = unix_date("snapshot_date")
    slope = regr_slope("wins", epoch_day)
    return team_days.groupBy(FEED_TEAM_KEY).agg(
        count("*").alias("day_count"),
        F.max("snapshot_date").alias("last_date"),
        slope.alias("wins_per_day"),
        (
            avg("wins") + slope * (F.max(epoch_day) + horizon_days - avg(epoch_day))
        ).alias("projected_wins"),
    )


def find_margin_turning_points(team_days: DataFrame, tolerance: float = 3) -> DataFrame:
    """Simplify each team's wins-minus-losses series, staying within `tolerance` games of the original line."""
    margins = team_days.withColumn("margin", col("wins") - col("losses"))
    return simplify_lines(margins, FEED_TEAM_KEY, "snapshot_date", "margin", tolerance)
