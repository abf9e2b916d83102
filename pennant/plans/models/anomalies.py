"""Anomaly detection for snapshots that pass validation but show unusual changes in the standings.

Each snapshot is summarized by signals that measure how its teams changed since their previous snapshot.
Training estimates each signal's center and scale from quantiles, so outliers in the history don't inflate
the scale. A snapshot's anomaly score is the largest absolute robust z-score among its signals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from pennant.functions.names import parse_name_date
from pennant.operators.joins import join_lookup
from pennant.plans.audit.plausibility import PCT_TOLERANCE, win_pct_error
from pennant.plans.days import TOTAL_COLUMNS, team_date_window, aggregate_team_days
from pennant.plans.quality.verdicts import validate_snapshot_rows, passed
from pennant.schemas import FEED_DAY_KEY, REQUIRED_COLUMNS, SNAPSHOT_KEY
from pennant.sources.dataset import table_path
from pennant.sources.tables import overwrite_table
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

# Minimum scale per signal, used when the signal has near-zero variance in the history.
SIGNAL_RESOLUTION = {
    "games_per_day": 0.05,
    "most_games_per_day": 0.5,
    "largest_fall": 0.2,
    "win_loss_imbalance": 0.05,
    "largest_pct_error": PCT_TOLERANCE,
    "unknown_team_share": 0.02,
}

ANOMALY_THRESHOLD = 4.0

# A normal distribution has this many standard deviations between its 10th and 90th percentile.
_DECILE_RANGE = 2.563

_MODEL_NAME = "movement_model"
_MODEL_SCHEMA = "signal string, usual double, spread double"


def get_unloaded_rows(
    raw: DataFrame, history: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the rows of valid raw snapshots whose feed and date are not yet in the history."""
    results = validate_snapshot_rows(raw.select(SNAPSHOT_KEY).distinct(), raw, spec)
    snapshot_date = parse_name_date(col("snapshot_name"), spec.prefix).alias(
        "snapshot_date"
    )
    loaded_keys = history.select(FEED_DAY_KEY).distinct()
    pending = (
        results.filter(passed())
        .select(*SNAPSHOT_KEY, snapshot_date)
        .join(loaded_keys, FEED_DAY_KEY, "left_anti")
    )
    return join_lookup(raw.drop("snapshot_date"), pending, SNAPSHOT_KEY)


def compute_movement_signals(history: DataFrame, unloaded: DataFrame) -> DataFrame:
    """Compute signals per feed and date for both loaded and unloaded rows, flagging the latter as `is_new`.

    Each team is compared with whichever of its two previous records is closer in wins and losses. This is the
    most recent one unless it was an outlier, so a valid snapshot isn't flagged for returning to normal. A
    feed's first date is scored on win percentage error alone.
    """
    combined = history.select(*FEED_DAY_KEY, *REQUIRED_COLUMNS).unionByName(
        unloaded.select(*FEED_DAY_KEY, *REQUIRED_COLUMNS, "snapshot_name"),
        allowMissingColumns=True,
    )
    # A valid percentage can't be off by more than 1, so cap the error there. This also maps NaN to 1.
    pct_error = least(coalesce(win_pct_error(), lit(0.0)), lit(1.0))
    is_new = bool_or(isnotnull("snapshot_name")).alias("is_new")
    team_days = aggregate_team_days(
        combined, F.max(pct_error).alias("pct_error"), is_new
    )
    team_days = team_days.withColumn(
        "move", least(_change_since_lag(1), _change_since_lag(2))
    )

    win_delta, loss_delta = (
        nanvl(f"move.{name}", lit(None)) for name in ("won", "lost")
    )
    games_per_day = (win_delta + loss_delta) / col("move.days")
    signals = team_days.groupBy(FEED_DAY_KEY).agg(
        bool_or("is_new").alias("is_new"),
        avg(games_per_day).alias("games_per_day"),
        F.max(games_per_day).alias("most_games_per_day"),
        F.max(greatest(-win_delta, -loss_delta, lit(0.0))).alias("largest_fall"),
        F.abs(avg(win_delta - loss_delta)).alias("win_loss_imbalance"),
        F.max("pct_error").alias("largest_pct_error"),
        (1 - count("move") / count("*")).alias("unknown_team_share"),
    )
    previous_date = lag("snapshot_date").over(
        Window.partitionBy("feed_id").orderBy("snapshot_date")
    )
    unknown_team_share = when(previous_date.isNotNull(), col("unknown_team_share"))
    return signals.withColumns(
        {"previous_date": previous_date, "unknown_team_share": unknown_team_share}
    )


def train(signals: DataFrame, model_dir: str) -> None:
    """Estimate each signal's median and robust standard deviation from the loaded dates and save the model."""
    values = signals.filter(~col("is_new")).unpivot(
        [], list(SIGNAL_RESOLUTION), "signal", "value"
    )
    p10, median, p90 = (
        percentile_approx("value", [0.1, 0.5, 0.9])[i] for i in range(3)
    )
    model = values.groupBy("signal").agg(
        median.alias("usual"), ((p90 - p10) / _DECILE_RANGE).alias("spread")
    )
    overwrite_table(model, model_dir, _MODEL_NAME)


def score(
    signals: DataFrame, model_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return `anomaly_score`, `main_signal`, `is_anomaly` and all signals for each unloaded feed and date."""
    model = signals.sparkSession.read.schema(_MODEL_SCHEMA).parquet(
        table_path(model_dir, _MODEL_NAME)
    )
    signal_stats = model.dropna().take(len(SIGNAL_RESOLUTION))

    def score_signal(signal: str, median: float, scale: float) -> Column:
        z_score = F.abs(col(signal) - median) / max(scale, SIGNAL_RESOLUTION[signal])
        return struct(z_score.alias("anomaly_score"), lit(signal).alias("main_signal"))

    default_score = struct(
        lit(0.0).alias("anomaly_score"), lit(None).cast("string").alias("main_signal")
    )
    max_score = array_max(
        array(default_score, *(score_signal(*row) for row in signal_stats))
    )
    return (
        signals.filter("is_new")
        .withColumn("worst", max_score)
        .withColumn("is_anomaly", col("worst.anomaly_score") > threshold)
        .select(
            *FEED_DAY_KEY, "previous_date", "worst.*", "is_anomaly", *SIGNAL_RESOLUTION
        )
    )


def _change_since_lag(offset: int) -> Column:
    """Return a team's deltas from `offset` records earlier as a struct that sorts by magnitude, or null if none."""
    win_delta, loss_delta = (
        col(name) - lag(name, offset).over(team_date_window()) for name in TOTAL_COLUMNS
    )
    days = datediff(
        "snapshot_date", lag("snapshot_date", offset).over(team_date_window())
    )
    magnitude = F.abs(win_delta) + F.abs(loss_delta)
    return when(
        days > 0,
        struct(
            magnitude,
            days.alias("days"),
            win_delta.alias("won"),
            loss_delta.alias("lost"),
        ),
    )
