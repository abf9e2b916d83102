"""Forecast each team's win percentage over the coming weeks.

The model is beta-binomial: a team's record is smoothed with a prior of `prior_games` games at 0.5. Training
selects the prior strength by backtesting and uses no data after the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from pennant.plans.days import TOTAL_COLUMNS, get_records_as_of, period_win_pct
from pennant.schemas import FEED_TEAM_KEY
from pennant.sources.dataset import table_path
from pennant.sources.tables import overwrite_table

HORIZON = timedelta(days=28)

# Search grid for the prior strength: 1 to 512 games, log-spaced by a factor of sqrt(2).
CANDIDATE_PRIORS = [2 ** (step / 2) for step in range(19)]

# Fallback prior strength when there is too little history to train on.
DEFAULT_PRIOR = 32.0

# How long before the cutoff each backtest period ends.
_BACKTEST_LAGS = [timedelta(days=0), timedelta(days=7), timedelta(days=14)]

_MODEL_NAME = "forecast_model"
_MODEL_SCHEMA = "prior_games double, training_error double, training_rows bigint"


def train(
    history: DataFrame, cutoff: date, model_dir: str, horizon: timedelta = HORIZON
) -> None:
    """Backtest all candidate priors in one pass and save the one with the lowest mean squared error."""
    periods = [(cutoff - lag - horizon, cutoff - lag) for lag in _BACKTEST_LAGS]
    examples = _compute_outcomes(history, periods).dropna(subset="actual_share")
    candidate_errors = (
        struct(
            _mean_squared_error(_smoothed_win_share(lit(prior))).alias("error"),
            lit(prior).alias("prior"),
        )
        for prior in CANDIDATE_PRIORS
    )
    best_fit = examples.agg(
        least(*candidate_errors).alias("best"), count("*").alias("training_rows")
    )
    prior = when(col("training_rows") > 0, col("best.prior")).otherwise(DEFAULT_PRIOR)
    model = best_fit.withColumns(
        {"prior_games": prior, "training_error": col("best.error")}
    ).drop("best")
    overwrite_table(model, model_dir, _MODEL_NAME)


def score(
    history: DataFrame, cutoff: date, model_dir: str, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each team's record at the cutoff, its `predicted_share`, and the `actual_share` observed so far."""
    model = history.sparkSession.read.schema(_MODEL_SCHEMA).parquet(
        table_path(model_dir, _MODEL_NAME)
    )
    prediction = _smoothed_win_share(lit(model.first()["prior_games"]))
    return _compute_outcomes(history, [(cutoff, cutoff + horizon)]).withColumn(
        "predicted_share", prediction
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the MSE of the forecast and of two baselines: a constant 0.5 and the win percentage at the cutoff."""
    current_win_pct = coalesce(
        try_divide("wins", col("wins") + col("losses")), lit(0.5)
    )
    return scored.agg(
        count("actual_share").alias("teams"),
        _mean_squared_error(col("predicted_share")).alias("model_error"),
        _mean_squared_error(lit(0.5)).alias("even_error"),
        _mean_squared_error(current_win_pct).alias("record_error"),
    )


def _compute_outcomes(
    history: DataFrame, periods: list[tuple[date, date]]
) -> DataFrame:
    """Return each team's wins and losses at the start of each period and its win percentage during the period."""
    dates = sorted({day for period in periods for day in period})

    def record_as_of(day: date) -> Column:
        return col("records")[dates.index(day)]

    bounds = (
        struct(record_as_of(start).alias("start"), record_as_of(end).alias("end"))
        for start, end in periods
    )
    team_periods = (
        get_records_as_of(history, dates)
        .select(*FEED_TEAM_KEY, inline(array(*bounds)))
        .dropna(subset="start")
    )
    deltas = (col("end")[name] - col("start")[name] for name in TOTAL_COLUMNS)
    return team_periods.select(
        *FEED_TEAM_KEY, "start.*", period_win_pct(*deltas).alias("actual_share")
    )


def _smoothed_win_share(prior_games: Column) -> Column:
    wins, losses = (greatest(name, lit(0.0)) for name in TOTAL_COLUMNS)
    return (wins + prior_games / 2) / (wins + losses + prior_games)


def _mean_squared_error(prediction: Column) -> Column:
    return avg(F.pow(prediction - col("actual_share"), 2))
