"""Logistic regression model of the probability that a feed's next snapshot fails validation.

Failures occur in bursts and are concentrated in certain feeds, so the features are the feed's rolling and
cumulative failure rates. All features exclude the date being scored to avoid target leakage.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
)

from pennant.functions.names import parse_name_date
from pennant.operators.ranking import Ranking
from pennant.plans.quality.verdicts import failed
from pennant.schemas import FEED_DAY_KEY
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

# Window sizes, in snapshots, for the rolling failure rates used alongside the cumulative rate.
_LOOKBACK_WINDOWS = (1, 2, 7)

# Pseudocount of passing snapshots, so that one early failure doesn't dominate a feed's cumulative rate.
_SMOOTHING_PSEUDOCOUNT = 10

_MODEL_NAME = "failure_risk_model"


def build_daily_features(
    log: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return, per feed and logged date, whether any validation `failed` and the `features` from earlier dates."""
    snapshot_date = parse_name_date(col("snapshot_name"), spec.prefix).alias(
        "snapshot_date"
    )
    labels = (
        log.groupBy("feed_id", snapshot_date)
        .agg(bool_or(failed()).alias("failed"))
        .dropna()
    )
    window = Window.partitionBy("feed_id").orderBy("snapshot_date")

    def count_failures(frame_start: int) -> Column:
        return count_if("failed").over(window.rowsBetween(frame_start, -1))

    overall_rate = count_failures(Window.unboundedPreceding) / (
        row_number().over(window) - 1 + _SMOOTHING_PSEUDOCOUNT
    )
    return labels.withColumn(
        "features",
        array(overall_rate, *(count_failures(-n) / n for n in _LOOKBACK_WINDOWS)),
    )


def train(daily_features: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit on the `build_daily_features` rows before the cutoff and save the model."""
    train_df = daily_features.filter(col("snapshot_date") < cutoff)
    examples = train_df.select("features", col("failed").cast("double").alias("label"))
    # Two synthetic examples ("never failed, passes" and "always failed, fails") act as a weak prior that
    # keeps the fit well-defined when the log is empty or contains only one class.
    label = col("id").cast("double")
    prior = daily_features.sparkSession.range(2, numPartitions=1).select(
        array_repeat(label, 1 + len(_LOOKBACK_WINDOWS)), label
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _vectorize_features(examples.union(prior))
    )
    model.write().overwrite().save(f"{model_dir}/{_MODEL_NAME}")


def score(daily_features: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Predict `risk` with the saved model for the `build_daily_features` rows on or after the cutoff."""
    test_df = _vectorize_features(daily_features.filter(col("snapshot_date") >= cutoff))
    scored = LogisticRegressionModel.load(f"{model_dir}/{_MODEL_NAME}").transform(
        test_df
    )
    return scored.select(
        *FEED_DAY_KEY, "failed", vector_to_array(col("probability"))[1].alias("risk")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a failed day scores higher than a passing one, with ties counting half."""
    ranked = Ranking(["everything"], "risk", FEED_DAY_KEY).apply(
        scored.withColumn("everything", lit(True))
    )
    rank_counts = ranked.groupBy("rank").agg(
        count("*").alias("days"), count_if("failed").alias("failures")
    )
    # Mann-Whitney U statistic: the sum of the failures' midranks minus the sum of their within-class ranks.
    failure_count = F.sum("failures")
    pass_count = F.sum("days") - F.sum("failures")
    rank_sum = F.sum(col("failures") * (col("rank") + (col("days") - 1) / 2))
    auc = try_divide(
        try_divide(rank_sum, failure_count) - (failure_count + 1) / 2, pass_count
    )
    return rank_counts.agg(
        failure_count.alias("failed_days"),
        pass_count.alias("passed_days"),
        auc.alias("auc"),
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
