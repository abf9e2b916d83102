"""K-means clustering of team win percentage trends across all leagues."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    transform,
    try_divide,
)

from pennant.operators.skew import estimate_task_count
from pennant.plans.days import get_records_as_of
from pennant.schemas import FEED_TEAM_KEY
from pennant.sources.scratch import checkpoint_with_count

# K-means converges once no centroid moves by more than 0.1 percentage points.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


def build_season_profiles(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return win percentages as of each of the ascending `dates`, for teams with a record by the first date."""

    def compute_win_pct(record: Column) -> Column:
        return coalesce(
            try_divide(record["wins"], record["wins"] + record["losses"]), lit(0.5)
        )

    eligible_teams = get_records_as_of(history, dates).filter(
        col("records")[0].isNotNull()
    )
    return eligible_teams.select(
        *FEED_TEAM_KEY, transform("records", compute_win_pct).alias("profile")
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means and add `cluster_no`, the zero-based index of the nearest centroid."""
    profiles, row_count = checkpoint_with_count(profiles)
    if not row_count:
        return profiles.withColumn("cluster_no", lit(0))
    # The partition count was sized for the history. Coalesce to reduce task overhead in every iteration.
    profiles = profiles.coalesce(estimate_task_count(profiles.sparkSession, row_count))
    kmeans = KMeans(k=num_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    return (
        kmeans.setFeaturesCol("profile")
        .setPredictionCol("cluster_no")
        .fit(profiles)
        .transform(profiles)
    )


def describe_clusters(assignments: DataFrame, profile_length: int) -> DataFrame:
    """Return each cluster's `mean_profile` and `team_count`."""
    mean_profile = array(*(avg(col("profile")[i]) for i in range(profile_length)))
    return assignments.groupBy("cluster_no").agg(
        mean_profile.alias("mean_profile"), count("*").alias("team_count")
    )
