"""Cluster schedules into weekly booking patterns, such as full time or mornings only."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from slotbook.concurrency import run_concurrently
from slotbook.plans.presence import WEEKDAY_MINUTES, weekday_minutes
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables

# A bad initialization can leave k-means in a poor local optimum, so fit with multiple seeds.
SEEDS = (0, 1)


def weekly_pattern_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 6
) -> DataFrame:
    """Return each schedule's booked minutes per weekday and its k-means cluster.

    The model is fitted on the distinct weekly patterns, weighted by their schedule counts.
    """
    weeks = materialize(
        weekday_minutes(open_tables(spark, source).schedule_detail), "weeks"
    )
    distinct_weeks = materialize(
        weeks.groupBy(*WEEKDAY_MINUTES).count(), "distinct-weeks"
    )
    if distinct_weeks.count() < 2:
        return weeks.withColumn("cluster_id", lit(0))
    features = array_to_vector(array(*WEEKDAY_MINUTES).cast("array<double>"))
    train_df = distinct_weeks.withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters, weightCol="count", predictionCol="cluster_id", tol=1.0
        )
        return k_means.setSeed(seed).fit(train_df)

    best_model = min(
        run_concurrently(spark, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(weeks.withColumn("features", features)).drop("features")
