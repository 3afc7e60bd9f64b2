"""Behavioural visitor segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.functions.events import PAGE_NUMBER
from clickloom.functions.stats import sample_variance
from clickloom.sources.scratch import materialize

COUNT_COLUMNS = ("sessions", "page_views", "products", "order_count")


def visitor_activity(pageviews: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Count distinct sessions, pages, products and orders for each visitor with page views."""
    views = pageviews.filter(F.col("visitor_key").isNotNull())
    browsing_counts = (
        views.groupBy("visitor_key", "session_key")
        .agg(F.count_distinct(PAGE_NUMBER).alias("pages"))
        .groupBy("visitor_key")
        .agg(F.count("*").alias("sessions"), F.sum("pages").alias("page_views"))
    )
    product_counts = views.groupBy("visitor_key").agg(
        F.count_distinct("product").alias("products")
    )
    order_counts = checkouts.groupBy("visitor_key").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    joined = browsing_counts.join(product_counts, "visitor_key").join(
        order_counts, "visitor_key", "left"
    )
    return joined.fillna(0, ["order_count"])


def segment_visitors(
    activity: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a ``segment`` column by clustering standardized log counts; 0 is the least active.

    Most visitors share a few count vectors, so the model is fitted on distinct points weighted by
    visitor count. The best of ``num_runs`` fits is kept, as k-means can reach a poor local optimum.
    """
    activity = materialize(activity)
    log_counts = [F.log1p(column) for column in COUNT_COLUMNS]
    visitor_count, means, variances = activity.agg(
        F.count("*"),
        F.array(*map(F.avg, log_counts)),
        F.array(*map(sample_variance, log_counts)),
    ).first()
    if not any(variances):
        return activity.withColumn("segment", F.lit(0))
    scaled = [
        (
            (log_count - mean) / (variance * (visitor_count - 1) / visitor_count) ** 0.5
            if variance
            else F.lit(0.0)
        )
        for log_count, mean, variance in zip(log_counts, means, variances)
    ]
    features = array_to_vector(F.array(*scaled)).alias("features")
    distinct_activity = activity.groupBy(*COUNT_COLUMNS).count().orderBy(*COUNT_COLUMNS)
    points = materialize(distinct_activity.select(features, "count"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100).fit(
            points
        )

    models = map_concurrently(activity.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = best_model.transform(activity.select("*", features))
    return predictions.select(*activity.columns, segment.cast("int").alias("segment"))
