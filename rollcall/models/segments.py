"""Segment desktop users by browsing frequency, timing and intensity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from rollcall.days import DATE_COLUMN, collect_distinct_days
from rollcall.functions.times import count_distinct_days
from rollcall.plans.desktop import Desktop
from rollcall.session import materialize
from rollcall.sources.inputs import DELIVERY_DATE
from rollcall.vocabulary import VISITED_5_URI

FEATURES = ("active_share", "weekend_share", "visited_share")


def fit_segments(df: DataFrame, features: Sequence[str], num_segments: int) -> Column:
    """Fit k-means and return an expression that assigns each row to its nearest centroid.

    Rows with identical features are aggregated into one weighted point, so each iteration reads
    far fewer rows than the input has. Segments are numbered by their centroid's first feature.
    """
    feature_vector = array_to_vector(array(*features)).alias("features")
    points = materialize(df.groupBy(*features).count().select(feature_vector, "count"))
    if points.count() < 2:
        return lit(0)
    model = KMeans(
        k=num_segments, weightCol="count", seed=1, maxIter=50, tol=0.002
    ).fit(points)
    distances = [
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(features, centroid)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    ]
    candidates = (
        f"struct({dist} AS distance, {i} AS segment)"
        for i, dist in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)})).segment")


def desktop_usage_segments(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Assign each desktop client to a k-means usage segment; segment 0 is the least active."""
    desktop = Desktop(spark, source_dir)
    delivery_dates = collect_distinct_days(desktop.delivered(), DELIVERY_DATE)
    monthly_counts = desktop.client_months().agg(
        count_distinct_days(DATE_COLUMN).alias("days"),
        count_distinct_days(DATE_COLUMN, f"weekday({DATE_COLUMN}) >= 5").alias(
            "weekend_days"
        ),
        count_distinct_days(DATE_COLUMN, VISITED_5_URI).alias("visited_days"),
    )
    clients = materialize(
        monthly_counts.groupBy("client_id").agg(
            expr(f"try_divide(sum(days), {len(delivery_dates)}) AS active_share"),
            expr("sum(weekend_days) / sum(days) AS weekend_share"),
            expr("sum(visited_days) / sum(days) AS visited_share"),
        )
    )
    return clients.withColumn("segment", fit_segments(clients, FEATURES, segments))
