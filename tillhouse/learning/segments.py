"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tillhouse.learning.training import training_rows, with_clusters
from tillhouse.models.lineage import Tables
from tillhouse.reports.customers import customer_activity

_FEATURES = ("recency_days", "orders", "net_revenue")


def customer_segments(star: Tables, num_segments: int = 5) -> DataFrame:
    """Assign each identified buyer a ``segment`` ID using k-means.

    The three features are log-transformed and standardised so that neither high-spend outliers nor
    feature scales dominate the clustering. Negative revenue is clipped to zero.
    """
    customers = training_rows(customer_activity(star), "customer_id")
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    return with_clusters(features, "segment", num_segments, max_passes=100).drop(
        "features"
    )
