"""Machine learning queries over the star schema built from a folder's valid feed rows."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import forecast, recommendations, segments
from tillhouse.models.lineage import plan_star


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per store for the last four weeks."""
    return forecast.forecast_store_revenue(plan_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identified buyers into five segments by recency, frequency and spend."""
    return segments.customer_segments(plan_star(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items each identified customer had not bought before the last eight weeks."""
    return recommendations.recommend_items(plan_star(spark, data_dir))
