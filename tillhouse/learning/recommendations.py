"""Recommend items bought by customers with similar purchase histories."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
)

from tillhouse.learning.training import training_rows, with_clusters
from tillhouse.models.lineage import Tables
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.skew import salted_join
from tillhouse.operators.versions import top_per_key
from tillhouse.reports.measures import is_identified
from tillhouse.reports.products import bought_lines
from tillhouse.scratch import checkpoint, written

NUM_CLUSTERS = 12
# Pseudo-count of purchases added per cluster to smooth small ones towards the global distribution.
AVERAGE_PURCHASES = 200

_SLOTS_PER_ITEM = 16


def recommend_items(star: Tables, top_k: int = 5, holdout_days: int = 56) -> DataFrame:
    """Recommend the ``top_k`` unpurchased items for each customer in the training data.

    Customers are clustered by purchase history and recommended the most popular items in their
    cluster; ``score`` is the item's smoothed share of the cluster's purchases. This avoids pairwise
    customer comparisons and scoring each customer against the full catalog. The last
    ``holdout_days`` of the date dimension are excluded from training; pass 0 to use all sales.
    """
    last_day = star["dim_date"].agg(F.max("date_day")).scalar()
    is_training = col("date_day") <= date_sub(last_day, holdout_days)
    purchased_items = sort_array(collect_set("item_code")).alias("bought")
    histories = (
        bought_lines(star).filter(is_identified() & is_training).groupBy("customer_id")
    )
    customers = _assign_clusters(
        training_rows(histories.agg(purchased_items), "customer_id")
    )
    purchases = customers.select(
        "customer_id", "taste", explode("bought").alias("item_code")
    )

    # The best ``top_k`` unpurchased items always fall within the first size(bought) + top_k ranks.
    ranks = explode(sequence(lit(1), array_size("bought") + top_k)).alias("place")
    candidate_ranks = customers.select("customer_id", "taste", ranks)
    candidates = salted_join(
        candidate_ranks, written(_rank_items_by_cluster(purchases)), ["taste", "place"]
    )
    unpurchased = candidates.join(purchases, ["customer_id", "item_code"], "left_anti")
    top_items = top_per_key(
        unpurchased, ["customer_id"], [col("place")], top_k, "item_rank"
    )
    return top_items.select("customer_id", "item_rank", "item_code", "score")


def _assign_clusters(customers: DataFrame) -> DataFrame:
    """Add the cluster ID column ``taste``. IDF upweights rare items, which are more informative."""
    num_items = customers.select(explode("bought")).distinct().count()
    if not num_items:
        return customers.withColumn("taste", lit(0))
    num_features = 1 << (_SLOTS_PER_ITEM * num_items).bit_length()
    stages = [
        HashingTF(
            inputCol="bought",
            outputCol="present",
            numFeatures=num_features,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(customers).transform(customers)
    clustered = with_clusters(features, "taste", NUM_CLUSTERS, max_passes=20)
    return checkpoint(clustered.select(*customers.columns, "taste"))


def _rank_items_by_cluster(purchases: DataFrame) -> DataFrame:
    """Compute the ``score`` and 1-based rank (``place``) of every training item in each cluster."""
    buyer_counts = checkpoint(
        purchases.groupBy("taste", "item_code").agg(count("*").alias("weight"))
    )
    weight = col("weight")
    cluster = col("taste")
    cluster_ids = list(range(NUM_CLUSTERS))
    totals = dict(buyer_counts.groupBy(cluster).agg(F.sum(weight)).collect())
    prior_weight = AVERAGE_PURCHASES * weight / max(sum(totals.values()), 1)
    priors = buyer_counts.withColumn("weight", prior_weight).withColumn(
        "taste", explode(lit(cluster_ids))
    )
    smoothed_total = lit([totals.get(i, 0) + AVERAGE_PURCHASES for i in cluster_ids])[
        cluster
    ]
    grouped = buyer_counts.unionByName(priors).groupBy("taste", "item_code")
    scores = grouped.agg((F.sum(weight) / smoothed_total).alias("score"))
    return with_rank(scores, "place", [desc("score"), desc("item_code")], by=["taste"])
