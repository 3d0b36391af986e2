"""Subscribers grouped by their mix of request methods, with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Methods are hashed into this many sparse features, so no list of methods is gathered
# and different methods hardly ever share one.
METHOD_FEATURES = 1 << 18


def request_mix(requests: DataFrame, features: int = METHOD_FEATURES) -> DataFrame:
    """Per ``msisdn``: a sparse vector of the shares of its requests per hashed method."""
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("method"), F.lit(""))), F.lit(features))
    per_bucket = requests.where(F.col("msisdn").isNotNull()) \
        .groupBy("msisdn", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    per_number = per_bucket.groupBy("msisdn").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("counts"), F.sum("n").alias("total"))
    shares = F.udf(lambda counts, total: Vectors.sparse(
        features, [c[0] for c in counts], [c[1] / total for c in counts]), VectorUDT())
    return per_number.select("msisdn", "total", shares("counts", "total").alias("features"))


def cluster_subscribers(requests: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``msisdn, cluster, requests``: k-means over each number's method mix.

    The feature table is stored once, so fitting (several passes) and assigning
    read it instead of re-running the dedup behind it.
    """
    from logflow.tables import stage

    mix = stage(request_mix(requests), "request-mix")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(mix)
    return model.transform(mix).select("msisdn", F.col("cluster").cast("int"),
                                       F.col("total").alias("requests"))
