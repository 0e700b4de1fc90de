"""Cluster machines by availability and stop rate for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.rules import availability_percent
from shopfloor.operators.reliability import compute_mtbf_mttr
from shopfloor.workspace import materialize_with_metric

_MIN_STDDEV = 1e-12


def cluster_machines(
    episodes: DataFrame, centers_path: str, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return the availability, stops per hour and ``cluster`` of each machine with observed time.

    K-means runs on the standardized availability and the standardized log stop rate. Each cluster's center and size
    are written to ``centers_path``.
    """
    running = F.col("running_seconds")
    stopped = F.col("stopped_seconds")
    metrics_df = (
        compute_mtbf_mttr(episodes)
        .filter(running + stopped > 0)
        .select(
            "tag",
            availability_percent(running, stopped).alias("availability_percent"),
            (F.col("failures") / ((running + stopped) / 3600)).alias("stops_per_hour"),
        )
    )
    features = [F.col("availability_percent"), F.log1p("stops_per_hour")]
    metrics_df, stats = materialize_with_metric(
        metrics_df, F.array(*[F.array(F.avg(c), F.stddev_pop(c)) for c in features])
    )

    if stats[0][0] is None:
        clustered_df = metrics_df.withColumn("cluster", F.lit(0))
    else:
        scaled_features = [
            (col - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for col, (mean, stddev) in zip(features, stats)
        ]
        features_df = metrics_df.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster")
        clustered_df = kmeans.fit(features_df).transform(features_df).drop("features")

    centers_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("machines"),
        F.avg(features[0]).alias("availability_percent"),
        F.expm1(F.avg(features[1])).alias("stops_per_hour"),
    )
    centers_df.write.parquet(centers_path)
    return clustered_df
