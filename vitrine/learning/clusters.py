"""K-means clustering of buyers by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_buyers(buyers: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each buyer a ``cluster_id`` from 0 to ``k`` - 1 by recency, frequency and revenue.

    Features are log-transformed and standardised, so that neither their units nor a few very large
    accounts dominate the clustering.
    """
    features = [F.log1p("recency_days"), F.log("total_compras"), F.log("receita_total")]
    stat_exprs = (
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features
    )
    count, *feature_stats = buyers.agg(F.count("*"), *stat_exprs).first()
    if count < 2:
        return buyers.withColumn("cluster_id", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_id")
    # Initial centroids are sampled by row position, so sort to be independent of input order.
    model = kmeans.fit(features_df.sortWithinPartitions("cliente_id"))
    return model.transform(features_df).drop("features")
