"""Learned customer segments: k-means on recency, frequency and monetary value.

A data-driven alternative to the rule-based RFM segments.  The three values are
log-scaled (frequency and revenue are long-tailed) and standardised, then clustered
with Spark ML's distributed k-means.  Clusters are renumbered by their mean monetary
value, so cluster 0 always holds the lowest-value customers and the numbering is
stable across runs with the same data and seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.rfm import customer_values

FEATURES = ("log_recency", "log_frequency", "log_monetary")


def rfm_features(lines: DataFrame) -> DataFrame:
    """Per customer: RFM values and their log-scaled features (negative revenue counts as 0)."""
    values = customer_values(lines)
    return values.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_monetary"
        ),
    )


def rfm_kmeans_segments(lines: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Customers with a k-means cluster 0..k-1, in order of mean monetary value."""
    features = rfm_features(lines)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="raw_cluster"),
        ]
    )
    model = pipeline.fit(features)
    assigned = model.transform(features)
    ranks = (
        assigned.groupBy("raw_cluster")
        .agg(F.avg(F.col("monetary").cast("double")).alias("_mean_monetary"))
        .select(
            "raw_cluster",
            (F.row_number().over(Window.orderBy("_mean_monetary", "raw_cluster")) - 1).alias("cluster"),
        )
    )
    # One row per cluster: at most k rows.
    return assigned.join(F.broadcast(ranks), "raw_cluster").select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("cluster").cast("int").alias("cluster"),
    )
