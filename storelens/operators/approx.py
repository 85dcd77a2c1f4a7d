"""Approximate figures for very large slices.

Exact distinct counts and quantiles need a shuffle of every distinct value; these
sketches (HyperLogLog++ for distinct customers, Greenwald-Khanna summaries for
quantiles) merge small per-partition states instead, with bounded error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.sales import order_metrics

# Relative standard deviation of the distinct-count sketch; 1 % keeps estimates well
# inside a 5 % tolerance.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per order month."""
    return lines.groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-order revenue; each is an actual order value."""
    revenue = order_metrics(lines).filter(F.col("revenue").isNotNull()).select(
        F.col("revenue").cast("double").alias("revenue")
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return revenue.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
