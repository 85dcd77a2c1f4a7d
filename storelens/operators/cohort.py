"""Customer cohorts: retention of customers and revenue by months since first purchase.

A customer's cohort is the month of its first order inside the slice.  Lines are first
reduced to one row per (customer, month) - at most one row per month a customer buys
in - so the per-customer minimum and everything after it work on a small table, however
many lines a single customer has.  Lines without a customer act as one extra customer
that is never counted as active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money, ratio_half_up
from storelens.functions.sqltext import exact_ratio_sql
from storelens.operators.sales import SALES_LINES_SQL


def customer_months(lines: DataFrame) -> DataFrame:
    """One row per (customer, month) with revenue and the customer's cohort month."""
    per_month = lines.groupBy("customer_id", "order_month").agg(F.sum("revenue").alias("revenue"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return per_month.withColumn("cohort_month", first)


def _months_between(later: str, earlier: str) -> F.Column:
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per (cohort month, months since): cohort size, active customers, revenue, retention %."""
    cells = (
        customer_months(lines)
        .withColumn("cohort_age_month", _months_between("order_month", "cohort_month"))
        .groupBy("cohort_month", "cohort_age_month")
        .agg(
            F.count("customer_id").alias("active_customers"),
            F.sum("revenue").alias("raw_revenue"),
        )
    )
    cohort = Window.partitionBy("cohort_month")
    base_customers = F.max(F.when(F.col("cohort_age_month") == 0, F.col("active_customers"))).over(cohort)
    base_revenue = F.max(F.when(F.col("cohort_age_month") == 0, F.col("raw_revenue"))).over(cohort)
    return cells.select(
        "cohort_month",
        "cohort_age_month",
        F.coalesce(base_customers, F.lit(0)).cast("long").alias("cohort_size"),
        F.col("active_customers").cast("long").alias("active_customers"),
        ratio_half_up(F.col("active_customers"), base_customers, 2, 100).alias("customer_retention"),
        money(F.col("raw_revenue")).alias("revenue"),
        ratio_half_up(F.col("raw_revenue"), base_revenue, 2, 100).alias("revenue_retention"),
    )


def cohort_kpis(cohorts: DataFrame) -> DataFrame:
    """Number of cohorts, customers in them, and the best revenue retention after month 0."""
    return cohorts.agg(
        F.count_distinct("cohort_month").alias("cohorts"),
        F.coalesce(F.sum(F.when(F.col("cohort_age_month") == 0, F.col("active_customers"))), F.lit(0))
        .cast("long")
        .alias("customers"),
        F.max(F.when(F.col("cohort_age_month") > 0, F.col("revenue_retention"))).alias(
            "peak_revenue_retention"
        ),
    )


# DuckDB reference SQL over the raw tables.

COHORT_RETENTION_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
cm AS (SELECT customer_id, order_month, SUM(revenue) AS revenue FROM lines GROUP BY customer_id, order_month),
firsts AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
cells AS (
  SELECT cohort_month,
         CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER)
           AS cohort_age_month,
         COUNT(customer_id) AS active, SUM(revenue) AS rev
  FROM firsts GROUP BY 1, 2),
base AS (SELECT cohort_month, active AS size0, rev AS rev0 FROM cells WHERE cohort_age_month = 0)
SELECT c.cohort_month, c.cohort_age_month, COALESCE(b.size0, 0)::BIGINT AS cohort_size,
       c.active::BIGINT AS active_customers,
       {exact_ratio_sql("c.active", "b.size0", 2, 100)} AS customer_retention,
       ROUND(c.rev, 2)::DECIMAL(38,2) AS revenue,
       {exact_ratio_sql("c.rev", "b.rev0", 2, 100)} AS revenue_retention
FROM cells c LEFT JOIN base b USING (cohort_month)
"""

COHORT_KPIS_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL})
SELECT COUNT(DISTINCT cohort_month)::BIGINT AS cohorts,
       COALESCE(SUM(active_customers) FILTER (WHERE cohort_age_month = 0), 0)::BIGINT AS customers,
       max(revenue_retention) FILTER (WHERE cohort_age_month > 0) AS peak_revenue_retention
FROM c
"""
