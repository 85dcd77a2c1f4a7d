"""Movement of customers between RFM segments from month to month.

Each month with sales has a standing: the RFM table of everything sold up to its last day.  A customer
is in every standing from the first order on, so one who stops buying still moves, towards the
segments to win back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money
from storelens.functions.ranking import ROW, TOTAL, global_order, tile_of
from storelens.operators.rfm import segment_of
from storelens.operators.sales import SALES_LINES_SQL
from storelens.operators.scalars import attach_scalars
from storelens.plans.storage import materialize


def monthly_values(lines: DataFrame) -> DataFrame:
    """``customer_id, order_month, last_order_date, frequency, monetary`` of every customer in every standing.

    Lines are first reduced to one row for each customer and month, and running totals follow from those.
    """
    active = lines.groupBy("customer_id", "order_month").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")
    )
    own = Window.partitionBy("customer_id").orderBy("order_month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = active.select(
        "customer_id", F.col("order_month").alias("since"), F.lead("order_month").over(own).alias("until"), "last_order_date",
        F.sum("orders").over(so_far).alias("frequency"), money(F.sum("revenue").over(so_far)).alias("monetary"),
    )
    months = lines.agg(F.collect_set("order_month").alias("months"))  # as many as the shop has been open for
    standing = F.filter("months", lambda month: (month >= F.col("since")) & (F.col("until").isNull() | (month < F.col("until"))))
    return attach_scalars(totals, months).select(
        "customer_id", F.explode(standing).alias("order_month"), "last_order_date", "frequency", "monetary"
    )


def _with_quartile(standings: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``name``: ``ntile(4)`` of ``value`` in each standing, nulls last, ties by customer id.

    All standings are ranked in one distributed order, where each is a run of neighbouring rows.
    """
    ranked = global_order(standings, [F.col("order_month"), value.asc_nulls_last(), F.col("customer_id").asc_nulls_last()])
    row = F.col(ROW) - F.col("customers_before")
    return ranked.withColumn(name, tile_of(row, F.col("customers"), 4)).drop(ROW, TOTAL)


def monthly_segments(lines: DataFrame) -> DataFrame:
    """``customer_id, order_month, segment`` of every customer in every standing."""
    values = materialize(monthly_values(lines))
    earlier = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("order_month").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "customers_before", F.coalesce(F.sum("customers").over(earlier), F.lit(0))
    )
    standings = values.join(F.broadcast(sizes), "order_month")  # one row for each month
    standings = _with_quartile(standings, "r", F.col("last_order_date"))
    standings = _with_quartile(standings, "f", F.col("frequency"))
    standings = _with_quartile(standings, "m", F.col("monetary"))
    return standings.select("customer_id", "order_month", segment_of(F.col("r"), F.col("f"), F.col("m")).alias("segment"))


def segment_migration(lines: DataFrame) -> DataFrame:
    """Customers by month, segment in the standing before and segment now.

    ``from_segment`` is null for customers who are new in a standing.  Those who keep their segment are
    counted too, so each month adds up to all customers so far.
    """
    own = Window.partitionBy("customer_id").orderBy("order_month")
    moves = monthly_segments(lines).select(
        "order_month", F.lag("segment").over(own).alias("from_segment"), F.col("segment").alias("to_segment")
    )
    return moves.groupBy("order_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


# DuckDB reference SQL over the raw tables.

SEGMENT_MIGRATION_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
months AS (SELECT order_month, row_number() OVER (ORDER BY order_month) AS n FROM (SELECT DISTINCT order_month FROM lines)),
v AS (
  SELECT n, months.order_month, customer_id, max(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS frequency,
         SUM(revenue) AS monetary
  FROM months JOIN lines ON lines.order_month <= months.order_month GROUP BY ALL),
s AS (
  SELECT *, ntile(4) OVER (PARTITION BY n ORDER BY last_order_date, customer_id NULLS LAST) AS r,
         ntile(4) OVER (PARTITION BY n ORDER BY frequency, customer_id NULLS LAST) AS f,
         ntile(4) OVER (PARTITION BY n ORDER BY monetary NULLS LAST, customer_id NULLS LAST) AS m
  FROM v),
g AS (
  SELECT *, CASE WHEN r = 4 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN f = 4 AND r >= 2 THEN 'Loyal customers'
                 WHEN r >= 3 AND f IN (2, 3) THEN 'Potential loyalists' WHEN r = 4 AND f = 1 THEN 'New customers'
                 WHEN r <= 2 AND f >= 3 THEN 'At risk' WHEN r <= 2 THEN 'Hibernating' ELSE 'Needs attention' END AS segment
  FROM s)
SELECT now.order_month, before.segment AS from_segment, now.segment AS to_segment, COUNT(*)::BIGINT AS customers
FROM g now LEFT JOIN g before ON before.n = now.n - 1 AND before.customer_id IS NOT DISTINCT FROM now.customer_id
GROUP BY ALL
"""
