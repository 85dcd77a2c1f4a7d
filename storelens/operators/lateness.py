"""Orders and positions that reach the store long after the order was placed, and what they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money
from storelens.operators.sales import SALES_LINES_SQL
from storelens.sources.shop import Shop

DAY = dt.timedelta(hours=24)


def late_load_monitor(shop: Shop, threshold: dt.timedelta = DAY) -> DataFrame:
    """Orders and positions loaded on each day, and how many of them came late.

    A row is late if it was loaded more than ``threshold`` after its order was placed; exactly that
    much isn't late.  Positions count once for each id, and those without an order are never late.
    """
    late = F.coalesce(F.col("created") > F.col("ordertimestamp") + F.lit(threshold), F.lit(False))
    day = F.to_date("created").alias("load_day")

    def daily(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(day).agg(F.count(F.lit(1)).alias(name), F.count_if(late).alias(f"late_{name}"))

    placed = shop.orders.select(F.col("id").alias("orderid"), "ordertimestamp")
    positions = shop.once(shop.raw_positions.select("id", "orderid", "created")).join(placed, "orderid", "left")
    both = daily(shop.orders, "orders").unionByName(daily(positions, "positions"), allowMissingColumns=True)
    names = ("orders", "late_orders", "positions", "late_positions")
    return both.groupBy("load_day").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in names])


def sales_revisions(lines: DataFrame) -> DataFrame:
    """Monthly sales as known at the end of each load month that added something to them.

    ``lines`` need their ``known_at``.  An order counts from its first known line on.  The latest row of
    an order month holds its figures of today.
    """
    per_order = lines.groupBy("order_month", "order_id", F.trunc("known_at", "month").alias("known_month")).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    known_before = F.lag("known_month").over(Window.partitionBy("order_month", "order_id").orderBy("known_month"))
    added = per_order.withColumn("first", known_before.isNull()).groupBy("order_month", "known_month").agg(
        F.count_if("first").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    so_far = Window.partitionBy("order_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "order_month", "known_month", F.sum("orders").over(so_far).alias("orders"),
        F.sum("units").over(so_far).alias("units_sold"), money(F.sum("revenue").over(so_far)).alias("revenue"),
    )


# DuckDB reference SQL over the raw tables.

SALES_REVISIONS_SQL = f"""
WITH k AS (
  SELECT l.*, CAST(date_trunc('month', greatest(o.created, p.created)) AS DATE) AS known_month
  FROM ({SALES_LINES_SQL}) l JOIN shop_order o ON o.id = l.order_id
  JOIN (SELECT DISTINCT id, created FROM order_positions) p ON p.id = l.position_id)
SELECT m.order_month, m.known_month, COUNT(DISTINCT order_id)::BIGINT AS orders, SUM(units)::BIGINT AS units_sold,
       SUM(revenue)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT order_month, known_month FROM k) m
JOIN k ON k.order_month = m.order_month AND k.known_month <= m.known_month
GROUP BY ALL
"""

LATE_LOAD_MONITOR_SQL = """
WITH p AS (SELECT DISTINCT id, orderid, created FROM order_positions),
o AS (
  SELECT CAST(created AS DATE) AS load_day, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE created > ordertimestamp + INTERVAL 24 HOUR) AS late_orders
  FROM shop_order GROUP BY 1),
q AS (
  SELECT CAST(p.created AS DATE) AS load_day, COUNT(*) AS positions,
         COUNT(*) FILTER (WHERE p.created > s.ordertimestamp + INTERVAL 24 HOUR) AS late_positions
  FROM p LEFT JOIN shop_order s ON s.id = p.orderid GROUP BY 1)
SELECT load_day, COALESCE(orders, 0)::BIGINT AS orders, COALESCE(late_orders, 0)::BIGINT AS late_orders,
       COALESCE(positions, 0)::BIGINT AS positions, COALESCE(late_positions, 0)::BIGINT AS late_positions
FROM o FULL JOIN q USING (load_day)
"""
