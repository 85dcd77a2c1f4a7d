"""Demand by size and color.

Article size and color ids are resolved to the size text and color name; lines whose
article has no matching size or color row drop out, as in an inner join.  Different
ids sharing a size text (one per gender) or a color name fall into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money
from storelens.operators.sales import SALES_LINES_SQL
from storelens.operators.scalars import one_row
from storelens.sources.shop import Shop


def variant_attributes(shop: Shop) -> DataFrame:
    """article_id with its size text and color name, for articles whose both exist."""
    articles = shop.articles.select(F.col("id").alias("article_id"), F.col("size").alias("size_id"), "colorid")
    sizes = shop.sizes.select(F.col("id").alias("size_id"), "size")
    colors = shop.colors.select(F.col("id").alias("colorid"), F.col("name").alias("color"))
    return articles.join(sizes, "size_id").join(colors, "colorid").select("article_id", "size", "color")


def variant_demand(lines: DataFrame, shop: Shop) -> DataFrame:
    """Units, orders and revenue per (category, size text, color name)."""
    return (
        lines.join(variant_attributes(shop), "article_id")
        .groupBy("category", "size", "color")
        .agg(
            F.sum("units").alias("units_sold"),
            F.count_distinct("order_id").alias("orders"),
            money(F.sum("revenue")).alias("revenue"),
        )
    )


def _demand_by(demand: DataFrame, attribute: str) -> DataFrame:
    return (
        demand.filter(F.col("category").isNotNull() & F.col(attribute).isNotNull())
        .groupBy("category", attribute)
        .agg(
            F.sum("units_sold").cast("long").alias("units_sold"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def size_demand(demand: DataFrame) -> DataFrame:
    """Units and revenue per (category, size text)."""
    return _demand_by(demand, "size")


def color_demand(demand: DataFrame) -> DataFrame:
    """Units and revenue per (category, color name)."""
    return _demand_by(demand, "color")


def top_color_combos(colors: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` (category, color) combinations with most units, with a display label."""
    order = [F.col("units_sold").desc_nulls_last(), F.col("category").asc(), F.col("color").asc()]
    top = colors.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category",
        "color",
        F.concat(F.col("category"), F.lit(" / "), F.col("color")).alias("combo"),
        "units_sold",
        "revenue",
    )


def _top_of(frame: DataFrame, attribute: str, prefix: str) -> DataFrame:
    order = [F.col("units_sold").desc_nulls_last(), F.col("category").asc(), F.col(attribute).asc()]
    best = frame.orderBy(*order).limit(1)
    return best.agg(
        F.first("category").alias(f"top_{prefix}_category"),
        F.first(attribute).alias(f"top_{prefix}"),
        F.first("units_sold").cast("long").alias(f"top_{prefix}_units"),
    )


def variant_kpis(demand: DataFrame, sizes: DataFrame, colors: DataFrame) -> DataFrame:
    """Total units and the top (category, size) and (category, color) by units."""
    total = demand.agg(F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("total_units"))
    return one_row(total, _top_of(sizes, "size", "size"), _top_of(colors, "color", "color"))


# DuckDB reference SQL over the raw tables.

VARIANT_DEMAND_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT l.category, sz.size, c.name AS color, SUM(l.units)::BIGINT AS units_sold,
       COUNT(DISTINCT l.order_id)::BIGINT AS orders, ROUND(SUM(l.revenue), 2)::DECIMAL(38,2) AS revenue
FROM lines l JOIN articles a ON a.id = l.article_id
JOIN sizes sz ON sz.id = a.size JOIN colors c ON c.id = a.colorid
GROUP BY 1, 2, 3
"""


def demand_by_sql(attribute: str) -> str:
    """Units and revenue of variant demand per (category, attribute)."""
    return f"""
WITH d AS ({VARIANT_DEMAND_SQL})
SELECT category, {attribute}, SUM(units_sold)::BIGINT AS units_sold, SUM(revenue)::DECIMAL(38,2) AS revenue
FROM d WHERE category IS NOT NULL AND {attribute} IS NOT NULL GROUP BY 1, 2
"""


SIZE_DEMAND_SQL = demand_by_sql("size")
COLOR_DEMAND_SQL = demand_by_sql("color")

TOP_COLOR_COMBOS_SQL = f"""
WITH c AS ({COLOR_DEMAND_SQL})
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC NULLS LAST, category, color) AS INTEGER) AS rank,
       category, color, category || ' / ' || color AS combo, units_sold, revenue
FROM c ORDER BY units_sold DESC NULLS LAST, category, color LIMIT 30
"""

VARIANT_KPIS_SQL = f"""
WITH d AS ({VARIANT_DEMAND_SQL}),
s AS (SELECT * FROM ({SIZE_DEMAND_SQL}) ORDER BY units_sold DESC NULLS LAST, category, size LIMIT 1),
c AS (SELECT * FROM ({COLOR_DEMAND_SQL}) ORDER BY units_sold DESC NULLS LAST, category, color LIMIT 1)
SELECT (SELECT COALESCE(SUM(units_sold), 0) FROM d)::BIGINT AS total_units,
       (SELECT category FROM s) AS top_size_category, (SELECT size FROM s) AS top_size,
       (SELECT units_sold FROM s)::BIGINT AS top_size_units,
       (SELECT category FROM c) AS top_color_category, (SELECT color FROM c) AS top_color,
       (SELECT units_sold FROM c)::BIGINT AS top_color_units
"""
