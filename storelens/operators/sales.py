"""Filtered sales lines and the overview page built on them.

``sales_lines`` is the base of every sales report: one row per order position kept by a
``SalesFilter``, joined to its order, article, product and brand label.  The filters on
the small catalog tables cut positions during the join; the day range is pushed into
the order scan.  All other functions here take the lines and aggregate them.

Figures follow the lines: an order whose products are only partly selected counts with
its selected lines only, and a customer's orders are only those in the slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TOTAL, mean_money, money, money_or_zero, ratio_half_up
from storelens.functions.sqltext import exact_mean_money_sql, exact_ratio_sql
from storelens.plans.filters import DEFAULT, SalesFilter
from storelens.plans.storage import spread
from storelens.sources.shop import Shop

_TASK_LINES = 200_000
ONE_TIME = "One-time in selected slice"
REPEAT = "Repeat in selected slice"


def catalog(shop: Shop, flt: SalesFilter = DEFAULT) -> DataFrame:
    """Articles with their product and label, restricted by the product-side filters."""
    products = shop.products.filter(flt.product_predicate(F.col("category"), F.col("gender"))).select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        F.col("gender").alias("audience"),
        F.col("labelid").alias("label_id"),
    )
    labels = shop.labels.filter(flt.label_predicate(F.col("name"))).select(
        F.col("id").alias("label_id"), F.col("name").alias("label_name")
    )
    articles = shop.articles.select(F.col("id").alias("article_id"), F.col("productid").alias("product_id"))
    return articles.join(products, "product_id").join(labels, "label_id").drop("label_id")


def sales_lines(shop: Shop, flt: SalesFilter = DEFAULT, load_time: bool = False) -> DataFrame:
    """One row per kept order position with its order, product and label attributes.

    With ``load_time`` also ``known_at``: when both the position and its order had been loaded.
    """
    chosen = catalog(shop, flt)
    positions = shop.raw_positions.select(
        F.col("id").alias("position_id"),
        F.col("orderid").alias("order_id"),
        F.col("articleid").alias("article_id"),
        F.col("amount").alias("units"),
        F.col("price").alias("unit_price"),
        *[F.col("created").alias("position_created")] * load_time,
    )
    # Only positions of chosen articles are shuffled to drop repeated deliveries.
    positions = shop.once(positions.join(chosen.select("article_id"), "article_id", "left_semi"), "position_id")
    orders = shop.orders.filter(flt.order_predicate(F.col("ordertimestamp"))).select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        F.to_date("ordertimestamp").alias("order_date"),
        *[F.col("created").alias("order_created")] * load_time,
    )
    lines = positions.join(chosen, "article_id").join(orders, "order_id")
    return lines.select(
        "position_id",
        "order_id",
        "customer_id",
        "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        "article_id",
        "product_id",
        "product_name",
        "category",
        "audience",
        "label_name",
        "units",
        "unit_price",
        (F.col("units") * F.col("unit_price")).alias("revenue"),
        *[F.greatest("position_created", "order_created").alias("known_at")] * load_time,
    )


def order_metrics(lines: DataFrame) -> DataFrame:
    """Units and exact revenue per order of the slice."""
    return lines.groupBy("order_id", "customer_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )


def overview_kpis(lines: DataFrame) -> DataFrame:
    """Headline figures of the slice: always exactly one row, zeros when empty."""
    per_order = order_metrics(lines)
    return per_order.agg(
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("purchasing_customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        F.coalesce(
            mean_money(F.sum("revenue"), F.count("revenue")), F.lit(0).cast(MONEY_TOTAL)
        ).alias("revenue_per_order"),
    )


def _sales_by(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").alias("units_sold"),
        money(F.sum("revenue")).alias("revenue"),
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month with lines."""
    return _sales_by(lines, "order_month")


def category_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per product category; an order counts in each of its categories."""
    return _sales_by(lines, "category")


def label_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per brand label name."""
    return _sales_by(lines, "label_name")


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per (month, category)."""
    return _sales_by(lines, "order_month", "category")


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (nulls first), ties by product id."""
    # Name and category follow from the id; as keys they keep the aggregate hash-based.
    product = ["product_id", "product_name", "category"]
    # All lines of an order are in one task, so its products are counted there and not shuffled one by one.
    per_order = spread(lines.select("order_id", *product, "units", "revenue"), _TASK_LINES, "order_id").groupBy("order_id", *product).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    per_product = per_order.groupBy(*product).agg(
        F.count("order_id").alias("orders"),
        F.sum("units").alias("units_sold"),
        money(F.sum("revenue")).alias("revenue"),
    )
    order = [F.col("revenue").desc_nulls_first(), F.col("product_id").asc()]
    # orderBy + limit plans as a per-partition top-k merged once; the window then only
    # numbers those k rows.
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        "orders",
        "units_sold",
        "revenue",
    )


def customer_mix(lines: DataFrame) -> DataFrame:
    """Customers with one order versus several in the slice; null customers count as one."""
    per_customer = lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    return (
        per_customer.select(
            F.when(F.col("orders") == 1, F.lit(ONE_TIME)).otherwise(F.lit(REPEAT)).alias("customer_type")
        )
        .groupBy("customer_type")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def discount_mix(lines: DataFrame, shop: Shop) -> DataFrame:
    """Orders with at least one line sold below list price versus full-price orders."""
    list_prices = shop.articles.select(F.col("id").alias("article_id"), "originalprice")
    priced = lines.join(list_prices, "article_id", "left")
    per_order = priced.groupBy("order_id").agg(
        F.coalesce(F.max(F.col("unit_price") < F.col("originalprice")), F.lit(False)).alias("discounted"),
        F.sum("revenue").alias("revenue"),
    )
    return per_order.groupBy("discounted").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("revenue")).alias("revenue"),
        mean_money(F.sum("revenue"), F.count("revenue")).alias("revenue_per_order"),
    )


def return_rate_by_product(lines: DataFrame) -> DataFrame:
    """Units sold and returned (negative units) per product and order month, and their ratio in percent."""
    units = F.col("units")
    total = lambda kept: F.coalesce(F.sum(F.when(kept, F.abs(units))), F.lit(0)).cast("long")
    return lines.groupBy("product_id", "order_month", "product_name").agg(
        total(units > 0).alias("sold_units"), total(units < 0).alias("returned_units")
    ).select("product_id", "order_month", "product_name", "sold_units", "returned_units",
             ratio_half_up(F.col("returned_units"), F.col("sold_units"), 2, 100).alias("return_rate_pct"))


def markdown_depth(lines: DataFrame, shop: Shop) -> DataFrame:
    """Revenue lost to prices below the original one, per order month and category; returns subtract."""
    list_prices = shop.articles.select(F.col("id").alias("article_id"), "originalprice")
    full, paid = F.col("originalprice"), F.col("unit_price")
    total = lambda price: money_or_zero(F.sum(F.when(paid < full, F.col("units") * price)))
    return lines.join(list_prices, "article_id").groupBy("order_month", "category").agg(
        total(full).alias("full_price_value"), total(full - paid).alias("markdown_loss")
    ).select("*", ratio_half_up(F.col("markdown_loss"), F.col("full_price_value"), 2, 100).alias("markdown_depth_pct"))


def dataset_bounds(shop: Shop) -> DataFrame:
    """First and last order day over all orders, with or without positions."""
    return shop.orders.agg(
        F.to_date(F.min("ordertimestamp")).alias("first_order_date"),
        F.to_date(F.max("ordertimestamp")).alias("last_order_date"),
    )


def filter_options(shop: Shop) -> DataFrame:
    """Values offered by the filter: categories, label names and audiences, as stored."""
    categories = shop.products.select(F.lit("category").alias("kind"), F.col("category").alias("value"))
    labels = shop.labels.select(F.lit("label").alias("kind"), F.col("name").alias("value"))
    audiences = shop.products.select(F.lit("audience").alias("kind"), F.col("gender").alias("value"))
    return (
        categories.unionByName(labels)
        .unionByName(audiences)
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def order_detail(shop: Shop, order_id: int | None = None) -> DataFrame:
    """Positions of one order with line revenue; default the smallest order id with a position.

    An order id that is not in the order table gives no rows.
    """
    positions = shop.raw_positions
    order_ids = shop.orders.select(F.col("id").alias("orderid"))
    if order_id is None:
        chosen = positions.select("orderid").join(order_ids, "orderid", "left_semi").agg(F.min("orderid"))
        picked = positions.filter(F.col("orderid") == chosen.scalar())
    else:
        picked = positions.filter(F.col("orderid") == F.lit(order_id)).join(order_ids, "orderid", "left_semi")
    picked = shop.once(picked)
    return picked.select(
        F.col("orderid").alias("order_id"),
        F.col("id").alias("position_id"),
        F.col("articleid").alias("article_id"),
        F.col("amount").alias("units"),
        F.col("price").alias("unit_price"),
        (F.col("amount") * F.col("price")).alias("line_revenue"),
    )


# DuckDB reference SQL over the raw tables (registered as views under their names).

SALES_LINES_SQL = """
SELECT p.id AS position_id, p.orderid AS order_id, o.customer AS customer_id,
       CAST(o.ordertimestamp AS DATE) AS order_date,
       CAST(date_trunc('month', o.ordertimestamp) AS DATE) AS order_month,
       p.articleid AS article_id, pr.id AS product_id, pr.name AS product_name,
       pr.category, pr.gender AS audience, l.name AS label_name,
       p.amount AS units, p.price AS unit_price, p.amount * p.price AS revenue
FROM (SELECT DISTINCT * FROM order_positions) p
JOIN shop_order o ON o.id = p.orderid
JOIN articles a ON a.id = p.articleid
JOIN products pr ON pr.id = a.productid
JOIN brand_labels l ON l.id = pr.labelid
WHERE pr.category IS NOT NULL AND pr.gender IS NOT NULL
"""

DATASET_BOUNDS_SQL = """
SELECT CAST(min(ordertimestamp) AS DATE) AS first_order_date,
       CAST(max(ordertimestamp) AS DATE) AS last_order_date
FROM shop_order
"""

FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'category' AS kind, category AS value FROM products WHERE category IS NOT NULL
UNION SELECT DISTINCT 'label', name FROM brand_labels
UNION SELECT DISTINCT 'audience', gender FROM products WHERE gender IS NOT NULL
"""

ORDER_METRICS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT order_id, customer_id, SUM(units)::BIGINT AS units, SUM(revenue)::DECIMAL(38,2) AS revenue
FROM lines GROUP BY order_id, customer_id
"""


def overview_sql(lines_sql: str) -> str:
    """Overview KPIs over the given lines query."""
    return f"""
WITH lines AS ({lines_sql}),
per_order AS (SELECT order_id, SUM(units) AS units, SUM(revenue) AS revenue FROM lines GROUP BY order_id)
SELECT (SELECT COUNT(DISTINCT order_id) FROM lines)::BIGINT AS orders,
       (SELECT COUNT(DISTINCT customer_id) FROM lines)::BIGINT AS purchasing_customers,
       COALESCE(SUM(units), 0)::BIGINT AS units_sold,
       COALESCE(ROUND(SUM(revenue), 2), 0)::DECIMAL(38,2) AS revenue,
       COALESCE({exact_mean_money_sql("SUM(revenue)", "COUNT(revenue)")}, 0)::DECIMAL(38,2) AS revenue_per_order
FROM per_order
"""


OVERVIEW_KPIS_SQL = overview_sql(SALES_LINES_SQL)

OVERVIEW_FILTERED_SQL = overview_sql(
    SALES_LINES_SQL
    + """ AND o.ordertimestamp >= TIMESTAMP '2022-01-01' AND o.ordertimestamp < TIMESTAMP '2023-07-01'
      AND pr.category IN ('tops', 'footwear', 'outerwear', 'accessories')
      AND pr.gender IN ('women', 'unisex')
      AND l.name IN (SELECT name FROM brand_labels WHERE id IN (1, 2, 3))"""
)

OVERVIEW_EMPTY_SQL = overview_sql(SALES_LINES_SQL + " AND FALSE")


def sales_by_sql(*keys: str) -> str:
    """Orders, units and rounded revenue per ``keys`` of the default lines."""
    k = ", ".join(keys)
    return f"""
WITH lines AS ({SALES_LINES_SQL})
SELECT {k}, COUNT(DISTINCT order_id)::BIGINT AS orders, SUM(units)::BIGINT AS units_sold,
       ROUND(SUM(revenue), 2)::DECIMAL(38,2) AS revenue
FROM lines GROUP BY {k}
"""


MONTHLY_SALES_SQL = sales_by_sql("order_month")
CATEGORY_SALES_SQL = sales_by_sql("category")
LABEL_SALES_SQL = sales_by_sql("label_name")
MONTHLY_CATEGORY_SALES_SQL = sales_by_sql("order_month", "category")

TOP_PRODUCTS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
per_product AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
         COUNT(DISTINCT order_id)::BIGINT AS orders, SUM(units)::BIGINT AS units_sold,
         ROUND(SUM(revenue), 2)::DECIMAL(38,2) AS revenue
  FROM lines GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, orders, units_sold, revenue
FROM per_product ORDER BY revenue DESC NULLS FIRST, product_id LIMIT 10
"""

CUSTOMER_MIX_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
per_customer AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM lines GROUP BY customer_id)
SELECT CASE WHEN n = 1 THEN 'One-time in selected slice' ELSE 'Repeat in selected slice' END AS customer_type,
       COUNT(*)::BIGINT AS customers
FROM per_customer GROUP BY 1
"""

DISCOUNT_MIX_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
per_order AS (
  SELECT l.order_id,
         COALESCE(bool_or(l.unit_price < a.originalprice), FALSE) AS discounted,
         SUM(l.revenue) AS revenue
  FROM lines l LEFT JOIN articles a ON a.id = l.article_id GROUP BY l.order_id)
SELECT discounted, COUNT(*)::BIGINT AS orders, ROUND(SUM(revenue), 2)::DECIMAL(38,2) AS revenue,
       {exact_mean_money_sql("SUM(revenue)", "COUNT(revenue)")} AS revenue_per_order
FROM per_order GROUP BY discounted
"""

ORDER_DETAIL_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions),
chosen AS (SELECT min(o.id) AS id FROM shop_order o WHERE o.id IN (SELECT orderid FROM p))
SELECT p.orderid AS order_id, p.id AS position_id, p.articleid AS article_id, p.amount AS units,
       p.price AS unit_price, p.amount * p.price AS line_revenue
FROM p JOIN chosen c ON p.orderid = c.id
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
t AS (
  SELECT product_id, order_month, any_value(product_name) AS product_name,
         COALESCE(SUM(units) FILTER (WHERE units > 0), 0)::BIGINT AS sold_units,
         COALESCE(-SUM(units) FILTER (WHERE units < 0), 0)::BIGINT AS returned_units
  FROM lines GROUP BY 1, 2)
SELECT *, {exact_ratio_sql("returned_units", "sold_units", 2, 100)} AS return_rate_pct FROM t
"""

MARKDOWN_DEPTH_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
t AS (
  SELECT l.order_month, l.category,
         COALESCE(SUM(l.units * a.originalprice) FILTER (WHERE l.unit_price < a.originalprice), 0)::DECIMAL(38,2) AS full_price_value,
         COALESCE(SUM(l.units * (a.originalprice - l.unit_price)) FILTER (WHERE l.unit_price < a.originalprice), 0)::DECIMAL(38,2)
           AS markdown_loss
  FROM lines l JOIN articles a ON a.id = l.article_id GROUP BY 1, 2)
SELECT *, {exact_ratio_sql("markdown_loss", "full_price_value", 2, 100)} AS markdown_depth_pct FROM t
"""
