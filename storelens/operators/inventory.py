"""ABC revenue classes, stock cover and restock priorities.

Products of the slice are ranked by revenue; the running revenue share decides the
class (A up to 80 %, B up to 95 %, C above).  The running sum uses the range-bucketed
helper in ``storelens.functions.ranking`` rather than a single global window.  Stock is
the current snapshot and ignores the sales filter; it is summed per article or product
before joining, so several stock rows of one article can never multiply sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money, quotient_at_most, quotient_below, ratio_half_up
from storelens.functions.ranking import global_order, with_row_number
from storelens.functions.sqltext import exact_ratio_sql
from storelens.operators.sales import SALES_LINES_SQL
from storelens.operators.scalars import attach_scalars, one_row
from storelens.operators.variants import variant_attributes
from storelens.plans.storage import materialize
from storelens.sources.shop import Shop

CRITICAL = "Critical: out of stock"
NO_RECENT = "No recent sales"
HIGH = "High: under 30 days"
MEDIUM = "Medium: under 60 days"
HEALTHY = "Healthy: 60+ days"
RECENT_DAYS = 90


def article_stock(stock: DataFrame) -> DataFrame:
    """Units in stock and number of stock rows per article id of the stock table."""
    return stock.groupBy(F.col("articleid").alias("article_id")).agg(
        F.sum("count").alias("units_in_stock"),
        F.count(F.lit(1)).alias("stock_rows"),
    )


def product_stock(shop: Shop) -> DataFrame:
    """Units in stock per product over all its articles; null without a counted row."""
    per_article = article_stock(shop.stock).select("article_id", "units_in_stock")
    articles = shop.articles.select(F.col("id").alias("article_id"), F.col("productid").alias("product_id"))
    return (
        articles.join(per_article, "article_id", "left")
        .groupBy("product_id")
        .agg(F.sum("units_in_stock").alias("units_in_stock"))
    )


def daily_article_sales(lines: DataFrame) -> DataFrame:
    """Units and exact revenue per (article, order day), stored once.

    The ABC and variant-stock tables both take this instead of the lines, so the positions are
    read once for both, and for the last order day too.
    """
    per_day = lines.groupBy("article_id", "product_id", "order_date")
    return materialize(per_day.agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def _dated(sold: DataFrame) -> DataFrame:
    return attach_scalars(sold, sold.agg(F.max("order_date").alias("_last_day")))


def _product_names(shop: Shop) -> DataFrame:
    return shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")


def _is_recent(day: Column) -> Column:
    return day >= F.date_sub(F.col("_last_day"), RECENT_DAYS - 1)


def stock_status(stock: Column, recent_units: Column) -> Column:
    """Stock status, first match: out of stock, no recent sales, under 30/60 days, healthy."""
    cover = stock * F.lit(RECENT_DAYS)
    return (
        F.when(stock <= 0, F.lit(CRITICAL))
        .when(F.coalesce(recent_units, F.lit(0)) == 0, F.lit(NO_RECENT))
        .when(quotient_below(cover, recent_units, 30), F.lit(HIGH))
        .when(quotient_below(cover, recent_units, 60), F.lit(MEDIUM))
        .otherwise(F.lit(HEALTHY))
    )


def days_of_stock(stock: Column, recent_units: Column) -> Column:
    return ratio_half_up(stock, recent_units, 1, RECENT_DAYS)


def abc_products(sold: DataFrame, shop: Shop, num_partitions: int | None = None) -> DataFrame:
    """Per sold product: revenue share, cumulative share, ABC class and stock cover.

    ``sold`` holds sales lines or, to read them only once, their ``daily_article_sales``.
    """
    per_product = _dated(sold).groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.round(F.sum("revenue"), 2).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(_is_recent(F.col("order_date")), F.col("units"))), F.lit(0))
        .cast("long")
        .alias("units_sold_last_90_days"),
    )
    ranked = global_order(
        per_product,
        [F.col("revenue").desc_nulls_first(), F.col("product_id").asc()],
        running_sums={"cumulative_revenue": F.col("revenue")},
        num_partitions=num_partitions,
    )
    # Read from the checkpointed ranking, so the per-product aggregate is not recomputed.
    total = ranked.agg(F.sum("revenue").alias("_total"))
    named = attach_scalars(ranked, total).join(_product_names(shop), "product_id")
    stocked = named.join(product_stock(shop), "product_id", "left")
    stock = F.coalesce(F.col("units_in_stock"), F.lit(0)).cast("long")
    recent = F.col("units_sold_last_90_days")
    cum, tot = F.col("cumulative_revenue"), F.col("_total")
    return stocked.select(
        "product_id",
        "product_name",
        "category",
        "units_sold",
        "revenue",
        ratio_half_up(F.col("revenue"), tot, 2, 100).alias("revenue_share_pct"),
        ratio_half_up(cum, tot, 2, 100).alias("cumulative_revenue_pct"),
        F.when(quotient_at_most(cum, tot, 80, 100), F.lit("A"))
        .when(quotient_at_most(cum, tot, 95, 100), F.lit("B"))
        .otherwise(F.lit("C"))
        .alias("abc_class"),
        stock.alias("units_in_stock"),
        recent.alias("units_sold_last_90_days"),
        days_of_stock(stock, recent).alias("estimated_days_of_stock"),
        stock_status(stock, recent).alias("stock_status"),
    )


def abc_summary(abc: DataFrame) -> DataFrame:
    """Products, revenue, units sold and stock per ABC class."""
    return abc.groupBy("abc_class").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("units_in_stock").cast("long").alias("units_in_stock"),
    )


def variant_stock(sold: DataFrame, shop: Shop) -> DataFrame:
    """Stock cover per article sold in the last 90 days of the slice with size and color.

    ``sold`` is the same as for ``abc_products``.
    """
    recent = (
        _dated(sold)
        .filter(_is_recent(F.col("order_date")))
        .groupBy("article_id", "product_id")
        .agg(F.sum("units").alias("units_sold_last_90_days"))
        .join(_product_names(shop), "product_id")
    )
    with_attrs = recent.join(variant_attributes(shop), "article_id")
    stocked = with_attrs.join(article_stock(shop.stock).select("article_id", "units_in_stock"), "article_id", "left")
    stock = F.coalesce(F.col("units_in_stock"), F.lit(0)).cast("long")
    units = F.col("units_sold_last_90_days")
    return stocked.select(
        "article_id",
        "product_id",
        "product_name",
        "category",
        "color",
        "size",
        stock.alias("units_in_stock"),
        units.alias("units_sold_last_90_days"),
        days_of_stock(stock, units).alias("estimated_days_of_stock"),
        stock_status(stock, units).alias("stock_status"),
    )


def variant_stock_abc(variants: DataFrame, abc: DataFrame) -> DataFrame:
    """Variant stock cover with its product's ABC class and product revenue."""
    classes = abc.select("product_id", "abc_class", F.col("revenue").alias("product_revenue"))
    return variants.join(classes, "product_id", "left").select(*variants.columns, "abc_class", "product_revenue")


def restock_priorities(variants_abc: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Out-of-stock and under-30-day variants, numbered by class, stock and product revenue."""
    urgent = variants_abc.filter(F.col("stock_status").isin(CRITICAL, HIGH))
    order = [
        F.col("abc_class").asc_nulls_last(),
        F.col("units_in_stock").asc_nulls_last(),
        F.col("product_revenue").desc_nulls_last(),
        F.col("article_id").asc_nulls_last(),
    ]
    return with_row_number(urgent, "priority", order, num_partitions).select(
        *variants_abc.columns, F.col("priority").cast("long").alias("priority")
    )


def restock_priorities_by_label(priorities: DataFrame, shop: Shop) -> DataFrame:
    """``restock_priorities`` as one numbered list for each label name; labels with the same name share one."""
    labels = shop.labels.select(F.col("id").alias("_label"), F.col("name").alias("label_name"))
    named = shop.products.select(F.col("id").alias("product_id"), F.col("labelid").alias("_label")).join(labels, "_label", "left")
    # A label's list is a part of the catalog, however many orders there are.
    place = F.row_number().over(Window.partitionBy("label_name").orderBy("priority")).cast("long")
    return priorities.join(named.drop("_label"), "product_id", "left").select(
        "label_name", place.alias("label_priority"), *priorities.columns
    )


def unsold_stock(shop: Shop) -> DataFrame:
    """Articles in stock without a sale in the last 90 days of the order table, with the value they tie up.

    A sale is a position with a positive amount whose order exists.
    """
    orders = shop.orders.select(F.col("id").alias("orderid"), F.to_date("ordertimestamp").alias("order_date"))
    # Repeated positions don't move the latest day, so they needn't be removed.
    sold = shop.raw_positions.filter(F.col("amount") > 0).select("orderid", F.col("articleid").alias("article_id")).join(orders, "orderid")
    latest = sold.groupBy("article_id").agg(F.max("order_date").alias("last_sold_date"))
    last_day = orders.agg(F.max("order_date")).scalar()
    stocked = article_stock(shop.stock).filter(F.col("units_in_stock") > 0).select("article_id", "units_in_stock")
    articles = shop.articles.select(F.col("id").alias("article_id"), F.col("productid").alias("product_id"), "originalprice")
    idle = stocked.join(articles, "article_id").join(latest, "article_id", "left").filter(
        F.col("last_sold_date").isNull() | (F.col("last_sold_date") < F.date_sub(last_day, RECENT_DAYS - 1))
    )
    return idle.join(_product_names(shop), "product_id", "left").select(
        "article_id", "product_id", "product_name", "category", F.col("units_in_stock").cast("long").alias("units_in_stock"), "last_sold_date",
        money(F.col("units_in_stock") * F.col("originalprice")).alias("stock_value"),
    )


def inventory_kpis(abc: DataFrame, priorities: DataFrame) -> DataFrame:
    """Products sold, class-A products, priority variants and those in class A."""
    products = abc.agg(
        F.count_distinct("product_id").alias("products_sold"),
        F.count_distinct(F.when(F.col("abc_class") == "A", F.col("product_id"))).alias("class_a_products"),
    )
    variants = priorities.agg(
        F.count(F.lit(1)).alias("priority_variants"),
        F.count_if(F.col("abc_class") == "A").alias("priority_variants_class_a"),
    )
    return one_row(products, variants)


# DuckDB reference SQL over the raw tables.


def _status_sql(stock: str, units: str) -> str:
    def below(k: int) -> str:
        return f"(({units}) > 0 AND 90 * ({stock}) < {k} * ({units})) OR (({units}) < 0 AND 90 * ({stock}) > {k} * ({units}))"

    return f"""CASE WHEN ({stock}) <= 0 THEN 'Critical: out of stock'
            WHEN COALESCE({units}, 0) = 0 THEN 'No recent sales'
            WHEN {below(30)} THEN 'High: under 30 days'
            WHEN {below(60)} THEN 'Medium: under 60 days'
            ELSE 'Healthy: 60+ days' END"""


ARTICLE_STOCK_SQL = """
SELECT articleid AS article_id, SUM(count)::BIGINT AS units_in_stock, COUNT(*)::BIGINT AS stock_rows
FROM stock GROUP BY articleid
"""

PRODUCT_STOCK_SQL = """
SELECT a.productid AS product_id, SUM(s.count)::BIGINT AS units_in_stock
FROM articles a LEFT JOIN stock s ON s.articleid = a.id GROUP BY a.productid
"""


def _at_most_sql(cum: str, total: str, pct: int) -> str:
    return f"((({total}) > 0 AND ({cum}) * 100 <= ({total}) * {pct}) OR (({total}) < 0 AND ({cum}) * 100 >= ({total}) * {pct}))"


ABC_PRODUCTS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
last AS (SELECT max(order_date) AS d FROM lines),
pp AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
         SUM(units)::BIGINT AS units_sold, ROUND(SUM(revenue), 2)::DECIMAL(38,2) AS revenue,
         COALESCE(SUM(units) FILTER (WHERE order_date >= (SELECT d FROM last) - 89), 0)::BIGINT AS recent
  FROM lines GROUP BY product_id),
ranked AS (
  SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC NULLS FIRST, product_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(revenue) OVER () AS total
  FROM pp),
ps AS ({PRODUCT_STOCK_SQL}),
j AS (SELECT r.*, COALESCE(ps.units_in_stock, 0)::BIGINT AS stock FROM ranked r LEFT JOIN ps USING (product_id))
SELECT product_id, product_name, category, units_sold, revenue,
       {exact_ratio_sql("revenue", "total", 2, 100)} AS revenue_share_pct,
       {exact_ratio_sql("cum", "total", 2, 100)} AS cumulative_revenue_pct,
       CASE WHEN {_at_most_sql("cum", "total", 80)} THEN 'A'
            WHEN {_at_most_sql("cum", "total", 95)} THEN 'B' ELSE 'C' END AS abc_class,
       stock AS units_in_stock, recent AS units_sold_last_90_days,
       {exact_ratio_sql("stock", "recent", 1, 90)} AS estimated_days_of_stock,
       {_status_sql("stock", "recent")} AS stock_status
FROM j
"""

ABC_SUMMARY_SQL = f"""
WITH a AS ({ABC_PRODUCTS_SQL})
SELECT abc_class, COUNT(DISTINCT product_id)::BIGINT AS products, SUM(revenue)::DECIMAL(38,2) AS revenue,
       SUM(units_sold)::BIGINT AS units_sold, SUM(units_in_stock)::BIGINT AS units_in_stock
FROM a GROUP BY abc_class
"""

VARIANT_STOCK_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
last AS (SELECT max(order_date) AS d FROM lines),
rv AS (
  SELECT article_id, any_value(product_id) AS product_id, any_value(product_name) AS product_name,
         any_value(category) AS category, SUM(units) AS u
  FROM lines WHERE order_date >= (SELECT d FROM last) - 89 GROUP BY article_id),
ast AS (SELECT articleid, SUM(count) AS units FROM stock GROUP BY articleid),
j AS (
  SELECT rv.*, c.name AS color, sz.size AS size, COALESCE(ast.units, 0)::BIGINT AS stock
  FROM rv JOIN articles a ON a.id = rv.article_id JOIN sizes sz ON sz.id = a.size
  JOIN colors c ON c.id = a.colorid LEFT JOIN ast ON ast.articleid = rv.article_id)
SELECT article_id, product_id, product_name, category, color, size, stock AS units_in_stock,
       u::BIGINT AS units_sold_last_90_days,
       {exact_ratio_sql("stock", "u", 1, 90)} AS estimated_days_of_stock,
       {_status_sql("stock", "u")} AS stock_status
FROM j
"""

VARIANT_STOCK_ABC_SQL = f"""
WITH v AS ({VARIANT_STOCK_SQL}), a AS ({ABC_PRODUCTS_SQL})
SELECT v.*, a.abc_class, a.revenue AS product_revenue FROM v LEFT JOIN a USING (product_id)
"""

RESTOCK_PRIORITIES_SQL = f"""
WITH v AS ({VARIANT_STOCK_ABC_SQL})
SELECT *, row_number() OVER (ORDER BY abc_class ASC NULLS LAST, units_in_stock ASC NULLS LAST,
                                      product_revenue DESC NULLS LAST, article_id ASC NULLS LAST)::BIGINT AS priority
FROM v WHERE stock_status IN ('Critical: out of stock', 'High: under 30 days')
"""

INVENTORY_KPIS_SQL = f"""
WITH a AS ({ABC_PRODUCTS_SQL}), r AS ({RESTOCK_PRIORITIES_SQL})
SELECT (SELECT COUNT(DISTINCT product_id) FROM a)::BIGINT AS products_sold,
       (SELECT COUNT(DISTINCT product_id) FROM a WHERE abc_class = 'A')::BIGINT AS class_a_products,
       (SELECT COUNT(*) FROM r)::BIGINT AS priority_variants,
       (SELECT COUNT(*) FROM r WHERE abc_class = 'A')::BIGINT AS priority_variants_class_a
"""

RESTOCK_PRIORITIES_BY_LABEL_SQL = f"""
WITH r AS ({RESTOCK_PRIORITIES_SQL})
SELECT l.name AS label_name, row_number() OVER (PARTITION BY l.name ORDER BY r.priority)::BIGINT AS label_priority, r.*
FROM r LEFT JOIN products p ON p.id = r.product_id LEFT JOIN brand_labels l ON l.id = p.labelid
"""

UNSOLD_STOCK_SQL = """
WITH o AS (SELECT id, CAST(ordertimestamp AS DATE) AS day FROM shop_order),
s AS (SELECT p.articleid, max(o.day) AS last_sold_date FROM order_positions p JOIN o ON o.id = p.orderid WHERE p.amount > 0 GROUP BY 1),
k AS (SELECT articleid, SUM("count") AS units FROM stock GROUP BY 1)
SELECT a.id AS article_id, a.productid AS product_id, p.name AS product_name, p.category, k.units::BIGINT AS units_in_stock,
       s.last_sold_date, (k.units * a.originalprice)::DECIMAL(38,2) AS stock_value
FROM articles a JOIN k ON k.articleid = a.id LEFT JOIN s ON s.articleid = a.id LEFT JOIN products p ON p.id = a.productid
WHERE k.units > 0 AND (s.last_sold_date IS NULL OR s.last_sold_date < (SELECT max(day) FROM o) - 89)
"""
