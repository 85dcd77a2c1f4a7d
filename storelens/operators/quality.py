"""Data-quality checks over the unfiltered shop tables.

Each check is a DataFrame of the offending rows (or groups), so a failure can be
inspected, not just counted.  ``quality_report`` counts all twelve in one table with a
Pass/Review status.  "Missing" references are written as anti joins, which Spark plans
as a hash or sort-merge anti join instead of an outer join followed by a null filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.scalars import attach_scalars
from storelens.sources.shop import Shop

PASS = "Pass"
REVIEW = "Review"


def order_total_mismatch(shop: Shop) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines by more than 0.01."""
    line_totals = shop.positions.groupBy(F.col("orderid").alias("order_id")).agg(
        F.sum(F.col("amount") * F.col("price")).alias("line_total")
    )
    orders = shop.orders.filter(F.col("total").isNotNull()).select(F.col("id").alias("order_id"), "total")
    joined = orders.join(line_totals, "order_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)")
    )
    difference = (F.col("total") - F.col("line_total")).cast("decimal(38,2)")
    return joined.filter(F.abs(difference) > F.lit(0.01).cast("decimal(3,2)")).select(
        "order_id", "total", "line_total", difference.alias("difference")
    )


def orders_without_positions(shop: Shop) -> DataFrame:
    """Orders that have no position at all."""
    # Distinct ids first: partial aggregation absorbs an order with a huge number of positions.
    ordered = shop.raw_positions.select(F.col("orderid").alias("id")).distinct()
    return shop.orders.join(ordered, "id", "left_anti").select(
        F.col("id").alias("order_id"), F.col("customer").alias("customer_id"), "ordertimestamp"
    )


def _bad_amount():
    return F.col("amount").isNull() | (F.col("amount") <= 0)


def _bad_price():
    return F.col("price").isNull() | (F.col("price") <= 0)


def nonpositive_quantity(shop: Shop) -> DataFrame:
    """Positions whose quantity is missing, zero or negative."""
    return shop.once(shop.raw_positions.filter(_bad_amount())).select(
        F.col("id").alias("position_id"), F.col("orderid").alias("order_id"), "amount"
    )


def nonpositive_price(shop: Shop) -> DataFrame:
    """Positions whose unit price is missing, zero or negative."""
    return shop.once(shop.raw_positions.filter(_bad_price())).select(
        F.col("id").alias("position_id"), F.col("orderid").alias("order_id"), "price"
    )


def orders_missing_customer(shop: Shop) -> DataFrame:
    """Orders whose customer is null or not a known shopper."""
    known = shop.shoppers.select(F.col("id").alias("customer"))
    return shop.orders.join(known, "customer", "left_anti").select(
        F.col("id").alias("order_id"), F.col("customer").alias("customer_id")
    )


def articles_missing_product(shop: Shop) -> DataFrame:
    """Articles whose product does not exist."""
    known = shop.products.select(F.col("id").alias("productid"))
    return shop.articles.join(known, "productid", "left_anti").select(
        F.col("id").alias("article_id"), F.col("productid").alias("product_id")
    )


def products_missing_label(shop: Shop) -> DataFrame:
    """Products whose label is null or does not exist."""
    known = shop.labels.select(F.col("id").alias("labelid"))
    return shop.products.join(known, "labelid", "left_anti").select(
        F.col("id").alias("product_id"), F.col("labelid").alias("label_id")
    )


def articles_missing_size_color(shop: Shop) -> DataFrame:
    """Articles whose size or color does not exist; an article missing both counts once."""
    sizes = shop.sizes.select(F.col("id").alias("size"), F.lit(True).alias("_size_found")).distinct()
    colors = shop.colors.select(F.col("id").alias("colorid"), F.lit(True).alias("_color_found")).distinct()
    flagged = (
        shop.articles.select("id", "size", "colorid")
        .join(sizes, "size", "left")
        .join(colors, "colorid", "left")
        .select(
            F.col("id").alias("article_id"),
            F.col("size").alias("size_id"),
            F.col("colorid").alias("color_id"),
            F.col("_size_found").isNull().alias("missing_size"),
            F.col("_color_found").isNull().alias("missing_color"),
        )
    )
    return flagged.filter(F.col("missing_size") | F.col("missing_color"))


def duplicate_emails(shop: Shop) -> DataFrame:
    """Normalised (trimmed, lower-cased) emails held by two or more shopper rows."""
    email = F.lower(F.trim(F.col("email")))
    return (
        shop.shoppers.select(email.alias("email"))
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("shoppers"))
        .filter(F.col("shoppers") > 1)
    )


def invalid_current_address(shop: Shop) -> DataFrame:
    """Shoppers whose current address is missing or owned by someone else."""
    owned = shop.addresses.select(F.col("id").alias("currentaddressid"), F.col("customerid").alias("customer_id"))
    pointers = shop.shoppers.filter(F.col("currentaddressid").isNotNull()).select(
        F.col("id").alias("customer_id"), "currentaddressid"
    )
    return pointers.join(owned, ["customer_id", "currentaddressid"], "left_anti")


def negative_stock(shop: Shop) -> DataFrame:
    """Stock rows with a negative count (null and zero pass)."""
    return shop.stock.filter(F.col("count") < 0).select(
        F.col("id").alias("stock_id"), F.col("articleid").alias("article_id"), "count"
    )


def duplicate_stock(shop: Shop) -> DataFrame:
    """Articles with more than one stock row."""
    return (
        shop.stock.groupBy(F.col("articleid").alias("article_id"))
        .agg(F.count(F.lit(1)).alias("stock_rows"))
        .filter(F.col("stock_rows") > 1)
    )


# (test order, check, area, expectation, function) of the twelve report checks.
CHECKS = (
    (1, "Order total matches its lines", "Revenue", "Stored total within 0.01 of summed lines", order_total_mismatch),
    (2, "Orders have positions", "Revenue", "Every order has at least one position", orders_without_positions),
    (3, "Quantity is positive", "Revenue", "No position with missing, zero or negative quantity", nonpositive_quantity),
    (4, "Price is positive", "Revenue", "No position with missing, zero or negative price", nonpositive_price),
    (5, "Orders have a known customer", "Relationships", "Every order points to an existing shopper", orders_missing_customer),
    (6, "Articles have a product", "Relationships", "Every article points to an existing product", articles_missing_product),
    (7, "Products have a label", "Relationships", "Every product points to an existing label", products_missing_label),
    (8, "Articles have size and color", "Relationships", "Every article has an existing size and color", articles_missing_size_color),
    (9, "Emails are unique", "Customers", "No normalised email on two shoppers", duplicate_emails),
    (10, "Current address is owned", "Customers", "A set current address belongs to the shopper", invalid_current_address),
    (11, "Stock is not negative", "Inventory", "No stock row with a negative count", negative_stock),
    (12, "One stock row per article", "Inventory", "No article with several stock rows", duplicate_stock),
)


def quality_report(shop: Shop) -> DataFrame:
    """Twelve checks with failure counts and a Pass/Review status."""
    counts = [
        check(shop).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(order).cast("int").alias("test_order"),
            F.lit(name).alias("check_name"),
            F.lit(area).alias("area"),
            F.col("failures"),
            F.lit(expectation).alias("expectation"),
        )
        for order, name, area, expectation, check in CHECKS
    ]
    report = reduce(DataFrame.unionByName, counts)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.lit(REVIEW))
    )


def quality_kpis(report: DataFrame, bounds: DataFrame) -> DataFrame:
    """Checks run, checks to review, records detected and the latest order day."""
    summary = report.agg(
        F.count(F.lit(1)).alias("checks_run"),
        F.count_if(F.col("failures") > 0).alias("checks_to_review"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("records_detected"),
    )
    return attach_scalars(summary, bounds.select(F.col("last_order_date").alias("latest_order_date")))


def quality_failures(report: DataFrame) -> DataFrame:
    """Report rows that need review."""
    return report.filter(F.col("failures") > 0)


# DuckDB reference SQL over the raw tables.

CHECK_ORDER_TOTAL_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions),
lt AS (SELECT orderid, SUM(amount * price) AS line_total FROM p GROUP BY orderid)
SELECT o.id AS order_id, o.total, COALESCE(lt.line_total, 0)::DECIMAL(38,2) AS line_total,
       (o.total - COALESCE(lt.line_total, 0))::DECIMAL(38,2) AS difference
FROM shop_order o LEFT JOIN lt ON lt.orderid = o.id
WHERE o.total IS NOT NULL AND abs(o.total - COALESCE(lt.line_total, 0)) > 0.01
"""

CHECK_ORDERS_WITHOUT_POSITIONS_SQL = """
SELECT o.id AS order_id, o.customer AS customer_id, o.ordertimestamp
FROM shop_order o WHERE NOT EXISTS (SELECT 1 FROM order_positions p WHERE p.orderid = o.id)
"""

CHECK_NONPOSITIVE_QUANTITY_SQL = """
SELECT DISTINCT id AS position_id, orderid AS order_id, amount
FROM order_positions WHERE amount IS NULL OR amount <= 0
"""

CHECK_NONPOSITIVE_PRICE_SQL = """
SELECT DISTINCT id AS position_id, orderid AS order_id, price
FROM order_positions WHERE price IS NULL OR price <= 0
"""

CHECK_ORDERS_MISSING_CUSTOMER_SQL = """
SELECT o.id AS order_id, o.customer AS customer_id FROM shop_order o
WHERE o.customer IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.id = o.customer)
"""

CHECK_ARTICLES_MISSING_PRODUCT_SQL = """
SELECT a.id AS article_id, a.productid AS product_id FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = a.productid)
"""

CHECK_PRODUCTS_MISSING_LABEL_SQL = """
SELECT p.id AS product_id, p.labelid AS label_id FROM products p
WHERE p.labelid IS NULL OR NOT EXISTS (SELECT 1 FROM brand_labels l WHERE l.id = p.labelid)
"""

CHECK_ARTICLES_MISSING_SIZE_COLOR_SQL = """
WITH f AS (
  SELECT a.id AS article_id, a.size AS size_id, a.colorid AS color_id,
         NOT EXISTS (SELECT 1 FROM sizes s WHERE s.id = a.size) AS missing_size,
         NOT EXISTS (SELECT 1 FROM colors c WHERE c.id = a.colorid) AS missing_color
  FROM articles a)
SELECT * FROM f WHERE missing_size OR missing_color
"""

CHECK_DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS email, COUNT(*)::BIGINT AS shoppers
FROM shoppers WHERE email IS NOT NULL AND trim(email, ' ') <> ''
GROUP BY 1 HAVING COUNT(*) > 1
"""

CHECK_INVALID_CURRENT_ADDRESS_SQL = """
SELECT s.id AS customer_id, s.currentaddressid FROM shoppers s
WHERE s.currentaddressid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM addresses a WHERE a.id = s.currentaddressid AND a.customerid = s.id)
"""

CHECK_NEGATIVE_STOCK_SQL = """
SELECT id AS stock_id, articleid AS article_id, count FROM stock WHERE count < 0
"""

CHECK_DUPLICATE_STOCK_SQL = """
SELECT articleid AS article_id, COUNT(*)::BIGINT AS stock_rows FROM stock GROUP BY articleid HAVING COUNT(*) > 1
"""

_CHECK_SQL = (
    CHECK_ORDER_TOTAL_MISMATCH_SQL,
    CHECK_ORDERS_WITHOUT_POSITIONS_SQL,
    CHECK_NONPOSITIVE_QUANTITY_SQL,
    CHECK_NONPOSITIVE_PRICE_SQL,
    CHECK_ORDERS_MISSING_CUSTOMER_SQL,
    CHECK_ARTICLES_MISSING_PRODUCT_SQL,
    CHECK_PRODUCTS_MISSING_LABEL_SQL,
    CHECK_ARTICLES_MISSING_SIZE_COLOR_SQL,
    CHECK_DUPLICATE_EMAILS_SQL,
    CHECK_INVALID_CURRENT_ADDRESS_SQL,
    CHECK_NEGATIVE_STOCK_SQL,
    CHECK_DUPLICATE_STOCK_SQL,
)


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({order} AS INTEGER) AS test_order, {_sql_text(name)} AS check_name, {_sql_text(area)} AS area,
       COUNT(*)::BIGINT AS failures, {_sql_text(expectation)} AS expectation,
       CASE WHEN COUNT(*) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM ({sql})"""
    for (order, name, area, expectation, _), sql in zip(CHECKS, _CHECK_SQL)
)

QUALITY_KPIS_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL})
SELECT COUNT(*)::BIGINT AS checks_run, COUNT(*) FILTER (WHERE failures > 0)::BIGINT AS checks_to_review,
       COALESCE(SUM(failures), 0)::BIGINT AS records_detected,
       (SELECT CAST(max(ordertimestamp) AS DATE) FROM shop_order) AS latest_order_date
FROM r
"""

QUALITY_FAILURES_SQL = f"SELECT * FROM ({QUALITY_REPORT_SQL}) WHERE failures > 0"
