"""Reconciliation and invariant checks of the analytics.

Each check returns one row of violation counts (0 means the invariant holds), so a
validation run is a table that can be stored and compared over time.  The checks
recompute figures independently where possible - for example baseline totals read
orders and positions only, without the catalog joins the dashboards use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.ranking import ROW, TOTAL, global_order
from storelens.operators.rfm import SEGMENTS
from storelens.operators.scalars import one_row
from storelens.operators.variants import variant_attributes
from storelens.functions.numeric import money, money_or_zero
from storelens.operators.basket import BASKET_PAIRS_SQL, BASKET_SIZES_SQL
from storelens.operators.cohort import COHORT_RETENTION_SQL
from storelens.operators.inventory import ABC_PRODUCTS_SQL
from storelens.operators.rfm import RFM_CUSTOMERS_SQL
from storelens.operators.sales import CATEGORY_SALES_SQL, MONTHLY_SALES_SQL, OVERVIEW_KPIS_SQL, SALES_LINES_SQL
from storelens.operators.variants import VARIANT_DEMAND_SQL
from storelens.sources.shop import Shop


def baseline_totals(shop: Shop) -> DataFrame:
    """Unfiltered orders, customers, units and revenue from orders and positions alone."""
    orders = shop.orders.select(F.col("id").alias("orderid"), "customer")
    # One row per order first: distinct counts multiply the rows they see.
    per_order = shop.positions.join(orders, "orderid").groupBy("orderid", "customer").agg(
        F.sum("amount").alias("units"), F.sum(F.col("amount") * F.col("price")).alias("revenue")
    )
    return per_order.agg(
        F.count_distinct("orderid").alias("orders"),
        F.count_distinct("customer").alias("purchasing_customers"),
        F.sum("units").cast("long").alias("units_sold"),
        money(F.sum("revenue")).alias("revenue"),
    )


def baseline_gap(shop: Shop) -> DataFrame:
    """Sales that the dashboard leaves out, by the first reason that applies.

    These are what ``baseline_totals`` has beyond the unfiltered overview.  Positions without an order
    are in neither.
    """
    products = shop.products.select(F.col("id").alias("productid"), "labelid", "category", "gender", F.lit(True).alias("_product"))
    labels = shop.labels.select(F.col("id").alias("labelid"), F.lit(True).alias("_label"))
    reason = (
        F.when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("_label").isNull(), "unknown_label")
        .when(F.col("category").isNull(), "no_category")
        .when(F.col("gender").isNull(), "no_audience")
        .otherwise("")
    )
    articles = shop.articles.select(F.col("id").alias("articleid"), "productid").join(products, "productid", "left").join(
        labels, "labelid", "left"
    ).select("articleid", reason.alias("reason"))
    # Most positions are shown, and go before anything is shuffled.
    left_out = shop.raw_positions.select("id", "orderid", "articleid", "amount", "price").join(articles, "articleid", "left").select(
        "id", "orderid", "amount", "price", F.coalesce("reason", F.lit("unknown_article")).alias("reason")
    ).filter("reason <> ''")
    orders = shop.orders.select(F.col("id").alias("orderid"))
    per_order = shop.once(left_out).join(orders, "orderid").groupBy("reason", "orderid").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("amount").alias("units"), F.sum(F.col("amount") * F.col("price")).alias("revenue")
    )
    return per_order.groupBy("reason").agg(
        F.sum("positions").alias("positions"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    )


def join_rowcount_check(shop: Shop) -> DataFrame:
    """Position rows before and after joining articles and products."""
    positions = shop.positions.select("articleid")
    articles = shop.articles.select(F.col("id").alias("articleid"), "productid")
    products = shop.products.select(F.col("id").alias("productid"))
    before = positions.agg(F.count(F.lit(1)).alias("rows_before"))
    after = positions.join(articles, "articleid").join(products, "productid").agg(
        F.count(F.lit(1)).alias("rows_after")
    )
    return one_row(before, after).withColumn("counts_match", F.col("rows_before") == F.col("rows_after"))


def _beyond_rounding(total: Column, rows: Column) -> Column:
    """Whether a sum of rounded figures differs from ``revenue`` by more than half a cent for each.

    Counted in half cents: a limit with three decimals would be rounded to two when compared.
    """
    return F.abs(total - F.col("revenue")) * 200 > rows + 1


def reconcile_overview(overview: DataFrame, monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly and category breakdowns against the overview totals."""

    def sums(frame: DataFrame, prefix: str) -> DataFrame:
        return frame.agg(
            F.coalesce(F.sum("units_sold"), F.lit(0)).alias(f"{prefix}_units"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias(f"{prefix}_revenue"),
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias(f"{prefix}_orders"),
        )

    row = one_row(overview, sums(monthly, "m"), sums(categories, "c"))

    def units_off(prefix: str) -> Column:
        return F.when(F.col(f"{prefix}_units") != F.col("units_sold"), 1).otherwise(0)

    def revenue_off(prefix: str) -> Column:
        return F.when(_beyond_rounding(F.col(f"{prefix}_revenue"), F.col(f"{prefix}_rows")), 1).otherwise(0)

    return row.select(
        (units_off("m") + units_off("c")).cast("long").alias("units_violations"),
        (revenue_off("m") + revenue_off("c")).cast("long").alias("revenue_violations"),
        F.when(F.col("m_orders") < F.col("orders"), 1).otherwise(0).cast("long").alias("orders_violations"),
    )


def cohort_invariants(cohorts: DataFrame, lines: DataFrame) -> DataFrame:
    """One cohort per customer, month 0 at 100 %, retention within 0..100."""
    age0 = F.col("cohort_age_month") == 0
    stats = cohorts.agg(
        F.coalesce(F.sum(F.when(age0, F.col("cohort_size"))), F.lit(0)).alias("_sized"),
        F.count_if(age0 & (F.col("cohort_size") > 0) & (F.col("customer_retention") != 100)).alias("_bad0"),
        F.count_if(
            (F.col("customer_retention") < 0)
            | (F.col("customer_retention") > 100)
            | (F.col("active_customers") > F.col("cohort_size"))
        ).alias("_range"),
    )
    missing0 = (
        cohorts.groupBy("cohort_month")
        .agg(F.max(age0.cast("int")).alias("_has0"))
        .agg(F.count_if(F.col("_has0") == 0).alias("_missing0"))
    )
    customers = lines.agg(F.count_distinct("customer_id").alias("_customers"))
    return one_row(stats, missing0, customers).select(
        F.abs(F.col("_sized") - F.col("_customers")).cast("long").alias("customer_violations"),
        (F.col("_missing0") + F.col("_bad0")).cast("long").alias("month0_violations"),
        F.col("_range").cast("long").alias("range_violations"),
    )


def rfm_invariants(rfm: DataFrame) -> DataFrame:
    """One row per customer, scores within 1..4, known segment, code matching scores."""
    scores = [F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")]
    bad_score = reduce(lambda a, b: a | b, [s.isNull() | (s < 1) | (s > 4) for s in scores])
    code = F.concat(*[s.cast("string") for s in scores])
    return rfm.agg(
        (
            F.count(F.lit(1))
            - F.count_distinct("customer_id")
            - F.max(F.col("customer_id").isNull().cast("int"))
        )
        .cast("long")
        .alias("row_violations"),
        F.count_if(bad_score).alias("score_violations"),
        F.count_if(~F.coalesce(F.col("segment").isin(*SEGMENTS), F.lit(False))).alias("segment_violations"),
        F.count_if(~F.col("rfm_code").eqNullSafe(code)).alias("code_violations"),
    ).fillna(0)


def basket_invariants(sizes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair counts recount from basket sizes; percentages in 0..100; lift not negative."""
    expected = sizes.agg(F.coalesce(F.sum(F.col("orders") * F.col("pairs_per_order")), F.lit(0)).alias("_e"))

    def outside(c: str) -> Column:
        return (F.col(c) < 0) | (F.col(c) > 100)

    found = pairs.agg(
        F.coalesce(F.sum("pair_order_count"), F.lit(0)).alias("_f"),
        F.count_if(
            outside("support_pct")
            | outside("confidence_a_to_b_pct")
            | outside("confidence_b_to_a_pct")
            | (F.col("lift") < 0)
        ).alias("_range"),
    )
    return one_row(expected, found).select(
        F.abs(F.col("_e") - F.col("_f")).cast("long").alias("pair_count_violations"),
        F.col("_range").cast("long").alias("range_violations"),
    )


def abc_invariants(abc: DataFrame, overview: DataFrame) -> DataFrame:
    """One row per product, revenue agrees with the overview, cumulative share rises to 100."""
    counts = abc.agg(
        (F.count(F.lit(1)) - F.count_distinct("product_id")).alias("product_violations"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_abc_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    order = [F.col("revenue").desc_nulls_first(), F.col("product_id").asc()]
    shares = global_order(
        abc.filter(F.col("cumulative_revenue_pct").isNotNull()).select("product_id", "revenue", "cumulative_revenue_pct"),
        order,
    )
    previous = shares.select((F.col(ROW) + 1).alias(ROW), F.col("cumulative_revenue_pct").alias("_previous"))
    falling = shares.join(previous, ROW).agg(
        F.count_if(F.col("cumulative_revenue_pct") < F.col("_previous")).alias("monotone_violations")
    )
    last = shares.filter(F.col(ROW) == F.col(TOTAL)).agg(F.max("cumulative_revenue_pct").alias("_last_pct"))
    row = one_row(counts, overview.select("revenue"), falling, last)
    return row.select(
        F.col("product_violations").cast("long"),
        F.when(_beyond_rounding(F.col("_abc_revenue"), F.col("_rows")), 1).otherwise(0).cast("long").alias(
            "revenue_violations"
        ),
        F.col("monotone_violations").cast("long"),
        F.when((F.col("revenue") > 0) & ~F.coalesce(F.col("_last_pct") == 100, F.lit(False)), 1)
        .otherwise(0)
        .cast("long")
        .alias("end_violations"),
    )


def variant_invariants(demand: DataFrame, lines: DataFrame, overview: DataFrame, shop: Shop) -> DataFrame:
    """Variant demand units against the units of lines whose size and color exist."""
    valid = lines.join(variant_attributes(shop).select("article_id"), "article_id", "left_semi").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("_valid_units")
    )
    shown = demand.agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("_demand_units"))
    return one_row(valid, shown, overview.select("units_sold")).select(
        F.when(F.col("_demand_units") != F.col("_valid_units"), 1).otherwise(0).cast("long").alias("units_violations"),
        (F.col("units_sold") - F.col("_valid_units")).cast("long").alias("lost_units"),
    )


def violation_row(name: str, check: DataFrame) -> DataFrame:
    """(check_name, violations, passed) from one check's violation columns."""
    if "counts_match" in check.columns:
        total = F.when(F.col("counts_match"), 0).otherwise(1)
    else:
        total = reduce(lambda a, b: a + b, [F.col(c) for c in check.columns if c.endswith("_violations")])
    return check.select(
        F.lit(name).alias("check_name"),
        total.cast("long").alias("violations"),
        (total == 0).alias("passed"),
    )


def validation_checks(checks: dict[str, DataFrame]) -> DataFrame:
    """All invariant checks in one table, one row per check."""
    return reduce(DataFrame.unionByName, [violation_row(n, c) for n, c in checks.items()])


# DuckDB reference SQL over the raw tables.

BASELINE_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions)
SELECT COUNT(DISTINCT p.orderid)::BIGINT AS orders, COUNT(DISTINCT o.customer)::BIGINT AS purchasing_customers,
       SUM(p.amount)::BIGINT AS units_sold, ROUND(SUM(p.amount * p.price), 2)::DECIMAL(38,2) AS revenue
FROM p JOIN shop_order o ON o.id = p.orderid
"""

BASELINE_GAP_SQL = """
WITH p AS (
  SELECT p.orderid, p.amount, p.price,
         CASE WHEN a.id IS NULL THEN 'unknown_article' WHEN pr.id IS NULL THEN 'unknown_product'
              WHEN l.id IS NULL THEN 'unknown_label' WHEN pr.category IS NULL THEN 'no_category'
              WHEN pr.gender IS NULL THEN 'no_audience' END AS reason
  FROM (SELECT DISTINCT * FROM order_positions) p JOIN shop_order o ON o.id = p.orderid
  LEFT JOIN articles a ON a.id = p.articleid LEFT JOIN products pr ON pr.id = a.productid
  LEFT JOIN brand_labels l ON l.id = pr.labelid)
SELECT reason, COUNT(*)::BIGINT AS positions, COUNT(DISTINCT orderid)::BIGINT AS orders,
       COALESCE(SUM(amount), 0)::BIGINT AS units_sold, COALESCE(SUM(amount * price), 0)::DECIMAL(38,2) AS revenue
FROM p WHERE reason IS NOT NULL GROUP BY reason
"""

JOIN_ROWCOUNT_CHECK_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions),
b AS (SELECT COUNT(*) AS n FROM p),
a AS (SELECT COUNT(*) AS n FROM p JOIN articles ar ON ar.id = p.articleid JOIN products pr ON pr.id = ar.productid)
SELECT b.n::BIGINT AS rows_before, a.n::BIGINT AS rows_after, b.n = a.n AS counts_match FROM b, a
"""

RECONCILE_OVERVIEW_SQL = f"""
WITH o AS ({OVERVIEW_KPIS_SQL}),
m AS (SELECT COALESCE(SUM(units_sold), 0) AS u, COALESCE(SUM(revenue), 0) AS r, COUNT(*) AS n,
             COALESCE(SUM(orders), 0) AS ord FROM ({MONTHLY_SALES_SQL})),
c AS (SELECT COALESCE(SUM(units_sold), 0) AS u, COALESCE(SUM(revenue), 0) AS r, COUNT(*) AS n FROM ({CATEGORY_SALES_SQL}))
SELECT ((m.u <> o.units_sold)::INT + (c.u <> o.units_sold)::INT)::BIGINT AS units_violations,
       ((abs(m.r - o.revenue) > 0.005 * (m.n + 1))::INT + (abs(c.r - o.revenue) > 0.005 * (c.n + 1))::INT)::BIGINT
         AS revenue_violations,
       (m.ord < o.orders)::INT::BIGINT AS orders_violations
FROM o, m, c
"""

COHORT_INVARIANTS_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}), lines AS ({SALES_LINES_SQL})
SELECT abs(COALESCE((SELECT SUM(cohort_size) FROM c WHERE cohort_age_month = 0), 0)
           - (SELECT COUNT(DISTINCT customer_id) FROM lines))::BIGINT AS customer_violations,
       ((SELECT COUNT(*) FROM (SELECT cohort_month FROM c GROUP BY 1 HAVING COUNT(*) FILTER (WHERE cohort_age_month = 0) = 0))
        + (SELECT COUNT(*) FROM c WHERE cohort_age_month = 0 AND cohort_size > 0 AND customer_retention <> 100))::BIGINT
         AS month0_violations,
       (SELECT COUNT(*) FROM c WHERE customer_retention < 0 OR customer_retention > 100
                                  OR active_customers > cohort_size)::BIGINT AS range_violations
"""

RFM_INVARIANTS_SQL = f"""
WITH r AS ({RFM_CUSTOMERS_SQL})
SELECT (COUNT(*) - COUNT(DISTINCT customer_id) - max((customer_id IS NULL)::INT))::BIGINT AS row_violations,
       COUNT(*) FILTER (WHERE recency_score IS NULL OR frequency_score IS NULL OR monetary_score IS NULL
                        OR recency_score NOT BETWEEN 1 AND 4 OR frequency_score NOT BETWEEN 1 AND 4
                        OR monetary_score NOT BETWEEN 1 AND 4)::BIGINT AS score_violations,
       COUNT(*) FILTER (WHERE segment IS NULL OR segment NOT IN ('Champions', 'Loyal customers',
         'Potential loyalists', 'New customers', 'At risk', 'Hibernating', 'Needs attention'))::BIGINT
         AS segment_violations,
       COUNT(*) FILTER (WHERE rfm_code IS DISTINCT FROM concat(recency_score, frequency_score, monetary_score))::BIGINT
         AS code_violations
FROM r
"""

BASKET_INVARIANTS_SQL = f"""
WITH s AS ({BASKET_SIZES_SQL}), p AS ({BASKET_PAIRS_SQL})
SELECT abs(COALESCE((SELECT SUM(orders * pairs_per_order) FROM s), 0)
           - COALESCE((SELECT SUM(pair_order_count) FROM p), 0))::BIGINT AS pair_count_violations,
       (SELECT COUNT(*) FROM p WHERE support_pct NOT BETWEEN 0 AND 100 OR confidence_a_to_b_pct NOT BETWEEN 0 AND 100
          OR confidence_b_to_a_pct NOT BETWEEN 0 AND 100 OR lift < 0)::BIGINT AS range_violations
"""

ABC_INVARIANTS_SQL = f"""
WITH a AS ({ABC_PRODUCTS_SQL}), o AS ({OVERVIEW_KPIS_SQL}),
nn AS (
  SELECT cumulative_revenue_pct AS pct,
         lag(cumulative_revenue_pct) OVER (ORDER BY revenue DESC NULLS FIRST, product_id) AS prev,
         row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_id) AS rn
  FROM a WHERE cumulative_revenue_pct IS NOT NULL)
SELECT ((SELECT COUNT(*) FROM a) - (SELECT COUNT(DISTINCT product_id) FROM a))::BIGINT AS product_violations,
       (abs(COALESCE((SELECT SUM(revenue) FROM a), 0) - o.revenue) > 0.005 * ((SELECT COUNT(*) FROM a) + 1))::INT::BIGINT
         AS revenue_violations,
       (SELECT COUNT(*) FROM nn WHERE pct < prev)::BIGINT AS monotone_violations,
       (o.revenue > 0 AND COALESCE((SELECT pct FROM nn ORDER BY rn DESC LIMIT 1) <> 100, TRUE))::INT::BIGINT
         AS end_violations
FROM o
"""

VARIANT_INVARIANTS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), d AS ({VARIANT_DEMAND_SQL}), o AS ({OVERVIEW_KPIS_SQL}),
v AS (SELECT COALESCE(SUM(l.units), 0) AS u FROM lines l JOIN articles a ON a.id = l.article_id
      WHERE EXISTS (SELECT 1 FROM sizes s WHERE s.id = a.size) AND EXISTS (SELECT 1 FROM colors c WHERE c.id = a.colorid))
SELECT (COALESCE((SELECT SUM(units_sold) FROM d), 0) <> v.u)::INT::BIGINT AS units_violations,
       (o.units_sold - v.u)::BIGINT AS lost_units
FROM v, o
"""


VALIDATION_CHECKS_SQL = f"""
WITH checks AS (
  SELECT 'join_rowcount_check' AS check_name, (NOT counts_match)::INT::BIGINT AS violations FROM ({JOIN_ROWCOUNT_CHECK_SQL})
  UNION ALL SELECT 'reconcile_overview', units_violations + revenue_violations + orders_violations FROM ({RECONCILE_OVERVIEW_SQL})
  UNION ALL SELECT 'cohort_invariants', customer_violations + month0_violations + range_violations FROM ({COHORT_INVARIANTS_SQL})
  UNION ALL SELECT 'rfm_invariants', row_violations + score_violations + segment_violations + code_violations
            FROM ({RFM_INVARIANTS_SQL})
  UNION ALL SELECT 'basket_invariants', pair_count_violations + range_violations FROM ({BASKET_INVARIANTS_SQL})
  UNION ALL SELECT 'abc_invariants', product_violations + revenue_violations + monotone_violations + end_violations
            FROM ({ABC_INVARIANTS_SQL})
  UNION ALL SELECT 'variant_invariants', units_violations FROM ({VARIANT_INVARIANTS_SQL}))
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM checks
"""
