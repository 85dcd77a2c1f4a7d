"""Ingest and curation jobs.

``ingest_shop_tables`` reads the raw export with the declared schemas, refuses a table
whose file does not match them, removes repeated position deliveries and writes the
curated tables.  ``refresh_all_reports`` runs the ingest and then writes every
dashboard result from the curated tables.  ``quarantine_bad_positions`` splits
positions into clean rows and rows with reasons to hold them back.

All writes replace their target, so a rerun after a stop leaves complete tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import basket, cohort, inventory, quality, rfm, sales, variants
from storelens.operators.scalars import one_row
from storelens.plans.storage import join_path, replace_table, scratch_folder
from storelens.sources import schemas
from storelens.sources.shop import load_shop, table_path, unique_positions


class SchemaMismatch(ValueError):
    """A raw table's columns or types differ from its declared schema."""


def schema_problems(found, declared) -> list[str]:
    """Differences in column names and types (nullability is not compared)."""
    have = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have == want:
        return []
    return [f"expected {want}, found {have}"]


def drifted_files(table: DataFrame, declared) -> list[str]:
    """Schema differences of every file of a table; Spark itself looks at one file only."""
    spark = table.sparkSession

    def check(path: str) -> list[str]:
        return [f"{path}: {problem}" for problem in schema_problems(spark.read.parquet(path).schema, declared)]

    with ThreadPoolExecutor(16) as readers:  # each reads one file's footer
        return [problem for found in readers.map(check, table.inputFiles()) for problem in found]


def _count_row(label_col: str, label: str, **counts: DataFrame) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias(name)) for name, df in counts.items()]
    return one_row(*frames).select(F.lit(label).alias(label_col), *counts.keys())


def ingest_shop_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Check and curate the ten raw tables; one row per table with rows read and written.

    Tables whose file schema differs from the declaration are not written, and the job
    raises ``SchemaMismatch`` after curating the others.
    """
    target = target or scratch_folder(spark, "curated")
    failures: dict[str, list[str]] = {}
    summary = []
    for name, declared in schemas.TABLES.items():
        raw = spark.read.parquet(table_path(spark, source, name))
        problems = drifted_files(raw, declared)
        if problems:
            failures[name] = problems
            continue
        curated = unique_positions(raw) if name == "order_positions" else raw
        written = replace_table(curated, join_path(target, name))
        summary.append(_count_row("table_name", name, rows_read=raw, rows_written=written))
    if failures:
        raise SchemaMismatch(f"tables not ingested: {failures}")
    return reduce(DataFrame.unionByName, summary)


# Result tables written by a full refresh, in the order they are listed to users.
REFRESHED_REPORTS = (
    "overview_kpis",
    "monthly_sales",
    "category_sales",
    "top_products",
    "customer_mix",
    "cohort_retention",
    "rfm_customers",
    "rfm_segments",
    "basket_pairs",
    "basket_sizes",
    "abc_products",
    "variant_stock",
    "restock_priorities",
    "variant_demand",
    "quality_report",
)


def refresh_all_reports(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Ingest, then write every dashboard result under the default filter.

    Returns one row per written result with its row count.  Results are written with
    overwrite, so a rerun (also after a stop) replaces them.
    """
    output = output or scratch_folder(spark, "refresh")
    curated_dir = join_path(output, "curated")
    ingest_shop_tables(spark, source, curated_dir)
    shop = load_shop(spark, curated_dir, curated=True)
    lines = replace_table(sales.sales_lines(shop), join_path(output, "sales_lines"))
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = replace_table(df, join_path(output, "reports", name))
        return written[name]

    write("overview_kpis", sales.overview_kpis(lines))
    write("monthly_sales", sales.monthly_sales(lines))
    write("category_sales", sales.category_sales(lines))
    write("top_products", sales.top_products(lines))
    write("customer_mix", sales.customer_mix(lines))
    write("cohort_retention", cohort.cohort_retention(lines))
    scores = write("rfm_customers", rfm.rfm_customers(lines))
    write("rfm_segments", rfm.rfm_segments(scores))
    sets = basket.category_sets(lines)
    write("basket_pairs", basket.category_pairs(sets))
    write("basket_sizes", basket.set_sizes(sets))
    daily = inventory.daily_article_sales(lines)
    abc = write("abc_products", inventory.abc_products(daily, shop))
    stock = write("variant_stock", inventory.variant_stock(daily, shop))
    write("restock_priorities", inventory.restock_priorities(inventory.variant_stock_abc(stock, abc)))
    write("variant_demand", variants.variant_demand(lines, shop))
    write("quality_report", quality.quality_report(shop))
    rows = [
        written[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report_name"), "rows")
        for name in REFRESHED_REPORTS
    ]
    return reduce(DataFrame.unionByName, rows)


BAD_AMOUNT = "bad_amount"
BAD_PRICE = "bad_price"
UNKNOWN_ORDER = "unknown_order"
UNKNOWN_ARTICLE = "unknown_article"


def position_reasons(positions: DataFrame, orders: DataFrame, articles: DataFrame) -> DataFrame:
    """Unique positions with ``reasons``: the array of checks each one fails (maybe empty)."""
    known_orders = orders.select(F.col("id").alias("orderid"), F.lit(True).alias("_order_found")).distinct()
    known_articles = articles.select(F.col("id").alias("articleid"), F.lit(True).alias("_article_found")).distinct()
    flagged = positions.join(known_orders, "orderid", "left").join(known_articles, "articleid", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit(BAD_AMOUNT)),
            F.when(F.col("price").isNull() | (F.col("price") <= 0), F.lit(BAD_PRICE)),
            F.when(F.col("_order_found").isNull(), F.lit(UNKNOWN_ORDER)),
            F.when(F.col("_article_found").isNull(), F.lit(UNKNOWN_ARTICLE)),
        )
    )
    return flagged.select("id", "orderid", "articleid", "amount", "price", "created", reasons.alias("reasons"))


def quarantine_bad_positions(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write clean positions and quarantined (position, reason) rows; return the quarantine."""
    output = output or scratch_folder(spark, "quarantine")
    shop = load_shop(spark, source)
    checked = replace_table(
        position_reasons(shop.positions, shop.orders, shop.articles), join_path(output, "checked_positions")
    )
    replace_table(
        checked.filter(F.size("reasons") == 0).drop("reasons"), join_path(output, "clean_positions")
    )
    quarantined = checked.select(
        F.col("id").alias("position_id"),
        F.explode("reasons").alias("reason"),
        "orderid",
        "articleid",
        "amount",
        "price",
    )
    return replace_table(quarantined, join_path(output, "quarantined_positions"))


# DuckDB reference SQL over the raw tables.

INGEST_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name})::BIGINT AS rows_read, "
    + (
        "(SELECT COUNT(*) FROM (SELECT DISTINCT id FROM order_positions))::BIGINT AS rows_written"
        if name == "order_positions"
        else f"(SELECT COUNT(*) FROM {name})::BIGINT AS rows_written"
    )
    for name in schemas.TABLES
)

QUARANTINE_BAD_POSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions),
r AS (
  SELECT id, 'bad_amount' AS reason FROM p WHERE amount IS NULL OR amount <= 0
  UNION ALL SELECT id, 'bad_price' FROM p WHERE price IS NULL OR price <= 0
  UNION ALL SELECT id, 'unknown_order' FROM p WHERE NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.id = p.orderid)
  UNION ALL SELECT id, 'unknown_article' FROM p WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.id = p.articleid))
SELECT p.id AS position_id, r.reason, p.orderid, p.articleid, p.amount, p.price
FROM r JOIN p ON p.id = r.id
"""


def _refresh_sql() -> str:
    from storelens.operators import basket as b, cohort as c, inventory as i, quality as q, rfm as r, sales as s, variants as v

    sql = {
        "overview_kpis": s.OVERVIEW_KPIS_SQL,
        "monthly_sales": s.MONTHLY_SALES_SQL,
        "category_sales": s.CATEGORY_SALES_SQL,
        "top_products": s.TOP_PRODUCTS_SQL,
        "customer_mix": s.CUSTOMER_MIX_SQL,
        "cohort_retention": c.COHORT_RETENTION_SQL,
        "rfm_customers": r.RFM_CUSTOMERS_SQL,
        "rfm_segments": r.RFM_SEGMENTS_SQL,
        "basket_pairs": b.BASKET_PAIRS_SQL,
        "basket_sizes": b.BASKET_SIZES_SQL,
        "abc_products": i.ABC_PRODUCTS_SQL,
        "variant_stock": i.VARIANT_STOCK_SQL,
        "restock_priorities": i.RESTOCK_PRIORITIES_SQL,
        "variant_demand": v.VARIANT_DEMAND_SQL,
        "quality_report": q.QUALITY_REPORT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, COUNT(*)::BIGINT AS rows FROM ({sql[name]})" for name in REFRESHED_REPORTS
    )


REFRESH_ALL_REPORTS_SQL = _refresh_sql()
