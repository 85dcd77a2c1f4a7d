"""Plan-shape checks: the properties that keep the reports fast on large data."""

import re

from storelens.operators import inventory, quality, sales
from storelens.plans.filters import SalesFilter
from storelens.plans.storage import materialize
from storelens.sources.shop import load_shop


def physical(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_and_category_reach_the_scans(spark, small_dir):
    shop = load_shop(spark, small_dir)
    plan = physical(sales.sales_lines(shop, SalesFilter.of("2022-01-01", "2022-03-31", categories=["tops"])))
    order_scan = next(line for line in plan.splitlines() if "shop_order.parquet" in line)
    assert "GreaterThanOrEqual(ordertimestamp" in order_scan and "LessThan(ordertimestamp" in order_scan
    product_scan = next(line for line in plan.splitlines() if "products.parquet" in line)
    assert "EqualTo(category,tops)" in product_scan
    # Only the columns the lines need are read from the position table.
    positions_scan = next(line for line in plan.splitlines() if "order_positions.parquet" in line)
    assert "created" not in positions_scan.split("ReadSchema")[-1]


def test_missing_references_are_anti_joins(spark, small_dir):
    shop = load_shop(spark, small_dir)
    for check in (quality.orders_without_positions, quality.orders_missing_customer,
                  quality.articles_missing_product, quality.products_missing_label,
                  quality.invalid_current_address):
        assert "LeftAnti" in physical(check(shop)), check.__name__


def _single_partition_windows(plan: str) -> list[str]:
    """Window operators fed by an Exchange SinglePartition, with their partition keys."""
    found = []
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1:i + 4])
            if "SinglePartition" in below:
                found.append(line.strip())
    return found


def test_stock_and_product_tables_aggregate_by_hash_and_read_positions_once(spark, small_dir, monkeypatch):
    shop = load_shop(spark, small_dir)
    stored = []
    monkeypatch.setattr(inventory, "materialize", lambda df: stored.append(physical(df)) or materialize(df))
    daily = inventory.daily_article_sales(sales.sales_lines(shop))
    plans = [physical(inventory.abc_products(daily, shop)), physical(inventory.variant_stock(daily, shop))]
    assert len(stored) == 1 and stored[0].count("order_positions.parquet") == 1
    assert not any("order_positions.parquet" in plan for plan in plans)
    for plan in (*stored, *plans, physical(sales.top_products(sales.sales_lines(shop)))):
        assert "SortAggregate" not in plan


def test_top_products_shuffle_totals_and_not_single_orders(spark, small_dir, monkeypatch):
    lines = sales.sales_lines(load_shop(spark, small_dir))
    monkeypatch.setattr(sales, "_TASK_LINES", lines.count() // 12)
    plan = physical(sales.top_products(lines))
    assert re.search(r"hashpartitioning\(order_id#\w+, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(product_id[^)]*order_id", plan)
