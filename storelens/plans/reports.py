"""Report jobs: each reads a shop export folder and returns one result DataFrame.

Every function takes ``(spark, source)`` where ``source`` is the folder holding the ten
shop tables.  Simple reports return a lazy plan.  The page jobs (overview, cohorts,
RFM, basket, ABC, variants, quality) compute what their results share once and write
all results under ``output`` - by default a new folder below the session's checkpoint
folder.  Written tables are replaced on a rerun, never
appended to.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import (
    accounts, basket, cohort, cube, forecast, inventory, lateness, migration, offers, pseudonyms, quality, repurchase, rfm, sales,
    validation, variants,
)
from storelens.operators.scalars import one_row
from storelens.plans.filters import DEFAULT, SalesFilter
from storelens.plans.storage import join_path, replace_table, scratch_folder
from storelens.sources import schemas
from storelens.sources.shop import Shop, load_shop, shop_from_tables


def _lines(spark: SparkSession, source: str, flt: SalesFilter = DEFAULT) -> tuple[Shop, DataFrame]:
    shop = load_shop(spark, source)
    return shop, sales.sales_lines(shop, flt)


def stored_lines(shop: Shop, output: str, flt: SalesFilter = DEFAULT) -> DataFrame:
    """Sales lines written once under ``output`` and read back for every report of a page."""
    return replace_table(sales.sales_lines(shop, flt), join_path(output, "sales_lines"))


def unique_positions_once(shop: Shop, output: str) -> Shop:
    """The shop with its positions de-duplicated once into a written table.

    Several checks read positions; each would otherwise de-duplicate them again in its
    own shuffle (their column needs differ, so Spark cannot share one exchange).
    """
    unique = replace_table(shop.positions, join_path(output, "unique_positions"))
    tables = {name: shop.table(name) for name in schemas.TABLES}
    tables["order_positions"] = unique
    return shop_from_tables(tables, curated=True)


def _out(spark: SparkSession, output: str | None, page: str) -> str:
    return output or scratch_folder(spark, page)


# Sales overview ---------------------------------------------------------------------

def sales_lines_report(spark: SparkSession, source: str) -> DataFrame:
    """Order lines kept by the default filter, with order, product and label attributes."""
    return _lines(spark, source)[1]


def dataset_bounds_report(spark: SparkSession, source: str) -> DataFrame:
    """First and last order day over all orders."""
    return sales.dataset_bounds(load_shop(spark, source))


def filter_options_report(spark: SparkSession, source: str) -> DataFrame:
    """Categories, label names and audiences offered by the sales filter."""
    return sales.filter_options(load_shop(spark, source))


def order_metrics_report(spark: SparkSession, source: str) -> DataFrame:
    """Units and exact revenue per order of the default slice."""
    return sales.order_metrics(_lines(spark, source)[1])


def overview_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Overview KPIs; monthly, category, top-product and customer-mix tables written alongside."""
    out = _out(spark, output, "overview")
    lines = stored_lines(load_shop(spark, source), out, flt)
    replace_table(sales.monthly_sales(lines), join_path(out, "monthly_sales"))
    replace_table(sales.category_sales(lines), join_path(out, "category_sales"))
    replace_table(sales.top_products(lines), join_path(out, "top_products"))
    replace_table(sales.customer_mix(lines), join_path(out, "customer_mix"))
    return replace_table(sales.overview_kpis(lines), join_path(out, "overview_kpis"))


def label_names_of(shop: Shop, label_ids: list[int]) -> list[str]:
    """Names of the given label ids (at most one row per listed id reaches the driver)."""
    rows = shop.labels.filter(F.col("id").isin(label_ids)).select("name").distinct().collect()
    return sorted(r["name"] for r in rows)


def overview_filtered_report(spark: SparkSession, source: str) -> DataFrame:
    """Overview for 2022-01-01..2023-06-30, four categories, two audiences, labels 1-3."""
    shop = load_shop(spark, source)
    flt = SalesFilter.of(
        "2022-01-01",
        "2023-06-30",
        categories=["tops", "footwear", "outerwear", "accessories"],
        audiences=["women", "unisex"],
        labels=label_names_of(shop, [1, 2, 3]),
    )
    return sales.overview_kpis(sales.sales_lines(shop, flt))


def overview_empty_report(spark: SparkSession, source: str) -> DataFrame:
    """Overview with an empty category selection: one all-zero row."""
    shop = load_shop(spark, source)
    return sales.overview_kpis(sales.sales_lines(shop, SalesFilter.of(categories=[])))


def monthly_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, units and revenue per order month."""
    return sales.monthly_sales(_lines(spark, source)[1])


def category_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, units and revenue per product category."""
    return sales.category_sales(_lines(spark, source)[1])


def top_products_report(spark: SparkSession, source: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return sales.top_products(_lines(spark, source)[1])


def customer_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers with one order versus several."""
    return sales.customer_mix(_lines(spark, source)[1])


def label_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, units and revenue per brand label name."""
    return sales.label_sales(_lines(spark, source)[1])


def monthly_category_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, units and revenue per (month, category)."""
    return sales.monthly_category_sales(_lines(spark, source)[1])


def discount_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders with a line below list price versus full-price orders."""
    shop, lines = _lines(spark, source)
    return sales.discount_mix(lines, shop)


def return_rate_by_product_report(spark: SparkSession, source: str) -> DataFrame:
    """Returned over sold units per product and month."""
    return sales.return_rate_by_product(_lines(spark, source)[1])


def markdown_depth_report(spark: SparkSession, source: str) -> DataFrame:
    """Revenue lost to markdowns per month and category."""
    shop, lines = _lines(spark, source)
    return sales.markdown_depth(lines, shop)


def order_detail_report(spark: SparkSession, source: str) -> DataFrame:
    """Positions of the smallest order id that has positions, for hand reconciliation."""
    return sales.order_detail(load_shop(spark, source))


def filter_cube_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Overview figures for every choice of month, category, audience and label, written as a table."""
    cells = cube.filter_cube(_lines(spark, source)[1])
    return replace_table(cells, join_path(_out(spark, output, "cube"), "filter_cube"))


HEADLINES = (
    "orders", "purchasing_customers", "units_sold", "revenue", "revenue_per_order", "cohorts", "peak_revenue_retention",
    "champions", "at_risk", "multi_category_orders", "max_categories", "products_sold", "class_a_products",
    "priority_variants", "priority_variants_class_a", "total_units",
)


def filtered_pages(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """The tables of all six dashboard pages for one filter, and one row with their headline figures.

    The slice is read and joined once, and every page starts from that table.
    """
    out = _out(spark, output, "pages")
    shop = load_shop(spark, source)
    lines = stored_lines(shop, out, flt)

    def write(name: str, table: DataFrame) -> DataFrame:
        return replace_table(table, join_path(out, name))

    overview = write("overview_kpis", sales.overview_kpis(lines))
    write("monthly_sales", sales.monthly_sales(lines))
    write("category_sales", sales.category_sales(lines))
    write("top_products", sales.top_products(lines))
    write("customer_mix", sales.customer_mix(lines))
    cohorts = write("cohort_retention", cohort.cohort_retention(lines))
    scores = write("rfm_customers", rfm.rfm_customers(lines))
    write("rfm_segments", rfm.rfm_segments(scores))
    sets = basket.category_sets(lines)
    write("basket_pairs", basket.category_pairs(sets))
    baskets = write("basket_sizes", basket.set_sizes(sets))
    daily = inventory.daily_article_sales(lines)
    abc = write("abc_products", inventory.abc_products(daily, shop))
    stock = write("variant_stock", inventory.variant_stock(daily, shop))
    priorities = write("restock_priorities", inventory.restock_priorities(inventory.variant_stock_abc(stock, abc)))
    demand = write("variant_demand", variants.variant_demand(lines, shop))
    sizes = write("size_demand", variants.size_demand(demand))
    colors = write("color_demand", variants.color_demand(demand))
    write("top_color_combos", variants.top_color_combos(colors))
    headlines = one_row(
        overview,
        cohort.cohort_kpis(cohorts).drop("customers"),
        rfm.rfm_kpis(scores).drop("customers"),
        basket.basket_kpis(baskets).drop("orders"),
        inventory.inventory_kpis(abc, priorities),
        variants.variant_kpis(demand, sizes, colors),
    )
    return write("headlines", headlines.select(*HEADLINES))


def recent_core_range_pages(spark: SparkSession, source: str) -> DataFrame:
    """All pages for women's and men's tops, dresses, footwear, outerwear and knitwear since July 2022."""
    flt = SalesFilter.between(
        "2022-07-01", categories=["tops", "dresses", "footwear", "outerwear", "knitwear"], audiences=["women", "men"]
    )
    return filtered_pages(spark, source, flt=flt)


# Cohorts and RFM --------------------------------------------------------------------

def cohort_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Cohort retention table (written) with the cohort KPIs derived next to it."""
    out = _out(spark, output, "cohort")
    lines = _lines(spark, source, flt)[1]
    cohorts = replace_table(cohort.cohort_retention(lines), join_path(out, "cohort_retention"))
    replace_table(cohort.cohort_kpis(cohorts), join_path(out, "cohort_kpis"))
    return cohorts


def cohort_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Number of cohorts, customers in them and the best later revenue retention."""
    return cohort.cohort_kpis(cohort.cohort_retention(_lines(spark, source)[1]))


def rfm_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Customer scores (written), segment summary (written) and KPIs."""
    out = _out(spark, output, "rfm")
    lines = _lines(spark, source, flt)[1]
    scores = replace_table(rfm.rfm_customers(lines), join_path(out, "rfm_customers"))
    replace_table(rfm.rfm_segments(scores), join_path(out, "rfm_segments"))
    replace_table(rfm.rfm_kpis(scores), join_path(out, "rfm_kpis"))
    return scores


def rfm_segments_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers, revenue and mean frequency and recency per RFM segment."""
    return rfm.rfm_segments(rfm.rfm_customers(_lines(spark, source)[1]))


def rfm_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers scored, Champions and customers at risk."""
    return rfm.rfm_kpis(rfm.rfm_customers(_lines(spark, source)[1]))


def cohort_segment_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers and revenue per (acquisition cohort, RFM segment)."""
    return rfm.cohort_segment_mix(rfm.scored_customers(_lines(spark, source)[1]))


def customer_profile_report(spark: SparkSession, source: str) -> DataFrame:
    """One row per shopper: email, sales totals, cohort month and segment."""
    shop, lines = _lines(spark, source)
    return rfm.customer_profile(rfm.scored_customers(lines), shop.shoppers)


def merge_duplicate_shoppers(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Merge accounts that share a mailbox; write the shoppers that stay, and all orders and addresses with them.

    Returns the merged accounts.  The written tables have the names of the source, which stays as it is.
    """
    out = _out(spark, output, "accounts")
    shop = load_shop(spark, source)
    merged = replace_table(accounts.merged_accounts(shop), join_path(out, "merged_accounts"))
    replace_table(accounts.surviving_shoppers(shop, merged), join_path(out, "shoppers"))
    replace_table(accounts.with_surviving_owner(shop.orders, "customer", merged), join_path(out, "shop_order"))
    replace_table(accounts.with_surviving_owner(shop.addresses, "customerid", merged), join_path(out, "addresses"))
    return accounts.merge_summary(shop, merged)


def cross_sell_offers_report(spark: SparkSession, source: str) -> DataFrame:
    """Up to five products for each customer that go with what they have bought."""
    shop = load_shop(spark, source)
    lines = stored_lines(shop, _out(spark, None, "offers"))
    return offers.cross_sell_offers(lines, basket.product_pairs(lines), shop.products, rfm.rfm_customers(lines))


def segment_migration_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers who move from one RFM segment to another, by month."""
    return migration.segment_migration(stored_lines(load_shop(spark, source), _out(spark, None, "migration")))


def repurchase_forecast_report(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's chance to order within the next 90 days, and the same forecast tried on the latest 90."""
    return repurchase.repurchase_forecast(_lines(spark, source)[1])


def pseudonymised_shop_copy(spark: SparkSession, source: str, output: str | None = None, secret: str | None = None) -> DataFrame:
    """Write all ten tables without personal data, for use as demo data; returns the new shoppers.

    Every report gives the same figures on the copy.  The same ``secret`` gives the same copy again.
    Without one, the copy gets a secret that nobody knows.
    """
    out = _out(spark, output, "pseudonymised")
    shop, secret = load_shop(spark, source), secrets.token_hex(32) if secret is None else secret
    written = {name: replace_table(pseudonyms.pseudonymised(shop.table(name), name, secret), join_path(out, name)) for name in schemas.TABLES}
    return written["shoppers"]


# Basket -----------------------------------------------------------------------------

def basket_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Category pairs (written), basket sizes (written) and the minimum-support view."""
    out = _out(spark, output, "basket")
    sets = basket.category_sets(_lines(spark, source, flt)[1])
    pairs = replace_table(basket.category_pairs(sets), join_path(out, "basket_pairs"))
    replace_table(basket.set_sizes(sets), join_path(out, "basket_sizes"))
    basket.basket_pairs_min(pairs).createOrReplaceTempView("basket_pairs_min")
    return pairs


def basket_pairs_min_report(spark: SparkSession, source: str) -> DataFrame:
    """Category pairs with at least the default minimum number of orders."""
    return basket.basket_pairs_min(basket.basket_pairs(_lines(spark, source)[1]))


def basket_sizes_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders by number of distinct categories, with pairs per order."""
    return basket.basket_sizes(_lines(spark, source)[1])


def basket_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders analysed, multi-category orders and the largest basket."""
    return basket.basket_kpis(basket.basket_sizes(_lines(spark, source)[1]))


def product_pairs_report(spark: SparkSession, source: str) -> DataFrame:
    """Products bought together in at least 20 orders, with affinity measures."""
    return basket.product_pairs(_lines(spark, source)[1])


def category_triplets_report(spark: SparkSession, source: str) -> DataFrame:
    """Sets of three categories bought together in at least 5 orders."""
    return basket.category_triplets(_lines(spark, source)[1])


# ABC and inventory ------------------------------------------------------------------

def abc_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Product ABC table (written) with variant stock and restock priorities written too."""
    out = _out(spark, output, "abc")
    shop, daily = _daily(spark, source, flt)
    abc = replace_table(inventory.abc_products(daily, shop), join_path(out, "abc_products"))
    stock = replace_table(inventory.variant_stock(daily, shop), join_path(out, "variant_stock"))
    priorities = inventory.restock_priorities(inventory.variant_stock_abc(stock, abc))
    replace_table(priorities, join_path(out, "restock_priorities"))
    return abc


def _daily(spark: SparkSession, source: str, flt: SalesFilter = DEFAULT) -> tuple[Shop, DataFrame]:
    shop, lines = _lines(spark, source, flt)
    return shop, inventory.daily_article_sales(lines)


def product_stock_report(spark: SparkSession, source: str) -> DataFrame:
    """Current stock units per product over all its articles."""
    return inventory.product_stock(load_shop(spark, source))


def article_stock_report(spark: SparkSession, source: str) -> DataFrame:
    """Current stock units and stock rows per article id."""
    return inventory.article_stock(load_shop(spark, source).stock)


def abc_summary_report(spark: SparkSession, source: str) -> DataFrame:
    """Products, revenue, units and stock per ABC class."""
    shop, daily = _daily(spark, source)
    return inventory.abc_summary(inventory.abc_products(daily, shop))


def variant_stock_report(spark: SparkSession, source: str) -> DataFrame:
    """Stock cover per article sold in the last 90 days."""
    shop, daily = _daily(spark, source)
    return inventory.variant_stock(daily, shop)


def _variant_stock_abc(spark: SparkSession, source: str) -> DataFrame:
    shop, daily = _daily(spark, source)
    return inventory.variant_stock_abc(inventory.variant_stock(daily, shop), inventory.abc_products(daily, shop))


def variant_stock_abc_report(spark: SparkSession, source: str) -> DataFrame:
    """Variant stock cover with its product's ABC class and revenue."""
    return _variant_stock_abc(spark, source)


def restock_priorities_report(spark: SparkSession, source: str) -> DataFrame:
    """Out-of-stock and under-30-day variants in restock order."""
    return inventory.restock_priorities(_variant_stock_abc(spark, source))


def restock_priorities_by_label_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The restock list as one list for each brand label's buyer, written in a folder for each label."""
    priorities = inventory.restock_priorities(_variant_stock_abc(spark, source))
    lists = inventory.restock_priorities_by_label(priorities, load_shop(spark, source))
    table = join_path(_out(spark, output, "restock"), "restock_by_label")
    replace_table(lists, table, ["label_name"])
    # With its schema, as names like 007 would be read as numbers.
    return spark.read.schema(lists.schema).parquet(table).select(*lists.columns)


def unsold_stock_report(spark: SparkSession, source: str) -> DataFrame:
    """Articles in stock that haven't sold for 90 days, and their value."""
    return inventory.unsold_stock(load_shop(spark, source))


def inventory_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Products sold, class-A products and priority variants."""
    shop, daily = _daily(spark, source)
    abc = inventory.abc_products(daily, shop)
    priorities = inventory.restock_priorities(
        inventory.variant_stock_abc(inventory.variant_stock(daily, shop), abc)
    )
    return inventory.inventory_kpis(abc, priorities)


def demand_forecast_report(spark: SparkSession, source: str) -> DataFrame:
    """Units of each product for the next three months, and the same forecast tried on the latest three."""
    return forecast.demand_forecast(_lines(spark, source)[1])


# Size and color ---------------------------------------------------------------------

def variant_page(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Variant demand (written) with size, color and top-combination tables written too."""
    out = _out(spark, output, "variants")
    shop = load_shop(spark, source)
    lines = stored_lines(shop, out, flt)
    demand = replace_table(variants.variant_demand(lines, shop), join_path(out, "variant_demand"))
    sizes = replace_table(variants.size_demand(demand), join_path(out, "size_demand"))
    colors = replace_table(variants.color_demand(demand), join_path(out, "color_demand"))
    replace_table(variants.top_color_combos(colors), join_path(out, "top_color_combos"))
    replace_table(variants.variant_kpis(demand, sizes, colors), join_path(out, "variant_kpis"))
    return demand


def _demand(spark: SparkSession, source: str) -> DataFrame:
    shop, lines = _lines(spark, source)
    return variants.variant_demand(lines, shop)


def size_demand_report(spark: SparkSession, source: str) -> DataFrame:
    """Units and revenue per (category, size)."""
    return variants.size_demand(_demand(spark, source))


def color_demand_report(spark: SparkSession, source: str) -> DataFrame:
    """Units and revenue per (category, color)."""
    return variants.color_demand(_demand(spark, source))


def top_color_combos_report(spark: SparkSession, source: str) -> DataFrame:
    """The thirty (category, color) combinations with most units."""
    return variants.top_color_combos(variants.color_demand(_demand(spark, source)))


def variant_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Total units and the top size and color combinations."""
    demand = _demand(spark, source)
    return variants.variant_kpis(demand, variants.size_demand(demand), variants.color_demand(demand))


# Data quality -----------------------------------------------------------------------

def quality_page(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Quality report (written), its KPIs and the list of failing checks."""
    out = _out(spark, output, "quality")
    shop = unique_positions_once(load_shop(spark, source), out)
    report = replace_table(quality.quality_report(shop), join_path(out, "quality_report"))
    replace_table(quality.quality_kpis(report, sales.dataset_bounds(shop)), join_path(out, "quality_kpis"))
    replace_table(quality.quality_failures(report), join_path(out, "quality_failures"))
    return report


def quality_kpis_report(spark: SparkSession, source: str) -> DataFrame:
    """Checks run, checks to review, records detected and the latest order day."""
    shop = unique_positions_once(load_shop(spark, source), _out(spark, None, "quality"))
    return quality.quality_kpis(quality.quality_report(shop), sales.dataset_bounds(shop))


def quality_failures_report(spark: SparkSession, source: str) -> DataFrame:
    """Data-quality checks that need review."""
    shop = unique_positions_once(load_shop(spark, source), _out(spark, None, "quality"))
    return quality.quality_failures(quality.quality_report(shop))


def _check(fn):
    def run(spark: SparkSession, source: str) -> DataFrame:
        return fn(load_shop(spark, source))

    run.__name__ = f"{fn.__name__}_report"
    run.__doc__ = fn.__doc__
    return run


order_total_mismatch_report = _check(quality.order_total_mismatch)
orders_without_positions_report = _check(quality.orders_without_positions)
nonpositive_quantity_report = _check(quality.nonpositive_quantity)
nonpositive_price_report = _check(quality.nonpositive_price)
orders_missing_customer_report = _check(quality.orders_missing_customer)
articles_missing_product_report = _check(quality.articles_missing_product)
products_missing_label_report = _check(quality.products_missing_label)
articles_missing_size_color_report = _check(quality.articles_missing_size_color)
duplicate_emails_report = _check(quality.duplicate_emails)
invalid_current_address_report = _check(quality.invalid_current_address)
negative_stock_report = _check(quality.negative_stock)
duplicate_stock_report = _check(quality.duplicate_stock)


def late_load_monitor_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders and positions loaded each day, and those more than 24 hours after their order."""
    return lateness.late_load_monitor(load_shop(spark, source))


def sales_revisions_report(spark: SparkSession, source: str) -> DataFrame:
    """How each month's sales grew as late orders and positions were loaded."""
    return lateness.sales_revisions(sales.sales_lines(load_shop(spark, source), load_time=True))


# Validation -------------------------------------------------------------------------

def baseline_totals_report(spark: SparkSession, source: str) -> DataFrame:
    """Unfiltered totals from orders and positions alone."""
    return validation.baseline_totals(load_shop(spark, source))


def baseline_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Sales that no dashboard page shows, by reason."""
    return validation.baseline_gap(load_shop(spark, source))


def join_rowcount_check_report(spark: SparkSession, source: str) -> DataFrame:
    """Position rows before and after the article and product joins."""
    return validation.join_rowcount_check(load_shop(spark, source))


def _reconcile(lines: DataFrame) -> DataFrame:
    return validation.reconcile_overview(
        sales.overview_kpis(lines), sales.monthly_sales(lines), sales.category_sales(lines)
    )


def reconcile_overview_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly and category breakdowns against the overview totals."""
    return _reconcile(_lines(spark, source)[1])


def cohort_invariants_report(spark: SparkSession, source: str) -> DataFrame:
    """Cohort invariants: one cohort per customer, month 0 at 100 %, range."""
    lines = _lines(spark, source)[1]
    return validation.cohort_invariants(cohort.cohort_retention(lines), lines)


def rfm_invariants_report(spark: SparkSession, source: str) -> DataFrame:
    """RFM invariants: one row per customer, valid scores, code and segment."""
    return validation.rfm_invariants(rfm.rfm_customers(_lines(spark, source)[1]))


def basket_invariants_report(spark: SparkSession, source: str) -> DataFrame:
    """Basket invariants: pair recount and value ranges."""
    lines = _lines(spark, source)[1]
    sets = basket.category_sets(lines)
    return validation.basket_invariants(basket.set_sizes(sets), basket.category_pairs(sets))


def abc_invariants_report(spark: SparkSession, source: str) -> DataFrame:
    """ABC invariants: one row per product, totals, rising cumulative share."""
    shop, lines = _lines(spark, source)
    abc = inventory.abc_products(inventory.daily_article_sales(lines), shop)
    return validation.abc_invariants(abc, sales.overview_kpis(lines))


def variant_invariants_report(spark: SparkSession, source: str) -> DataFrame:
    """Variant demand units against lines with a known size and color."""
    shop, lines = _lines(spark, source)
    demand = variants.variant_demand(lines, shop)
    return validation.variant_invariants(demand, lines, sales.overview_kpis(lines), shop)


def validation_run(
    spark: SparkSession, source: str, output: str | None = None, flt: SalesFilter = DEFAULT
) -> DataFrame:
    """Every reconciliation and invariant check on one set of stored lines; table written."""
    out = _out(spark, output, "validation")
    shop = load_shop(spark, source)
    lines = stored_lines(shop, out, flt)
    overview = sales.overview_kpis(lines)
    abc = inventory.abc_products(lines, shop)
    checks = {
        "join_rowcount_check": validation.join_rowcount_check(shop),
        "reconcile_overview": _reconcile(lines),
        "cohort_invariants": validation.cohort_invariants(cohort.cohort_retention(lines), lines),
        "rfm_invariants": validation.rfm_invariants(rfm.rfm_customers(lines)),
        "basket_invariants": validation.basket_invariants(basket.basket_sizes(lines), basket.basket_pairs(lines)),
        "abc_invariants": validation.abc_invariants(abc, overview),
        "variant_invariants": validation.variant_invariants(
            variants.variant_demand(lines, shop), lines, overview, shop
        ),
    }
    return replace_table(validation.validation_checks(checks), join_path(out, "validation_checks"))


# Approximate figures and learned segments ---------------------------------------------

def approx_monthly_customers_report(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    from storelens.operators.approx import approx_monthly_customers

    return approx_monthly_customers(_lines(spark, source)[1])


def approx_order_value_quantiles_report(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue."""
    from storelens.operators.approx import approx_order_value_quantiles

    return approx_order_value_quantiles(_lines(spark, source)[1])


def rfm_kmeans_segments_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers clustered by recency, frequency and monetary value."""
    from storelens.operators.clustering import rfm_kmeans_segments

    return rfm_kmeans_segments(_lines(spark, source)[1])


# DuckDB reference SQL over the raw tables.

def _recent_core_range(sql: str) -> str:
    """A report's statement over the slice of ``recent_core_range_pages``."""
    return sql.replace(sales.SALES_LINES_SQL, sales.SALES_LINES_SQL + """ AND o.ordertimestamp >= TIMESTAMP '2022-07-01'
      AND pr.category IN ('tops', 'dresses', 'footwear', 'outerwear', 'knitwear') AND pr.gender IN ('women', 'men')""")


RECENT_CORE_RANGE_PAGES_SQL = f"""
SELECT o.orders, o.purchasing_customers, o.units_sold, o.revenue, o.revenue_per_order, c.cohorts, c.peak_revenue_retention,
       r.champions, r.at_risk, b.multi_category_orders, b.max_categories, i.products_sold, i.class_a_products,
       i.priority_variants, i.priority_variants_class_a, v.total_units
FROM ({_recent_core_range(sales.OVERVIEW_KPIS_SQL)}) o, ({_recent_core_range(cohort.COHORT_KPIS_SQL)}) c,
     ({_recent_core_range(rfm.RFM_KPIS_SQL)}) r, ({_recent_core_range(basket.BASKET_KPIS_SQL)}) b,
     ({_recent_core_range(inventory.INVENTORY_KPIS_SQL)}) i, ({_recent_core_range(variants.VARIANT_KPIS_SQL)}) v
"""
