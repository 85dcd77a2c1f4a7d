import pytest

from oracle import assert_same_rows
from storelens.operators import sales
from storelens.plans import reports

CASES = [
    ("sales_lines", reports.sales_lines_report, sales.SALES_LINES_SQL),
    ("dataset_bounds", reports.dataset_bounds_report, sales.DATASET_BOUNDS_SQL),
    ("filter_options", reports.filter_options_report, sales.FILTER_OPTIONS_SQL),
    ("order_metrics", reports.order_metrics_report, sales.ORDER_METRICS_SQL),
    ("overview_filtered", reports.overview_filtered_report, sales.OVERVIEW_FILTERED_SQL),
    ("overview_empty", reports.overview_empty_report, sales.OVERVIEW_EMPTY_SQL),
    ("monthly_sales", reports.monthly_sales_report, sales.MONTHLY_SALES_SQL),
    ("category_sales", reports.category_sales_report, sales.CATEGORY_SALES_SQL),
    ("label_sales", reports.label_sales_report, sales.LABEL_SALES_SQL),
    ("monthly_category_sales", reports.monthly_category_sales_report, sales.MONTHLY_CATEGORY_SALES_SQL),
    ("top_products", reports.top_products_report, sales.TOP_PRODUCTS_SQL),
    ("customer_mix", reports.customer_mix_report, sales.CUSTOMER_MIX_SQL),
    ("discount_mix", reports.discount_mix_report, sales.DISCOUNT_MIX_SQL),
    ("order_detail", reports.order_detail_report, sales.ORDER_DETAIL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_overview_page_writes_companions(spark, small_dir, tmp_path):
    out = str(tmp_path / "overview")
    overview = reports.overview_page(spark, small_dir, out)
    assert_same_rows(overview, small_dir, sales.OVERVIEW_KPIS_SQL)
    for name, sql in [
        ("monthly_sales", sales.MONTHLY_SALES_SQL),
        ("category_sales", sales.CATEGORY_SALES_SQL),
        ("top_products", sales.TOP_PRODUCTS_SQL),
        ("customer_mix", sales.CUSTOMER_MIX_SQL),
    ]:
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), small_dir, sql)
    # A rerun replaces the written results instead of appending.
    reports.overview_page(spark, small_dir, out)
    assert spark.read.parquet(f"{out}/monthly_sales").count() == spark.read.parquet(f"{out}/monthly_sales").distinct().count()
    assert_same_rows(spark.read.parquet(f"{out}/monthly_sales"), small_dir, sales.MONTHLY_SALES_SQL)
