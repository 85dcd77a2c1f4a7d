"""Reconciliation checks on hand-made results that break one rule each, and worked examples of
the customer, product and discount tables (all rows made up for the tests)."""

import datetime as dt

import pytest
from shopdata import basic_catalog, make_shop, money

from storelens.operators import  sales, validation

OVERVIEW = "orders long, units_sold long, revenue decimal(38,2)"
PART = "orders long, units_sold long, revenue decimal(38,2)"


def check(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return {name: n for name, n in rows[0].asDict().items() if n}


@pytest.mark.parametrize("monthly, categories, expected", [
    ([(1, 2, "4.00"), (2, 3, "6.00")], [(3, 5, "10.00")], {}),
    ([(1, 2, "4.00"), (2, 4, "6.00")], [(3, 5, "10.00")], {"units_violations": 1}),
    ([(1, 2, "4.00"), (2, 4, "6.00")], [(3, 4, "10.00")], {"units_violations": 2}),
    ([(1, 2, "4.00"), (2, 3, "6.02")], [(3, 5, "10.00")], {"revenue_violations": 1}),
    ([(1, 2, "4.00"), (1, 3, "6.00")], [(3, 5, "10.00")], {"orders_violations": 1}),
])
def test_breakdowns_against_the_overview(spark, monthly, categories, expected):
    def frame(rows, schema):
        return spark.createDataFrame([(o, u, money(r)) for o, u, r in rows], schema)

    found = validation.reconcile_overview(frame([(3, 5, "10.00")], OVERVIEW), frame(monthly, PART), frame(categories, PART))
    assert check(found) == expected


@pytest.mark.parametrize("cells, expected", [
    ([("2023-01", 0, 2, 2, 100.0), ("2023-01", 1, 2, 1, 50.0)], {}),
    ([("2023-01", 0, 3, 3, 100.0)], {"customer_violations": 1}),
    ([("2023-01", 0, 2, 2, 100.0), ("2023-02", 1, 1, 1, 100.0)], {"month0_violations": 1}),
    ([("2023-01", 0, 2, 1, 50.0)], {"month0_violations": 1}),
    ([("2023-01", 0, 2, 2, 100.0), ("2023-01", 1, 2, 3, 150.0)], {"range_violations": 1}),
])
def test_cohort_rules(spark, cells, expected):
    schema = "cohort_month string, cohort_age_month int, cohort_size long, active_customers long, customer_retention double"
    lines = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long")
    assert check(validation.cohort_invariants(spark.createDataFrame(cells, schema), lines)) == expected


@pytest.mark.parametrize("row, expected", [
    ((2, 4, 4, 4, "444", "Champions"), {}),
    ((1, 4, 4, 4, "444", "Champions"), {"row_violations": 1}),
    ((2, 5, 4, 4, "544", "Champions"), {"score_violations": 1}),
    ((2, 4, 4, 4, "444", "Regulars"), {"segment_violations": 1}),
    ((2, 4, 4, 4, "443", "Champions"), {"code_violations": 1}),
])
def test_customer_score_rules(spark, row, expected):
    schema = "customer_id long, recency_score int, frequency_score int, monetary_score int, rfm_code string, segment string"
    rows = [(1, 1, 1, 1, "111", "Hibernating"), (None, 2, 2, 2, "222", "Hibernating"), row]
    assert check(validation.rfm_invariants(spark.createDataFrame(rows, schema))) == expected


@pytest.mark.parametrize("pair, expected", [
    ((3, 50.0, 60.0, 100.0, 1.2), {}),
    ((1, 50.0, 60.0, 100.0, 1.2), {"pair_count_violations": 2}),
    ((3, 50.0, 60.0, 101.0, 1.2), {"range_violations": 1}),
    ((3, 50.0, 60.0, 100.0, -0.1), {"range_violations": 1}),
])
def test_basket_rules(spark, pair, expected):
    sizes = spark.createDataFrame([(4, 0), (3, 1)], "orders long, pairs_per_order long")
    schema = "pair_order_count long, support_pct double, confidence_a_to_b_pct double, confidence_b_to_a_pct double, lift double"
    assert check(validation.basket_invariants(sizes, spark.createDataFrame([pair], schema))) == expected


@pytest.mark.parametrize("rows, expected", [
    ([(1, "6.00", 60.0), (2, "4.00", 100.0)], {}),
    ([(1, "6.00", 60.0), (1, "4.00", 100.0)], {"product_violations": 1}),
    ([(1, "6.00", 60.0), (2, "5.00", 100.0)], {"revenue_violations": 1}),
    ([(1, "5.00", 60.0), (2, "3.00", 50.0), (3, "2.00", 100.0)], {"monotone_violations": 1}),
    ([(1, "6.00", 60.0), (2, "4.00", 99.0)], {"end_violations": 1}),
])
def test_abc_rules(spark, rows, expected):
    abc = spark.createDataFrame([(p, money(r), c) for p, r, c in rows], "product_id long, revenue decimal(38,2), cumulative_revenue_pct double")
    overview = spark.createDataFrame([(money("10.00"),)], "revenue decimal(38,2)")
    assert check(validation.abc_invariants(abc, overview)) == expected


@pytest.mark.parametrize("shown, expected", [(3, {"lost_units": 4}), (2, {"units_violations": 1, "lost_units": 4})])
def test_variant_rules(spark, shown, expected):
    shop = make_shop(spark, **basic_catalog())
    lines = spark.createDataFrame([(101, 3), (999, 4)], "article_id long, units int")
    demand = spark.createDataFrame([(shown,)], "units_sold long")
    overview = spark.createDataFrame([(7,)], "units_sold long")
    assert check(validation.variant_invariants(demand, lines, overview, shop)) == expected


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 1 buys both products in January and one in March; customer 2 one, marked down."""
    orders = [(1, 1, dt.datetime(2023, 1, 5)), (2, 1, dt.datetime(2023, 3, 5)), (3, 2, dt.datetime(2023, 3, 6))]
    positions = [(1, 1, 101, 1, 10), (2, 1, 102, 1, 10), (3, 2, 101, 1, 10), (4, 3, 102, 2, 5)]
    return make_shop(
        spark,
        **basic_catalog(),
        shop_order=[{"id": i, "customer": c, "ordertimestamp": t, "created": t} for i, c, t in orders],
        order_positions=[
            {"id": i, "orderid": o, "articleid": a, "amount": n, "price": money(p), "created": orders[0][2]}
            for i, o, a, n, p in positions
        ],
        shoppers=[{"id": 1, "email": " A@x.org "}, {"id": 2, "email": " "}, {"id": 3}],
    )


def test_top_products_break_ties_by_id(shop):
    rows = sales.top_products(sales.sales_lines(shop)).collect()
    assert [(r["rank"], r["product_id"], r["product_name"], r["orders"], r["units_sold"], r["revenue"]) for r in rows] == [
        (1, 1, "P1", 2, 2, money(20)), (2, 2, "P2", 2, 3, money(20)),
    ]


def test_discount_mix(shop):
    rows = sales.discount_mix(sales.sales_lines(shop), shop).collect()
    assert sorted((r["discounted"], r["orders"], r["revenue"], r["revenue_per_order"]) for r in rows) == [
        (False, 2, money(30), money(15)), (True, 1, money(10), money(10)),
    ]
