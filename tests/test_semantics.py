import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopdata import T0, basic_catalog, make_shop, money
from storelens.operators import inventory, quality, sales
from storelens.plans.filters import SalesFilter


def _order(i, customer, when, total=None):
    return {"id": i, "customer": customer, "ordertimestamp": when, "total": total, "created": when}


def _pos(i, order, article, amount=1, price=10):
    return {"id": i, "orderid": order, "articleid": article, "amount": amount,
            "price": None if price is None else money(price), "created": T0}


def test_filter_edges(spark):
    cat = basic_catalog()
    cat["products"].append({"id": 3, "name": "NoGender", "labelid": 1, "category": "tops", "gender": None,
                            "currentlyactive": True, "created": T0})
    cat["articles"].append({"id": 103, "productid": 3, "colorid": 1, "size": 1, "originalprice": money(5),
                            "taxrate": money(19), "currentlyactive": True, "created": T0})
    orders = [
        _order(1, 7, dt.datetime(2023, 1, 1, 0, 0, 0)),
        _order(2, None, dt.datetime(2023, 1, 31, 23, 59, 59)),
        _order(3, 8, dt.datetime(2023, 2, 1, 0, 0, 0)),
    ]
    positions = [
        _pos(1, 1, 101), _pos(2, 1, 102, 2, 5), _pos(3, 2, 101, 3), _pos(4, 3, 101), _pos(5, 1, 103),
        _pos(5, 1, 103),  # the same position delivered twice
    ]
    shop = make_shop(spark, shop_order=orders, order_positions=positions, **cat)
    flt = SalesFilter.of("2023-01-01", "2023-01-31", categories=["tops"], audiences=["women"], labels=["Acme"])
    lines = sales.sales_lines(shop, flt)
    assert sorted(r["position_id"] for r in lines.collect()) == [1, 3]
    kpis = sales.overview_kpis(lines).first()
    # Order 1 counts with its selected line only; the null customer is not a purchasing customer.
    assert (kpis["orders"], kpis["purchasing_customers"], kpis["units_sold"]) == (2, 1, 4)
    assert kpis["revenue"] == Decimal("40.00") and kpis["revenue_per_order"] == Decimal("20.00")
    # Default filter: null gender never matches, the repeated delivery counts once.
    assert sorted(r["position_id"] for r in sales.sales_lines(shop).collect()) == [1, 2, 3, 4]
    empty = sales.overview_kpis(sales.sales_lines(shop, SalesFilter.of(categories=[]))).first()
    assert tuple(empty) == (0, 0, 0, Decimal("0.00"), Decimal("0.00"))
    # The null customer is one customer in the mix.
    mix = {r["customer_type"]: r["customers"] for r in sales.customer_mix(sales.sales_lines(shop)).collect()}
    assert mix == {"One-time in selected slice": 3}


def test_abc_classes_and_stock_status(spark):
    cat = basic_catalog(categories=("a", "b", "c"))
    last = dt.datetime(2023, 6, 30, 10, 0)
    orders = [_order(1, 1, last), _order(2, 2, last - dt.timedelta(days=89)), _order(3, 3, last - dt.timedelta(days=90))]
    positions = [_pos(1, 1, 101, 1, 79), _pos(2, 2, 102, 1, 16), _pos(3, 3, 103, 1, 5)]
    stock = [{"id": 1, "articleid": 101, "count": -2, "created": T0},
             {"id": 2, "articleid": 102, "count": None, "created": T0},
             {"id": 3, "articleid": 102, "count": 20, "created": T0}]
    shop = make_shop(spark, shop_order=orders, order_positions=positions, stock=stock, **cat)
    abc = {r["product_id"]: r for r in inventory.abc_products(sales.sales_lines(shop), shop).collect()}
    # 79 % is A; the product crossing 80 % is B (95 %), the rest C.
    assert [abc[i]["abc_class"] for i in (1, 2, 3)] == ["A", "B", "C"]
    assert [abc[i]["cumulative_revenue_pct"] for i in (1, 2, 3)] == [79.0, 95.0, 100.0]
    assert abc[1]["stock_status"] == "Critical: out of stock"
    # Sold exactly 89 days before the last order: recent.  90 days before: not recent, no stock row -> 0.
    assert abc[2]["units_sold_last_90_days"] == 1 and abc[2]["estimated_days_of_stock"] == 1800.0
    assert abc[3]["units_sold_last_90_days"] == 0 and abc[3]["stock_status"] == "Critical: out of stock"
    one = make_shop(spark, shop_order=orders[:1], order_positions=positions[:1], **cat)
    assert inventory.abc_products(sales.sales_lines(one), one).first()["abc_class"] == "C"


def test_quality_edges(spark):
    shoppers = [
        {"id": 1, "firstname": "A", "lastname": "B", "email": " A@x.com", "currentaddressid": 10, "created": T0},
        {"id": 2, "firstname": "C", "lastname": "D", "email": "a@X.com ", "currentaddressid": 10, "created": T0},
        {"id": 3, "firstname": "E", "lastname": "F", "email": "  ", "currentaddressid": None, "created": T0},
    ]
    addresses = [{"id": 10, "customerid": 1, "firstname": "A", "lastname": "B", "address1": "x", "city": "y",
                  "zip": "01234", "created": T0}]
    cat = basic_catalog()
    cat["articles"].append({"id": 109, "productid": 1, "colorid": 99, "size": 99, "originalprice": money(1),
                            "taxrate": money(19), "currentlyactive": True, "created": T0})
    orders = [_order(1, 1, T0, money("20.01")), _order(2, 2, T0, money("20.02")), _order(3, None, T0, None)]
    positions = [_pos(1, 1, 101, 2, 10), _pos(2, 2, 101, 2, 10), _pos(3, 2, 101, 0, None)]
    stock = [{"id": 1, "articleid": 101, "count": None, "created": T0},
             {"id": 2, "articleid": 101, "count": -1, "created": T0}]
    shop = make_shop(spark, shop_order=orders, order_positions=positions, stock=stock, shoppers=shoppers,
                     addresses=addresses, **cat)
    assert [r["order_id"] for r in quality.order_total_mismatch(shop).collect()] == [2]  # 0.01 off passes
    assert quality.orders_without_positions(shop).count() == 1
    assert quality.nonpositive_quantity(shop).count() == 1 and quality.nonpositive_price(shop).count() == 1
    assert [r["order_id"] for r in quality.orders_missing_customer(shop).collect()] == [3]
    missing = quality.articles_missing_size_color(shop).collect()
    assert [(r["article_id"], r["missing_size"], r["missing_color"]) for r in missing] == [(109, True, True)]
    assert [tuple(r) for r in quality.duplicate_emails(shop).collect()] == [("a@x.com", 2)]
    assert [r["customer_id"] for r in quality.invalid_current_address(shop).collect()] == [2]
    assert quality.negative_stock(shop).count() == 1 and quality.duplicate_stock(shop).count() == 1
    report = quality.quality_report(shop).orderBy("test_order").collect()
    assert [r["test_order"] for r in report] == list(range(1, 13))
    assert report[5]["status"] == "Pass" and report[0]["status"] == "Review"


def test_stock_ignores_filter_and_zero_recent_units(spark):
    cat = basic_catalog(categories=("tops", "shoes"))
    cat["articles"].append({"id": 201, "productid": 1, "colorid": 1, "size": 1, "originalprice": money(10),
                            "taxrate": money(19), "currentlyactive": True, "created": T0})
    stock = [{"id": 1, "articleid": 101, "count": 5, "created": T0},
             {"id": 2, "articleid": 201, "count": 7, "created": T0},
             {"id": 3, "articleid": 102, "count": 3, "created": T0}]
    # A sale and its return on the same day: the article's recent units sum to 0.
    positions = [_pos(1, 1, 101, 1, 10), _pos(2, 1, 101, -1, 10), _pos(3, 1, 102, 2, 10)]
    shop = make_shop(spark, shop_order=[_order(1, 1, T0)], order_positions=positions, stock=stock, **cat)
    lines = sales.sales_lines(shop, SalesFilter.of(categories=["tops"]))
    abc = inventory.abc_products(lines, shop).first()
    # Stock counts the unsold article 201 too, and is not limited by the category filter.
    assert abc["units_in_stock"] == 12 and abc["stock_status"] == "No recent sales"
    assert abc["estimated_days_of_stock"] is None
    variant = inventory.variant_stock(lines, shop).first()
    assert (variant["article_id"], variant["units_sold_last_90_days"], variant["stock_status"]) == (
        101, 0, "No recent sales")
    stock_per_product = {r["product_id"]: r["units_in_stock"] for r in inventory.product_stock(shop).collect()}
    assert stock_per_product == {1: 12, 2: 3}


def test_order_detail_explicit_ids(spark):
    cat = basic_catalog()
    # Position 9 points at order 99, which is not in the order table.
    positions = [_pos(1, 2, 101, 2, 5), _pos(2, 2, 102, None, 5), _pos(9, 99, 101)]
    shop = make_shop(spark, shop_order=[_order(1, 1, T0), _order(2, 1, T0)], order_positions=positions, **cat)
    rows = sorted(tuple(r) for r in sales.order_detail(shop, 2).collect())
    assert rows == [(2, 1, 101, 2, money(5), Decimal("10.00")), (2, 2, 102, None, money(5), None)]
    assert sales.order_detail(shop, 99).count() == 0
    assert [r["order_id"] for r in sales.order_detail(shop).collect()] == [2, 2]
