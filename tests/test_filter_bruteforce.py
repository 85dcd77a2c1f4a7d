import datetime as dt
import random

from shopdata import make_shop, money
from storelens.operators import sales
from storelens.plans.filters import SalesFilter

CATS = ["tops", "shoes", "Tops", None]
GENDERS = ["women", "men", None]


def _random_shop(rnd: random.Random):
    # All rows are made up for the test.
    labels = [{"id": i, "name": f"L{i % 3}", "slugname": f"l{i}"} for i in range(1, 5)]
    products, articles = [], []
    for p in range(1, 9):
        products.append({"id": p, "name": f"P{p}", "labelid": rnd.choice([1, 2, 3, 4, 9, None]),
                         "category": rnd.choice(CATS), "gender": rnd.choice(GENDERS),
                         "currentlyactive": True, "created": dt.datetime(2022, 1, 1)})
        articles.append({"id": 100 + p, "productid": p if p != 8 else 77, "colorid": 1, "size": 1,
                         "originalprice": money(9), "taxrate": money(19), "currentlyactive": True,
                         "created": dt.datetime(2022, 1, 1)})
    orders, positions = [], []
    for o in range(1, 25):
        when = dt.datetime(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 40), seconds=rnd.choice([0, 86399]))
        orders.append({"id": o, "customer": rnd.choice([1, 2, None]), "ordertimestamp": when, "created": when})
    pid = 0
    for _ in range(60):
        pid += 1
        row = {"id": pid, "orderid": rnd.randint(1, 26), "articleid": rnd.randint(101, 109),
               "amount": rnd.choice([1, 2, None, -1]), "price": money(rnd.choice([5, 7])), "created": dt.datetime(2023, 3, 1)}
        positions.append(row)
        if rnd.random() < 0.1:
            positions.append(dict(row))  # a repeated delivery
    return labels, products, articles, orders, positions


def _expected(labels, products, articles, orders, positions, flt: SalesFilter) -> set[int]:
    label_name = {l["id"]: l["name"] for l in labels}
    product = {p["id"]: p for p in products}
    article = {a["id"]: a for a in articles}
    order = {o["id"]: o for o in orders}
    kept = set()
    for p in positions:
        a = article.get(p["articleid"])
        pr = product.get(a["productid"]) if a else None
        o = order.get(p["orderid"])
        if not (a and pr and o) or pr["labelid"] not in label_name:
            continue
        day = o["ordertimestamp"].date()
        if flt.date_from and not (flt.date_from <= day <= flt.date_to):
            continue
        def member(value, allowed):
            return value is not None and (allowed is None or value in allowed)
        if member(pr["category"], flt.categories) and member(pr["gender"], flt.audiences) and member(
                label_name[pr["labelid"]], flt.labels):
            kept.add(p["id"])
    return kept


def test_sales_lines_match_brute_force(spark):
    rnd = random.Random(11)
    for _ in range(6):
        labels, products, articles, orders, positions = _random_shop(rnd)
        shop = make_shop(spark, brand_labels=labels, products=products, articles=articles,
                         shop_order=orders, order_positions=positions)
        choices = [
            SalesFilter(),
            SalesFilter.of(categories=[]),
            SalesFilter.of("2023-01-05", "2023-01-20", categories=["tops", "Tops"]),
            SalesFilter.of("2023-01-10", audiences=["women"], labels=["L1", "L2"]),
        ]
        for flt in choices:
            got = [r["position_id"] for r in sales.sales_lines(shop, flt).collect()]
            assert len(got) == len(set(got))
            assert set(got) == _expected(labels, products, articles, orders, positions, flt), flt
