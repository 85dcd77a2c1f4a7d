"""Building a tiny shop from hand-written rows (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storelens.sources import schemas
from storelens.sources.shop import shop_from_tables

T0 = dt.datetime(2023, 1, 1, 12, 0, 0)


def rows(spark, name: str, records: list[dict]):
    schema = schemas.TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def make_shop(spark, **tables: list[dict]):
    """Shop from per-table row dicts; tables not given are empty."""
    frames = {name: rows(spark, name, tables.get(name, [])) for name in schemas.TABLES}
    return shop_from_tables(frames)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def basic_catalog(categories=("tops", "shoes"), gender="women"):
    """Labels 1-2, one product and one article per category, sizes and colors 1."""
    labels = [{"id": 1, "name": "Acme", "slugname": "acme"}, {"id": 2, "name": "Bolt", "slugname": "bolt"}]
    products, articles = [], []
    for i, cat in enumerate(categories, start=1):
        products.append({"id": i, "name": f"P{i}", "labelid": 1, "category": cat, "gender": gender,
                         "currentlyactive": True, "created": T0})
        articles.append({"id": 100 + i, "productid": i, "colorid": 1, "size": 1,
                         "originalprice": money(10), "taxrate": money(19), "currentlyactive": True, "created": T0})
    sizes = [{"id": 1, "gender": "women", "category": "apparel", "size": "M"}]
    colors = [{"id": 1, "name": "red", "rgb": "ff0000"}]
    return {"brand_labels": labels, "products": products, "articles": articles, "sizes": sizes, "colors": colors}
