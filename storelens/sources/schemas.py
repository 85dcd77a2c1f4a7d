"""Declared schemas of the ten raw shop tables.

Every reader in the library uses these instead of inferring types, so a file whose
column names or types drift is caught at ingest rather than deep inside a report.
Money is exact ``decimal(12,2)``; timestamps are shop-local wall-clock time without a
time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TAX_RATE = T.DecimalType(5, 2)
NTZ = T.TimestampNTZType()


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


SHOP_ORDER = _fields(
    ("id", T.LongType()),
    ("customer", T.LongType()),
    ("ordertimestamp", NTZ),
    ("shippingaddressid", T.LongType()),
    ("total", MONEY),
    ("shippingcost", MONEY),
    ("created", NTZ),
    ("updated", NTZ),
)

ORDER_POSITIONS = _fields(
    ("id", T.LongType()),
    ("orderid", T.LongType()),
    ("articleid", T.LongType()),
    ("amount", T.IntegerType()),
    ("price", MONEY),
    ("created", NTZ),
)

PRODUCTS = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("labelid", T.LongType()),
    ("category", T.StringType()),
    ("gender", T.StringType()),
    ("currentlyactive", T.BooleanType()),
    ("created", NTZ),
)

ARTICLES = _fields(
    ("id", T.LongType()),
    ("productid", T.LongType()),
    ("ean", T.StringType()),
    ("colorid", T.LongType()),
    ("size", T.LongType()),
    ("description", T.StringType()),
    ("originalprice", MONEY),
    ("reducedprice", MONEY),
    ("taxrate", TAX_RATE),
    ("discountinpercent", T.IntegerType()),
    ("currentlyactive", T.BooleanType()),
    ("created", NTZ),
)

STOCK = _fields(
    ("id", T.LongType()),
    ("articleid", T.LongType()),
    ("count", T.IntegerType()),
    ("created", NTZ),
    ("updated", NTZ),
)

BRAND_LABELS = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("slugname", T.StringType()),
    ("icon", T.StringType()),
)

SIZES = _fields(
    ("id", T.LongType()),
    ("gender", T.StringType()),
    ("category", T.StringType()),
    ("size", T.StringType()),
    ("size_us", T.StringType()),
    ("size_uk", T.StringType()),
    ("size_eu", T.StringType()),
)

COLORS = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("rgb", T.StringType()),
)

SHOPPERS = _fields(
    ("id", T.LongType()),
    ("firstname", T.StringType()),
    ("lastname", T.StringType()),
    ("gender", T.StringType()),
    ("email", T.StringType()),
    ("dateofbirth", T.DateType()),
    ("currentaddressid", T.LongType()),
    ("created", NTZ),
    ("updated", NTZ),
)

ADDRESSES = _fields(
    ("id", T.LongType()),
    ("customerid", T.LongType()),
    ("firstname", T.StringType()),
    ("lastname", T.StringType()),
    ("address1", T.StringType()),
    ("address2", T.StringType()),
    ("city", T.StringType()),
    ("zip", T.StringType()),
    ("created", NTZ),
)

# Table name -> declared schema, in the order the shop exports them.
TABLES: dict[str, T.StructType] = {
    "shop_order": SHOP_ORDER,
    "order_positions": ORDER_POSITIONS,
    "products": PRODUCTS,
    "articles": ARTICLES,
    "stock": STOCK,
    "brand_labels": BRAND_LABELS,
    "sizes": SIZES,
    "colors": COLORS,
    "shoppers": SHOPPERS,
    "addresses": ADDRESSES,
}
