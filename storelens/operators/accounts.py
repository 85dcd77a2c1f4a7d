"""Shopper accounts that share a mailbox, merged into one.

Accounts with the same e-mail address, trimmed and in lower case, belong to one person.  The account
with the smallest id survives, and the others' orders and addresses move to it, so that customer
figures count each person once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.shop import Shop


def merged_accounts(shop: Shop) -> DataFrame:
    """``merged_id, surviving_id, email`` of every account that another one replaces.

    Null addresses and those with nothing but blanks belong to nobody in common.
    """
    email = F.lower(F.trim(F.col("email")))
    accounts = shop.shoppers.select("id", email.alias("email")).filter(F.col("email") != "")
    shared = accounts.groupBy("email").agg(F.min("id").alias("surviving_id"), F.max("id").alias("_last")).filter("surviving_id < _last")
    return accounts.join(shared, "email").filter("id > surviving_id").select(F.col("id").alias("merged_id"), "surviving_id", "email")


def surviving_shoppers(shop: Shop, merged: DataFrame) -> DataFrame:
    """The shoppers that stay, unchanged."""
    return shop.shoppers.join(merged.select(F.col("merged_id").alias("id")), "id", "left_anti").select(*shop.shoppers.columns)


def with_surviving_owner(rows: DataFrame, owner: str, merged: DataFrame) -> DataFrame:
    """``rows`` with merged accounts in column ``owner`` replaced by the surviving ones.

    All rows stay, those with a null or unknown owner too.
    """
    moved = merged.select(F.col("merged_id").alias(owner), F.col("surviving_id").alias("_surviving"))
    columns = [F.coalesce("_surviving", owner).alias(owner) if name == owner else F.col(name) for name in rows.columns]
    return rows.join(moved, owner, "left").select(*columns)


def merge_summary(shop: Shop, merged: DataFrame) -> DataFrame:
    """``merged`` with the number of orders and addresses that move."""

    def counted(rows: DataFrame, owner: str, name: str) -> DataFrame:
        own = rows.select(F.col(owner).alias("merged_id")).join(merged.select("merged_id"), "merged_id", "left_semi")
        return own.groupBy("merged_id").agg(F.count(F.lit(1)).alias(name))

    orders = counted(shop.orders, "customer", "orders_moved")
    addresses = counted(shop.addresses, "customerid", "addresses_moved")
    return merged.join(orders, "merged_id", "left").join(addresses, "merged_id", "left").fillna(0, ["orders_moved", "addresses_moved"])


# DuckDB reference SQL over the raw tables.

MERGED_SHOPPERS_SQL = """
WITH a AS (SELECT id, lower(trim(email, ' ')) AS email FROM shoppers WHERE trim(email, ' ') <> ''),
s AS (SELECT email, min(id) AS surviving_id FROM a GROUP BY email)
SELECT a.id AS merged_id, s.surviving_id, a.email,
       (SELECT COUNT(*) FROM shop_order o WHERE o.customer = a.id)::BIGINT AS orders_moved,
       (SELECT COUNT(*) FROM addresses d WHERE d.customerid = a.id)::BIGINT AS addresses_moved
FROM a JOIN s ON s.email = a.email WHERE a.id > s.surviving_id
"""
