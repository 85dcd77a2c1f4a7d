"""Merging accounts, personal offers, late loads and the demand forecast.  All people are made up."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from shopdata import T0, make_shop, rows
from storelens.operators import accounts, forecast, lateness
from storelens.plans import reports
from storelens.sources import schemas


def test_merged_tables_keep_all_rows_and_merge_no_further(spark, odd_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    merged = {r["merged_id"]: r["surviving_id"] for r in reports.merge_duplicate_shoppers(spark, odd_dir, first).collect()}
    assert merged
    for name, owner in (("shop_order", "customer"), ("addresses", "customerid")):
        before, after = spark.read.parquet(f"{odd_dir}/{name}.parquet"), spark.read.parquet(f"{first}/{name}")
        assert after.schema.names == before.schema.names
        moved = [{**r.asDict(), owner: merged.get(r[owner], r[owner])} for r in before.collect()]
        key = lambda row: sorted((k, str(v)) for k, v in row.items())
        assert sorted(moved, key=key) == sorted((r.asDict() for r in after.collect()), key=key)
    shoppers = spark.read.parquet(f"{odd_dir}/shoppers.parquet").filter(~F.col("id").isin(list(merged)))
    assert shoppers.exceptAll(spark.read.parquet(f"{first}/shoppers")).count() == 0
    others = [name for name in schemas.TABLES if name not in ("shoppers", "shop_order", "addresses")]
    for name in others:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{first}/{name}")
    assert reports.merge_duplicate_shoppers(spark, first, second).count() == 0


def test_accounts_without_a_mailbox_never_match(spark):
    mails = ["A@x.org ", " a@X.org", None, None, "", "  ", "b@x.org", "a@x.org"]
    people = [{"id": 10 - i, "firstname": "F", "lastname": "L", "email": mail, "created": T0} for i, mail in enumerate(mails)]
    shop = make_shop(spark, shoppers=people)
    assert sorted(map(tuple, accounts.merged_accounts(shop).collect())) == [(9, 3, "a@x.org"), (10, 3, "a@x.org")]


def test_late_is_more_than_the_threshold(spark):
    hour = dt.timedelta(hours=1)
    shop = make_shop(
        spark,
        shop_order=[{"id": i, "ordertimestamp": T0, "created": T0 + late} for i, late in enumerate((-hour, 0 * hour, hour, hour * 1.0001))],
        order_positions=[{"id": i % 4, "orderid": order, "articleid": 1, "created": T0 + late} for i, (order, late) in enumerate(
            ((0, hour), (1, 2 * hour), (9, 90 * hour), (2, 30 * hour), (0, hour)))],
    )
    got = sorted(map(tuple, lateness.late_load_monitor(shop, hour).collect()))
    day = T0.date()
    assert got == [(day, 4, 1, 2, 1), (day + dt.timedelta(1), 0, 0, 1, 1), (day + dt.timedelta(4), 0, 0, 1, 0)]


def _lines(spark, small_dir):
    return reports.sales_lines_report(spark, small_dir).select("product_id", "order_month", "units").persist()


def test_tried_months_change_no_forecast_for_them(spark, small_dir):
    lines = _lines(spark, small_dir)
    start = dt.date(2023, 12, 1)
    assert lines.agg(F.max("order_month")).first()[0] == dt.date(2024, 2, 1)
    changed = lines.withColumn("units", F.when(F.col("order_month") >= start, F.col("units") * 7 + 1).otherwise(F.col("units")))
    tried = lambda table: {tuple(r)[:2]: r["forecast_units"] for r in forecast.demand_forecast(table).filter("actual_units IS NOT NULL").collect()}
    assert tried(lines) == tried(changed)


def test_forecast_beats_one_number_for_all(spark, mid_dir):
    lines = _lines(spark, mid_dir)
    rows = forecast.demand_forecast(lines).collect()
    products = {r["product_id"] for r in rows}
    assert len(rows) == 6 * len(products) and all(r["forecast_units"] >= 0 for r in rows)
    before = [r["units"] or 0 for r in lines.filter("order_month >= '2022-12-01' AND order_month < '2023-12-01'").collect()]
    constant = sum(before) / len(products) / 12
    tried = [r for r in rows if r["actual_units"] is not None]
    error = sum(abs(r["forecast_units"] - r["actual_units"]) for r in tried)
    assert error < 0.5 * sum(abs(constant - r["actual_units"]) for r in tried)
    assert {r["order_month"] for r in rows if r["actual_units"] is None} == {dt.date(2024, m, 1) for m in (3, 4, 5)}


def test_models_follow_levels_and_trends():
    months = np.arange(30.0)
    history = np.stack([np.full(30, 5.0), 100 + 2 * months, np.where(months < 27, 0, 4.0), np.zeros(30), np.where(months < 15, 50.0, 5.0)])
    got = forecast.forecasts(history, np.array([0, 0, 27, 30, 0]))
    assert np.allclose(got[0], 5) and (np.abs(got[1] - [160, 162, 164]) < 12).all() and np.allclose(got[2], 4)
    assert (got[3] == 0).all() and (np.abs(got[4] - 5) < 2).all()
    assert forecast.forecasts(np.zeros((0, 5)), np.zeros(0)).shape == (0, 3)
