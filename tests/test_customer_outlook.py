"""Segment moves, repurchase chances and copies without personal data.  All people are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopdata import T0, rows
from storelens.operators import pseudonyms, repurchase
from storelens.plans import reports
from storelens.sources import schemas


def test_gap_explains_the_difference_to_the_overview(spark, odd_dir):
    gap = reports.baseline_gap_report(spark, odd_dir).agg(F.sum("units_sold"), F.sum("revenue")).first()
    baseline, shown = reports.baseline_totals_report(spark, odd_dir).first(), reports.overview_page(spark, odd_dir).first()
    assert tuple(gap) == (baseline["units_sold"] - shown["units_sold"], baseline["revenue"] - shown["revenue"])


def _chances(lines):
    return {(r["customer_id"], r["period_start"]): (r["ordered"], r["probability"]) for r in repurchase.repurchase_forecast(lines).collect()}


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_repurchase_chances_beat_one_share_for_all(spark, request, folder):
    got = _chances(reports.sales_lines_report(spark, request.getfixturevalue(folder)))
    tried = [(ordered, chance) for ordered, chance in got.values() if ordered is not None]
    share = sum(ordered for ordered, _ in tried) / len(tried)
    assert all(0 <= chance <= 1 for _, chance in got.values())
    assert sum((chance - ordered) ** 2 for ordered, chance in tried) / len(tried) < 0.95 * share * (1 - share)


def test_tried_period_changes_none_of_its_chances(spark, small_dir):
    lines = reports.sales_lines_report(spark, small_dir).select("customer_id", "order_date").persist()
    last = lines.filter("customer_id IS NOT NULL").agg(F.max("order_date")).first()[0]
    start = last - dt.timedelta(89)
    fewer = lines.filter((F.col("order_date") < start) | (F.col("order_date") == last) | (F.col("customer_id") % 3 == 0))
    tried = lambda table: {key: chance for key, (_, chance) in _chances(table).items() if key[1] == start}
    assert tried(lines) == tried(fewer) and tried(lines)


def test_repurchase_periods_by_hand(spark):
    last = dt.date(2024, 6, 1)
    days = [(1, 0), (1, 89), (1, 90), (2, 200), (2, 200), (3, 5), (None, -9), (4, 90)]
    lines = spark.createDataFrame([(c, last - dt.timedelta(back)) for c, back in days], "customer_id long, order_date date")
    got = _chances(lines)
    start, after = last - dt.timedelta(89), last + dt.timedelta(1)
    assert {key: ordered for key, (ordered, _) in got.items()} == {
        (1, start): True, (2, start): False, (4, start): False, (1, after): None, (2, after): None, (3, after): None, (4, after): None}
    assert _chances(lines.limit(0)) == {}


def test_copy_keeps_every_figure_and_no_person(spark, odd_dir, tmp_path):
    out = str(tmp_path / "copy")
    reports.pseudonymised_shop_copy(spark, odd_dir, out, "made up for this test")
    for name in schemas.TABLES:
        personal = [*pseudonyms.PERSONAL.get(name, ()), *["dateofbirth"] * (name == "shoppers")]
        before, after = spark.read.parquet(f"{odd_dir}/{name}.parquet"), spark.read.parquet(f"{out}/{name}")
        assert before.dtypes == after.dtypes and before.count() == after.count()
        assert before.drop(*personal).exceptAll(after.drop(*personal)).count() == 0
    for report in (reports.quality_page, reports.overview_page):
        assert sorted(map(str, report(spark, out).collect())) == sorted(map(str, report(spark, odd_dir).collect()))


def test_new_texts(spark):
    mails = ["Ann@x.org ", " ann@X.ORG", "", "  ", None, "bo@x.org"]
    people = [{"id": i, "firstname": "Ann", "lastname": " ", "email": mail, "dateofbirth": T0.date(), "created": T0} for i, mail in enumerate(mails)]
    table = rows(spark, "shoppers", people)
    copy = lambda secret: sorted(pseudonyms.pseudonymised(table, "shoppers", secret).collect())
    one, other = copy("a"), copy("b")
    assert one == copy("a")
    new = [r["email"] for r in one]
    assert new[0] == new[1] != new[5] and new[2:5] == ["", "  ", None] and new[0] != other[0]["email"]
    assert len({r["firstname"] for r in one}) == len(people)  # nothing tells that the names were equal
    assert {r["lastname"] for r in one} == {" "} and {r["dateofbirth"] for r in one} == {None}
    with pytest.raises(ValueError):
        copy(" ")
