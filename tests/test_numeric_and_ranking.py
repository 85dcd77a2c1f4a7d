import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions.numeric import mean_money, quotient_at_most, quotient_below, ratio_half_up
from storelens.functions.ranking import global_order, with_ntile, with_row_number


def exact(num, den, digits, mult):
    if num is None or den is None or den == 0:
        return None
    q = Decimal(mult) * Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_ratio_half_up_matches_decimal_rounding(spark):
    rnd = random.Random(3)
    pairs = [(1, 8), (-1, 8), (3, 8), (5, 1000), (1, 3), (2, 3), (0, 5), (7, 0), (None, 3), (4, None), (-5, -16)]
    pairs += [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**7)) for _ in range(300)]
    pairs += [(Decimal(rnd.randint(-10**6, 10**6)) / 100, Decimal(rnd.randint(1, 10**5)) / 100) for _ in range(200)]
    df = spark.createDataFrame(
        [(None if n is None else Decimal(n), None if d is None else Decimal(d)) for n, d in pairs],
        "n decimal(20,2), d decimal(20,2)",
    )
    got = df.select(
        ratio_half_up(F.col("n"), F.col("d"), 2, 100).alias("pct"),
        ratio_half_up(F.col("n"), F.col("d"), 3).alias("lift"),
        ratio_half_up(F.col("n"), F.col("d"), 1, 90).alias("days"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row["pct"] == exact(n, d, 2, 100), (n, d)
        assert row["lift"] == exact(n, d, 3, 1), (n, d)
        assert row["days"] == exact(n, d, 1, 90), (n, d)


def test_mean_money_and_exact_comparisons(spark):
    df = spark.createDataFrame(
        [(Decimal("10.01"), 2), (Decimal("-10.01"), 2), (Decimal("1.00"), 3), (Decimal("5.00"), 0), (None, 4)],
        "t decimal(20,2), n long",
    )
    got = [r[0] for r in df.select(mean_money(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("5.01"), Decimal("-5.01"), Decimal("0.33"), None, None]
    cmp = spark.createDataFrame([(80, 100), (81, 100), (-80, -100), (1, 0)], "c long, t long")
    assert [r[0] for r in cmp.select(quotient_at_most(F.col("c"), F.col("t"), 80, 100)).collect()] == [
        True, False, True, None]
    assert [r[0] for r in cmp.select(quotient_below(F.col("c") * 3, F.col("t"), 3)).collect()] == [
        True, True, True, None]
    assert [r[0] for r in cmp.select(quotient_below(F.col("c") * 4, F.col("t"), 3)).collect()] == [
        False, False, False, None]


@pytest.mark.parametrize("n,tiles", [(0, 4), (1, 4), (3, 4), (4, 4), (7, 4), (50, 4), (203, 4), (97, 7)])
def test_ntile_and_running_sum_match_global_window(spark, n, tiles):
    rnd = random.Random(n)
    # Heavy ties on the value, a null value and a null id ("one customer without an id").
    data = [(i if i != 5 else None, rnd.randint(0, 5) if i != 3 else None, rnd.randint(-5, 20)) for i in range(n)]
    df = spark.createDataFrame(data, "id long, v long, amount long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last()]
    mine = with_ntile(df, "tile", order, tiles, num_partitions=5)
    ranked = global_order(mine, order, running_sums={"running": F.col("amount")}, num_partitions=3)
    w = Window.orderBy(*order)
    reference = df.select(
        "id", "v",
        F.ntile(tiles).over(w).alias("tile_ref"),
        F.row_number().over(w).alias("row_ref"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_ref"),
    )
    joined = ranked.join(reference, ranked["id"].eqNullSafe(reference["id"])).collect()
    assert len(joined) == n
    for r in joined:
        assert r["tile"] == r["tile_ref"]
        assert r["_global_row"] == r["row_ref"]
        assert r["running"] == r["running_ref"]
        assert r["_global_rows"] == n


def test_row_number_spreads_over_buckets(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id"))
    numbered = with_row_number(df, "rn", [F.col("g").asc(), F.col("id").desc()], num_partitions=8)
    rows = sorted((r["g"], -r["id"], r["rn"]) for r in numbered.collect())
    assert [r[2] for r in rows] == list(range(1, 1001))
