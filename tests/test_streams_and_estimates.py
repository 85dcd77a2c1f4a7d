import tempfile

import numpy as np

from oracle import assert_same_rows, duck
from storelens.operators import approx, clustering, sales
from storelens.sources.shop import load_shop
from storelens.streaming import shop_streams


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="storelens-stream-")


def test_stream_monthly_sales_equals_batch(spark, odd_dir):
    out = _scratch()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    result = shop_streams.stream_monthly_sales(spark, odd_dir, out, state_partitions=3)
    # The state partition count applies to the query only; the session keeps its setting.
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same_rows(result, odd_dir, shop_streams.STREAM_MONTHLY_SALES_SQL)
    # Restarting on the same checkpoint finds nothing new and keeps the same table.
    again = shop_streams.stream_monthly_sales(spark, odd_dir, out)
    assert_same_rows(again, odd_dir, shop_streams.STREAM_MONTHLY_SALES_SQL)


def test_stream_quality_counts(spark, odd_dir):
    result = shop_streams.stream_quality_counts(spark, odd_dir, _scratch())
    assert_same_rows(result, odd_dir, shop_streams.STREAM_QUALITY_COUNTS_SQL)


def test_stream_daily_revenue_single_batch(spark, small_dir):
    result = shop_streams.stream_daily_revenue_watermarked(spark, small_dir, _scratch())
    assert_same_rows(result, small_dir, shop_streams.daily_revenue_within_sql(30))


def test_approx_monthly_customers_within_five_percent(spark, mid_dir):
    lines = sales.sales_lines(load_shop(spark, mid_dir))
    estimate = {r["order_month"]: r["approx_customers"] for r in approx.approx_monthly_customers(lines).collect()}
    con = duck(mid_dir)
    exact = dict(
        con.execute(
            f"SELECT order_month, COUNT(DISTINCT customer_id) FROM ({sales.SALES_LINES_SQL}) GROUP BY 1"
        ).fetchall()
    )
    assert set(estimate) == set(exact)
    for month, n in exact.items():
        assert abs(estimate[month] - n) <= 0.05 * n, (month, estimate[month], n)


def test_approx_quantiles_rank_error(spark, mid_dir):
    lines = sales.sales_lines(load_shop(spark, mid_dir))
    got = approx.approx_order_value_quantiles(lines).first()
    values = sorted(
        float(r[0])
        for r in duck(mid_dir).execute(f"SELECT SUM(revenue) FROM ({sales.SALES_LINES_SQL}) GROUP BY order_id").fetchall()
        if r[0] is not None
    )
    n = len(values)
    for q, v in [(0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])]:
        exact_rank = next(i for i, x in enumerate(values, 1) if i >= q * n)
        ranks = [i for i, x in enumerate(values, 1) if x == v]
        assert ranks, f"{v} is not an order revenue"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_kmeans_assigns_nearest_centre(spark, small_dir):
    lines = sales.sales_lines(load_shop(spark, small_dir))
    result = clustering.rfm_kmeans_segments(lines, k=3).toPandas()
    feats = clustering.rfm_features(lines).toPandas()
    merged = result.merge(feats[["customer_id", *clustering.FEATURES]], on="customer_id", how="left")
    x = merged[list(clustering.FEATURES)].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = merged["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2]
    centres = np.array([x[labels == c].mean(axis=0) for c in range(3)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.95
    within = sum(((x[labels == c] - centres[c]) ** 2).sum() for c in range(3))
    assert within < ((x - x.mean(axis=0)) ** 2).sum()
    by_value = merged.groupby("cluster")["monetary"].apply(lambda s: s.astype(float).mean())
    assert list(by_value.sort_values().index) == [0, 1, 2]


def _landing_copy(spark, source: str, landing: str, names, cut, part: int) -> None:
    """Write part 1 (created before ``cut``) or part 2 of each table as new files in its landing folder."""
    from pyspark.sql import functions as F

    for name in names:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        chosen = df.filter(F.col("created") < F.lit(cut)) if part == 1 else df.filter(F.col("created") >= F.lit(cut))
        chosen.write.mode("append").parquet(f"{landing}/{name}")


def test_streams_resume_across_file_drops(spark, odd_dir):
    import datetime as dt

    landing = _scratch()
    for name in ("products", "articles", "brand_labels", "sizes", "colors", "stock", "shoppers", "addresses"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{landing}/{name}")
    cut = dt.datetime(2022, 9, 1)
    tables = ("shop_order", "order_positions")
    _landing_copy(spark, odd_dir, landing, tables, cut, 1)
    out_monthly, out_quality = _scratch(), _scratch()
    first = shop_streams.stream_monthly_sales(spark, landing, out_monthly).count()
    shop_streams.stream_quality_counts(spark, landing, out_quality)
    # The second drop repeats some positions of the first (a replayed delivery).
    _landing_copy(spark, odd_dir, landing, tables, cut, 2)
    spark.read.parquet(f"{odd_dir}/order_positions.parquet").limit(50).write.mode("append").parquet(
        f"{landing}/order_positions"
    )
    monthly = shop_streams.stream_monthly_sales(spark, landing, out_monthly)
    assert monthly.count() >= first
    assert_same_rows(monthly, odd_dir, shop_streams.STREAM_MONTHLY_SALES_SQL)
    quality_counts = shop_streams.stream_quality_counts(spark, landing, out_quality)
    assert_same_rows(quality_counts, odd_dir, shop_streams.STREAM_QUALITY_COUNTS_SQL)
