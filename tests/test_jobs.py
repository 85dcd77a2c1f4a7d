import tempfile

import pytest

from oracle import assert_same_rows
from storelens.plans import incremental, ingest
from storelens.sources import schemas


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="storelens-job-")


def test_ingest_counts_and_dedupes(spark, odd_dir):
    out = _scratch()
    assert_same_rows(ingest.ingest_shop_tables(spark, odd_dir, out), odd_dir, ingest.INGEST_SHOP_TABLES_SQL)
    positions = spark.read.parquet(f"{out}/order_positions")
    first = positions.count()
    assert first == positions.select("id").distinct().count()
    # A rerun replaces the curated tables: no rows are duplicated.
    ingest.ingest_shop_tables(spark, odd_dir, out)
    assert spark.read.parquet(f"{out}/order_positions").count() == first


def test_ingest_refuses_mismatched_schema(spark, small_dir):
    raw = _scratch()
    for name in schemas.TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "stock":
            df = df.withColumn("count", df["count"].cast("string"))
        df.write.parquet(f"{raw}/{name}.parquet")
    out = _scratch()
    with pytest.raises(ingest.SchemaMismatch):
        ingest.ingest_shop_tables(spark, raw, out)
    assert spark.read.parquet(f"{out}/shop_order").count() > 0
    with pytest.raises(Exception):
        spark.read.parquet(f"{out}/stock").count()


def test_quarantine_reasons(spark, odd_dir):
    out = _scratch()
    result = ingest.quarantine_bad_positions(spark, odd_dir, out)
    assert_same_rows(result, odd_dir, ingest.QUARANTINE_BAD_POSITIONS_SQL)
    clean = spark.read.parquet(f"{out}/clean_positions")
    flagged = result.select("position_id").distinct().count()
    total = spark.read.parquet(f"{odd_dir}/order_positions.parquet").select("id").distinct().count()
    assert clean.count() + flagged == total


def test_merge_resumes_after_stop(spark, odd_dir):
    target = _scratch()
    partial = incremental.merge_order_positions(spark, odd_dir, target, max_batches=3)
    assert partial.count() > 0
    final = incremental.merge_order_positions(spark, odd_dir, target)
    assert_same_rows(final, odd_dir, incremental.MERGE_ORDER_POSITIONS_SQL)
    # Replaying every batch again changes nothing.
    state_free = _scratch()
    incremental.merge_order_positions(spark, odd_dir, state_free, unit="year")
    replay = incremental.merge_order_positions(spark, odd_dir, state_free, unit="month")
    assert_same_rows(replay, odd_dir, incremental.MERGE_ORDER_POSITIONS_SQL)


def test_upsert_monthly_matches_batch_result(spark, small_dir):
    out = _scratch()
    incremental.upsert_monthly_sales(spark, small_dir, out, unit="year", max_batches=1)
    final = incremental.upsert_monthly_sales(spark, small_dir, out, unit="year")
    assert_same_rows(final, small_dir, incremental.UPSERT_MONTHLY_SALES_SQL)


def test_refresh_writes_every_report(spark, small_dir):
    out = _scratch()
    assert_same_rows(ingest.refresh_all_reports(spark, small_dir, out), small_dir, ingest.REFRESH_ALL_REPORTS_SQL)
    again = ingest.refresh_all_reports(spark, small_dir, out)
    assert_same_rows(again, small_dir, ingest.REFRESH_ALL_REPORTS_SQL)
