"""Structured Streaming versions of the sales and quality reports.

Orders and positions arrive as file streams (a landing folder per table, or one
Parquet file).  Results that need distinct counts are kept current with
``foreachBatch``: each micro-batch adds its partial sums to running totals, which know the
position ids counted so far.  So a delivery repeated in any later micro-batch - or a
replayed micro-batch - counts once, and no old rows are read again.  The streaming
checkpoint records every committed micro-batch, so a restarted query resumes where it stopped.

The monthly stream joins positions to orders however late either arrives, so the join
holds state growing with the streams; on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import sales
from storelens.plans.running_totals import add_batch, stored_totals
from storelens.plans.storage import join_path, materialize, scratch_folder
from storelens.sources import schemas
from storelens.sources.shop import load_shop, table_path


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of table ``name``: its landing folder, or its single Parquet file."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, source, name)
    # A single file is given as a pattern, since a stream reads folders.
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        return reader.option("basePath", source).parquet(join_path(source, "{" + f"{name}.parquet" + "}"))
    return reader.parquet(path)


def _run_to_end(
    spark: SparkSession, query_writer, checkpoint: str, state_partitions: int | None = None
) -> None:
    """Process everything available now, commit, and stop.

    A streaming query fixes its number of state partitions at its first start (later
    restarts reuse the checkpointed value).  That is the session's shuffle partitions, or
    ``state_partitions``, which holds for that start only.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def _totals_handler(
    store: str, month: str, sums: dict[str, Column], keys: tuple[str, ...] = (), orders: bool = False
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that adds a micro-batch's lines to the totals in ``store``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch.dropDuplicates(["position_id"]))
        add_batch(lines, f"b{batch_id}", store, month, sums, keys, orders)

    return handle


def stream_monthly_sales(
    spark: SparkSession, source: str, output: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Monthly orders, units and revenue kept current from order and position streams.

    Every row counts however late it arrives: the order/position join keeps both sides
    in state without a watermark.  Returns the stored monthly table.
    """
    output = output or scratch_folder(spark, "stream-monthly")
    shop = load_shop(spark, source)
    # The totals count each position id once, so no de-duplication state is needed in front of the join.
    positions = read_stream(spark, source, "order_positions").select(
        F.col("id").alias("position_id"),
        F.col("orderid").alias("order_id"),
        F.col("articleid").alias("article_id"),
        F.col("amount").alias("units"),
        F.col("price").alias("unit_price"),
    )
    orders = read_stream(spark, source, "shop_order").select(
        F.col("id").alias("order_id"), F.to_date("ordertimestamp").alias("order_date")
    )
    lines = (
        positions.join(sales.catalog(shop), "article_id")
        .join(orders, "order_id")
        .select(
            "position_id",
            "order_id",
            F.trunc("order_date", "month").alias("order_month"),
            "units",
            (F.col("units") * F.col("unit_price")).alias("revenue"),
        )
    )
    store = join_path(output, "monthly_sales")
    handler = _totals_handler(
        store, "order_month", {"units_sold": F.sum("units"), "revenue": F.sum("revenue")}, orders=True
    )
    _run_to_end(
        spark,
        lines.writeStream.foreachBatch(handler),
        join_path(output, "_checkpoint"),
        state_partitions,
    )
    return stored_totals(spark, store, "order_month date, orders bigint, units_sold bigint, revenue decimal(38,2)")


def stream_quality_counts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Per load day: positions received and those failing the quantity and price checks.

    Each micro-batch adds its positions to the counts of their load days.  Repeated deliveries
    are left out by a batch aggregate with map-side combining, so even a very frequently repeated
    id never concentrates in one task, and no ever-growing streaming state is kept.
    """
    output = output or scratch_folder(spark, "stream-quality")
    store = join_path(output, "quality_counts")
    positions = read_stream(spark, source, "order_positions").select(
        F.col("id").alias("position_id"),
        "amount",
        "price",
        F.to_date("created").alias("load_day"),
        F.trunc(F.to_date("created"), "month").alias("load_month"),
    )
    counts = {
        "positions": F.count(F.lit(1)),
        "bad_quantity": F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)),
        "bad_price": F.count_if(F.col("price").isNull() | (F.col("price") <= 0)),
    }
    # Stored by load month, so a micro-batch rewrites a few partitions rather than one per day.
    handler = _totals_handler(store, "load_month", counts, ("load_day",))
    _run_to_end(spark, positions.writeStream.foreachBatch(handler), join_path(output, "_checkpoint"))
    return stored_totals(spark, store, "load_day date, positions bigint, bad_quantity bigint, bad_price bigint")


def stream_daily_revenue_watermarked(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lateness: str = "30 days",
    state_partitions: int | None = None,
) -> DataFrame:
    """Daily revenue by order day, counting only positions loaded within ``lateness`` of their order.

    Both streams carry a watermark of ``lateness``; the join keeps a position only when
    it was loaded between its order's time and ``lateness`` later, which lets Spark drop
    join state once the watermark passes.  Later positions are left out by design.
    Returns (order_date, positions, units_sold, revenue) for the default filter.
    """
    output = output or scratch_folder(spark, "stream-daily")
    shop = load_shop(spark, source)
    positions = (
        read_stream(spark, source, "order_positions")
        # Watermarks work on session-zone timestamps; the shop's wall-clock times convert 1:1.
        .withColumn("created", F.col("created").cast("timestamp"))
        .withWatermark("created", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .select(
            F.col("id").alias("position_id"),
            F.col("orderid").alias("p_order_id"),
            F.col("articleid").alias("article_id"),
            F.col("amount").alias("units"),
            F.col("price").alias("unit_price"),
            F.col("created").alias("loaded"),
        )
        .join(sales.catalog(shop), "article_id")
    )
    orders = (
        read_stream(spark, source, "shop_order")
        .withColumn("ordertimestamp", F.col("ordertimestamp").cast("timestamp"))
        .withWatermark("ordertimestamp", lateness)
        .select(F.col("id").alias("order_id"), F.col("ordertimestamp").alias("placed"))
    )
    joined = positions.join(
        orders,
        F.expr(
            f"p_order_id = order_id AND loaded >= placed AND loaded <= placed + INTERVAL {lateness}"
        ),
    ).select(
        "position_id",
        "order_id",
        F.to_date("placed").alias("order_date"),
        F.trunc(F.to_date("placed"), "month").alias("order_month"),
        "units",
        (F.col("units") * F.col("unit_price")).alias("revenue"),
    )

    store = join_path(output, "daily_revenue")
    # Stored by month so a micro-batch rewrites a few month partitions, not one per day.
    sums = {"positions": F.count(F.lit(1)), "units_sold": F.sum("units"), "revenue": F.sum("revenue")}
    handler = _totals_handler(store, "order_month", sums, ("order_date",))
    _run_to_end(
        spark,
        joined.writeStream.foreachBatch(handler),
        join_path(output, "_checkpoint"),
        state_partitions,
    )
    return stored_totals(spark, store, "order_date date, positions bigint, units_sold bigint, revenue decimal(38,2)")


# DuckDB reference SQL over the raw tables.

STREAM_MONTHLY_SALES_SQL = sales.MONTHLY_SALES_SQL

STREAM_QUALITY_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_positions)
SELECT CAST(created AS DATE) AS load_day, COUNT(*)::BIGINT AS positions,
       COUNT(*) FILTER (WHERE amount IS NULL OR amount <= 0)::BIGINT AS bad_quantity,
       COUNT(*) FILTER (WHERE price IS NULL OR price <= 0)::BIGINT AS bad_price
FROM p GROUP BY 1
"""


def daily_revenue_within_sql(lateness_days: int = 30) -> str:
    """Batch statement of the daily revenue stream when every row arrives in one batch."""
    return f"""
WITH lines AS ({sales.SALES_LINES_SQL}),
o AS (SELECT id, ordertimestamp FROM shop_order),
p AS (SELECT DISTINCT id, created FROM order_positions)
SELECT l.order_date, COUNT(*)::BIGINT AS positions, SUM(l.units)::BIGINT AS units_sold,
       ROUND(SUM(l.revenue), 2)::DECIMAL(38,2) AS revenue
FROM lines l JOIN p ON p.id = l.position_id JOIN o ON o.id = l.order_id
WHERE p.created >= o.ordertimestamp AND p.created <= o.ordertimestamp + INTERVAL {lateness_days} DAY
GROUP BY 1
"""
