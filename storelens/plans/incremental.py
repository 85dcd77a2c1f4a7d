"""Incremental loads: merging position batches by id and keeping monthly sales current.

Positions are loaded in batches by load time (``created``), oldest first.  Each batch is
merged into a curated table keyed by position id: unseen ids are inserted, known ids
replaced.  The table is partitioned by id range, and a batch reads and rewrites only the
ranges it touches (dynamic partition overwrite), so a batch costs in proportion to its own
size rather than to the whole table.

That holds where ids rise with load time.  Elsewhere every batch touches most of the table, so each
batch takes as many load windows as its delivery has loaded before it.  The number of batches then
grows with the logarithm of the number of windows, and a long backlog doesn't rewrite the table once a month.

What is new is told by files, not by load times: a delivery is the set of files (by path,
time and size) that no finished run has loaded, so rows that come late with an older load time
are loaded too.  After each batch a commit record with the delivery and the batch's upper
bound is written; a restarted job skips the batches of an unfinished delivery that are already
in.  If more files have come meanwhile, it starts the delivery over: merging by id makes
replayed and overlapping batches harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import sales
from storelens.plans.running_totals import ID_RANGE, RANGE_WIDTH, add_batch, id_range, in_touched_ranges, stored_totals
from storelens.plans.storage import join_path, materialize, read_if_present, scratch_folder
from storelens.sources import schemas
from storelens.sources.shop import load_shop, table_path


def merge_by_id(spark: SparkSession, batch: DataFrame, table: str, range_width: int = RANGE_WIDTH) -> None:
    """Upsert ``batch`` into the id-range partitioned table at ``table``."""
    incoming = batch.dropDuplicates(["id"]).withColumn(ID_RANGE, id_range("id", range_width))
    # The batch is read twice (its id ranges, then the merge); keep it for that span only.
    incoming = incoming.persist()
    try:
        current = read_if_present(spark, table)
        if current is None:
            merged = incoming
        else:
            kept = in_touched_ranges(current, incoming).join(incoming.select("id"), "id", "left_anti")
            merged = kept.unionByName(incoming)
        # Cut the lineage to the table before overwriting the partitions it was read from.
        merged = materialize(merged)
    finally:
        incoming.unpersist()
    (
        merged.repartition(ID_RANGE)  # one task, and so one file, for each range
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ID_RANGE)
        .parquet(table)
    )


def load_windows(rows: DataFrame, unit: str = "month") -> list[dt.datetime]:
    """Start of every load window (``unit`` of ``created``) that holds rows, oldest first."""
    starts = rows.select(F.date_trunc(unit, "created").alias("start")).distinct().orderBy("start")
    return [row["start"] for row in starts.collect()]


_FILE = ["path", "modificationTime", "length"]


def new_files(spark: SparkSession, source: str, name: str, state: str) -> DataFrame:
    """Files of table ``name`` that no finished run has loaded, as a fixed list."""
    # Without their content, files are only listed, not read.
    files = spark.read.format("binaryFile").load(table_path(spark, source, name)).select(*_FILE)
    loaded = read_if_present(spark, join_path(state, "files"))
    return materialize(files if loaded is None else files.join(loaded, _FILE, "left_anti"))


def new_batches(
    spark: SparkSession, source: str, name: str, state: str, unit: str, max_windows: int | None
) -> Iterator[tuple[str, DataFrame]]:
    """Name and rows of each batch of a table that isn't loaded yet, oldest load time first.

    A batch has one or more load windows.  It is committed when the next one is asked for, after the
    caller has stored it.  The same name always stands for the same rows.
    """
    files = new_files(spark, source, name, state)
    paths = [row["path"] for row in files.select("path").collect()]  # as any read of these files needs
    if not paths:
        return
    delivery = files.agg(F.hex(F.bit_xor(F.xxhash64(*_FILE)))).first()[0]
    commits = join_path(state, "batches")
    done = read_if_present(spark, commits)
    until = None if done is None else done.filter(F.col("delivery") == delivery).agg(F.max("loaded_until")).first()[0]
    rows = spark.read.schema(schemas.TABLES[name]).parquet(*paths)
    starts = load_windows(rows, unit)
    at = 0 if until is None else sum(start < until for start in starts)
    stop = len(starts) if max_windows is None else min(at + max_windows, len(starts))
    while at < stop:
        after = min(at + max(at, 1), stop)
        start, end = starts[at], starts[after] if after < len(starts) else None
        yield f"b{delivery}-{start:%Y%m%d%H%M%S}-{starts[after - 1]:%Y%m%d%H%M%S}", _window(rows, start, end)
        if end is not None:
            record = spark.createDataFrame([(delivery, end)], "delivery string, loaded_until timestamp_ntz")
            record.write.mode("append").parquet(commits)
        at = after
    if stop == len(starts):
        files.write.mode("append").parquet(join_path(state, "files"))


def _window(rows: DataFrame, start: dt.datetime, end: dt.datetime | None) -> DataFrame:
    lower = F.col("created") >= F.lit(start).cast("timestamp_ntz")
    if end is None:
        return rows.filter(lower)
    return rows.filter(lower & (F.col("created") < F.lit(end).cast("timestamp_ntz")))


def merge_order_positions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    unit: str = "month",
    max_batches: int | None = None,
) -> DataFrame:
    """Merge positions into a curated table by id, batch by batch in load order.

    ``max_batches`` stops after that many load windows of ``unit`` (as an interrupted run would);
    calling again resumes after the last committed batch.  Returns the curated table.
    """
    target = target or scratch_folder(spark, "positions")
    table, state = join_path(target, "table"), join_path(target, "_load_state")
    for _, batch in new_batches(spark, source, "order_positions", state, unit, max_batches):
        merge_by_id(spark, batch, table)
    return _curated_positions(spark, table)


def _curated_positions(spark: SparkSession, table: str) -> DataFrame:
    current = read_if_present(spark, table)
    if current is None:
        return spark.createDataFrame([], schemas.ORDER_POSITIONS)
    return current.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ORDER_POSITIONS.fields])


def upsert_monthly_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    unit: str = "month",
    max_batches: int | None = None,
) -> DataFrame:
    """Keep a stored monthly sales table current as position batches arrive.

    Each batch's positions are joined to their orders and the (filtered) catalog and added to the
    totals of the months they touch, which replace those months in the stored table.  Positions whose
    order isn't there yet wait in a table of their own, by ranges of order ids, until a later run finds
    the order among newly delivered ones.  A commit record per batch lets a stopped run resume.
    Returns the stored table.
    """
    output = output or scratch_folder(spark, "monthly")
    store, waiting = join_path(output, "monthly_sales"), join_path(output, "waiting")
    shop = load_shop(spark, source)

    def dated(orders: DataFrame) -> DataFrame:
        return orders.select(F.col("id").alias("order_id"), F.trunc(F.to_date("ordertimestamp"), "month").alias("order_month"))

    def add(lines: DataFrame, batch: str) -> None:
        add_batch(
            lines.drop(ID_RANGE), batch, store, "order_month",
            {"units_sold": F.sum("units"), "revenue": F.sum("revenue")}, orders=True,
        )

    # Orders that came since the last run, for positions that came before them.
    for batch, placed in new_batches(spark, source, "shop_order", join_path(output, "_order_state"), "year", None):
        early = read_if_present(spark, waiting)
        if early is not None:
            placed = materialize(dated(placed).withColumn(ID_RANGE, id_range("order_id")))
            found = in_touched_ranges(early, placed).drop(ID_RANGE, "batch").join(placed.drop(ID_RANGE), "order_id")
            add(materialize(found.dropDuplicates(["position_id"])), f"{batch}-orders")

    articles, orders = sales.catalog(shop).select("article_id"), dated(shop.orders)
    for batch, delivered in new_batches(spark, source, "order_positions", join_path(output, "_load_state"), unit, max_batches):
        lines = delivered.dropDuplicates(["id"]).select(
            F.col("id").alias("position_id"),
            F.col("orderid").alias("order_id"),
            F.col("articleid").alias("article_id"),
            F.col("amount").alias("units"),
            (F.col("amount") * F.col("price")).alias("revenue"),
        )
        lines = materialize(lines.join(articles, "article_id").drop("article_id").join(orders, "order_id", "left"))
        early = lines.filter(F.col("order_month").isNull()).drop("order_month").withColumn(ID_RANGE, id_range("order_id"))
        early.write.mode("overwrite").partitionBy(ID_RANGE).parquet(join_path(waiting, f"batch={batch}"))
        add(lines.filter(F.col("order_month").isNotNull()), batch)
    return stored_totals(spark, store, "order_month date, orders bigint, units_sold bigint, revenue decimal(38,2)")


# DuckDB reference SQL over the raw tables.

MERGE_ORDER_POSITIONS_SQL = "SELECT DISTINCT id, orderid, articleid, amount, price, created FROM order_positions"

UPSERT_MONTHLY_SALES_SQL = sales.MONTHLY_SALES_SQL
