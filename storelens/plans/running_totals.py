"""Totals that grow batch by batch without reading old rows again.

Each batch adds one small row of partial sums for every key it touches, and a result is the sum of
its partial rows.  Every position and every order must count once, however often it is delivered.  So
the ids that earlier batches have counted are kept, cut into ranges, and a batch reads the ids of the
ranges it touches, not the rows behind them.

Every batch writes to folders of its own, named by the batch, and its partial sums last.  A batch
counts only if those are there, so a batch that stops on the way leaves nothing behind that matters,
and running it again replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.storage import join_path, read_if_present

ID_RANGE = "id_range"
RANGE_WIDTH = 1_000_000
_LISTED_RANGES = 1000


def id_range(column: str, width: int = RANGE_WIDTH) -> Column:
    return F.floor(F.col(column) / width).cast("long").alias(ID_RANGE)


def in_touched_ranges(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of ``table`` in the id ranges of ``rows``; other ranges' files aren't read."""
    ranges = rows.select(ID_RANGE).distinct()
    listed = [row[ID_RANGE] for row in ranges.limit(_LISTED_RANGES + 1).collect()]
    if len(listed) <= _LISTED_RANGES:
        return table.filter(F.col(ID_RANGE).isin(listed))
    low, high = ranges.agg(F.min(ID_RANGE), F.max(ID_RANGE)).first()
    return table.filter(F.col(ID_RANGE).between(low, high)).join(ranges, ID_RANGE, "left_semi")


def _counted_first(rows: DataFrame, key: str, table: str, counted: DataFrame | None, batch: str) -> DataFrame:
    """The rows whose ``key`` no counted batch has, stored for later batches; one row for each key."""
    rows = rows.withColumn(ID_RANGE, id_range(key))
    known = None if counted is None else read_if_present(rows.sparkSession, table)
    if known is not None:
        others = in_touched_ranges(known.filter(F.col("batch") != batch), rows)
        rows = rows.join(others.join(F.broadcast(counted), "batch", "left_semi").select(key), key, "left_anti")
    own = join_path(table, f"batch={batch}")
    # Dealt by range, or every task would write a small file for each range.
    rows.repartition(ID_RANGE).write.mode("overwrite").partitionBy(ID_RANGE).parquet(own)
    return rows.sparkSession.read.schema(rows.schema).parquet(own)


def add_batch(
    lines: DataFrame, batch: str, store: str, month: str, sums: dict[str, Column], keys: tuple[str, ...] = (), orders: bool = False
) -> DataFrame | None:
    """Add ``lines`` to the totals in ``store`` and return those of the months it touches, if any.

    ``lines`` has one row for each ``position_id`` and is read several times, so it should be stored.
    ``month`` and ``keys`` name a total, ``sums`` are its aggregates, and ``orders`` adds the number of
    distinct ``order_id``.  ``batch`` must be the same when the same rows are added again, and start
    with a letter.  The totals are also kept as table ``totals`` in ``store``, by month.
    """
    spark = lines.sparkSession
    partial_sums = join_path(store, "partial_sums")
    partial = read_if_present(spark, partial_sums)
    # One row for each batch so far.
    counted = None if partial is None else partial.select("batch").distinct()
    new = _counted_first(lines, "position_id", join_path(store, "positions"), counted, batch)
    own = new.groupBy(month, *keys).agg(*[total.alias(name) for name, total in sums.items()])
    names = list(sums)
    if orders:
        placed = _counted_first(new.select("order_id", month, *keys).distinct(), "order_id", join_path(store, "orders"), counted, batch)
        own = own.join(placed.groupBy(month, *keys).agg(F.count(F.lit(1)).alias("orders")), [month, *keys], "left")
        names.append("orders")
    own.write.mode("overwrite").parquet(join_path(partial_sums, f"batch={batch}"))
    months = [row[month] for row in spark.read.schema(own.schema).parquet(join_path(partial_sums, f"batch={batch}")).select(month).distinct().collect()]
    if not months:
        return None
    every = spark.read.schema(own.schema).parquet(partial_sums).filter(F.col(month).isin(months))
    totals = every.groupBy(month, *keys).agg(*[F.sum(name).alias(name) for name in names])
    (
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(month).parquet(join_path(store, "totals"))
    )
    return totals


def stored_totals(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The totals in ``store`` with the columns and types of ``schema``; no rows before the first batch."""
    empty = spark.createDataFrame([], schema)
    stored = read_if_present(spark, join_path(store, "totals"))
    if stored is None:
        return empty
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema])
