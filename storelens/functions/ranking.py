"""Global row numbers, quantile tiles and running sums without a single-partition window.

``row_number()``, ``ntile()`` or a running ``sum()`` over a window with an ``ORDER BY``
but no ``PARTITION BY`` moves every row into one task.  These helpers give the same
numbers while the work stays spread out:

1. range-partition the rows on the (total) sort order, so bucket ``b`` holds only rows
   that sort before every row of bucket ``b + 1``;
2. store the bucket number with each row in a written stage table, so both passes below
   see identical buckets even if a task is re-run;
3. count (and sum) per bucket - a table with one row per bucket - and turn it into
   offsets with a window over that tiny table;
4. number rows inside each bucket with a window partitioned by bucket and add the offset.

The sort order must be total (end with a unique column), otherwise equal keys may be
numbered differently from run to run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.plans.storage import materialize

BUCKET = "_order_bucket"
ROW = "_global_row"
TOTAL = "_global_rows"


def _range_partitioned(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range partitioning on ``order``; without a count, AQE sizes it to the data.

    AQE only merges adjacent range partitions, so bucket numbers stay in sort order.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def global_order(
    df: DataFrame,
    order: Sequence[Column],
    running_sums: dict[str, Column] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_global_row`` (1-based position in ``order``), ``_global_rows`` (row count)
    and, per ``running_sums`` entry ``name -> value``, a running sum ``name`` of
    ``value`` over the rows up to and including the current one.
    """
    running_sums = running_sums or {}
    value_cols = {f"_value_{i}": expr for i, expr in enumerate(running_sums.values())}
    staged = df.select("*", *[expr.alias(name) for name, expr in value_cols.items()])
    bucketed = materialize(
        _range_partitioned(staged, order, num_partitions).withColumn(BUCKET, F.spark_partition_id())
    )
    per_bucket = bucketed.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_bucket_rows"),
        *[F.sum(name).alias(f"{name}_bucket") for name in value_cols],
    )
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        BUCKET,
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.sum("_bucket_rows").over(everything).alias(TOTAL),
        *[F.sum(f"{name}_bucket").over(before).alias(f"{name}_offset") for name in value_cols],
    )
    # One row per bucket: the bucket count is the partition count, a fixed small bound.
    joined = bucketed.join(F.broadcast(offsets), BUCKET)
    inside = Window.partitionBy(BUCKET).orderBy(*order)
    inside_running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(ROW, F.row_number().over(inside) + F.col("_row_offset"))
    for (target, _), name in zip(running_sums.items(), value_cols):
        local = F.sum(name).over(inside_running)
        offset = F.col(f"{name}_offset")
        # SUM skips nulls: the running value is null only while every row so far is null.
        out = out.withColumn(
            target,
            F.when(local.isNull() & offset.isNull(), F.lit(None)).otherwise(
                F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
            ),
        )
    drop = [BUCKET, "_row_offset", *value_cols, *[f"{n}_offset" for n in value_cols]]
    return out.drop(*drop)


def tile_of(row: Column, rows: Column, tiles: int) -> Column:
    """Tile number 1..tiles of 1-based ``row`` among ``rows`` rows, as SQL ``ntile``:
    consecutive tiles whose sizes differ by at most one, larger tiles first."""
    q = F.floor(rows / F.lit(tiles)).cast("long")
    r = (rows % F.lit(tiles)).cast("long")
    cut = r * (q + 1)
    first = F.floor((row - 1) / (q + 1)) + 1
    # Rows past the larger tiles exist only when q >= 1.
    rest = r + F.floor((row - 1 - cut) / F.greatest(q, F.lit(1))) + 1
    return F.when(row <= cut, first).otherwise(rest).cast("int")


def with_ntile(
    df: DataFrame, name: str, order: Sequence[Column], tiles: int, num_partitions: int | None = None
) -> DataFrame:
    """Add column ``name`` = ``ntile(tiles) OVER (ORDER BY order)`` without a global window."""
    ranked = global_order(df, order, num_partitions=num_partitions)
    return ranked.withColumn(name, tile_of(F.col(ROW), F.col(TOTAL), tiles)).drop(ROW, TOTAL)


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Add column ``name`` = ``row_number() OVER (ORDER BY order)`` without a global window."""
    ranked = global_order(df, order, num_partitions=num_partitions)
    return ranked.withColumnRenamed(ROW, name).drop(TOTAL)
