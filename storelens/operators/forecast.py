"""Monthly unit forecast of every product.

Demand differs most between products, so each one gets a model of its own.  The models are
exponential smoothers of level and damped trend with a few settings.  Each product's past months are
forecast from those before them, and the setting with the smallest total error is used.  A product's
history is one row with one number for each month, so products are fitted in parallel, many at a time.

The forecast is made twice: from all months, for the months to come, and from all but the latest ones,
to show beside the actual figures how well it does.  The second one never sees the months that it is
tried on.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.scalars import attach_scalars

HORIZON = 3
# How fast level and trend follow new months, and how much of the trend stays after each month ahead.
SETTINGS = tuple(itertools.product((0.05, 0.15, 0.3, 0.6), (0.0, 0.05), (0.9,)))
_LEAST_MONTHS = 6  # months seen before forecasts count as a test of a setting


def monthly_units(lines: DataFrame) -> DataFrame:
    """``product_id, last_month, months``: units of each product by months before the latest one.

    ``months`` maps 0 to the latest month of all lines, 1 to the month before, and so on; months
    without lines are missing.
    """
    per_month = lines.groupBy("product_id", "order_month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    last = lines.agg(F.max("order_month").alias("last_month"))
    back = F.months_between("last_month", "order_month").cast("int")
    return attach_scalars(per_month, last).groupBy("product_id", "last_month").agg(
        F.map_from_entries(F.collect_list(F.struct(back.alias("back"), "units"))).alias("months")
    )


def forecasts(history: np.ndarray, first: np.ndarray, horizon: int = HORIZON) -> np.ndarray:
    """The next ``horizon`` months of each row of ``history``, oldest month first.

    ``first`` is the month of each row's first sale; what comes before it isn't part of its history.
    A row without any gets zeros.
    """
    rows, months = history.shape
    best = np.zeros((rows, horizon))
    least = np.full(rows, np.inf)
    for follow, turn, damp in SETTINGS:
        level, trend, error = np.zeros(rows), np.zeros(rows), np.zeros(rows)
        weights = np.cumsum(damp ** np.arange(1, horizon + 1))
        for month in range(months):
            seen = month - first
            actual = history[:, month]
            tested = (seen >= _LEAST_MONTHS) & (month + horizon <= months)
            ahead = np.maximum(level[:, None] + trend[:, None] * weights, 0)
            error += np.where(tested, np.abs(ahead - history[:, month : month + horizon]).sum(axis=1), 0) if tested.any() else 0
            # Until there are enough months for it to matter, the level is the plain mean.
            share = np.maximum(follow, 1 / np.maximum(seen + 1, 1))
            moved = level + damp * trend + share * (actual - level - damp * trend)
            trend = np.where(seen > 0, damp * trend + turn * (moved - level - damp * trend), 0.0)
            level = np.where(seen >= 0, moved, 0.0)
        better = error < least
        least[better] = error[better]
        best[better] = np.maximum(level[:, None] + trend[:, None] * weights, 0)[better]
    return best


def demand_forecast(lines: DataFrame) -> DataFrame:
    """``product_id, order_month, actual_units, forecast_units`` for six months of each product.

    Three are the latest months of the lines, forecast from what came before them; three are the
    months after, where ``actual_units`` is null.  A product that has no earlier sale is forecast
    to sell nothing.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = len(batch)
            series = batch.column(2)
            row = np.repeat(np.arange(products), np.diff(series.offsets.to_numpy()))
            back = series.keys.to_numpy()
            span = max(int(back.max(initial=0)) + 1, HORIZON)
            units = np.zeros((products, span))
            units[row, span - 1 - back] = series.items.to_numpy()
            sold = np.zeros((products, span), dtype=bool)
            sold[row, span - 1 - back] = True
            earlier = span - HORIZON
            first = np.where(sold.any(axis=1), sold.argmax(axis=1), span)
            tried = forecasts(units[:, :earlier], first)
            future = forecasts(units, first)
            actual = np.concatenate((units[:, earlier:], np.full((products, HORIZON), np.nan)), axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(), 2 * HORIZON)),
                    batch.column(1).take(pa.array(np.repeat(np.arange(products), 2 * HORIZON))),
                    pa.array(np.tile(np.arange(1 - HORIZON, HORIZON + 1, dtype=np.int32), products)),
                    pa.array(actual.ravel(), from_pandas=True).cast(pa.int64()),
                    pa.array(np.concatenate((tried, future), axis=1).ravel()),
                ],
                ["product_id", "last_month", "ahead", "actual_units", "forecast_units"],
            )

    fitted = monthly_units(lines).mapInArrow(
        fit, "product_id long, last_month date, ahead int, actual_units long, forecast_units double"
    )
    return fitted.select("product_id", F.add_months("last_month", F.col("ahead")).alias("order_month"), "actual_units", "forecast_units")
