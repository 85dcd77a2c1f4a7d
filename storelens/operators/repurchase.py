"""Chance that a customer orders again soon.

One logistic model for all customers, from the number of days on which they have ordered, the days since
the latest order and the days since the first.  It learns from earlier periods of the same length: what
was known when each began, and who then ordered.

The forecast is made twice: for the period to come, and for the latest one, to show beside what happened
how well it does.  The second never sees the period that it is tried on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.scalars import attach_scalars
from storelens.plans.storage import materialize

PERIOD = 90  # days
LEARNT_FROM = 4  # earlier periods
_VALUES = ("order_days", "days_since_last", "days_since_first")
_DIGITS = 4  # sums in another order change what comes after them


def customer_periods(lines: DataFrame) -> DataFrame:
    """``customer_id, back, period_start``, what was known by then, and ``ordered``.

    ``back`` is 0 for the period after the latest order day, 1 for the one that ends on that day, and so
    on.  A customer has a row for each period that began after their first order.
    """
    known = lines.filter("customer_id IS NOT NULL").select("customer_id", "order_date")
    days = attach_scalars(known.distinct(), known.agg(F.max("order_date").alias("last")))

    def period(back: int):
        start = F.date_add("last", 1 - PERIOD * back)
        day = F.col("order_date")
        earlier = F.when(day < start, day)
        first = F.date_add(F.max("last"), 1 - PERIOD * back)
        return F.struct(
            F.lit(back).alias("back"),
            first.alias("period_start"),
            F.count(earlier).alias("order_days"),
            F.datediff(first, F.max(earlier)).alias("days_since_last"),
            F.datediff(first, F.min(earlier)).alias("days_since_first"),
            (F.count_if((day >= start) & (day < F.date_add(start, PERIOD))) > 0).alias("ordered"),
        )

    periods = days.groupBy("customer_id").agg(F.array(*[period(back) for back in range(LEARNT_FROM + 2)]).alias("periods"))
    return periods.select("customer_id", F.inline("periods")).filter("order_days > 0")


def _chances(periods: DataFrame, back: int) -> DataFrame:
    """The rows of period ``back`` with their ``probability``, learnt from the periods before it."""
    wanted = periods.filter(F.col("back") == back)
    earlier = periods.filter(F.col("back").between(back + 1, back + LEARNT_FROM)).withColumn("label", F.col("ordered").cast("double"))
    rows, ordered = earlier.agg(F.count(F.lit(1)), F.count_if("ordered")).first()
    if ordered in (0, rows):  # nothing to tell customers apart by
        return wanted.withColumn("probability", F.lit((ordered + 1) / (rows + 2)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{name}" for name in _VALUES], outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50, probabilityCol="chances"),
    ])
    logs = {f"log_{name}": F.log1p(name) for name in _VALUES}
    fitted = model.fit(earlier.withColumns(logs))
    return fitted.transform(wanted.withColumns(logs)).withColumn("probability", F.round(vector_to_array("chances")[1], _DIGITS))


def repurchase_forecast(lines: DataFrame) -> DataFrame:
    """``customer_id, period_start, ordered, probability`` for the latest 90 days and the next 90.

    ``ordered`` is null for the next ones.  Customers without an order before a period have no row in it.
    """
    periods = materialize(customer_periods(lines))
    both = _chances(periods, 1).select("customer_id", "period_start", "ordered", "probability").union(
        _chances(periods, 0).select("customer_id", "period_start", F.lit(None).cast("boolean"), "probability")
    )
    return both
