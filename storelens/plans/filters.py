"""The sales filter shared by every dashboard page.

A filter selects order lines by the calendar day of the order and by the category,
audience (product gender) and brand label name of the product sold.  ``None`` means
"everything offered": all days, and every non-null category, audience and label name.
That is the same as listing all offered values, without collecting them first.  A null
category or audience never matches, an empty list matches nothing, and text must match
exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _ntz(day: dt.date) -> Column:
    return F.to_timestamp_ntz(F.lit(f"{day.isoformat()} 00:00:00"))


def _tuple(values: Sequence[str] | None) -> tuple[str, ...] | None:
    return None if values is None else tuple(values)


def _member(col: Column, values: Sequence[str] | None) -> Column | None:
    if values is None:
        return col.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return col.isin(list(values))


@dataclass(frozen=True)
class SalesFilter:
    """Selection of sales lines: inclusive day range and category/audience/label lists."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    categories: tuple[str, ...] | None = None
    audiences: tuple[str, ...] | None = None
    labels: tuple[str, ...] | None = None

    @staticmethod
    def of(
        date_from: dt.date | str | None = None,
        date_to: dt.date | str | None = None,
        categories: Sequence[str] | None = None,
        audiences: Sequence[str] | None = None,
        labels: Sequence[str] | None = None,
    ) -> SalesFilter:
        """Build a filter; a single given day selects just that day."""
        start, end = _day(date_from), _day(date_to)
        if start is not None and end is None:
            end = start
        if end is not None and start is None:
            start = end
        if start is not None and end is not None and start > end:
            raise ValueError(f"date_from {start} is after date_to {end}")
        return SalesFilter(start, end, _tuple(categories), _tuple(audiences), _tuple(labels))

    @staticmethod
    def between(date_from: dt.date | str | None = None, date_to: dt.date | str | None = None, **lists) -> SalesFilter:
        """As ``of``, but a range with one end given stays open at the other."""
        if date_from is None or date_to is None:
            only = SalesFilter.of(**lists)
            return SalesFilter(_day(date_from), _day(date_to), only.categories, only.audiences, only.labels)
        return SalesFilter.of(date_from, date_to, **lists)

    def order_predicate(self, ordertimestamp: Column) -> Column:
        """Day range as a half-open timestamp range, so it reaches the Parquet scan."""
        cond = F.lit(True)
        if self.date_from is not None:
            cond = cond & (ordertimestamp >= _ntz(self.date_from))
        if self.date_to is not None:
            cond = cond & (ordertimestamp < _ntz(self.date_to + dt.timedelta(days=1)))
        return cond

    def product_predicate(self, category: Column, gender: Column) -> Column:
        return _member(category, self.categories) & _member(gender, self.audiences)

    def label_predicate(self, label_name: Column) -> Column:
        return _member(label_name, self.labels)


DEFAULT = SalesFilter()
