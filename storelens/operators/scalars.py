"""Attaching one-row aggregates (a reference date, a grand total) to every row.

Each value is a scalar subquery: Spark computes the one-row aggregate once and inlines
the value into the tasks of the main plan, so no join is planned and the large side is
neither shuffled nor moved.  Spark raises an error if such a subquery ever returns more
than one row, which guards that assumption.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the one-row aggregate ``one_row``."""
    return df.select("*", *[one_row.select(name).scalar().alias(name) for name in one_row.columns])


def one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side combination of one-row aggregates into a single row."""
    return reduce(attach_scalars, frames)
