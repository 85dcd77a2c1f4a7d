"""The filter cube and the pages of one slice against the reports that they stand for."""

import datetime as dt
import itertools
import random
from storelens.plans import reports
from storelens.plans.filters import SalesFilter


def test_pages_of_an_empty_slice_have_one_row(spark, small_dir):
    (row,) = reports.filtered_pages(spark, small_dir, flt=SalesFilter.of(categories=[])).collect()
    assert row["orders"] == row["products_sold"] == row["priority_variants"] == row["total_units"] == 0
