import datetime as dt
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.functions import business_days_between, line_extended_price

dates = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2060, 12, 31))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_business_days_match_numpy(spark, pairs):
    df = spark.createDataFrame(pairs, "o date, s date")
    got = [r[0] for r in df.select(business_days_between("o", "s")).collect()]
    want = [max(int(np.busday_count(o, s)), 0) for o, s in pairs]
    assert got == want


def test_business_days_edges(spark):
    rows = [(dt.date(2021, 1, 4), dt.date(2021, 1, 11)), (dt.date(2021, 1, 8), dt.date(2021, 1, 11)),
            (dt.date(2021, 1, 9), dt.date(2021, 1, 11)), (dt.date(2022, 6, 10), dt.date(2022, 6, 1)),
            (None, dt.date(2022, 6, 1)), (dt.date(2022, 6, 1), None)]
    df = spark.createDataFrame(rows, "o date, s date")
    assert [r[0] for r in df.select(business_days_between("o", "s")).collect()] == [5, 1, 0, 0, None, None]


def test_extended_price_discount_is_an_amount(spark):
    rows = [(2, Decimal("100"), Decimal("0.1")), (-1, Decimal("100"), Decimal("0")), (None, Decimal("1"), Decimal("0")),
            (2147483647, Decimal("99999999999999.0000"), Decimal("0"))]
    df = spark.createDataFrame(rows, "q int, p decimal(18,4), d decimal(18,4)")
    got = [r[0] for r in df.select(line_extended_price("q", "p", "d")).collect()]
    assert got == [Decimal("199.8000"), Decimal("-100.0000"), None, None]
