"""Business measures of order lines, as constant-time Column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.typing import MONEY


def _weekday_index(d: Column) -> Column:
    """Monday-to-Friday days from Monday 1969-12-29 up to, not including, ``d``.

    With ``n`` the days since that Monday, every full week holds five
    business days and a partial week holds ``min(n mod 7, 5)``.
    """
    n = F.unix_date(d) + F.lit(3)
    return F.floor(n / 7).cast("bigint") * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days_between(start: str | Column, end: str | Column) -> Column:
    """Monday–Friday dates ``d`` with ``start <= d < end``, no holidays.

    NULL when either date is NULL and 0 when ``end`` is on or before
    ``start``. Unlike generating one array element per calendar day this
    costs the same for a one-day and a ten-year gap.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.greatest(_weekday_index(e) - _weekday_index(s), F.lit(0)).cast("int")
    return F.when(s.isNotNull() & e.isNotNull(), days)


def calendar_days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days, negative allowed, NULL if either is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def line_extended_price(qty: str | Column, price: str | Column, discount: str | Column) -> Column:
    """``qty × (price − discount)`` with the discount taken as an amount.

    Exact decimal arithmetic; NULL when an operand is NULL or the result does
    not fit decimal(18,4). Negative results are kept.
    """
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    return (q.cast("decimal(10,0)") * (p - d)).try_cast(MONEY)
