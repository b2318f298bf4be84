"""Typing rules that turn landed text into store-layer values.

Invalid text never raises: it becomes NULL, whatever the session's ANSI
setting, so one bad field cannot stop a run over billions of rows. The rules
are regular-expression guards in front of ``try_cast``/``try_to_date``;
``\\z`` anchors the end because Java's ``$`` also matches before a final
newline.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake import schema as S

MONEY = "decimal(18,4)"

_INT_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Spellings of booleans, compared after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: str | Column) -> Column:
    # Spark's trim removes only U+0020, which is exactly the blank rule.
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or only U+0020 spaces; NULL stays NULL."""
    return _trimmed(c) == ""


def blank_to_null(c: str | Column) -> Column:
    """Empty or all-space text becomes NULL; other text is kept unchanged.

    The trim is only a test: ``'Socks '`` keeps its trailing space, and tabs
    or no-break spaces are not blank.
    """
    col = _col(c)
    return F.when(~is_blank(col), col)


def parse_int(c: str | Column) -> Column:
    """Text to a 32-bit int: optional sign, ASCII digits, optionally ``.0…0``.

    ``' 3 '`` and ``'2.0'`` give 3 and 2; ``'1e2'``, ``'1.5'``, ``'one'`` and
    out-of-range values give NULL.
    """
    t = _trimmed(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    value = whole.try_cast("bigint")
    return F.when(
        t.rlike(_INT_TEXT) & value.between(_INT_MIN, _INT_MAX), value.cast("int")
    ).otherwise(F.lit(None).cast("int"))


def parse_decimal(c: str | Column, type_name: str = MONEY) -> Column:
    """Plain numeral text to a decimal, rounded half up to its scale.

    Exponents, commas, words and values too large for the type give NULL.
    """
    t = _trimmed(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(type_name)).otherwise(F.lit(None).cast(type_name))


def parse_bool(c: str | Column) -> Column:
    """Case-insensitive t/true/y/yes/1 and f/false/n/no/0 after trimming."""
    t = F.lower(_trimmed(c))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` naming a real day, or ``YYYY-MM`` as its first day.

    Everything else is NULL: impossible days, other layouts, times, tabs and
    non-ASCII digits.
    """
    t = _trimmed(c)
    return (
        F.when(t.rlike(_FULL_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_YEAR_MONTH), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def date_outcome(c: str | Column) -> Column:
    """How a date text parses: ``full``, ``month``, ``missing`` or ``rejected``."""
    col = _col(c)
    t = _trimmed(col)
    return (
        F.when(col.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(_FULL_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit("full"))
        .when(t.rlike(_YEAR_MONTH), F.lit("month"))
        .otherwise(F.lit("rejected"))
    )


def typed_column(name: str, kind: str) -> Column:
    """The store-layer value of a landed column of the given kind."""
    if kind == S.ID:
        return F.col(name).cast("bigint")
    if kind == S.TEXT:
        return blank_to_null(name)
    if kind == S.INT:
        return parse_int(name)
    if kind == S.DECIMAL:
        return parse_decimal(name)
    if kind == S.BOOL:
        return parse_bool(name)
    if kind == S.DATE:
        return parse_date(name)
    raise ValueError(f"unknown column kind {kind!r}")


def completeness_score(columns: Iterable[str | Column]) -> Column:
    """Number of non-NULL values among the given columns, as an int."""
    terms = [_col(c).isNotNull().cast("int") for c in columns]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total
