"""Column-level rules. Every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from orderlake.functions.measures import business_days_between, calendar_days_between, line_extended_price
from orderlake.functions.rules import CATEGORY_RULES, classify_by_rules, fill_missing
from orderlake.functions.typing import (
    blank_to_null,
    completeness_score,
    date_outcome,
    is_blank,
    parse_bool,
    parse_date,
    parse_decimal,
    parse_int,
    typed_column,
)

__all__ = [
    "CATEGORY_RULES",
    "blank_to_null",
    "business_days_between",
    "calendar_days_between",
    "classify_by_rules",
    "completeness_score",
    "date_outcome",
    "fill_missing",
    "is_blank",
    "line_extended_price",
    "parse_bool",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "typed_column",
]
