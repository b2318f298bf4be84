"""Enrichment rules for the product dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.typing import blank_to_null

# Subcategory-to-category rules, applied in this order, first match wins.
# Each rule is (category, exact subcategory names, substrings that also match).
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Clothing", ("Gloves", "Shorts", "Socks", "Tights", "Vests"), ()),
    ("Accessories", ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps"), ()),
    ("Components", ("Wheels", "Saddles"), ("Frames",)),
)

NOT_AVAILABLE = "N/A"


def fill_missing(c: str | Column, fallback: Column | str) -> Column:
    """The value unless it is NULL or only spaces, else ``fallback``."""
    col = F.col(c) if isinstance(c, str) else c
    fb = F.lit(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(blank_to_null(col), fb)


def classify_by_rules(
    c: str | Column,
    rules: Sequence[tuple[str, Sequence[str], Sequence[str]]] = CATEGORY_RULES,
) -> Column:
    """First matching rule's label; NULL when nothing matches.

    Matching is exact and case-sensitive with no trimming, so ``'frames'``
    and ``'Socks '`` match nothing while ``' Road Frames'`` contains
    ``'Frames'``.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for label, exact, contains in rules:
        cond = col.isin(*exact) if exact else F.lit(False)
        for part in contains:
            cond = cond | col.contains(part)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
