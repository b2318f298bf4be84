"""Market-basket building blocks over (basket, item) rows.

Pair counting is Apriori-pruned: only items that alone reach the minimum
count can be in a frequent pair, so each basket emits pairs of its
frequent items only, and the pair counts aggregate partially on the map
side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 250_000


def basket_items(lines: DataFrame, basket: str = "SalesOrderID", item: str = "ProductID") -> DataFrame:
    """Distinct (basket, item) rows with non-NULL items."""
    return lines.where(F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()


def frequent_pairs(items: DataFrame, min_count: int) -> DataFrame:
    """Unordered item pairs ``a < b`` found together in at least ``min_count`` baskets.

    Baskets are dealt to as many tasks as ``items`` has rows for, since a
    task's pairs are counted in its memory. ``items`` is read several times.
    """
    tasks = 1 + items.count() // ROWS_PER_TASK
    singles = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).select(F.col("item").alias("__fi"))
    kept = items.join(singles, items["item"] == singles["__fi"], "left_semi").repartition(tasks, "basket")
    a = kept.select("basket", F.col("item").alias("a"))
    b = kept.select(F.col("basket").alias("__b"), F.col("item").alias("b"))
    pairs = a.join(b, (a["basket"] == b["__b"]) & (a["a"] < b["b"]), "inner")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_count)


def min_count_for(support: float, n_baskets: int) -> int:
    """``ceil(support × n)`` computed without binary rounding surprises."""
    return max(1, math.ceil(round(support * n_baskets, 9)))
