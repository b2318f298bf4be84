"""Top-k and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``.

    NULL group values form their own group. With ``rank_col`` the position
    1..k is kept as an int column of that name.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "__top_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank", dense: bool = True) -> DataFrame:
    """Add a (dense) rank within each group; equal order values share a rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w).cast("int"))
