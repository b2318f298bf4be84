"""Keep one whole row per key, chosen by an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.typing import completeness_score


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form one group.

    ``row_number() == 1`` over the key window lets Catalyst insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards only
    its best row per key and a hot key cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__keep_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedupe_most_complete(
    df: DataFrame,
    key: str,
    score_columns: Sequence[str],
    tie_breaks: Sequence[str],
) -> DataFrame:
    """One whole row per ``key``: the most complete, then ordered tie-breaks.

    The score counts non-NULL values among ``score_columns``. Ties go to the
    highest ``tie_breaks`` values, NULLs last, and then to the highest values
    of every other column in order, so the choice never depends on row order
    or partitioning. Fields of different rows are never merged.
    """
    rest = [c for c in df.columns if c != key and c not in tie_breaks]
    order = [completeness_score(score_columns).desc()]
    order += [F.col(c).desc_nulls_last() for c in tie_breaks]
    order += [F.col(c).desc_nulls_last() for c in rest]
    return keep_first_per_key(df, [key], order)
