"""Bounded-memory frequency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries(df: DataFrame, item: str, weight: str, k: int = 2000) -> DataFrame:
    """Mergeable Misra–Gries summary: (item, est) with est ≤ true ≤ est + W/(k+1).

    Each partition keeps at most ``k`` weighted counters in one pass; the
    per-partition summaries are merged by a grouped sum, whose total
    undercount is at most the total weight W divided by k + 1.
    """

    def summarize(batches):
        # Defined inside so it ships by value to the Python workers.
        import pandas as pd

        counters: dict = {}
        for pdf in batches:
            sums = pdf.groupby("item", sort=False)["w"].sum()
            for key, w in sums.items():
                counters[key] = counters.get(key, 0) + int(w)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        yield pd.DataFrame({"item": list(counters.keys()), "est": list(counters.values())}, columns=["item", "est"]).astype({"item": "int64", "est": "int64"})

    rows = df.select(F.col(item).cast("bigint").alias("item"), F.col(weight).cast("bigint").alias("w"))
    return rows.mapInPandas(summarize, "item bigint, est bigint").groupBy("item").agg(F.sum("est").alias("est"))
