"""Days on which a category's revenue was far from its recent level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.plans.model import SalesModel

REVENUE = "decimal(28,4)"
HISTORY_DAYS = 56
LEAST_SPREADS = 10


def _median(values: Column, size: int) -> Column:
    """The exact median of an array of ``size`` decimals: for an even size the mean of the middle two."""
    ordered = F.sort_array(values)
    return ((F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))).cast("decimal(36,4)") * F.lit("0.5").cast("decimal(1,1)")).cast("decimal(38,5)")


def unusual_revenue_days(lines: DataFrame, days: int = HISTORY_DAYS, spreads: int = LEAST_SPREADS) -> DataFrame:
    """Days whose revenue differs from the median of the ``days`` before by more than ``spreads`` median deviations.

    Every category has a value for each calendar day from the first to the last
    order, 0 where it sold nothing; a day is judged once it has a full history.
    Lines are summed per category and day first, so windows run over days.
    """
    dated = lines.where("OrderDate IS NOT NULL")
    sums = dated.groupBy("ProductCategoryName", "OrderDate").agg(F.sum("TotalLineExtendedPrice").alias("revenue"))
    span = dated.agg(F.min("OrderDate").alias("a"), F.max("OrderDate").alias("b"))
    one = F.lit(0).cast(REVENUE)
    calendar = sums.select("ProductCategoryName").distinct().join(F.broadcast(span)).select("ProductCategoryName", F.explode(F.sequence("a", "b")).alias("OrderDate"), one.alias("revenue"))
    every = sums.unionByName(calendar).groupBy("ProductCategoryName", "OrderDate").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))

    before = Window.partitionBy("ProductCategoryName").orderBy("OrderDate").rowsBetween(-days, -1)
    judged = every.withColumn("past", F.collect_list("revenue").over(before)).where(F.size("past") == days)
    # As a lambda's argument each median is computed once, not once for every value it is compared with.
    away = lambda median: F.transform("past", lambda x: F.abs(x - median).cast("decimal(33,5)"))
    level = F.transform(F.array(_median(F.col("past"), days)), lambda median: F.struct(median.alias("expected"), _median(away(median), days).alias("spread")))
    judged = judged.select("ProductCategoryName", "OrderDate", "revenue", F.inline(level))
    far = (F.col("spread") > 0) & (F.abs(F.col("revenue") - F.col("expected")) > F.col("spread") * spreads)
    return judged.where(far).select("ProductCategoryName", "OrderDate", "revenue", F.col("expected").cast("double").alias("expected"), F.col("spread").cast("double").alias("spread"))


_PAST = "PARTITION BY ProductCategoryName ORDER BY OrderDate ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING"
UNUSUAL_REVENUE_DAYS_SQL = (
    f"WITH l AS (SELECT * FROM ({Q.SALES_LINES_CURRENT}) WHERE OrderDate IS NOT NULL), "
    "d AS (SELECT CAST(unnest(generate_series((SELECT min(OrderDate) FROM l), (SELECT max(OrderDate) FROM l), INTERVAL 1 DAY)) AS DATE) AS OrderDate), "
    "s AS (SELECT ProductCategoryName, OrderDate, sum(TotalLineExtendedPrice) AS revenue FROM l GROUP BY ALL), "
    "e AS (SELECT c.ProductCategoryName, d.OrderDate, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,4)) AS revenue FROM (SELECT DISTINCT ProductCategoryName FROM l) c CROSS JOIN d "
    "LEFT JOIN s ON s.OrderDate = d.OrderDate AND s.ProductCategoryName IS NOT DISTINCT FROM c.ProductCategoryName), "
    f"w AS (SELECT *, list(CAST(revenue AS DOUBLE)) OVER ({_PAST}) AS past FROM e), "
    "m AS (SELECT *, list_aggregate(past, 'median') AS expected FROM w WHERE len(past) = 56), "
    "f AS (SELECT *, list_aggregate(list_transform(past, lambda x: abs(x - expected)), 'median') AS spread FROM m) "
    "SELECT ProductCategoryName, OrderDate, revenue, expected, spread FROM f WHERE spread > 0 AND abs(CAST(revenue AS DOUBLE) - expected) > 10 * spread"
)


def run_unusual_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_revenue_days(SalesModel.from_dir(spark, source_dir).sales_lines_current)
