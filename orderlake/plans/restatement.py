"""Revenue as it was known when a month closed, beside what is known today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake import sqltext as Q
from orderlake.operators.dedupe import keep_first_per_key
from orderlake.plans.current import LANDING
from orderlake.plans.publish import priced_lines
from orderlake.plans.store import typed_detail, typed_header
from orderlake.sources.feeds import read_feeds

REVENUE = "decimal(28,4)"


def versions_by_load(typed: DataFrame, key: str, columns) -> DataFrame:
    """Each key's successive versions with ``replaced_at``, the load time of the next one (NULL: still valid).

    Of rows loaded at the same time only the one that the latest-load rule
    prefers was ever valid.
    """
    order = [F.col(S.FILE_ID).desc_nulls_last(), *[F.col(c.name).desc_nulls_last() for c in columns if c.name != key]]
    versions = keep_first_per_key(typed.where(F.col(key).isNotNull()), [key, S.LOADED_AT], order)
    return versions.withColumn("replaced_at", F.lead(S.LOADED_AT).over(Window.partitionBy(key).orderBy(S.LOADED_AT)))


def revenue_restatement_by_month(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and revenue of each order month at its close and today, and the difference.

    Takes typed header and line rows with their load times. A header version
    names one month, whose close lies at one moment; it counts in the closed
    view if it was valid then, with the line versions valid at that same
    moment. So one join of versions answers every month.
    """
    month = F.trunc("OrderDate", "month")
    close = F.timestamp_seconds(F.unix_date(F.add_months(month, 1)).cast("bigint") * 86400)
    at_close = lambda alias: (F.col(f"{alias}.{S.LOADED_AT}") < F.col("h.close")) & (F.col(f"{alias}.replaced_at").isNull() | (F.col(f"{alias}.replaced_at") >= F.col("h.close")))
    today = F.col("h.replaced_at").isNull() & F.col("l.replaced_at").isNull()

    h = versions_by_load(headers, "SalesOrderID", S.HEADER_COLUMNS).where("OrderDate IS NOT NULL")
    h = h.select("SalesOrderID", S.LOADED_AT, "replaced_at", month.alias("order_month"), close.alias("close"))
    l = priced_lines(versions_by_load(lines, "SalesOrderDetailID", S.DETAIL_COLUMNS)).select("SalesOrderID", S.LOADED_AT, "replaced_at", "TotalLineExtendedPrice")
    closed = at_close("h") & at_close("l")
    pairs = h.alias("h").join(l.alias("l"), F.col("h.SalesOrderID") == F.col("l.SalesOrderID")).select(
        "order_month", F.coalesce(closed, F.lit(False)).alias("closed"), today.alias("today"), "TotalLineExtendedPrice"
    )
    count = lambda view: F.count(F.when(F.col(view), 1))
    total = lambda view: F.coalesce(F.sum(F.when(F.col(view), F.col("TotalLineExtendedPrice"))), F.lit(0)).cast(REVENUE)
    sums = pairs.where("closed OR today").groupBy("order_month").agg(
        count("closed").alias("closed_lines"), count("today").alias("current_lines"), total("closed").alias("closed_revenue"), total("today").alias("current_revenue")
    )
    return sums.withColumn("restatement", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(29,4)"))


def _as_of(columns, feed: str, key: str) -> str:
    """Each month's view of a feed: the latest rows among those loaded before the month closed."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", "file_id", *[c.name for c in columns if c.name != key]])
    typed = Q.typed_select(columns, feed, ("file_id", "loaded_at"))
    return (
        f"SELECT * FROM (SELECT m.month, t.*, row_number() OVER (PARTITION BY m.month, {key} ORDER BY {order}) AS rn FROM months m JOIN ({typed}) t "
        f"ON t.loaded_at < m.month + INTERVAL 1 MONTH WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


REVENUE_RESTATEMENT_BY_MONTH_SQL = (
    f"WITH months AS (SELECT DISTINCT date_trunc('month', OrderDate) AS month FROM ({Q.STORE_HEADER}) WHERE OrderDate IS NOT NULL), "
    f"h AS ({_as_of(S.HEADER_COLUMNS, 'order_header_feed', 'SalesOrderID')}), l AS ({_as_of(S.DETAIL_COLUMNS, 'order_detail_feed', 'SalesOrderDetailID')}), "
    f"c AS (SELECT h.month, count(*) AS n, sum({Q.extended_price('OrderQty', 'UnitPrice', 'UnitPriceDiscount')}) AS revenue FROM h JOIN l "
    "ON h.month = l.month AND h.SalesOrderID = l.SalesOrderID WHERE date_trunc('month', h.OrderDate) = h.month GROUP BY 1), "
    f"t AS (SELECT date_trunc('month', OrderDate) AS month, count(*) AS n, sum(TotalLineExtendedPrice) AS revenue FROM ({Q.SALES_LINES_CURRENT}) WHERE OrderDate IS NOT NULL GROUP BY 1) "
    "SELECT CAST(coalesce(c.month, t.month) AS DATE) AS order_month, coalesce(c.n, 0) AS closed_lines, coalesce(t.n, 0) AS current_lines, "
    "CAST(coalesce(c.revenue, 0) AS DECIMAL(28,4)) AS closed_revenue, CAST(coalesce(t.revenue, 0) AS DECIMAL(28,4)) AS current_revenue, "
    "CAST(coalesce(t.revenue, 0) - coalesce(c.revenue, 0) AS DECIMAL(29,4)) AS restatement FROM c FULL JOIN t ON c.month = t.month"
)


def run_revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = read_feeds(spark, source_dir)
    return revenue_restatement_by_month(typed_header(feeds.header, LANDING), typed_detail(feeds.detail, LANDING))
