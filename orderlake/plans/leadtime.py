"""Lead-time views of current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.functions.measures import business_days_between, calendar_days_between
from orderlake.plans.model import SalesModel


def order_lead_time(current_headers: DataFrame) -> DataFrame:
    """Business-day and calendar-day lead time of every current order."""
    return current_headers.select(
        "SalesOrderID",
        "OrderDate",
        "ShipDate",
        business_days_between("OrderDate", "ShipDate").alias("LeadTimeInBusinessDays"),
        calendar_days_between("OrderDate", "ShipDate").alias("calendar_days"),
    )


ORDER_LEAD_TIME_SQL = (
    f"SELECT SalesOrderID, OrderDate, ShipDate, {Q.business_days('OrderDate', 'ShipDate')} AS LeadTimeInBusinessDays, "
    f"CAST(date_diff('day', OrderDate, ShipDate) AS INTEGER) AS calendar_days FROM ({Q.CURRENT_HEADERS})"
)


def leadtime_by_category_order_weighted(lines: DataFrame) -> DataFrame:
    """Mean order lead time per category, each (order, category) pair once."""
    pairs = lines.groupBy("SalesOrderID", "ProductCategoryName").agg(F.max("LeadTimeInBusinessDays").alias("lead"))
    return pairs.groupBy("ProductCategoryName").agg(
        F.avg("lead").cast("double").alias("avg_lead_time"), F.count(F.lit(1)).alias("n_orders")
    )


LEADTIME_BY_CATEGORY_ORDER_WEIGHTED_SQL = (
    f"WITH l AS ({Q.SALES_LINES_CURRENT}), p AS (SELECT SalesOrderID, ProductCategoryName, max(LeadTimeInBusinessDays) AS lead "
    "FROM l GROUP BY 1, 2) SELECT ProductCategoryName, CAST(avg(lead) AS DOUBLE) AS avg_lead_time, count(*) AS n_orders FROM p GROUP BY 1"
)


def leadtime_sla_by_month(lead_times: DataFrame, threshold: int = 5) -> DataFrame:
    """Per order month: orders, orders slower than ``threshold`` days, share, max."""
    lead = F.col("LeadTimeInBusinessDays")
    return (
        lead_times.where(lead.isNotNull())
        .groupBy(F.year("OrderDate").cast("int").alias("OrderYear"), F.month("OrderDate").cast("int").alias("OrderMonth"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count(F.when(lead > threshold, 1)).alias("n_late"), F.max(lead).alias("max_lead_time"))
        .select("OrderYear", "OrderMonth", "n_orders", "n_late", (F.col("n_late") / F.col("n_orders")).cast("double").alias("late_share"), "max_lead_time")
    )


LEADTIME_SLA_BY_MONTH_SQL = (
    f"WITH t AS ({ORDER_LEAD_TIME_SQL}) SELECT CAST(year(OrderDate) AS INTEGER) AS OrderYear, CAST(month(OrderDate) AS INTEGER) AS OrderMonth, "
    "count(*) AS n_orders, count(*) FILTER (WHERE LeadTimeInBusinessDays > 5) AS n_late, "
    "CAST(count(*) FILTER (WHERE LeadTimeInBusinessDays > 5) AS DOUBLE) / count(*) AS late_share, max(LeadTimeInBusinessDays) AS max_lead_time "
    "FROM t WHERE LeadTimeInBusinessDays IS NOT NULL GROUP BY 1, 2"
)


def run_order_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lead_time(SalesModel.from_dir(spark, source_dir).current_order_headers)


def run_leadtime_by_category_order_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    return leadtime_by_category_order_weighted(SalesModel.from_dir(spark, source_dir).sales_lines_current)


def run_leadtime_sla_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return leadtime_sla_by_month(order_lead_time(SalesModel.from_dir(spark, source_dir).current_order_headers))
