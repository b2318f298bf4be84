"""Current state of orders: later loads replace earlier rows.

The merged tables key on SalesOrderID and SalesOrderDetailID. The choice of
row per key is a total order (load time, file, then every typed value), so
reruns and any partitioning give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.operators.dedupe import keep_first_per_key
from orderlake.plans.publish import header_with_lead_time, priced_lines
from orderlake.plans.store import typed_detail, typed_header
from orderlake.sources.feeds import read_feeds
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.tables import TableStore

LANDING = (S.FILE_ID, S.LOADED_AT)


def _latest_per_key(typed: DataFrame, key: str, columns) -> DataFrame:
    order = [F.col(S.LOADED_AT).desc_nulls_last(), F.col(S.FILE_ID).desc_nulls_last()]
    order += [F.col(c.name).desc_nulls_last() for c in columns if c.name != key]
    return keep_first_per_key(typed.where(F.col(key).isNotNull()), [key], order)


def current_order_headers(header_feed: DataFrame) -> DataFrame:
    """One current typed row per SalesOrderID, with its file and load time."""
    return _latest_per_key(typed_header(header_feed, LANDING), "SalesOrderID", S.HEADER_COLUMNS)


def current_order_lines(detail_feed: DataFrame) -> DataFrame:
    """One current typed row per SalesOrderDetailID, with its file and load time."""
    return _latest_per_key(typed_detail(detail_feed, LANDING), "SalesOrderDetailID", S.DETAIL_COLUMNS)


SALES_LINE_COLUMNS = (
    "SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount",
    "OrderDate", "ShipDate", "OnlineOrderFlag", "CustomerID", "SalesPersonID", "TotalOrderFreight",
    "LeadTimeInBusinessDays", "TotalLineExtendedPrice", "OrderYear", "Color", "ProductCategoryName",
)


def sales_lines(current_lines: DataFrame, current_headers: DataFrame, publish_product: DataFrame | None) -> DataFrame:
    """Current lines with a current header, priced, timed and enriched.

    Lines whose order has no current header are excluded. Color and category
    come from the published product; unknown products give NULL. Without
    ``publish_product`` the two product columns are left out.
    """
    h = header_with_lead_time(current_headers, keep_account=False).withColumnRenamed("SalesOrderID", "__order")
    lines = priced_lines(current_lines.drop(*LANDING))
    out = lines.join(h, lines["SalesOrderID"] == h["__order"], "inner").drop("__order")
    out = out.withColumn("OrderYear", F.year("OrderDate").cast("int"))
    if publish_product is None:
        return out.select(*SALES_LINE_COLUMNS[:-2])
    p = publish_product.select(F.col("ProductID").alias("__pid"), "Color", "ProductCategoryName")
    out = out.join(p, out["ProductID"] == p["__pid"], "left")
    return out.select(*SALES_LINE_COLUMNS)


def merge_latest(table: KeyedTable, rows: DataFrame, columns) -> None:
    """Fold typed rows into a current-state table; only buckets with one of their keys are rewritten.

    Stored and arriving rows compete under the same latest-load rule, so a
    repeated or late merge changes nothing that it should not.
    """
    rows = rows.where(F.col(table.key).isNotNull())
    table.update(rows.select(table.key), lambda old: _latest_per_key(rows if old is None else old.unionByName(rows), table.key, columns))


def _merged(spark: SparkSession, source_dir: str, target: TableStore | None, name: str, rows: DataFrame, key: str, columns) -> DataFrame:
    table = KeyedTable(target or TableStore.for_source(spark, source_dir), name, key)
    merge_latest(table, rows, columns)
    merged = table.read()
    return rows.limit(0) if merged is None else merged


def run_current_order_headers(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Upsert the header feed into ``store_current_order_headers`` and return it."""
    incoming = typed_header(read_feeds(spark, source_dir).header, LANDING)
    return _merged(spark, source_dir, target, "store_current_order_headers", incoming, "SalesOrderID", S.HEADER_COLUMNS)


def run_current_order_lines(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Upsert the line feed into ``store_current_order_lines`` and return it."""
    incoming = typed_detail(read_feeds(spark, source_dir).detail, LANDING)
    return _merged(spark, source_dir, target, "store_current_order_lines", incoming, "SalesOrderDetailID", S.DETAIL_COLUMNS)
