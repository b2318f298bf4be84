"""Publish layer: the enriched product dimension and the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.measures import business_days_between, line_extended_price
from orderlake.functions.rules import NOT_AVAILABLE, classify_by_rules, fill_missing
from orderlake.functions.typing import blank_to_null

ORDER_HEADER_ATTRIBUTES = ("OrderDate", "ShipDate", "OnlineOrderFlag", "AccountNumber", "CustomerID", "SalesPersonID")
DETAIL_ATTRIBUTES = ("SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount")


def derived_category(category: str = "ProductCategoryName", subcategory: str = "ProductSubCategoryName"):
    """The given category unless missing, else the one the rules derive."""
    return F.coalesce(blank_to_null(category), classify_by_rules(subcategory))


def publish_product(store_products: DataFrame) -> DataFrame:
    """Products with missing colors as ``N/A`` and missing categories derived.

    An existing category is never overwritten; only NULL or all-space
    categories are derived from the subcategory.
    """
    return store_products.withColumns(
        {
            "Color": fill_missing("Color", NOT_AVAILABLE),
            "ProductCategoryName": derived_category(),
        }
    )


def header_with_lead_time(store_header: DataFrame, keep_account: bool = True) -> DataFrame:
    """Order headers with their business-day lead time, computed once per order.

    Lead time depends only on the header, so it is derived before the join
    rather than once per order line.
    """
    attrs = [c for c in ORDER_HEADER_ATTRIBUTES if keep_account or c != "AccountNumber"]
    return store_header.select(
        "SalesOrderID",
        *attrs,
        F.col("Freight").alias("TotalOrderFreight"),
        business_days_between("OrderDate", "ShipDate").alias("LeadTimeInBusinessDays"),
    )


def priced_lines(store_detail: DataFrame) -> DataFrame:
    """Order lines with ``TotalLineExtendedPrice``."""
    return store_detail.withColumn(
        "TotalLineExtendedPrice", line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount")
    )


def publish_orders(store_detail: DataFrame, store_header: DataFrame) -> DataFrame:
    """Lines joined to their headers (inner, equal non-NULL SalesOrderID).

    Repeated header rows multiply their lines; lines without a header and
    headers without lines drop out. Freight is repeated on every line as
    ``TotalOrderFreight``.
    """
    h = header_with_lead_time(store_header).withColumnRenamed("SalesOrderID", "__order")
    lines = priced_lines(store_detail)
    joined = lines.join(h, lines["SalesOrderID"] == h["__order"], "inner")
    return joined.select(
        *DETAIL_ATTRIBUTES,
        *ORDER_HEADER_ATTRIBUTES,
        "TotalOrderFreight",
        "LeadTimeInBusinessDays",
        "TotalLineExtendedPrice",
    )
