"""Jobs that apply one Column rule to a whole feed.

They make each rule visible on real data: the raw value beside what the
rule makes of it, for every feed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake import sqltext as Q
from orderlake.functions.measures import line_extended_price
from orderlake.functions.rules import NOT_AVAILABLE, classify_by_rules, fill_missing
from orderlake.functions.typing import blank_to_null, completeness_score, parse_date
from orderlake.plans.store import typed_detail, typed_products
from orderlake.sources.feeds import read_feeds

_TEXT = [c.name for c in S.PRODUCT_COLUMNS if c.kind == S.TEXT]


def blank_text_columns(product_feed: DataFrame) -> DataFrame:
    """The eight product text columns with blanks turned into NULL."""
    return product_feed.select("ProductID", *[blank_to_null(c).alias(c) for c in _TEXT])


BLANK_TEXT_COLUMNS_SQL = f"SELECT ProductID, {', '.join(f'{Q.blank_to_null(c)} AS {c}' for c in _TEXT)} FROM product_feed"


def parsed_order_dates(header_feed: DataFrame) -> DataFrame:
    """Order and ship date text beside the dates they parse to."""
    return header_feed.select(
        "SalesOrderID",
        F.col("OrderDate").alias("OrderDateText"),
        parse_date("OrderDate").alias("OrderDate"),
        F.col("ShipDate").alias("ShipDateText"),
        parse_date("ShipDate").alias("ShipDate"),
    )


PARSED_ORDER_DATES_SQL = (
    f"SELECT SalesOrderID, OrderDate AS OrderDateText, {Q.parse_date('OrderDate')} AS OrderDate, "
    f"ShipDate AS ShipDateText, {Q.parse_date('ShipDate')} AS ShipDate FROM order_header_feed"
)


def filled_colors(product_feed: DataFrame) -> DataFrame:
    """Each product row's color with NULL or blank shown as ``N/A``."""
    return product_feed.select("ProductID", F.col("Color").alias("ColorText"), fill_missing("Color", NOT_AVAILABLE).alias("Color"))


FILLED_COLORS_SQL = "SELECT ProductID, Color AS ColorText, CASE WHEN Color IS NULL OR trim(Color, ' ') = '' THEN 'N/A' ELSE Color END AS Color FROM product_feed"


def derived_categories(product_feed: DataFrame) -> DataFrame:
    """The category the subcategory rules give each product row, or NULL."""
    sub = blank_to_null("ProductSubCategoryName")
    return product_feed.select("ProductID", sub.alias("ProductSubCategoryName"), classify_by_rules(sub).alias("DerivedCategory"))


def product_completeness(product_feed: DataFrame) -> DataFrame:
    """Completeness score of every typed product row."""
    typed = typed_products(product_feed, (S.FILE_ID,))
    return typed.select("ProductID", S.FILE_ID, completeness_score(S.PRODUCT_ATTRIBUTES).alias("completeness"))


_SCORE_SQL = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in S.PRODUCT_ATTRIBUTES)
PRODUCT_COMPLETENESS_SQL = f"SELECT ProductID, file_id, CAST({_SCORE_SQL} AS INTEGER) AS completeness FROM ({Q.typed_select(S.PRODUCT_COLUMNS, 'product_feed', ('file_id',))})"


def line_prices(detail_feed: DataFrame) -> DataFrame:
    """Typed order lines with their extended price."""
    typed = typed_detail(detail_feed)
    return typed.withColumn("TotalLineExtendedPrice", line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount"))


LINE_PRICES_SQL = (
    f"SELECT *, {Q.extended_price('OrderQty', 'UnitPrice', 'UnitPriceDiscount')} AS TotalLineExtendedPrice FROM ({Q.STORE_DETAIL})"
)


def run_blank_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return blank_text_columns(read_feeds(spark, source_dir).products)


def run_typed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_products(read_feeds(spark, source_dir).products)


def run_parsed_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_order_dates(read_feeds(spark, source_dir).header)


def run_filled_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    return filled_colors(read_feeds(spark, source_dir).products)


def run_derived_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return derived_categories(read_feeds(spark, source_dir).products)


def run_product_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_completeness(read_feeds(spark, source_dir).products)


def run_line_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_prices(read_feeds(spark, source_dir).detail)
