"""Store layer: typed copies of the three feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.functions.typing import typed_column
from orderlake.operators.dedupe import dedupe_most_complete

# Tie-breaks after the completeness score, each descending with NULLs last.
PRODUCT_TIE_BREAKS = ("ProductCategoryName", "ProductSubCategoryName", "ProductNumber")


def typed_projection(feed: DataFrame, columns: Sequence[S.Column], keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per feed row: the listed columns in order, then ``keep``.

    Extra landed columns are dropped. A column missing from the feed's
    schema is typed from NULL.
    """
    present = set(feed.columns)
    exprs = []
    for c in columns:
        if c.name in present:
            exprs.append(typed_column(c.name, c.kind).alias(c.name))
        else:
            exprs.append(F.lit(None).cast(_null_type(c.kind)).alias(c.name))
    return feed.select(*exprs, *[F.col(k) for k in keep])


def _null_type(kind: str) -> str:
    return {S.ID: "bigint", S.TEXT: "string", S.INT: "int", S.DECIMAL: "decimal(18,4)", S.BOOL: "boolean", S.DATE: "date"}[kind]


def typed_products(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return typed_projection(feed, S.PRODUCT_COLUMNS, keep)


def typed_header(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return typed_projection(feed, S.HEADER_COLUMNS, keep)


def typed_detail(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return typed_projection(feed, S.DETAIL_COLUMNS, keep)


def store_products(product_feed: DataFrame) -> DataFrame:
    """Typed products, one most complete whole row per ProductID."""
    return dedupe_most_complete(typed_products(product_feed), "ProductID", S.PRODUCT_ATTRIBUTES, PRODUCT_TIE_BREAKS)


def store_sales_order_header(header_feed: DataFrame) -> DataFrame:
    """Typed order headers, one per feed row, repeats kept."""
    return typed_header(header_feed)


def store_sales_order_detail(detail_feed: DataFrame) -> DataFrame:
    """Typed order lines, one per feed row, repeats kept."""
    return typed_detail(detail_feed)


def run_store_products(spark, source_dir: str):
    """Typed, de-duplicated products from the products feed under ``source_dir``."""
    from orderlake.sources.feeds import read_feeds

    return store_products(read_feeds(spark, source_dir).products)


def run_store_sales_order_header(spark, source_dir: str):
    from orderlake.sources.feeds import read_feeds

    return store_sales_order_header(read_feeds(spark, source_dir).header)


def run_store_sales_order_detail(spark, source_dir: str):
    from orderlake.sources.feeds import read_feeds

    return store_sales_order_detail(read_feeds(spark, source_dir).detail)
