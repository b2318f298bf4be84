"""Lazy wiring of every stage over one set of feeds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import current, publish, store
from orderlake.sources.feeds import Feeds, read_feeds


class SalesModel:
    """Each property is a lazy DataFrame built from the feeds.

    Nothing runs until an action; Catalyst prunes every feed scan to the
    columns the requested output needs.
    """

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "SalesModel":
        return cls(read_feeds(spark, source_dir))

    @cached_property
    def store_products(self) -> DataFrame:
        return store.store_products(self.feeds.products)

    @cached_property
    def store_sales_order_header(self) -> DataFrame:
        return store.store_sales_order_header(self.feeds.header)

    @cached_property
    def store_sales_order_detail(self) -> DataFrame:
        return store.store_sales_order_detail(self.feeds.detail)

    @cached_property
    def publish_product(self) -> DataFrame:
        return publish.publish_product(self.store_products)

    @cached_property
    def publish_orders(self) -> DataFrame:
        return publish.publish_orders(self.store_sales_order_detail, self.store_sales_order_header)

    @cached_property
    def current_order_headers(self) -> DataFrame:
        return current.current_order_headers(self.feeds.header)

    @cached_property
    def current_order_lines(self) -> DataFrame:
        return current.current_order_lines(self.feeds.detail)

    @cached_property
    def sales_lines_current(self) -> DataFrame:
        return current.sales_lines(self.current_order_lines, self.current_order_headers, self.publish_product)
