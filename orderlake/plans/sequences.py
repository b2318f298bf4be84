"""Product subcategories that customers buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.store import store_products, typed_header
from orderlake.sources.tables import pinned

LEAST_PERCENT = 5
SEQUENCES = "sequence array<string>, n_customers bigint, support double"


def purchase_sequences(purchases: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Sequences of two or more subcategories that at least ``percent`` % of customers follow.

    Takes (CustomerID, OrderDate, ProductSubCategoryName). Members are bought on
    different, rising dates, with anything in between; they may repeat. A
    customer is one row for the search: each date with its distinct
    subcategories, however many lines stand behind them.
    """
    known = purchases.where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL AND ProductSubCategoryName IS NOT NULL")
    by_date = known.groupBy("CustomerID", "OrderDate").agg(F.collect_set("ProductSubCategoryName").alias("bought"))
    dates = F.sort_array(F.collect_list(F.struct("OrderDate", "bought")))
    customers = pinned(by_date.groupBy("CustomerID").agg(F.transform(dates, lambda d: d["bought"]).alias("sequence")).select("sequence"))
    total = customers.count()
    if not total:
        return purchases.sparkSession.createDataFrame([], SEQUENCES)
    least = max(1, -(-total * percent // 100))
    # Half a customer less keeps rounding from raising the limit.
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(customers)
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda bought: F.size(bought) == 1)
    return found.where(single & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("n_customers"), (F.col("freq") / F.lit(total)).alias("support")
    )


def run_purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent sequences over the order exports."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    orders = typed_header(read("export_order_headers")).select("SalesOrderID", "CustomerID", "OrderDate")
    products = store_products(read("export_products")).select("ProductID", "ProductSubCategoryName")
    lines = read("export_order_lines").select("SalesOrderID", "ProductID").distinct()
    return purchase_sequences(lines.join(products, "ProductID").join(orders, "SalesOrderID"))
