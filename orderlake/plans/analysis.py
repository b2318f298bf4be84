"""The two business answers: top color per year, lead time per category.

Both aggregate order lines by ProductID first and join the product
dimension to those partial sums, so the join sees at most one row per
(year, product) instead of one per line, and the hot product's lines are
combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.operators.ranking import top_per_group
from orderlake.plans.model import SalesModel
from orderlake.sources.tables import TableStore

REVENUE = "decimal(28,4)"


def top_color_by_year(publish_orders: DataFrame, publish_product: DataFrame) -> DataFrame:
    """For each order year (NULL included) the color with the highest revenue.

    Revenue excludes freight and skips NULL prices. NULL revenue ranks last;
    ties go to the color first in ascending order, NULL first. Lines whose
    product is unknown count under a NULL color.
    """
    by_product = publish_orders.groupBy(F.year("OrderDate").alias("OrderYear"), "ProductID").agg(
        F.sum("TotalLineExtendedPrice").alias("rev")
    )
    colors = publish_product.select(F.col("ProductID").alias("__pid"), "Color")
    with_color = by_product.join(colors, by_product["ProductID"] == colors["__pid"], "left")
    by_color = with_color.groupBy("OrderYear", "Color").agg(F.sum("rev").cast(REVENUE).alias("Revenue"))
    top = top_per_group(by_color, ["OrderYear"], [F.col("Revenue").desc_nulls_last(), F.col("Color").asc_nulls_first()])
    return top.select(F.col("OrderYear").cast("int"), "Color", "Revenue")


def avg_leadtime_by_category(publish_orders: DataFrame, publish_product: DataFrame) -> DataFrame:
    """Mean line lead time per product category, weighted by line.

    Zeros count, NULL lead times are skipped, and lines of unknown products
    or products without a category form the NULL group.
    """
    by_product = publish_orders.groupBy("ProductID").agg(
        F.sum("LeadTimeInBusinessDays").alias("s"), F.count("LeadTimeInBusinessDays").alias("n")
    )
    cats = publish_product.select(F.col("ProductID").alias("__pid"), "ProductCategoryName")
    joined = by_product.join(cats, by_product["ProductID"] == cats["__pid"], "left")
    return joined.groupBy("ProductCategoryName").agg(
        F.try_divide(F.sum("s").cast("double"), F.sum("n")).alias("AvgLeadTimeInBusinessDays")
    )


def run_top_color_by_year(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compute and replace ``analysis_top_color_by_year``; return the table."""
    m = SalesModel.from_dir(spark, source_dir)
    out = top_color_by_year(m.publish_orders, m.publish_product)
    return _replace(store or TableStore.for_source(spark, source_dir), S.TOP_COLOR, out)


def run_avg_leadtime_by_category(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compute and replace ``analysis_avg_leadtime_by_category``; return the table."""
    m = SalesModel.from_dir(spark, source_dir)
    out = avg_leadtime_by_category(m.publish_orders, m.publish_product)
    return _replace(store or TableStore.for_source(spark, source_dir), S.AVG_LEADTIME, out)


def top_color_by_year_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top color per year without writing any table."""
    m = SalesModel.from_dir(spark, source_dir)
    return top_color_by_year(m.publish_orders, m.publish_product)


def _replace(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.write(name, df)
    return store.read(name)
