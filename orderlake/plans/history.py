"""Dated product history and revenue by the color a product had when ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.functions.rules import NOT_AVAILABLE, fill_missing
from orderlake.operators.dedupe import dedupe_most_complete
from orderlake.plans.model import SalesModel
from orderlake.plans.store import PRODUCT_TIE_BREAKS, typed_products
from orderlake.sources.tables import TableStore, pinned

HISTORY = "store_product_history"
MERGED_FILES = "store_product_history_files"
_ATTRS = list(S.PRODUCT_ATTRIBUTES)
_NAMES = [c.name for c in S.PRODUCT_COLUMNS]


def product_versions_per_file(product_feed: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """One chosen typed row per (file, product), with the file's time.

    A file's time is the earliest ``loaded_at`` of its rows. The row is
    chosen within the file by the store rule for products. With ``products``
    only those ProductIDs are returned.
    """
    rows = product_feed.where(F.col("ProductID").isNotNull())
    typed = typed_products(rows if products is None else rows.join(products, "ProductID", "left_semi"), (S.FILE_ID,))
    file_time = product_feed.groupBy(F.col(S.FILE_ID).alias("__f")).agg(F.min(S.LOADED_AT).alias("file_time"))
    keyed = typed.withColumn("__key", F.concat_ws("#", F.col("ProductID").cast("string"), F.col(S.FILE_ID).cast("string")))
    chosen = dedupe_most_complete(keyed.drop(S.FILE_ID), "__key", _ATTRS, PRODUCT_TIE_BREAKS)
    chosen = chosen.withColumn(S.FILE_ID, F.split("__key", "#")[1].cast("bigint")).drop("__key")
    return chosen.join(file_time, chosen[S.FILE_ID] == file_time["__f"]).drop("__f")


def product_history(product_feed: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """SCD type 2 history: a new version whenever any attribute changes.

    Consecutive files whose chosen rows are equal in all fourteen typed
    attributes (NULL equal to NULL) form one version. Each product's
    history is only as long as the number of files that carried it. With
    ``products`` only the history of those ProductIDs is returned.
    """
    per_file = product_versions_per_file(product_feed, products)
    sig = F.to_json(F.struct(*[F.col(c) for c in _ATTRS]))
    w = Window.partitionBy("ProductID").orderBy("file_time", S.FILE_ID)
    marked = per_file.withColumn("__sig", sig).withColumn("__new", F.coalesce(F.lag("__sig").over(w) != F.col("__sig"), F.lit(True)))
    starts = marked.where("__new")
    w2 = Window.partitionBy("ProductID").orderBy("file_time", S.FILE_ID)
    out = starts.withColumn("valid_to", F.lead("file_time").over(w2))
    return out.select(
        *_NAMES,
        F.col("file_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def revenue_by_color_as_of_order(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per (year, color) using the product's color at the order date.

    An as-of join: lines equi-join their product's versions and keep the one
    whose interval holds the order's midnight (UTC); orders before the first
    version use the earliest, undated orders use the current one. Lines are
    summed per product and day first, so a product on many lines brings at
    most one row per day to the join.
    """
    first = Window.partitionBy("ProductID").orderBy("valid_from")
    v = history.select(
        F.col("ProductID").alias("__pid"), "Color", "valid_from", "valid_to", "is_current", (F.row_number().over(first) == 1).alias("__first")
    )
    l = (
        lines.groupBy("ProductID", "OrderDate", "OrderYear")
        .agg(F.sum("TotalLineExtendedPrice").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
        .withColumn("__at", F.timestamp_seconds(F.unix_date("OrderDate").cast("bigint") * 86400))
    )
    j = l.join(v, l["ProductID"] == v["__pid"], "left")
    in_range = (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    before_all = F.col("__first") & (F.col("__at") < F.col("valid_from"))
    undated = F.col("__at").isNull() & F.col("is_current")
    picked = j.where(F.col("__pid").isNull() | in_range | before_all | undated)
    color = F.when(F.col("__pid").isNotNull(), fill_missing("Color", NOT_AVAILABLE))
    return picked.groupBy("OrderYear", color.alias("Color")).agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"), F.sum("n_lines").alias("n_lines")
    )


def merge_product_history(product_feed: DataFrame, target: TableStore) -> bool:
    """Merge the product files not merged before into the history table.

    Only products that such a file carries are touched: their changed rows
    open a version and close the one before, also when a file arrives late.
    Files are recorded after the table is replaced, so a stopped merge is
    simply repeated. Returns whether there was anything to merge.
    """
    files = product_feed.select(S.FILE_ID).distinct()
    if target.exists(MERGED_FILES):
        files = files.join(target.read(MERGED_FILES), S.FILE_ID, "left_anti")
    files = pinned(files)
    if files.isEmpty():
        return False
    touched = product_feed.join(files, S.FILE_ID, "left_semi").where(F.col("ProductID").isNotNull()).select("ProductID").distinct()
    merged = product_history(product_feed, touched)
    if target.exists(HISTORY):
        merged = target.read(HISTORY).join(touched, "ProductID", "left_anti").unionByName(merged)
    target.write(HISTORY, merged)
    target.append(MERGED_FILES, files)
    return True


def run_product_history_scd2(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Merge new product files into ``store_product_history`` and return it."""
    target = target or TableStore.for_source(spark, source_dir)
    feed = SalesModel.from_dir(spark, source_dir).feeds.products
    merge_product_history(feed, target)
    return target.read(HISTORY) if target.exists(HISTORY) else product_history(feed)


def run_revenue_by_color_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    return revenue_by_color_as_of_order(m.sales_lines_current, product_history(m.feeds.products))
