"""Stock planning: gross margins, product classes by revenue, and the order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.operators.ordering import running_total_before
from orderlake.plans.current import sales_lines
from orderlake.plans.model import SalesModel
from orderlake.plans.reports import order_totals

REVENUE = "decimal(28,4)"
COST = "decimal(38,4)"


def gross_margin_by_year_category(lines: DataFrame, publish_product: DataFrame) -> DataFrame:
    """Revenue less the standard cost of the units sold, per order year and category.

    Lines without a price or cost only count as ``uncosted_lines``. Lines are
    summed per product first, so each product meets its cost once a year.
    """
    priced = F.col("TotalLineExtendedPrice").isNotNull() & F.col("OrderQty").isNotNull()
    per_product = lines.groupBy("OrderYear", "ProductID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(priced, 1)).alias("n_priced"),
        F.sum(F.when(priced, F.col("TotalLineExtendedPrice"))).alias("revenue"),
        F.sum(F.when(priced, F.col("OrderQty"))).alias("units"),
    )
    costed = F.col("StandardCost").isNotNull() & (F.col("n_priced") > 0)
    cost = (F.col("units").cast("decimal(19,0)") * F.col("StandardCost")).cast(COST)
    sums = (
        per_product.join(publish_product.select("ProductID", "StandardCost", "ProductCategoryName"), "ProductID", "left")
        .groupBy("OrderYear", "ProductCategoryName")
        .agg(
            F.coalesce(F.sum(F.when(costed, F.col("n_priced"))), F.lit(0)).alias("costed_lines"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.when(costed, F.col("revenue"))).cast(REVENUE).alias("revenue"),
            F.sum(F.when(costed, cost)).cast(COST).alias("cost"),
        )
    )
    margin = (F.col("revenue") - F.col("cost")).cast(COST)
    return sums.select(
        "OrderYear", "ProductCategoryName", "costed_lines", (F.col("n_lines") - F.col("costed_lines")).alias("uncosted_lines"),
        "revenue", "cost", margin.alias("margin"), F.try_divide(margin.cast("double"), F.col("revenue").cast("double")).alias("margin_share"),
    )


GROSS_MARGIN_BY_YEAR_CATEGORY_SQL = (
    f"WITH l AS (SELECT s.*, p.StandardCost FROM ({Q.SALES_LINES_CURRENT}) s LEFT JOIN ({Q.PUBLISH_PRODUCT}) p ON s.ProductID = p.ProductID), "
    "c AS (SELECT *, CASE WHEN TotalLineExtendedPrice IS NOT NULL THEN CAST(OrderQty AS DECIMAL(20,0)) * StandardCost END AS line_cost FROM l), "
    "g AS (SELECT OrderYear, ProductCategoryName, count(line_cost) AS costed_lines, count(*) - count(line_cost) AS uncosted_lines, "
    "CAST(sum(TotalLineExtendedPrice) FILTER (WHERE line_cost IS NOT NULL) AS DECIMAL(28,4)) AS revenue, CAST(sum(line_cost) AS DECIMAL(38,4)) AS cost "
    "FROM c GROUP BY ALL) SELECT *, CAST(revenue - cost AS DECIMAL(38,4)) AS margin, "
    "CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_share FROM g"
)


def product_abc_classes(lines: DataFrame, publish_product: DataFrame) -> DataFrame:
    """Products as A, B or C by the share of total revenue that the products ahead of them bring.

    A starts at 0, B at 80 % and C at 95 %; products without positive revenue are
    C. The shares are compared as exact decimals, and the running total is
    summed range by range, not in one task.
    """
    revenue = lines.groupBy("ProductID").agg(F.sum("TotalLineExtendedPrice").cast(REVENUE).alias("sold"))
    products = publish_product.where("ProductID IS NOT NULL").select("ProductID").join(revenue, "ProductID", "left")
    products = products.select("ProductID", F.coalesce("sold", F.lit(0)).cast(REVENUE).alias("revenue"))
    gain = F.greatest("revenue", F.lit(0).cast(REVENUE))
    ranked, total = running_total_before(products, [F.col("revenue").desc(), F.col("ProductID")], gain, "ahead")
    total = F.lit(total).cast("decimal(38,4)")
    earns = F.col("revenue") > 0
    return ranked.select(
        "ProductID",
        "revenue",
        F.when(earns, F.try_divide(F.col("ahead").cast("double"), total.cast("double"))).alias("share_before"),
        F.when(earns & (F.col("ahead") * 5 < total * 4), "A").when(earns & (F.col("ahead") * 20 < total * 19), "B").otherwise("C").alias("abc_class"),
    )


PRODUCT_ABC_CLASSES_SQL = (
    f"WITH r AS (SELECT ProductID, sum(TotalLineExtendedPrice) AS sold FROM ({Q.SALES_LINES_CURRENT}) GROUP BY 1), "
    f"p AS (SELECT p.ProductID, CAST(coalesce(sold, 0) AS DECIMAL(28,4)) AS revenue FROM ({Q.PUBLISH_PRODUCT}) p LEFT JOIN r ON p.ProductID = r.ProductID "
    "WHERE p.ProductID IS NOT NULL), "
    "s AS (SELECT *, coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, ProductID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead, "
    "sum(greatest(revenue, 0)) OVER () AS total FROM p) "
    "SELECT ProductID, revenue, CASE WHEN revenue > 0 THEN CAST(ahead AS DOUBLE) / CAST(total AS DOUBLE) END AS share_before, "
    "CASE WHEN revenue > 0 AND ahead * 5 < total * 4 THEN 'A' WHEN revenue > 0 AND ahead * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class FROM s"
)


def open_orders_by_day(totals: DataFrame) -> DataFrame:
    """Orders placed but not shipped, and their value, on every day from the first order to the last.

    ``totals`` has OrderDate, ShipDate and subtotal for each order. An order adds
    itself on its first day and takes itself off on the day it ships, so a
    running sum over days gives the backlog without spreading orders over days.
    """
    dated = totals.where("OrderDate IS NOT NULL")
    waits = F.col("ShipDate") > F.col("OrderDate")
    value = F.coalesce("subtotal", F.lit(0)).cast(COST)
    event = lambda day, n, amount, unknown: F.struct(day.alias("day"), n.alias("n"), amount.alias("amount"), unknown.alias("unknown"))
    placed = event(F.col("OrderDate"), F.when(waits, 1).otherwise(0), F.when(waits, value).otherwise(0), F.when(F.col("ShipDate").isNull(), 1).otherwise(0))
    shipped = event(F.col("ShipDate"), F.lit(-1), -value, F.lit(0))
    events = dated.select(F.explode(F.when(waits, F.array(placed, shipped)).otherwise(F.array(placed))).alias("e")).select("e.*")
    by_day = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "unknown")])
    days = dated.agg(F.min("OrderDate").alias("a"), F.max("OrderDate").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row a day from here on, so one task can hold them all.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return days.join(by_day, "day", "left").select(
        "day", total("n").cast("bigint").alias("open_orders"), total("amount").cast(COST).alias("open_value"), total("unknown").cast("bigint").alias("no_ship_date")
    )


OPEN_ORDERS_BY_DAY_SQL = (
    f"WITH l AS ({Q.SALES_LINES_CURRENT}), h AS ({Q.CURRENT_HEADERS}), "
    "o AS (SELECT h.OrderDate, h.ShipDate, s.subtotal FROM h LEFT JOIN (SELECT SalesOrderID, sum(TotalLineExtendedPrice) AS subtotal FROM l GROUP BY 1) s "
    "ON h.SalesOrderID = s.SalesOrderID WHERE h.OrderDate IS NOT NULL), "
    "d AS (SELECT CAST(unnest(generate_series((SELECT min(OrderDate) FROM o), (SELECT max(OrderDate) FROM o), INTERVAL 1 DAY)) AS DATE) AS day) "
    "SELECT day, count(*) FILTER (WHERE day < ShipDate) AS open_orders, CAST(coalesce(sum(subtotal) FILTER (WHERE day < ShipDate), 0) AS DECIMAL(38,4)) AS open_value, "
    "count(*) FILTER (WHERE ShipDate IS NULL) AS no_ship_date FROM d JOIN o ON o.OrderDate <= d.day GROUP BY day"
)


def run_gross_margin_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    return gross_margin_by_year_category(sales_lines(m.current_order_lines, m.current_order_headers, None), m.publish_product)


def run_product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    return product_abc_classes(sales_lines(m.current_order_lines, m.current_order_headers, None), m.publish_product)


def run_open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    lines = sales_lines(m.current_order_lines, m.current_order_headers, None)
    totals = order_totals(lines, m.current_order_headers).select("SalesOrderID", "subtotal")
    return open_orders_by_day(m.current_order_headers.select("SalesOrderID", "OrderDate", "ShipDate").join(totals, "SalesOrderID"))
