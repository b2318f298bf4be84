"""Revenue reports over the current, enriched order lines.

Each report is a function of the ``sales_lines_current`` DataFrame (or of
the current headers) and a ``run_*`` job that builds it from the feeds.
Aggregations use Spark's partial (map-side) aggregation, so a hot product,
color or year is combined on every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.operators.ranking import rank_within, top_per_group
from orderlake.plans.current import sales_lines
from orderlake.plans.model import SalesModel
from orderlake.sources.tables import TableStore

SALES_LINES = "publish_sales_lines_current"

REVENUE = "decimal(28,4)"
_L = f"WITH l AS ({Q.SALES_LINES_CURRENT}) "


def revenue_sum(col: str = "TotalLineExtendedPrice", type_name: str = REVENUE):
    """Sum of prices, NULLs skipped, NULL when every value is NULL."""
    return F.sum(col).cast(type_name)


def revenue_by_year_color(lines: DataFrame) -> DataFrame:
    """Revenue and line count per (OrderYear, Color); NULLs are groups."""
    return lines.groupBy("OrderYear", "Color").agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("n_lines"))


REVENUE_BY_YEAR_COLOR_SQL = (
    _L + "SELECT OrderYear, Color, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, count(*) AS n_lines "
    "FROM l GROUP BY OrderYear, Color"
)


def top_three_colors_by_year(lines: DataFrame) -> DataFrame:
    """The three highest-revenue colors per year, with their position."""
    by_color = revenue_by_year_color(lines)
    top = top_per_group(
        by_color, ["OrderYear"], [F.col("revenue").desc_nulls_last(), F.col("Color").asc_nulls_first()], k=3, rank_col="rank"
    )
    return top.select("OrderYear", F.col("rank").cast("int"), "Color", "revenue")


TOP_THREE_COLORS_BY_YEAR_SQL = (
    _L + "SELECT OrderYear, CAST(rk AS INTEGER) AS rank, Color, revenue FROM (SELECT *, row_number() OVER "
    "(PARTITION BY OrderYear ORDER BY revenue DESC NULLS LAST, Color ASC NULLS FIRST) AS rk FROM ("
    "SELECT OrderYear, Color, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue FROM l GROUP BY 1, 2)) WHERE rk <= 3"
)


def revenue_by_category_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue, distinct orders and lines per category."""
    return lines.groupBy("OrderYear", F.month("OrderDate").cast("int").alias("OrderMonth"), "ProductCategoryName").agg(
        revenue_sum().alias("revenue"),
        F.countDistinct("SalesOrderID").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
    )


REVENUE_BY_CATEGORY_MONTH_SQL = (
    _L + "SELECT OrderYear, CAST(month(OrderDate) AS INTEGER) AS OrderMonth, ProductCategoryName, "
    "CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, count(DISTINCT SalesOrderID) AS n_orders, count(*) AS n_lines "
    "FROM l GROUP BY 1, 2, 3"
)


def revenue_rollup_year_category(lines: DataFrame) -> DataFrame:
    """Revenue per (year, category), per year, and in total, labelled by level."""
    agg = lines.rollup("OrderYear", "ProductCategoryName").agg(revenue_sum().alias("revenue"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "year").otherwise("total")
    return agg.select(level.alias("level"), "OrderYear", "ProductCategoryName", "revenue")


REVENUE_ROLLUP_YEAR_CATEGORY_SQL = (
    _L + "SELECT CASE grouping(OrderYear, ProductCategoryName) WHEN 0 THEN 'detail' WHEN 1 THEN 'year' ELSE 'total' END AS level, "
    "OrderYear, ProductCategoryName, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue "
    "FROM l GROUP BY ROLLUP (OrderYear, ProductCategoryName)"
)

PIVOT_CATEGORIES = (("bikes", "Bikes"), ("components", "Components"), ("clothing", "Clothing"), ("accessories", "Accessories"))


def category_revenue_pivot_by_year(lines: DataFrame) -> DataFrame:
    """One row per year with a revenue column per category.

    Conditional sums in one aggregation instead of ``pivot``, so the column
    set is fixed and no extra pass collects the distinct categories.
    """
    cat, price = F.col("ProductCategoryName"), F.col("TotalLineExtendedPrice")
    known = [name for _, name in PIVOT_CATEGORIES]
    cols = [revenue_sum(F.when(cat == name, price)).alias(alias) for alias, name in PIVOT_CATEGORIES]
    cols.append(revenue_sum(F.when(cat.isNotNull() & ~cat.isin(*known), price)).alias("other_category"))
    cols.append(revenue_sum(F.when(cat.isNull(), price)).alias("no_category"))
    return lines.groupBy("OrderYear").agg(*cols)


CATEGORY_REVENUE_PIVOT_BY_YEAR_SQL = (
    _L + "SELECT OrderYear, "
    + ", ".join(
        f"CAST(sum(CASE WHEN ProductCategoryName = '{name}' THEN TotalLineExtendedPrice END) AS DECIMAL(28,4)) AS {alias}"
        for alias, name in PIVOT_CATEGORIES
    )
    + ", CAST(sum(CASE WHEN ProductCategoryName IS NOT NULL AND ProductCategoryName NOT IN ('Bikes','Components','Clothing','Accessories') "
    "THEN TotalLineExtendedPrice END) AS DECIMAL(28,4)) AS other_category, "
    "CAST(sum(CASE WHEN ProductCategoryName IS NULL THEN TotalLineExtendedPrice END) AS DECIMAL(28,4)) AS no_category "
    "FROM l GROUP BY OrderYear"
)


def order_totals(lines: DataFrame, current_headers: DataFrame) -> DataFrame:
    """One row per current order: lines, subtotal, freight once, total due."""
    per_order = lines.groupBy(F.col("SalesOrderID").alias("__order")).agg(
        F.count(F.lit(1)).alias("n_lines"), revenue_sum().alias("subtotal")
    )
    h = current_headers.select("SalesOrderID", "OrderDate", "CustomerID", "Freight")
    out = h.join(per_order, h["SalesOrderID"] == per_order["__order"], "left")
    return out.select(
        "SalesOrderID",
        "OrderDate",
        "CustomerID",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        "subtotal",
        F.col("Freight").alias("freight"),
        (F.col("subtotal") + F.col("Freight")).cast("decimal(29,4)").alias("total_due"),
    )


ORDER_TOTALS_SQL = (
    f"WITH l AS ({Q.SALES_LINES_CURRENT}), h AS ({Q.CURRENT_HEADERS}), "
    "o AS (SELECT SalesOrderID, count(*) AS n, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS subtotal FROM l GROUP BY 1) "
    "SELECT h.SalesOrderID, h.OrderDate, h.CustomerID, CAST(coalesce(o.n, 0) AS BIGINT) AS n_lines, o.subtotal, "
    "h.Freight AS freight, CAST(o.subtotal + h.Freight AS DECIMAL(29,4)) AS total_due FROM h LEFT JOIN o ON h.SalesOrderID = o.SalesOrderID"
)


def online_offline_revenue_by_year(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per (year, online flag)."""
    return lines.groupBy("OrderYear", "OnlineOrderFlag").agg(
        revenue_sum().alias("revenue"),
        F.countDistinct("SalesOrderID").alias("n_orders"),
        F.countDistinct("CustomerID").alias("n_customers"),
    )


ONLINE_OFFLINE_REVENUE_BY_YEAR_SQL = (
    _L + "SELECT OrderYear, OnlineOrderFlag, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, "
    "count(DISTINCT SalesOrderID) AS n_orders, count(DISTINCT CustomerID) AS n_customers FROM l GROUP BY 1, 2"
)


def salesperson_yearly_ranking(lines: DataFrame) -> DataFrame:
    """Salespeople ranked by revenue within each year (dense rank)."""
    per = (
        lines.where(F.col("SalesPersonID").isNotNull())
        .groupBy("OrderYear", "SalesPersonID")
        .agg(revenue_sum().alias("revenue"), F.countDistinct("SalesOrderID").alias("n_orders"))
    )
    return rank_within(per, ["OrderYear"], [F.col("revenue").desc_nulls_last()], "rank")


SALESPERSON_YEARLY_RANKING_SQL = (
    _L + "SELECT OrderYear, SalesPersonID, revenue, n_orders, CAST(dense_rank() OVER (PARTITION BY OrderYear ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank "
    "FROM (SELECT OrderYear, SalesPersonID, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, count(DISTINCT SalesOrderID) AS n_orders "
    "FROM l WHERE SalesPersonID IS NOT NULL GROUP BY 1, 2)"
)


def product_revenue_top_ten_by_year(lines: DataFrame) -> DataFrame:
    """The ten highest-revenue products of each year, with units sold."""
    per = (
        lines.where(F.col("ProductID").isNotNull())
        .groupBy("OrderYear", "ProductID")
        .agg(revenue_sum().alias("revenue"), F.sum("OrderQty").cast("bigint").alias("units"))
    )
    top = top_per_group(per, ["OrderYear"], [F.col("revenue").desc_nulls_last(), F.col("ProductID").asc()], k=10, rank_col="rank")
    return top.select("OrderYear", F.col("rank").cast("int"), "ProductID", "revenue", "units")


PRODUCT_REVENUE_TOP_TEN_BY_YEAR_SQL = (
    _L + "SELECT OrderYear, CAST(rk AS INTEGER) AS rank, ProductID, revenue, units FROM (SELECT *, row_number() OVER "
    "(PARTITION BY OrderYear ORDER BY revenue DESC NULLS LAST, ProductID ASC) AS rk FROM (SELECT OrderYear, ProductID, "
    "CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, CAST(sum(OrderQty) AS BIGINT) AS units FROM l "
    "WHERE ProductID IS NOT NULL GROUP BY 1, 2)) WHERE rk <= 10"
)


def color_revenue_year_over_year(lines: DataFrame) -> DataFrame:
    """Yearly revenue per color beside the same color's previous-year revenue."""
    per = revenue_by_year_color(lines.where(F.col("OrderYear").isNotNull())).drop("n_lines")
    w = Window.partitionBy("Color").orderBy("OrderYear")
    prev_year, prev_rev = F.lag("OrderYear").over(w), F.lag("revenue").over(w)
    out = per.withColumn("prev_revenue", F.when(prev_year == F.col("OrderYear") - 1, prev_rev).cast(REVENUE))
    growth = F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return out.select("Color", "OrderYear", "revenue", "prev_revenue", growth.alias("growth"))


COLOR_REVENUE_YEAR_OVER_YEAR_SQL = (
    _L + ", r AS (SELECT OrderYear, Color, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue FROM l "
    "WHERE OrderYear IS NOT NULL GROUP BY 1, 2) SELECT a.Color, a.OrderYear, a.revenue, b.revenue AS prev_revenue, "
    "CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth "
    "FROM r a LEFT JOIN r b ON a.Color IS NOT DISTINCT FROM b.Color AND b.OrderYear = a.OrderYear - 1"
)


def monthly_running_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with its running total within the year."""
    per = (
        lines.where(F.col("OrderDate").isNotNull())
        .groupBy("OrderYear", F.month("OrderDate").cast("int").alias("OrderMonth"))
        .agg(revenue_sum().alias("revenue"))
    )
    w = Window.partitionBy("OrderYear").orderBy("OrderMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("decimal(38,4)"))


MONTHLY_RUNNING_REVENUE_SQL = (
    _L + "SELECT OrderYear, OrderMonth, revenue, CAST(sum(revenue) OVER (PARTITION BY OrderYear ORDER BY OrderMonth "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_revenue FROM (SELECT OrderYear, "
    "CAST(month(OrderDate) AS INTEGER) AS OrderMonth, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue "
    "FROM l WHERE OrderDate IS NOT NULL GROUP BY 1, 2)"
)


def discount_impact_by_category(lines: DataFrame) -> DataFrame:
    """Discounted against undiscounted lines per category.

    ``avg`` of a decimal(18,4) is an exact decimal(22,8), rounded half up.
    """
    return (
        lines.where(F.col("UnitPriceDiscount").isNotNull())
        .groupBy("ProductCategoryName", (F.col("UnitPriceDiscount") > 0).alias("discounted"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("OrderQty").cast("bigint").alias("units"),
            revenue_sum().alias("revenue"),
            F.avg("UnitPrice").cast("decimal(22,8)").alias("avg_unit_price"),
        )
    )


DISCOUNT_IMPACT_BY_CATEGORY_SQL = (
    _L + "SELECT ProductCategoryName, discounted, n_lines, units, revenue, "
    "CASE WHEN n IS NULL OR n = 0 THEN NULL ELSE CAST(CAST(sign(si) * ((abs(si) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) / 100000000 AS DECIMAL(22,8)) END AS avg_unit_price "
    "FROM (SELECT ProductCategoryName, UnitPriceDiscount > 0 AS discounted, count(*) AS n_lines, CAST(sum(OrderQty) AS BIGINT) AS units, "
    "CAST(sum(TotalLineExtendedPrice) AS DECIMAL(28,4)) AS revenue, CAST(sum(UnitPrice) * 10000 AS HUGEINT) AS si, count(UnitPrice) AS n "
    "FROM l WHERE UnitPriceDiscount IS NOT NULL GROUP BY 1, 2)"
)


def nonpositive_value_lines(lines: DataFrame) -> DataFrame:
    """Lines priced at zero or below, or not priceable, with the first reason."""
    price = F.col("TotalLineExtendedPrice")
    reason = (
        F.when(price.isNull(), "no_value")
        .when(F.col("OrderQty") < 0, "negative_quantity")
        .when(F.col("UnitPriceDiscount") >= F.col("UnitPrice"), "discount_exceeds_price")
        .otherwise("zero")
    )
    return lines.where(price.isNull() | (price <= 0)).select(
        "SalesOrderDetailID", "SalesOrderID", "OrderQty", "UnitPrice", "UnitPriceDiscount", "TotalLineExtendedPrice", reason.alias("reason")
    )


NONPOSITIVE_VALUE_LINES_SQL = (
    _L + "SELECT SalesOrderDetailID, SalesOrderID, OrderQty, UnitPrice, UnitPriceDiscount, TotalLineExtendedPrice, "
    "CASE WHEN TotalLineExtendedPrice IS NULL THEN 'no_value' WHEN OrderQty < 0 THEN 'negative_quantity' "
    "WHEN UnitPriceDiscount >= UnitPrice THEN 'discount_exceeds_price' ELSE 'zero' END AS reason "
    "FROM l WHERE TotalLineExtendedPrice IS NULL OR TotalLineExtendedPrice <= 0"
)


def freight_share_by_year(totals: DataFrame) -> DataFrame:
    """Freight against merchandise per year, each order's freight once."""
    per = totals.where(F.col("n_lines") > 0).groupBy(F.year("OrderDate").cast("int").alias("OrderYear")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("freight").cast(REVENUE).alias("freight"),
        F.sum("subtotal").cast("decimal(38,4)").alias("subtotal"),
    )
    share = F.when(F.col("subtotal") != 0, F.col("freight").cast("double") / F.col("subtotal").cast("double"))
    return per.withColumn("freight_share", share)


FREIGHT_SHARE_BY_YEAR_SQL = (
    f"WITH t AS ({ORDER_TOTALS_SQL}) SELECT CAST(year(OrderDate) AS INTEGER) AS OrderYear, count(*) AS n_orders, "
    "CAST(sum(freight) AS DECIMAL(28,4)) AS freight, CAST(sum(subtotal) AS DECIMAL(38,4)) AS subtotal, "
    "CASE WHEN sum(subtotal) <> 0 THEN CAST(sum(freight) AS DOUBLE) / CAST(sum(subtotal) AS DOUBLE) END AS freight_share "
    "FROM t WHERE n_lines > 0 GROUP BY 1"
)


def approx_distinct_customers_by_year_category(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct-customer estimates.

    ``rsd`` 0.01 keeps the relative standard error near 1%, well inside a 5%
    bound for nearly all groups, with a few kilobytes of sketch per group.
    """
    return (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("OrderYear", "ProductCategoryName")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("CustomerID", rsd).alias("approx_customers"))
    )


def approx_leadtime_quantiles_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of line lead time per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most ``n / accuracy``.
    """
    lead = F.col("LeadTimeInBusinessDays")
    q = F.percentile_approx(lead, [0.5, 0.9, 0.99], accuracy)
    agg = lines.where(lead.isNotNull()).groupBy("ProductCategoryName").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
    return agg.select("ProductCategoryName", "n_lines", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel.from_dir(spark, source_dir).sales_lines_current


def run_sales_lines_current(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Publish the current order lines as a table and return it."""
    target = target or TableStore.for_source(spark, source_dir)
    target.write(SALES_LINES, _lines(spark, source_dir))
    return target.read(SALES_LINES)


def run_revenue_by_year_color(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_year_color(_lines(spark, source_dir))


def run_top_three_colors_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_three_colors_by_year(_lines(spark, source_dir))


def run_revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_category_month(_lines(spark, source_dir))


def run_revenue_rollup_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_rollup_year_category(_lines(spark, source_dir))


def run_category_revenue_pivot_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_pivot_by_year(_lines(spark, source_dir))


def _order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    lines = sales_lines(m.current_order_lines, m.current_order_headers, None)
    return order_totals(lines, m.current_order_headers)


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _order_totals(spark, source_dir)


def run_online_offline_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return online_offline_revenue_by_year(_lines(spark, source_dir))


def run_salesperson_yearly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return salesperson_yearly_ranking(_lines(spark, source_dir))


def run_product_revenue_top_ten_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_revenue_top_ten_by_year(_lines(spark, source_dir))


def run_color_revenue_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return color_revenue_year_over_year(_lines(spark, source_dir))


def run_monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_running_revenue(_lines(spark, source_dir))


def run_discount_impact_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_impact_by_category(_lines(spark, source_dir))


def run_nonpositive_value_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return nonpositive_value_lines(_lines(spark, source_dir))


def run_freight_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return freight_share_by_year(_order_totals(spark, source_dir))


def run_approx_distinct_customers_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_year_category(_lines(spark, source_dir))


def run_approx_leadtime_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_leadtime_quantiles_by_category(_lines(spark, source_dir))


def approx_heavy_hitter_products(current_lines: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Products with at least ``share`` of all units sold, from one summary pass.

    Misra–Gries estimates are at most total/(k+1) low, so keeping estimates
    of at least ``share − 1/(k+1)`` of the total returns every product at or
    above ``share`` and none far below it.
    """
    from orderlake.operators.sketches import misra_gries

    sold = current_lines.where(F.col("ProductID").isNotNull() & (F.col("OrderQty") > 0))
    total = sold.agg(F.sum("OrderQty").cast("bigint").alias("__total"))
    est = misra_gries(sold, "ProductID", "OrderQty", k).crossJoin(F.broadcast(total))
    slack = 1.0 / (k + 1)
    return est.where(F.col("est") >= (share - slack) * F.col("__total")).select(
        F.col("item").alias("ProductID"), F.col("est").alias("est_units"), (F.col("est") / F.col("__total")).cast("double").alias("est_share")
    )


def run_approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_hitter_products(SalesModel.from_dir(spark, source_dir).current_order_lines)
