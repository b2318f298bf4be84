"""What sells together: frequent pairs and sets, rules, and product clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.operators.baskets import basket_items, frequent_pairs, min_count_for
from orderlake.operators.components import connected_components
from orderlake.sources.tables import pinned
from orderlake.plans.model import SalesModel


def _n_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def basket_pairs(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support."""
    items = pinned(basket_items(lines))
    n = items.select("basket").distinct().agg(F.count(F.lit(1)).alias("__n"))
    pairs = frequent_pairs(items, min_orders).crossJoin(F.broadcast(n))
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "n_orders", (F.col("n_orders") / F.col("__n")).cast("double").alias("support")
    )


BASKET_PAIRS_SQL = (
    f"WITH l AS ({Q.SALES_LINES_CURRENT}), i AS (SELECT DISTINCT SalesOrderID AS o, ProductID AS p FROM l WHERE ProductID IS NOT NULL), "
    "n AS (SELECT count(DISTINCT o) AS n FROM i) SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_orders, "
    "CAST(count(*) AS DOUBLE) / any_value(n.n) AS support FROM i a JOIN i b ON a.o = b.o AND a.p < b.p, n GROUP BY 1, 2 HAVING count(*) >= 20"
)


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01, max_size: int = 3) -> DataFrame:
    """Sets of up to ``max_size`` products in at least ``min_support`` of baskets.

    Found size by size: a set can only be frequent if its smaller sets are, so
    each basket grows only its frequent sets by its frequent products. The
    minimum count is ``ceil(min_support × baskets)``.
    """
    items = pinned(basket_items(lines))
    n = _n_baskets(items)
    need = min_count_for(min_support, n)

    def frequent(held: DataFrame) -> DataFrame:
        return pinned(held.groupBy("items").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= need))

    held = items.select("basket", F.array("item").alias("items"))
    sets = found = frequent(held)
    held = held.join(found, "items", "left_semi")
    singles = held.select("basket", F.col("items")[0].alias("item"))
    for _ in range(1, max_size):
        held = held.join(singles, "basket").where(F.col("item") > F.element_at("items", -1)).select("basket", F.array_append("items", F.col("item")).alias("items"))
        found = frequent(held)
        held = held.join(found, "items", "left_semi")
        sets = sets.unionByName(found)
    return sets.select("items", "n_orders", (F.col("n_orders") / F.lit(n)).cast("double").alias("support"))


FREQUENT_ITEMSETS_SQL = (
    f"WITH l AS ({Q.SALES_LINES_CURRENT}), i AS (SELECT DISTINCT SalesOrderID AS o, ProductID AS p FROM l WHERE ProductID IS NOT NULL), "
    "n AS (SELECT count(DISTINCT o) AS n FROM i), m AS (SELECT CAST(ceil(n / 100.0) AS BIGINT) AS m FROM n), "
    "f AS (SELECT p FROM i GROUP BY p HAVING count(*) >= (SELECT m FROM m)), "
    "fi AS (SELECT i.* FROM i JOIN f USING (p)), "
    "s AS (SELECT [p] AS items, count(*) AS c FROM fi GROUP BY p "
    "UNION ALL SELECT [a.p, b.p], count(*) FROM fi a JOIN fi b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p "
    "UNION ALL SELECT [a.p, b.p, c.p], count(*) FROM fi a JOIN fi b ON a.o = b.o AND a.p < b.p JOIN fi c ON b.o = c.o AND b.p < c.p "
    "GROUP BY a.p, b.p, c.p) "
    "SELECT CAST(items AS BIGINT[]) AS items, c AS n_orders, CAST(c AS DOUBLE) / (SELECT n FROM n) AS support FROM s WHERE c >= (SELECT m FROM m)"
)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """Rules S∖{y} → y from frequent sets of size 2 and 3, with confidence and lift."""
    big = itemsets.where(F.size("items") >= 2)
    members = big.select("items", "n_orders", "support", F.explode("items").alias("consequent"))
    rules = members.withColumn("antecedent", F.array_sort(F.array_except("items", F.array("consequent"))))
    ante = itemsets.select(F.col("items").alias("__ai"), F.col("n_orders").alias("__an"))
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("__y"), F.col("support").alias("__ys"))
    out = rules.join(ante, rules["antecedent"] == ante["__ai"]).join(single, rules["consequent"] == single["__y"])
    conf = (F.col("n_orders") / F.col("__an")).cast("double")
    return out.select(
        "antecedent", "consequent", "support", conf.alias("confidence"), (conf / F.col("__ys")).alias("lift")
    ).where(F.col("confidence") >= min_confidence)


ASSOCIATION_RULES_SQL = (
    f"WITH s AS ({FREQUENT_ITEMSETS_SQL}), r AS (SELECT items, n_orders, support, unnest(items) AS y FROM s WHERE len(items) >= 2) "
    "SELECT list_sort(list_filter(r.items, lambda x: x <> r.y)) AS antecedent, r.y AS consequent, r.support, "
    "CAST(r.n_orders AS DOUBLE) / a.n_orders AS confidence, (CAST(r.n_orders AS DOUBLE) / a.n_orders) / one.support AS lift "
    "FROM r JOIN s a ON a.items = list_sort(list_filter(r.items, lambda x: x <> r.y)) JOIN s one ON one.items = [r.y] "
    "WHERE CAST(r.n_orders AS DOUBLE) / a.n_orders >= 0.2"
)


def product_affinity_components(pairs: DataFrame) -> DataFrame:
    """Connected clusters of products linked by frequent co-purchase; ``pairs`` is computed once."""
    links = pinned(pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("b")))
    comp = connected_components(links, "a", "b", pinned)
    sizes = comp.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(sizes, comp["component"] == sizes["__c"])
    return out.select(F.col("node").alias("ProductID"), F.col("component").alias("component_id"), "component_size")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesModel.from_dir(spark, source_dir).sales_lines_current


def run_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(_lines(spark, source_dir))


def run_frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_itemsets(_lines(spark, source_dir))


def run_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return association_rules(frequent_itemsets(_lines(spark, source_dir)))


def run_product_affinity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_affinity_components(basket_pairs(_lines(spark, source_dir)))
