"""Product records under different ids that probably describe the same product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import sqltext as Q
from orderlake.functions.rules import NOT_AVAILABLE
from orderlake.plans.model import SalesModel
from orderlake.sources.tables import pinned

#: Records match from this share of common pieces up.
LEAST_SHARED, OUT_OF = 3, 4
MUST_AGREE = ("Color", "Size", "ProductSubCategoryName")


def plain_text(text: Column) -> Column:
    """Lower case, without white space at the ends and with one space for each inner run of it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def pieces(text: Column) -> Column:
    """The distinct strings of three consecutive characters; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs (a, b, similarity) of different texts that share at least three quarters of their pieces.

    Two such texts share one of their rarest pieces, a quarter of each text's
    and one more. Only texts that do are compared, so common pieces never bring
    all texts together.
    """
    texts = pinned(texts.distinct().select(F.sha2("text", 256).alias("id"), "text", pieces(F.col("text")).alias("pieces")))
    each = texts.select("id", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    uses = each.groupBy("piece").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    total = F.col("n")
    # Pieces that no other text has need no comparison, yet they take places among the rarest.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("uses", F.lit(1)), "piece"))
    rare = each.join(uses, "piece", "left").withColumn("rank", rank).where(F.col("rank") <= total - F.ceil(total * LEAST_SHARED / OUT_OF) + 1).where("uses IS NOT NULL")
    a, b = rare.select("piece", F.col("id").alias("a"), F.col("n").alias("na")), rare.select("piece", F.col("id").alias("b"), F.col("n").alias("nb"))
    fits = (F.col("a") < F.col("b")) & (F.least("na", "nb") * OUT_OF >= F.greatest("na", "nb") * LEAST_SHARED)
    found = a.join(b, "piece").where(fits).select("a", "b").distinct()
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"), F.col("pieces").alias(f"pieces_{name}"))
    both = found.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    together = F.size("pieces_a") + F.size("pieces_b") - F.col("shared")
    compared = both.withColumn("shared", shared).withColumn("together", together)
    return compared.where(F.col("shared") * OUT_OF >= F.col("together") * LEAST_SHARED).select(
        F.col("text_a").alias("a"), F.col("text_b").alias("b"), (F.col("shared") / F.col("together")).alias("similarity")
    )


def product_record_matches(publish_product: DataFrame) -> DataFrame:
    """All pairs of records with similar descriptions and no known color, size or subcategory that differs.

    Descriptions are compared once for each distinct text, then spread over
    the records that have them.
    """
    known = lambda c: F.nullif(F.nullif(plain_text(F.col(c)), F.lit("")), F.lit(NOT_AVAILABLE.lower() if c == "Color" else ""))
    records = pinned(
        publish_product.where("ProductID IS NOT NULL AND ProductDesc IS NOT NULL")
        .select("ProductID", plain_text(F.col("ProductDesc")).alias("text"), *[known(c).alias(c) for c in MUST_AGREE])
        .where("text != ''")
    )
    texts = records.select("text").distinct()
    pairs = similar_texts(texts).unionByName(texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity")))
    side = lambda name: records.select([F.col(c).alias(f"{c}_{name}") for c in records.columns])
    agree = [F.coalesce(F.col(f"{c}_a") == F.col(f"{c}_b"), F.lit(True)) for c in MUST_AGREE]
    joined = pairs.join(side("a"), F.col("a") == F.col("text_a")).join(side("b"), F.col("b") == F.col("text_b"))
    once = (F.col("a") != F.col("b")) | (F.col("ProductID_a") < F.col("ProductID_b"))
    return joined.where(once & agree[0] & agree[1] & agree[2]).select(
        F.least("ProductID_a", "ProductID_b").alias("ProductID_a"), F.greatest("ProductID_a", "ProductID_b").alias("ProductID_b"), "similarity"
    )


def _plain(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '\\s+', ' ', 'g'))"


PRODUCT_RECORD_MATCHES_SQL = (
    f"WITH r AS (SELECT ProductID, {_plain('ProductDesc')} AS text, nullif(nullif({_plain('Color')}, ''), 'n/a') AS color, nullif({_plain('Size')}, '') AS size, "
    f"nullif({_plain('ProductSubCategoryName')}, '') AS sub FROM ({Q.PUBLISH_PRODUCT}) WHERE ProductID IS NOT NULL AND ProductDesc IS NOT NULL), "
    "p AS (SELECT *, list_distinct(list_transform(generate_series(1, greatest(length(text) - 2, 1)), lambda i: substring(text, i, 3))) AS pieces FROM r WHERE text <> ''), "
    "c AS (SELECT a.ProductID AS ProductID_a, b.ProductID AS ProductID_b, len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS n "
    "FROM p a JOIN p b ON a.ProductID < b.ProductID AND coalesce(a.color = b.color, TRUE) AND coalesce(a.size = b.size, TRUE) AND coalesce(a.sub = b.sub, TRUE)) "
    "SELECT ProductID_a, ProductID_b, shared / (n - shared) AS similarity FROM c WHERE 4 * shared >= 3 * (n - shared)"
)


def run_product_record_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_record_matches(SalesModel.from_dir(spark, source_dir).publish_product)
