"""Data-quality audits over the landed feeds and the typed store tables.

Audits return counts or the offending rows; none collects rows to the
driver. Quarantine jobs also write their rows to a table so they can be
reviewed and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake import sqltext as Q
from orderlake.functions.typing import completeness_score, date_outcome, is_blank, typed_column
from orderlake.plans.model import SalesModel
from orderlake.plans.publish import derived_category
from orderlake.plans.store import typed_products
from orderlake.sources.contract import file_contract_report
from orderlake.sources.feeds import Feeds, read_feeds
from orderlake.sources.tables import TableStore


def _required_sql() -> str:
    parts = [f"WHEN '{ds}' THEN [{', '.join(repr(c) for c in cols)}]" for ds, cols in S.REQUIRED_COLUMNS.items()]
    return f"CASE dataset {' '.join(parts)} END"


FILE_CONTRACT_REPORT_SQL = (
    f"WITH f AS (SELECT *, {_required_sql()} AS req FROM landed_files) SELECT CAST(file_id AS BIGINT) AS file_id, dataset, file_name, "
    "list_filter(req, lambda x: NOT list_contains(header_columns, x)) AS missing_columns, "
    "list_filter(header_columns, lambda x: NOT list_contains(req, x)) AS extra_columns, "
    "len(list_filter(req, lambda x: NOT list_contains(header_columns, x))) = 0 AS passes FROM f"
)

FEED_KEYS = tuple((S.FEED_TABLES[ds], S.KEYS[ds], ds) for ds in S.DATASETS)


def primary_key_violations(feeds: Feeds) -> DataFrame:
    """Every intended key value on more than one feed row, per feed.

    ``n_rows`` counts all rows with the value; ``n_distinct_rows`` counts
    distinct whole rows, landing columns included. Keys are counted alone
    first, so whole rows are compared for repeated keys only.
    """
    out = None
    for table, key, ds in FEED_KEYS:
        feed = feeds.feed(ds)
        key_value = F.col(key).cast("bigint")
        repeated = feed.groupBy(key_value.alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
        per_key = (
            feed.join(repeated, key_value.eqNullSafe(F.col("key_value")))
            .groupBy("key_value", "n_rows")
            .agg(F.count_distinct(F.struct(*feed.columns)).alias("n_distinct_rows"))
            .select(F.lit(table).alias("table_name"), "key_value", "n_rows", "n_distinct_rows")
        )
        out = per_key if out is None else out.unionByName(per_key)
    return out


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(a.k AS BIGINT) AS key_value, a.n_rows, b.n_distinct_rows FROM "
    f"(SELECT {k} AS k, count(*) AS n_rows FROM {t} GROUP BY 1 HAVING count(*) > 1) a JOIN "
    f"(SELECT {k} AS k, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) b ON a.k IS NOT DISTINCT FROM b.k"
    for t, k, _ in FEED_KEYS
)


def orphan_order_lines(feeds: Feeds) -> DataFrame:
    """Order lines whose order or product appears in no feed row.

    NULL keys never match. Each side is reduced to its distinct keys before
    the left joins, so the lookup sides stay one row per key.
    """
    orders = feeds.header.where(F.col("SalesOrderID").isNotNull()).select(F.col("SalesOrderID").alias("__o")).distinct().withColumn("__has_o", F.lit(True))
    products = feeds.products.where(F.col("ProductID").isNotNull()).select(F.col("ProductID").alias("__p")).distinct().withColumn("__has_p", F.lit(True))
    d = feeds.detail.select("SalesOrderID", "SalesOrderDetailID", "ProductID", S.FILE_ID, S.LOADED_AT)
    j = d.join(orders, d["SalesOrderID"] == orders["__o"], "left").join(products, d["ProductID"] == products["__p"], "left")
    no_o, no_p = F.col("__has_o").isNull(), F.col("__has_p").isNull()
    reason = F.when(no_o & no_p, "no_order_no_product").when(no_o, "no_order").otherwise("no_product")
    return j.where(no_o | no_p).select("SalesOrderID", "SalesOrderDetailID", "ProductID", S.FILE_ID, S.LOADED_AT, reason.alias("reason"))


ORPHAN_ORDER_LINES_SQL = (
    "SELECT d.SalesOrderID, d.SalesOrderDetailID, d.ProductID, d.file_id, d.loaded_at, "
    "CASE WHEN o.k IS NULL AND p.k IS NULL THEN 'no_order_no_product' WHEN o.k IS NULL THEN 'no_order' ELSE 'no_product' END AS reason "
    "FROM order_detail_feed d LEFT JOIN (SELECT DISTINCT SalesOrderID AS k FROM order_header_feed WHERE SalesOrderID IS NOT NULL) o ON d.SalesOrderID = o.k "
    "LEFT JOIN (SELECT DISTINCT ProductID AS k FROM product_feed WHERE ProductID IS NOT NULL) p ON d.ProductID = p.k "
    "WHERE o.k IS NULL OR p.k IS NULL"
)

_TYPED_KINDS = (S.INT, S.DECIMAL, S.BOOL, S.DATE)


def cast_failure_quarantine(feeds: Feeds) -> DataFrame:
    """Every present, non-blank raw value of a typed column that types to NULL.

    Per feed, one array of (column, raw, failed) structs per row is exploded,
    so the feed is scanned once whatever the number of typed columns.
    """
    out = None
    for table, key, ds in FEED_KEYS:
        feed = feeds.feed(ds)
        cols = [c for c in S.COLUMNS[ds] if c.kind in _TYPED_KINDS and c.name in feed.columns]
        cells = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    F.col(c.name).alias("raw_value"),
                    (F.col(c.name).isNotNull() & ~is_blank(c.name) & typed_column(c.name, c.kind).isNull()).alias("failed"),
                )
                for c in cols
            ]
        )
        part = (
            feed.select(F.col(key).cast("bigint").alias("row_key"), S.FILE_ID, F.explode(cells).alias("cell"))
            .where("cell.failed")
            .select(F.lit(table).alias("table_name"), "row_key", S.FILE_ID, "cell.column_name", "cell.raw_value")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _cast_failure_sql() -> str:
    parts = []
    for table, key, ds in FEED_KEYS:
        for c in S.COLUMNS[ds]:
            if c.kind in _TYPED_KINDS:
                parts.append(
                    f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS row_key, file_id, '{c.name}' AS column_name, {c.name} AS raw_value "
                    f"FROM {table} WHERE {c.name} IS NOT NULL AND trim({c.name}, ' ') <> '' AND ({Q.typed(c)}) IS NULL"
                )
    return " UNION ALL ".join(parts)


CAST_FAILURE_QUARANTINE_SQL = _cast_failure_sql()


def date_parse_audit(header_feed: DataFrame) -> DataFrame:
    """Rows per date column and parse outcome (full, month, missing, rejected)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), date_outcome(c).alias("outcome")) for c in ("OrderDate", "ShipDate")])
    return (
        header_feed.select(F.explode(cells).alias("c"))
        .groupBy("c.column_name", "c.outcome")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _outcome_sql(c: str) -> str:
    t = Q.trimmed(c)
    return (
        f"CASE WHEN {c} IS NULL OR {t} = '' THEN 'missing' "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL THEN 'full' "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'month' ELSE 'rejected' END"
    )


DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_outcome_sql(c)} AS outcome, count(*) AS n_rows FROM order_header_feed GROUP BY 2"
    for c in ("OrderDate", "ShipDate")
)


def product_duplicate_report(product_feed: DataFrame, store_products: DataFrame) -> DataFrame:
    """Products sent more than once: rows, distinct rows, and the kept row's score."""
    source = [c.name for c in S.PRODUCT_COLUMNS]
    typed = typed_products(product_feed).withColumn("__score", completeness_score(S.PRODUCT_ATTRIBUTES))
    raw_rows = product_feed.groupBy(*source).agg(F.count(F.lit(1)).alias("__n"))
    counts = raw_rows.groupBy("ProductID").agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).where(F.col("n_rows") > 1)
    by_score = typed.groupBy("ProductID", "__score").agg(F.count(F.lit(1)).alias("__k"))
    top = by_score.groupBy(F.col("ProductID").alias("__pid")).agg(F.max_by("__k", "__score").alias("max_score_rows"))
    kept = store_products.select(
        F.col("ProductID").alias("__kid"),
        completeness_score(S.PRODUCT_ATTRIBUTES).alias("kept_score"),
        F.col("ProductNumber").alias("kept_product_number"),
    )
    out = counts.join(top, counts["ProductID"].eqNullSafe(top["__pid"]), "inner").join(
        kept, counts["ProductID"].eqNullSafe(kept["__kid"]), "inner"
    )
    return out.select("ProductID", "n_rows", "n_distinct", "kept_score", "kept_product_number", "max_score_rows")


_SCORE_SQL = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in S.PRODUCT_ATTRIBUTES)
PRODUCT_DUPLICATE_REPORT_SQL = (
    f"WITH t AS (SELECT ProductID, {_SCORE_SQL} AS score FROM ({Q.STORE_PRODUCTS_TYPED})), "
    f"k AS (SELECT ProductID, {_SCORE_SQL} AS kept_score, ProductNumber AS kept_product_number FROM ({Q.STORE_PRODUCTS})), "
    "c AS (SELECT ProductID, sum(n) AS n_rows, count(*) AS n_distinct FROM (SELECT "
    + ", ".join(c.name for c in S.PRODUCT_COLUMNS)
    + ", count(*) AS n FROM product_feed GROUP BY "
    + ", ".join(c.name for c in S.PRODUCT_COLUMNS)
    + ") GROUP BY ProductID HAVING sum(n) > 1), "
    "m AS (SELECT ProductID, count(*) FILTER (WHERE score = mx) AS max_score_rows FROM (SELECT ProductID, score, max(score) OVER (PARTITION BY ProductID) AS mx FROM t) GROUP BY ProductID) "
    "SELECT c.ProductID, c.n_rows, c.n_distinct, CAST(k.kept_score AS INTEGER) AS kept_score, k.kept_product_number, m.max_score_rows "
    "FROM c JOIN m ON c.ProductID IS NOT DISTINCT FROM m.ProductID JOIN k ON c.ProductID IS NOT DISTINCT FROM k.ProductID"
)


def category_fill_audit(store_products: DataFrame) -> DataFrame:
    """Products per (subcategory, published category, how it was set)."""
    given = ~(F.col("ProductCategoryName").isNull() | is_blank("ProductCategoryName"))
    published = derived_category()
    source = F.when(given, "given").when(published.isNotNull(), "derived").otherwise("none")
    return store_products.groupBy(
        "ProductSubCategoryName", published.alias("ProductCategoryName"), source.alias("source")
    ).agg(F.count(F.lit(1)).alias("n_products"))


CATEGORY_FILL_AUDIT_SQL = (
    f"WITH s AS ({Q.STORE_PRODUCTS}), p AS ({Q.PUBLISH_PRODUCT}) SELECT s.ProductSubCategoryName, p.ProductCategoryName, "
    "CASE WHEN s.ProductCategoryName IS NOT NULL AND trim(s.ProductCategoryName, ' ') <> '' THEN 'given' "
    "WHEN p.ProductCategoryName IS NOT NULL THEN 'derived' ELSE 'none' END AS source, count(*) AS n_products "
    "FROM s JOIN p ON s.ProductID IS NOT DISTINCT FROM p.ProductID GROUP BY 1, 2, 3"
)


def null_rate_profile(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """NULL counts and rates of every column, one aggregation pass per table."""
    out = None
    for name, df in tables:
        aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col("__rows") - F.col(f"__nn_{i}")).alias("n_null")) for i, c in enumerate(df.columns)])
        part = row.select(F.lit(name).alias("table_name"), F.col("__rows").alias("n_rows"), F.explode(cells).alias("c")).select(
            "table_name",
            "c.column_name",
            "n_rows",
            F.col("c.n_null").cast("bigint").alias("n_null"),
            F.when(F.col("n_rows") > 0, F.col("c.n_null") / F.col("n_rows")).cast("double").alias("null_rate"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _null_rate_sql() -> str:
    parts = []
    for ds in S.DATASETS:
        body = {S.PRODUCTS: Q.STORE_PRODUCTS, S.HEADER: Q.STORE_HEADER, S.DETAIL: Q.STORE_DETAIL}[ds]
        for c in S.COLUMNS[ds]:
            parts.append(
                f"SELECT '{S.STORE_TABLES[ds]}' AS table_name, '{c.name}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({c.name}) AS n_null, CASE WHEN count(*) > 0 THEN (count(*) - count({c.name})) / count(*) END AS null_rate FROM ({body})"
            )
    return " UNION ALL ".join(parts)


NULL_RATE_PROFILE_SQL = _null_rate_sql()


def run_file_contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_contract_report(read_feeds(spark, source_dir).landed_files)


def run_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(read_feeds(spark, source_dir))


def run_orphan_order_lines(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write orphan lines to the ``quarantine_orphan_order_lines`` table and return it."""
    store = store or TableStore.for_source(spark, source_dir)
    store.write("quarantine_orphan_order_lines", orphan_order_lines(read_feeds(spark, source_dir)))
    return store.read("quarantine_orphan_order_lines")


def run_cast_failure_quarantine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write rejected values to the ``quarantine_cast_failures`` table and return it."""
    store = store or TableStore.for_source(spark, source_dir)
    store.write("quarantine_cast_failures", cast_failure_quarantine(read_feeds(spark, source_dir)))
    return store.read("quarantine_cast_failures")


def run_date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_parse_audit(read_feeds(spark, source_dir).header)


def run_product_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    return product_duplicate_report(m.feeds.products, m.store_products)


def run_category_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_fill_audit(SalesModel.from_dir(spark, source_dir).store_products)


def run_null_rate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SalesModel.from_dir(spark, source_dir)
    return null_rate_profile(
        [
            (S.STORE_TABLES[S.PRODUCTS], m.store_products),
            (S.STORE_TABLES[S.HEADER], m.store_sales_order_header),
            (S.STORE_TABLES[S.DETAIL], m.store_sales_order_detail),
        ]
    )
