"""Incremental jobs: ingest newly landed files, keep published lines current.

Both are safe to stop and rerun. File ingest writes each file's rows into
that file's own partition with dynamic partition overwrite, so a repeated
file replaces itself instead of adding rows, and only then records the file
as done. The incremental publish folds new rows into current-state tables
with an idempotent latest-row rule and records the files it took only
after the published table is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.plans import current
from orderlake.plans.current import LANDING, merge_latest
from orderlake.plans.publish import publish_product
from orderlake.plans.store import store_products, typed_detail, typed_header
from orderlake.sources.contract import file_contract_report
from orderlake.sources.feeds import Feeds, read_feeds
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.tables import TableStore, checkpoint_dir, pinned

FILE_LOG = "ingest_file_log"
_LOG_SCHEMA = "file_id bigint, dataset string, passes boolean, n_rows bigint, done_at timestamp"


def _write_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.FILE_ID)
        .parquet(path)
    )


def ingest_new_files(spark: SparkSession, feeds: Feeds, target: TableStore, max_files: int | None = None) -> int:
    """Take landed files no earlier run finished, oldest first; returns how many.

    Rows of passing files go to the raw tables and rows of failing files to
    ``raw_quarantine``, each file into its own ``file_id`` partition.
    """
    target.ensure_namespace()
    report = file_contract_report(feeds.landed_files).join(
        feeds.landed_files.select(F.col("file_id").alias("__f"), "landed_at"), F.col("file_id") == F.col("__f")
    ).drop("__f")
    if target.exists(FILE_LOG):
        report = report.join(target.read(FILE_LOG).select(F.col("file_id").alias("__done")), F.col("file_id") == F.col("__done"), "left_anti")
    if max_files is not None:
        report = report.orderBy("landed_at", "file_id").limit(max_files)
    batch = report.select("file_id", "dataset", "passes").checkpoint() if checkpoint_dir(spark) else report.select("file_id", "dataset", "passes").cache()
    if batch.limit(1).count() == 0:
        return 0
    counts = []
    for ds in S.DATASETS:
        feed = feeds.feed(ds)
        files = batch.where(F.col("dataset") == ds).select(F.col("file_id").alias("__id"), "passes")
        rows = feed.join(files, feed[S.FILE_ID] == files["__id"], "inner")
        _write_partitions(rows.where("passes").drop("__id", "passes"), target.location(S.RAW_TABLES[ds]))
        quarantined = rows.where(~F.col("passes")).select(
            F.lit(ds).alias("dataset"), F.col(S.LOADED_AT), F.to_json(F.struct(*[c for c in feed.columns if c not in LANDING])).alias("row"), F.col(S.FILE_ID)
        )
        _write_partitions(quarantined, target.location("raw_quarantine"))
        counts.append(rows.groupBy(F.col("__id").alias("file_id")).agg(F.count(F.lit(1)).alias("n_rows")))
    n = counts[0].unionByName(counts[1]).unionByName(counts[2])
    log = batch.join(n, "file_id", "left").select(
        "file_id", "dataset", "passes", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("done_at"),
    )
    target.append(FILE_LOG, log)
    taken = batch.count()
    batch.unpersist()
    return taken


def ingested_rows(feeds: Feeds, target: TableStore, dataset: str) -> DataFrame:
    """The raw rows of a dataset taken so far, with the feed's columns and types."""
    feed = feeds.feed(dataset)
    return target.spark.read.schema(feed.schema).parquet(target.location(S.RAW_TABLES[dataset])).select(*feed.columns)


def run_incremental_file_ingest(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Ingest every landed file not yet taken; return the per-file log."""
    target = target or TableStore.for_source(spark, source_dir, prefix="ingest")
    ingest_new_files(spark, read_feeds(spark, source_dir), target)
    log = target.read(FILE_LOG)
    return log.groupBy("file_id").agg(F.max_by(F.struct("dataset", "passes", "n_rows"), "done_at").alias("l")).select(
        "file_id", "l.dataset", "l.passes", "l.n_rows"
    )


PUBLISHED = "publish_sales_lines"
HEADERS = "current_order_headers"
LINES = "current_order_lines"
PRODUCT_ROWS = "product_rows"
TAKEN = "published_files"


def published_lines(target: TableStore) -> KeyedTable:
    return KeyedTable(target, PUBLISHED, "SalesOrderDetailID")


def publish_increment(spark: SparkSession, feeds: Feeds, target: TableStore, until: dt.datetime | None = None) -> bool:
    """Fold the rows of files not yet taken (landed up to ``until``) into the published lines.

    Only lines of touched orders, of touched products, or themselves new are
    recomputed, and only the buckets of the published table that hold one of
    them are rewritten.
    """
    target.ensure_namespace()
    files = feeds.landed_files.select(F.col("file_id").alias("__file"), "landed_at")
    if until is not None:
        files = files.where(F.col("landed_at") <= F.lit(until))
    if target.exists(TAKEN):
        files = files.join(target.read(TAKEN).select(F.col("file_id").alias("__taken")), F.col("__file") == F.col("__taken"), "left_anti")
    files = pinned(files)
    if files.isEmpty():
        return False

    def new_rows(df: DataFrame) -> DataFrame:
        return df.join(files, F.col(S.FILE_ID) == F.col("__file"), "left_semi")

    # Read again for each use, with only the columns that it needs: that moves less than a copy of all rows.
    h_new = typed_header(new_rows(feeds.header), LANDING)
    d_new = typed_detail(new_rows(feeds.detail), LANDING)
    p_new = new_rows(feeds.products)
    headers, lines, published = KeyedTable(target, HEADERS, "SalesOrderID"), KeyedTable(target, LINES, "SalesOrderDetailID"), published_lines(target)
    first = not published.exists()
    if not first:
        touched = h_new.select("SalesOrderID").unionByName(d_new.select("SalesOrderID"))
        before = lines.read()
        if before is not None:
            moved = before.join(d_new.select(F.col("SalesOrderDetailID").alias("__d")), F.col("SalesOrderDetailID") == F.col("__d"), "left_semi")
            touched = touched.unionByName(moved.select("SalesOrderID"))
        touched = pinned(touched.where(F.col("SalesOrderID").isNotNull()).distinct())
    new_ids = d_new.select("SalesOrderDetailID").where(F.col("SalesOrderDetailID").isNotNull()).distinct()
    products = p_new.select("ProductID").distinct()

    merge_latest(headers, h_new, S.HEADER_COLUMNS)
    merge_latest(lines, d_new, S.DETAIL_COLUMNS)
    if target.exists(PRODUCT_ROWS):
        target.write(PRODUCT_ROWS, target.read(PRODUCT_ROWS).unionByName(p_new))
    else:
        target.write(PRODUCT_ROWS, p_new)

    pp = publish_product(store_products(target.read(PRODUCT_ROWS).drop(*LANDING)))
    now = lines.read()
    if now is not None and headers.exists() and first:
        # With nothing published yet, every current line is due.
        published.update(now.select("SalesOrderDetailID"), lambda _: current.sales_lines(now, headers.read(), pp))
    elif now is not None and headers.exists():
        affected = pinned(
            now.join(touched.withColumnRenamed("SalesOrderID", "__o"), F.col("SalesOrderID") == F.col("__o"), "left_semi")
            .unionByName(now.join(products.withColumnRenamed("ProductID", "__p"), F.col("ProductID") == F.col("__p"), "left_semi"))
            .unionByName(now.join(new_ids.withColumnRenamed("SalesOrderDetailID", "__n"), F.col("SalesOrderDetailID") == F.col("__n"), "left_semi"))
            .distinct()
        )
        fresh = current.sales_lines(affected, headers.read(), pp)
        ids = affected.select("SalesOrderDetailID").unionByName(new_ids).distinct()
        published.update(ids, lambda old: fresh if old is None else fresh.unionByName(old.join(ids, "SalesOrderDetailID", "left_anti")))
    target.append(TAKEN, files.select(F.col("__file").alias("file_id"), F.current_timestamp().alias("taken_at")))
    return True


def run_incremental_publish_orders(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Bring the published order lines up to date with every loaded row; return them."""
    target = target or TableStore.for_source(spark, source_dir, prefix="incremental")
    publish_increment(spark, read_feeds(spark, source_dir), target)
    published = published_lines(target).read()
    return published if published is not None else spark.createDataFrame([], current.sales_lines(
        typed_detail(read_feeds(spark, source_dir).detail, LANDING), typed_header(read_feeds(spark, source_dir).header, LANDING), None
    ).schema)
