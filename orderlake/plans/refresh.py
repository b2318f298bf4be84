"""The staged refresh: raw → store → publish → analysis, ten tables.

Each stage reads what the previous stage wrote, so nothing is recomputed
from the feeds twice, and each table is replaced whole. Checks run before
their stage writes anything: a failing header contract or key check stops
the run and leaves that stage's tables untouched.

A refresh logs every table write with a fingerprint of its inputs. A
restarted refresh on unchanged inputs skips stages whose tables all
finished and rebuilds the rest, so it ends with the same tables as one
uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.operators.quality import duplicate_key_count, key_check_report, orphan_count
from orderlake.plans import analysis, publish, store
from orderlake.plans.current import LANDING, current_order_headers, current_order_lines
from orderlake.sources.contract import ContractError, file_contract_report
from orderlake.sources.exports import read_csv_exports
from orderlake.sources.feeds import Feeds, read_feeds
from orderlake.sources.tables import TableStore, pinned

log = logging.getLogger(__name__)

#: Failing files that an error message names; the report of a landing lists them all.
SHOWN_FAILURES = 20

STAGES = ("raw_landing", "store_layer", "publish_product", "publish_orders", "analysis")
STAGE_TABLES = {
    "raw_landing": tuple(S.RAW_TABLES[d] for d in S.DATASETS),
    "store_layer": tuple(S.STORE_TABLES[d] for d in S.DATASETS),
    "publish_product": (S.PUBLISH_PRODUCT,),
    "publish_orders": (S.PUBLISH_ORDERS,),
    "analysis": (S.TOP_COLOR, S.AVG_LEADTIME),
}


@dataclass
class RefreshResult:
    """Tables written by a refresh with their row counts, and how it ended."""

    written: list[tuple[str, int]] = field(default_factory=list)
    failed_stage: str | None = None
    reason: str | None = None
    skipped_stages: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.failed_stage is None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.written, "table_name string, row_count bigint")


def contract_failures(landed_files: DataFrame) -> DataFrame:
    """Landed files missing a required column: dataset, file_id, missing_columns."""
    return file_contract_report(landed_files).where(~F.col("passes")).select("dataset", "file_id", "missing_columns")


def store_checks(m_products: DataFrame, m_header: DataFrame, m_detail: DataFrame) -> DataFrame:
    """The five key checks as one report, one row per check.

    Keys arrive typed in the feeds, so each check scans only its key columns.
    """
    return key_check_report(
        [
            ("pk_store_products", duplicate_key_count(m_products, ["ProductID"])),
            ("pk_store_sales_order_header", duplicate_key_count(m_header, ["SalesOrderID"])),
            ("pk_store_sales_order_detail", duplicate_key_count(m_detail, ["SalesOrderDetailID"])),
            ("fk_detail_header", orphan_count(m_detail, m_header, ["SalesOrderID"], ["SalesOrderID"])),
            ("fk_detail_product", orphan_count(m_detail, m_products, ["ProductID"], ["ProductID"])),
        ]
    )


def fingerprint(feeds: Feeds, source: str) -> str:
    """A cheap identity of the inputs: the landed-file registry and the feed files.

    Files are summed up in Spark, which reads no column for it, so no list of
    them passes through the driver however many have landed.
    """
    registry = feeds.landed_files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_id", "dataset", "file_name", "landed_at"))).first()
    parts = [source, *registry]
    if not feeds.registry_names_feed_files:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        for ds in S.DATASETS:
            parts += feeds.feed(ds).agg(F.count(F.lit(1)), F.sum(F.pmod(file, F.lit(2**31 - 1)))).first()
    return "|".join(map(str, parts))


class Refresh:
    """One refresh run over a set of feeds into a table store."""

    def __init__(self, spark: SparkSession, feeds: Feeds, target: TableStore, source: str = ""):
        self.spark = spark
        self.feeds = feeds
        self.target = target
        self.source = source

    def _write(self, name: str, df: DataFrame, fp: str, result: RefreshResult) -> None:
        n = self.target.write(name, df, fp)
        log.info("%s -> %d rows", self.target.qualified(name), n)
        result.written.append((name, n))

    def raw_landing(self, fp: str, result: RefreshResult) -> None:
        failures = contract_failures(self.feeds.landed_files)
        shown = failures.orderBy("dataset", "file_id").limit(SHOWN_FAILURES).collect()
        if shown:
            detail = "; ".join(f"{r['dataset']} file {r['file_id']} is missing {list(r['missing_columns'])}" for r in shown)
            raise ContractError(f"{failures.count()} landed files fail the header contract, among them: {detail}")
        for ds in S.DATASETS:
            self._write(S.RAW_TABLES[ds], self.feeds.feed(ds), fp, result)

    def store_layer(self, fp: str, result: RefreshResult) -> None:
        raw = {ds: self.target.read(S.RAW_TABLES[ds]) for ds in S.DATASETS}
        products = store.store_products(raw[S.PRODUCTS].drop(*LANDING))
        header = store.store_sales_order_header(raw[S.HEADER])
        detail = store.store_sales_order_detail(raw[S.DETAIL])
        failed = [r for r in store_checks(products, header, detail).collect() if not r["passed"]]
        if failed:
            raise ContractError("key checks failed: " + "; ".join(f"{r['check_name']} has {r['violations']} violations" for r in failed))
        self._write(S.STORE_TABLES[S.PRODUCTS], products, fp, result)
        self._write(S.STORE_TABLES[S.HEADER], header, fp, result)
        self._write(S.STORE_TABLES[S.DETAIL], detail, fp, result)

    def publish_product(self, fp: str, result: RefreshResult) -> None:
        self._write(S.PUBLISH_PRODUCT, publish.publish_product(self.target.read(S.STORE_TABLES[S.PRODUCTS])), fp, result)

    def publish_orders(self, fp: str, result: RefreshResult) -> None:
        df = publish.publish_orders(self.target.read(S.STORE_TABLES[S.DETAIL]), self.target.read(S.STORE_TABLES[S.HEADER]))
        self._write(S.PUBLISH_ORDERS, df, fp, result)

    def analysis(self, fp: str, result: RefreshResult) -> None:
        orders, products = self.target.read(S.PUBLISH_ORDERS), self.target.read(S.PUBLISH_PRODUCT)
        self._write(S.TOP_COLOR, analysis.top_color_by_year(orders, products), fp, result)
        self._write(S.AVG_LEADTIME, analysis.avg_leadtime_by_category(orders, products), fp, result)

    def run(self, resume: bool = False) -> RefreshResult:
        """Run the stages in order, stopping at the first failure.

        With ``resume``, a stage whose tables all finished from the same
        inputs in an earlier run is skipped and its counts reported again.
        """
        result = RefreshResult()
        self.target.ensure_namespace()
        fp = fingerprint(self.feeds, self.source)
        done = self.target.finished(fp) if resume else {}
        for stage in STAGES:
            tables = STAGE_TABLES[stage]
            if resume and all(t in done for t in tables):
                result.written.extend((t, done[t]) for t in tables)
                result.skipped_stages.append(stage)
                continue
            try:
                getattr(self, stage)(fp, result)
            except ContractError as err:
                result.failed_stage, result.reason = stage, str(err)
                log.error("refresh stopped at %s: %s", stage, err)
                break
        return result


def row_count_audit(feeds: Feeds) -> DataFrame:
    """Rows each of the ten tables would hold, computed from the inputs; check failures are ignored.

    Tables with the same rows share one count, and the order join runs once: on
    keys, after headers and lines have been counted by them.
    """

    def counts(df: DataFrame, **rows: Column) -> DataFrame:
        named = [F.struct(F.lit(name).alias("table_name"), n.cast("bigint").alias("row_count")) for name, n in rows.items()]
        return df.agg(F.array(*named).alias("rows")).select(F.inline("rows"))

    every = F.count(F.lit(1))
    products = publish.publish_product(store.store_products(feeds.products)).select("ProductID", "ProductCategoryName")
    headers = store.store_sales_order_header(feeds.header).groupBy("SalesOrderID", F.year("OrderDate").alias("OrderYear")).agg(every.alias("n_headers"))
    lines = store.store_sales_order_detail(feeds.detail).groupBy("SalesOrderID", "ProductID").agg(every.alias("n_lines"))
    orders = lines.join(headers, "SalesOrderID").groupBy("OrderYear", "ProductID").agg(F.sum(F.col("n_lines") * F.col("n_headers")).alias("n"))
    answers = orders.join(products, "ProductID", "left")
    distinct = lambda name: F.count_distinct(F.struct(name))  # NULL is a group of its own
    parts = [
        counts(feeds.products, **{S.RAW_TABLES[S.PRODUCTS]: every}),
        counts(feeds.header, **{S.RAW_TABLES[S.HEADER]: every, S.STORE_TABLES[S.HEADER]: every}),
        counts(feeds.detail, **{S.RAW_TABLES[S.DETAIL]: every, S.STORE_TABLES[S.DETAIL]: every}),
        counts(products, **{S.STORE_TABLES[S.PRODUCTS]: every, S.PUBLISH_PRODUCT: every}),
        counts(answers, **{S.PUBLISH_ORDERS: F.coalesce(F.sum("n"), F.lit(0)), S.TOP_COLOR: distinct("OrderYear"), S.AVG_LEADTIME: distinct("ProductCategoryName")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_landing_with_quarantine(feeds: Feeds) -> dict[str, DataFrame]:
    """Rows of passing files per raw table, and every other row in quarantine.

    The list of passing files is usually small enough for Spark to broadcast.
    """
    report = file_contract_report(feeds.landed_files).select("file_id", "dataset", "passes")
    passing = report.where("passes").select(F.col("file_id").alias("__f"))
    out = {}
    quarantine = None
    for ds in S.DATASETS:
        feed = feeds.feed(ds)
        out[S.RAW_TABLES[ds]] = feed.join(passing, feed[S.FILE_ID] == passing["__f"], "left_semi")
        rejected = feed.join(passing, feed[S.FILE_ID] == passing["__f"], "left_anti")
        part = rejected.select(
            F.lit(ds).alias("dataset"),
            F.col(S.FILE_ID),
            F.col(S.LOADED_AT),
            F.to_json(F.struct(*[c for c in feed.columns if c not in LANDING])).alias("row"),
        )
        quarantine = part if quarantine is None else quarantine.unionByName(part)
    reasons = file_contract_report(feeds.landed_files).select(
        F.col("file_id").alias("__qf"), F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")).alias("reason")
    )
    out["raw_quarantine"] = quarantine.join(reasons, quarantine[S.FILE_ID] == reasons["__qf"], "left").drop("__qf")
    return out


def run_raw_landing(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Check every landed header; replace the raw tables only if all pass.

    Returns the failing files (empty when the raw tables were replaced).
    """
    feeds = read_feeds(spark, source_dir)
    target = target or TableStore.for_source(spark, source_dir)
    refresh = Refresh(spark, feeds, target, source_dir)
    failures = contract_failures(feeds.landed_files)
    result = RefreshResult()
    try:
        refresh.raw_landing(fingerprint(feeds, source_dir), result)
    except ContractError as err:
        log.error("%s", err)
    return failures


def run_store_layer(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Run the five key checks; replace the store tables only if all pass.

    Returns the check report.
    """
    feeds = read_feeds(spark, source_dir)
    target = target or TableStore.for_source(spark, source_dir)
    products = store.store_products(feeds.products)
    header = store.store_sales_order_header(feeds.header)
    detail = store.store_sales_order_detail(feeds.detail)
    rows = store_checks(products, header, detail).collect()
    if all(r["passed"] for r in rows):
        fp = fingerprint(feeds, source_dir)
        for ds, df in ((S.PRODUCTS, products), (S.HEADER, header), (S.DETAIL, detail)):
            n = target.write(S.STORE_TABLES[ds], df, fp)
            log.info("%s -> %d rows", target.qualified(S.STORE_TABLES[ds]), n)
    else:
        log.error("store tables not written; failed checks: %s", [r["check_name"] for r in rows if not r["passed"]])
    return spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")


def run_publish_product(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Replace ``publish_product`` from the products feed and return it."""
    target = target or TableStore.for_source(spark, source_dir)
    feeds = read_feeds(spark, source_dir)
    n = target.write(S.PUBLISH_PRODUCT, publish.publish_product(store.store_products(feeds.products)))
    log.info("%s -> %d rows", target.qualified(S.PUBLISH_PRODUCT), n)
    return target.read(S.PUBLISH_PRODUCT)


def run_publish_orders(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Replace ``publish_orders`` from the order feeds and return it."""
    target = target or TableStore.for_source(spark, source_dir)
    feeds = read_feeds(spark, source_dir)
    df = publish.publish_orders(store.store_sales_order_detail(feeds.detail), store.store_sales_order_header(feeds.header))
    n = target.write(S.PUBLISH_ORDERS, df)
    log.info("%s -> %d rows", target.qualified(S.PUBLISH_ORDERS), n)
    return target.read(S.PUBLISH_ORDERS)


def run_full_refresh(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Rebuild all ten tables; return ``(table_name, row_count)`` of those written."""
    target = target or TableStore.for_source(spark, source_dir)
    result = Refresh(spark, read_feeds(spark, source_dir), target, source_dir).run()
    return result.to_df(spark)


ANSWERS = "table_name string, OrderYear int, Color string, Revenue decimal(28,4), ProductCategoryName string, AvgLeadTimeInBusinessDays double"


def both_answers(target: TableStore) -> DataFrame:
    """Both analysis tables as one; ``table_name`` names the answer, columns of the other one are NULL."""
    parts = [target.read(name).select(F.lit(name).alias("table_name"), "*") for name in (S.TOP_COLOR, S.AVG_LEADTIME)]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("table_name", "OrderYear", "Color", "Revenue", "ProductCategoryName", "AvgLeadTimeInBusinessDays")


def refresh_from_csv(spark: SparkSession, paths: Mapping[str, str], target: TableStore) -> DataFrame:
    """Rebuild all ten tables from CSV exports and return both answers.

    ``paths`` maps each dataset to its CSV file or folder. A failed stage is
    logged with its reason, and no rows are returned.
    """
    try:
        feeds = read_csv_exports(spark, paths)
    except ContractError as err:
        log.error("refresh stopped before landing: %s", err)
        return spark.createDataFrame([], ANSWERS)
    if not Refresh(spark, feeds, target, "|".join(paths[d] for d in S.DATASETS)).run().ok:
        return spark.createDataFrame([], ANSWERS)
    return both_answers(target)


STORE_QUARANTINE = "store_quarantine"


def lines_with_faults(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``reason``: why a line belongs to no order or product, NULL if it does."""
    key = lambda parent, name: parent.where(F.col(name).isNotNull()).select(F.col(name), F.lit(True).alias(f"has_{name}")).distinct()
    joined = lines.join(key(headers, "SalesOrderID"), "SalesOrderID", "left").join(key(products, "ProductID"), "ProductID", "left")
    reason = (
        F.when(F.col("SalesOrderID").isNull(), "no SalesOrderID")
        .when(F.col("has_SalesOrderID").isNull(), "unknown order")
        .when(F.col("ProductID").isNull(), "no ProductID")
        .when(F.col("has_ProductID").isNull(), "unknown product")
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def refresh_with_quarantine(feeds: Feeds, target: TableStore, source: str = "") -> RefreshResult:
    """Rebuild all ten tables from feeds with faults, setting bad rows aside instead of stopping.

    Rows of files that fail the header contract go to ``raw_quarantine``. Of the
    rest, orders and lines are merged to their latest version; rows without a
    key and lines without an order or product go to ``store_quarantine`` with the
    reason. The five key checks then run on the written store tables.
    """
    run, result, fp = Refresh(target.spark, feeds, target, source), RefreshResult(), fingerprint(feeds, source)
    for name, df in raw_landing_with_quarantine(feeds).items():
        run._write(name, df, fp, result)
    raw = {ds: target.read(S.RAW_TABLES[ds]) for ds in S.DATASETS}
    run._write(S.STORE_TABLES[S.PRODUCTS], store.store_products(raw[S.PRODUCTS].drop(*LANDING)), fp, result)
    run._write(S.STORE_TABLES[S.HEADER], current_order_headers(raw[S.HEADER]).drop(*LANDING), fp, result)
    products, headers = target.read(S.STORE_TABLES[S.PRODUCTS]), target.read(S.STORE_TABLES[S.HEADER])
    lines = pinned(lines_with_faults(current_order_lines(raw[S.DETAIL]).drop(*LANDING), headers, products))
    run._write(S.STORE_TABLES[S.DETAIL], lines.where("reason IS NULL").drop("reason"), fp, result)

    aside = lambda ds, rows, reason: rows.select(F.lit(ds).alias("dataset"), reason.alias("reason"), F.to_json(F.struct(*[c for c in rows.columns if c != "reason"])).alias("row"))
    keyless = [aside(ds, raw[ds].where(F.col(S.KEYS[ds]).isNull()), F.lit(f"no {S.KEYS[ds]}")) for ds in (S.HEADER, S.DETAIL)]
    run._write(STORE_QUARANTINE, reduce(DataFrame.unionByName, [*keyless, aside(S.DETAIL, lines.where("reason IS NOT NULL"), F.col("reason"))]), fp, result)

    failed = [r["check_name"] for r in store_checks(products, headers, target.read(S.STORE_TABLES[S.DETAIL])).collect() if not r["passed"]]
    if failed:
        raise ContractError(f"key checks failed after quarantine: {failed}")
    for stage in STAGES[2:]:
        getattr(run, stage)(fp, result)
    return result


def run_refresh_with_quarantine(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Refresh from feeds with faults and return both answers."""
    target = target or TableStore.for_source(spark, source_dir, prefix="quarantined")
    refresh_with_quarantine(read_feeds(spark, source_dir), target, source_dir)
    return both_answers(target)


def run_resume_refresh(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Finish a stopped refresh on unchanged inputs, skipping finished stages."""
    target = target or TableStore.for_source(spark, source_dir)
    result = Refresh(spark, read_feeds(spark, source_dir), target, source_dir).run(resume=True)
    return result.to_df(spark)


def run_row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_count_audit(read_feeds(spark, source_dir))


def run_raw_landing_with_quarantine(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    """Write the three raw tables from passing files and ``raw_quarantine``; return counts."""
    target = target or TableStore.for_source(spark, source_dir)
    written = []
    for name, df in raw_landing_with_quarantine(read_feeds(spark, source_dir)).items():
        written.append((name, target.write(name, df)))
    return spark.createDataFrame(written, "table_name string, row_count bigint")
