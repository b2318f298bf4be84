"""Alerts on orders whose lines have arrived but whose header has not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.tables import TableStore, pinned
from orderlake.streaming.jobs import _run, checkpoint_for, feed_location, feed_stream

ARRIVALS = "stream_order_arrivals"
ALERTS = "stream_orders_without_header"
CLOCK = "stream_arrival_clock"
SCHEMA = "SalesOrderID bigint, first_line_at timestamp, header_at timestamp"


def _first_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("SalesOrderID").agg(F.min("first_line_at").alias("first_line_at"), F.min("header_at").alias("header_at"))


def orders_without_header(arrivals: DataFrame, now) -> DataFrame:
    """Orders whose deadline, 24 hours after their first line, has passed without a header before it."""
    deadline = F.col("first_line_at") + F.expr("INTERVAL '24' HOUR")
    return arrivals.where((deadline < F.lit(now)) & (F.col("header_at").isNull() | (F.col("header_at") > deadline)))


def watch_headers(spark: SparkSession, paths: dict[str, str], target: TableStore, checkpoint: str) -> DataFrame:
    """Keep the alert table current from the streamed header and line feeds, and return it.

    The state holds each order's first line and first header by load time, so
    the order of arrival and repeated rows do not matter. Time is the latest
    load time seen. A batch looks again at the orders it touched and at those
    whose deadline passed since the last batch; time moves on only after their
    alerts are written, so a stopped batch can be run again.
    """
    arrivals, alerts = KeyedTable(target, ARRIVALS, "SalesOrderID"), KeyedTable(target, ALERTS, "SalesOrderID")

    def step(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        before = target.read(CLOCK).first()[0] if target.exists(CLOCK) else None
        now = batch.agg(F.max(F.greatest("first_line_at", "header_at"))).first()[0]
        if now is None:
            batch.unpersist()
            return
        now = max(now, before or now)
        rows = batch.where("SalesOrderID IS NOT NULL")
        arrivals.update(rows.select("SalesOrderID"), lambda old: _first_arrivals(rows if old is None else old.unionByName(rows)))
        state = arrivals.read()
        if state is not None:
            touched = state.join(rows.select("SalesOrderID").distinct(), "SalesOrderID", "left_semi")
            if before is not None:
                expired = (F.col("first_line_at") >= F.lit(before) - F.expr("INTERVAL '24' HOUR")) & (F.col("first_line_at") < F.lit(now) - F.expr("INTERVAL '24' HOUR"))
                touched = touched.unionByName(state.where(expired)).distinct()
            touched = pinned(touched)
            fresh, ids = orders_without_header(touched, now), touched.select("SalesOrderID")
            alerts.update(ids, lambda old: fresh if old is None else fresh.unionByName(old.join(ids, "SalesOrderID", "left_anti")))
        target.write(CLOCK, spark.createDataFrame([(now,)], "now timestamp"))
        for table in (arrivals, alerts):
            table.remove_replaced()
        target.remove_replaced(CLOCK)
        batch.unpersist()

    at, none = F.col(S.LOADED_AT), F.lit(None).cast("timestamp")
    lines = feed_stream(spark, paths[S.DETAIL]).select("SalesOrderID", at.alias("first_line_at"), none.alias("header_at"))
    headers = feed_stream(spark, paths[S.HEADER]).select("SalesOrderID", none.alias("first_line_at"), at.alias("header_at"))
    _run(lines.unionByName(headers).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    found = alerts.read()
    return found if found is not None else spark.createDataFrame([], SCHEMA)


ORDERS_WITHOUT_HEADER_SQL = (
    "WITH l AS (SELECT SalesOrderID, min(loaded_at) AS first_line_at FROM order_detail_feed WHERE SalesOrderID IS NOT NULL GROUP BY 1), "
    "h AS (SELECT SalesOrderID, min(loaded_at) AS header_at FROM order_header_feed GROUP BY 1), "
    "n AS (SELECT greatest((SELECT max(loaded_at) FROM order_detail_feed), (SELECT max(loaded_at) FROM order_header_feed)) AS now) "
    "SELECT l.SalesOrderID, first_line_at, header_at FROM l LEFT JOIN h ON l.SalesOrderID = h.SalesOrderID, n "
    "WHERE first_line_at + INTERVAL 24 HOUR < now AND (header_at IS NULL OR header_at > first_line_at + INTERVAL 24 HOUR)"
)


def run_stream_orders_without_header(spark: SparkSession, source_dir: str, target: TableStore | None = None) -> DataFrame:
    target = target or TableStore.for_source(spark, source_dir, prefix="stream_orders_without_header")
    paths = {ds: feed_location(source_dir, ds) for ds in (S.HEADER, S.DETAIL)}
    return watch_headers(spark, paths, target, checkpoint_for(spark, "orders_without_header", source_dir))
