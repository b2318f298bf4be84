"""History, incremental publish, streaming and basket mining on small data."""

import datetime as dt
import os
import uuid
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from golden import GOLDEN_PRODUCTS, T0
from orderlake.plans import baskets, history, incremental, refresh
from orderlake.plans.model import SalesModel
from orderlake.sources.feeds import read_feeds
from orderlake.operators.ordering import global_row_number
from orderlake.sources.tables import TableStore


def test_history_closes_a_version_on_change(spark, scratch):
    later = T0 + dt.timedelta(days=30)
    # Product 1 is re-sent unchanged, product 2 with a new color, in a second file.
    rows = [r + (1, T0) for r in GOLDEN_PRODUCTS[:2]]
    rows.append(GOLDEN_PRODUCTS[0] + (2, later))
    rows.append(GOLDEN_PRODUCTS[1][:4] + ("Green",) + GOLDEN_PRODUCTS[1][5:] + (2, later))
    schema = "ProductID bigint, " + ", ".join(f"c{i} string" for i in range(14)) + ", file_id bigint, loaded_at timestamp"
    names = ["ProductID", "ProductDesc", "ProductNumber", "MakeFlag", "Color", "SafetyStockLevel", "ReorderPoint", "StandardCost",
             "ListPrice", "Size", "SizeUnitMeasureCode", "Weight", "WeightUnitMeasureCode", "ProductCategoryName", "ProductSubCategoryName",
             "file_id", "loaded_at"]
    feed = spark.createDataFrame(rows, schema).toDF(*names)
    h = {(r["ProductID"], r["Color"]): (r["valid_from"], r["valid_to"], r["is_current"]) for r in history.product_history(feed).collect()}
    naive = lambda t: t.replace(tzinfo=None)
    assert h[(1, "Red")] == (naive(T0), None, True)
    assert h[(2, None)] == (naive(T0), naive(later), False)
    assert h[(2, "Green")] == (naive(later), None, True)
    # File by file, the later one first, the merged table ends the same.
    target = TableStore(spark, root=f"{scratch}/history", namespace=f"h_{uuid.uuid4().hex[:6]}")
    assert history.merge_product_history(feed.where("file_id = 2"), target)
    assert history.merge_product_history(feed, target) and not history.merge_product_history(feed, target)
    assert rows_of_spark(target.read(history.HISTORY)) == rows_of_spark(history.product_history(feed))


def test_incremental_publish_equals_batch(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    feeds = read_feeds(spark, source)
    target = TableStore(spark, root=f"{scratch}/inc", namespace=f"i_{uuid.uuid4().hex[:6]}")
    for cut in (dt.datetime(2021, 6, 1), dt.datetime(2023, 6, 1), None):
        incremental.publish_increment(spark, feeds, target, until=cut)
    assert not incremental.publish_increment(spark, feeds, target)
    want = SalesModel.from_dir(spark, source).sales_lines_current
    assert rows_of_spark(incremental.published_lines(target).read()) == rows_of_spark(want)


def test_file_ingest_takes_each_file_once(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    feeds = read_feeds(spark, source)
    target = TableStore(spark, root=f"{scratch}/ing", namespace=f"f_{uuid.uuid4().hex[:6]}")
    while incremental.ingest_new_files(spark, feeds, target, max_files=3):
        pass
    log = incremental.run_incremental_file_ingest(spark, source, target)
    n = {r["file_id"]: r["n_rows"] for r in log.collect()}
    assert len(n) == feeds.landed_files.count()
    raw = target.read("raw_sales_order_detail").count() + target.read("raw_quarantine").where(F.col("dataset") == "sales_order_detail").count()
    assert raw == feeds.detail.count()
    want = refresh.raw_landing_with_quarantine(feeds)["raw_sales_order_detail"]
    got = incremental.ingested_rows(feeds, target, "sales_order_detail")
    assert got.dtypes == want.dtypes and rows_of_spark(got) == rows_of_spark(want)


def test_global_positions_are_exact(spark):
    order = [F.col("value"), F.col("id")]
    rows = spark.range(1_000_000).select("id", (F.xxhash64("id") % 1000).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    numbered = global_row_number(rows, order, "position")
    got = numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position"), F.max(F.length("extra"))).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000, 64)


def test_basket_pairs_match_brute_force(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    lines = SalesModel.from_dir(spark, source).sales_lines_current
    bask = {}
    for r in lines.select("SalesOrderID", "ProductID").where("ProductID is not null").collect():
        bask.setdefault(r[0], set()).add(r[1])
    counts = Counter(p for items in bask.values() for p in combinations(sorted(items), 2))
    want = {p: c for p, c in counts.items() if c >= 3}
    got = {(r["product_a"], r["product_b"]): r["n_orders"] for r in baskets.basket_pairs(lines, min_orders=3).collect()}
    assert got == want


def test_product_clusters_compute_their_pairs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    pairs = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "product_a long, product_b long").mapInPandas(counted, "product_a long, product_b long")
    got = {tuple(r) for r in baskets.product_affinity_components(pairs).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2)}
    assert seen.value == 3


def test_store_products_plan_limits_before_shuffle(spark, data_dir):
    m = SalesModel.from_dir(spark, os.path.join(data_dir, "sf0.001"))
    plan = m.store_products._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_basket_pairs_get_more_tasks_with_more_rows(spark, monkeypatch):
    from orderlake.operators import baskets as operators

    monkeypatch.setattr(operators, "ROWS_PER_TASK", 10)
    items = spark.range(200).select((F.col("id") / 2).cast("long").alias("basket"), (F.col("id") % 2).alias("item"))
    pairs = operators.frequent_pairs(items, 3)
    assert pairs.select(F.expr("1")).where("n_orders > 0").count() == 1 and tuple(pairs.first()) == (0, 1, 100)
    assert ", 21), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().toString()


def test_incremental_publish_copies_no_whole_rows(spark, scratch, golden, monkeypatch):
    copied = []
    pinned = incremental.pinned
    monkeypatch.setattr(incremental, "pinned", lambda df: copied.append(df.columns) or pinned(df))
    target = TableStore(spark, root=f"{scratch}/inc", namespace=f"i_{uuid.uuid4().hex[:6]}")
    assert incremental.publish_increment(spark, read_feeds(spark, golden), target)
    assert copied == [["__file", "landed_at"]]
    assert rows_of_spark(incremental.published_lines(target).read()) == rows_of_spark(SalesModel.from_dir(spark, golden).sales_lines_current)


def test_top_scores_equal_scoring_every_pair(spark):
    import numpy as np

    from orderlake.operators.top_scores import top_scores

    random = np.random.default_rng(3)
    queries, candidates = random.integers(-9, 10, (120, 4)), random.integers(-9, 10, (400, 4)) * random.integers(0, 4, (400, 1))
    queries[0] = 0
    frame = lambda vectors: spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id int, features array<float>")
    every = queries @ candidates.T
    for settings in ({"longest_rows": 7, "box_rows": 8, "part_rows": 90}, {}):
        got = {}
        for r in top_scores(frame(queries), frame(candidates), 5, **settings).orderBy("query", "rank").collect():
            assert r["score"] == every[r["query"], r["candidate"]]
            got.setdefault(r["query"], []).append((r["rank"], r["candidate"], r["score"]))
        assert len(got) == 120
        for query, found in got.items():
            assert [f[0] for f in found] == [1, 2, 3, 4, 5] and len({f[1] for f in found}) == 5
            assert [f[2] for f in found] == sorted(every[query], reverse=True)[:5]
    assert top_scores(frame(queries), frame(candidates[:3]), 5).count() == 360
