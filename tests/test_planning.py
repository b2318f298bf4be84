"""Planning reports, product matching, sequences and missing headers against plain Python on small rows."""

import datetime as dt
import itertools
import os
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, rows_of_sql
from golden import GOLDEN_DETAIL, GOLDEN_HEADERS, T0, write_feeds
from orderlake.operators.ordering import running_total_before
from orderlake.plans import matching, planning, restatement, sequences, unusual
from orderlake.sources.tables import TableStore
from orderlake.streaming import waiting

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("run, sql", [
    (planning.run_gross_margin_by_year_category, planning.GROSS_MARGIN_BY_YEAR_CATEGORY_SQL),
    (planning.run_product_abc_classes, planning.PRODUCT_ABC_CLASSES_SQL),
    (planning.run_open_orders_by_day, planning.OPEN_ORDERS_BY_DAY_SQL),
    (restatement.run_revenue_restatement_by_month, restatement.REVENUE_RESTATEMENT_BY_MONTH_SQL),
    (unusual.run_unusual_revenue_days, unusual.UNUSUAL_REVENUE_DAYS_SQL),
    (matching.run_product_record_matches, matching.PRODUCT_RECORD_MATCHES_SQL),
    (waiting.run_stream_orders_without_header, waiting.ORDERS_WITHOUT_HEADER_SQL),
])
def test_report_equals_sql(spark, data_dir, run, sql):
    source = os.path.join(data_dir, "sf0.001")
    assert rows_of_spark(run(spark, source)) == rows_of_sql(source, sql)


def test_running_total_is_exact_over_many_ranges(spark):
    rows = spark.range(20_000).select("id", (F.xxhash64("id") % 1000).cast("decimal(18,4)").alias("value"))
    out, total = running_total_before(rows, [F.col("value").desc(), F.col("id")], F.col("value"), "ahead", partitions=7)
    want, so_far = {}, Decimal(0)
    for r in sorted(rows.collect(), key=lambda r: (-r.value, r.id)):
        want[r.id], so_far = so_far, so_far + r.value
    assert {r.id: r.ahead for r in out.collect()} == want and total == so_far


def test_abc_limits_are_exact(spark):
    # Made-up revenues of 80, 15 and 5 per cent, a return, and a product that never sold.
    lines = spark.createDataFrame([(1, Decimal(80)), (2, Decimal(15)), (3, Decimal(5)), (4, Decimal(-7)), (9, Decimal(99))], "ProductID long, TotalLineExtendedPrice decimal(18,4)")
    products = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "ProductID long")
    got = {r.ProductID: (r.share_before, r.abc_class) for r in planning.product_abc_classes(lines, products).collect()}
    assert got == {1: (0.0, "A"), 2: (0.8, "B"), 3: (0.95, "C"), 4: (None, "C"), 5: (None, "C")}


def test_month_is_restated_by_late_and_moved_rows(spark, scratch):
    """Order 10 of January is corrected after the close and moved to February; a line of order 11 comes late."""
    folder = write_feeds(spark, f"{scratch}/restated", headers=GOLDEN_HEADERS[:2], detail=GOLDEN_DETAIL[:3])
    at = lambda day: dt.datetime(2021, *day, tzinfo=dt.timezone.utc)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    loaded = lambda df, day: df.withColumn("loaded_at", F.lit(at(day)))
    headers, lines = loaded(read("order_header_feed"), (1, 10)), loaded(read("order_detail_feed"), (1, 10))
    moved = loaded(headers.where("SalesOrderID = 10").withColumn("OrderDate", F.lit("2021-02-03")), (2, 1))
    late = loaded(lines.where("SalesOrderDetailID = 3").withColumn("SalesOrderDetailID", F.lit(30).cast("long")), (2, 2))
    from orderlake.plans.current import LANDING
    from orderlake.plans.store import typed_detail, typed_header

    out = restatement.revenue_restatement_by_month(typed_header(headers.unionByName(moved), LANDING), typed_detail(lines.unionByName(late), LANDING))
    got = {r.order_month: tuple(r)[1:] for r in out.collect()}
    money = Decimal
    # The move was loaded at the very moment of the close, so January closed without it.
    assert got == {
        dt.date(2021, 1, 1): (3, 2, money("399.8"), money("280"), money("-119.8")),
        dt.date(2021, 2, 1): (2, 2, money("259.8"), money("259.8"), money("0")),
    }


def test_sequences_match_brute_force(spark):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = [(c, start + DAY * rng.randint(0, 6), rng.choice("abcd")) for c in range(40) for _ in range(rng.randint(1, 7))]
    odd = [(None, start, "a"), (1, None, "a"), (2, start, None), (99, start, "z")]
    got = sequences.purchase_sequences(spark.createDataFrame(rows + odd, "CustomerID long, OrderDate date, ProductSubCategoryName string"), percent=20)
    bought = {}
    for c, day, sub in [*rows, odd[-1]]:
        bought.setdefault(c, set()).add((day, sub))

    def follows(purchases, sequence):
        last = dt.date.min
        for member in sequence:
            later = [day for day, sub in purchases if sub == member and day > last]
            if not later:
                return False
            last = min(later)
        return True

    counts = {s: sum(follows(p, s) for p in bought.values()) for n in range(2, 8) for s in itertools.product("abcdz", repeat=n) if n < 6 or len(set(s)) < 3}
    want = {s: n for s, n in counts.items() if n * 100 >= 20 * len(bought)}
    assert want and {tuple(r.sequence): r.n_customers for r in got.collect()} == want


def test_matches_find_every_pair(spark):
    # Made-up catalog entries.
    rows = [(1, "Road  Bike red 48", "Red"), (2, " road bike RED 48 ", None), (3, "road bike red 52", "N/A"), (4, "Road Bike red 48", "Blue"), (5, "ab", None), (6, "AB", ""), (7, "  ", None), (8, None, None), (9, "pump", "Red")]
    products = spark.createDataFrame(rows, "ProductID long, ProductDesc string, Color string").withColumns({"Size": F.lit(None).cast("string"), "ProductSubCategoryName": F.lit("x")})
    got = {(r.ProductID_a, r.ProductID_b): r.similarity for r in matching.product_record_matches(products).collect()}
    grams = lambda t: {t[i : i + 3] for i in range(max(1, len(t) - 2))}
    a, b = grams("road bike red 48"), grams("road bike red 52")
    near = len(a & b) / len(a | b)
    assert near >= 0.75 and got == {(1, 2): 1.0, (2, 4): 1.0, (5, 6): 1.0, (1, 3): near, (2, 3): near, (3, 4): near}


def test_alerts_wait_for_the_deadline_and_fill_in_late_headers(spark, scratch):
    folder = f"{scratch}/waiting_{uuid.uuid4().hex[:6]}"
    hours = lambda h: T0 + dt.timedelta(hours=h)
    write = lambda feed, name, rows: spark.createDataFrame(rows, "SalesOrderID long, loaded_at timestamp").coalesce(1).write.parquet(f"{folder}/{feed}_{name}.parquet")
    target = TableStore(spark, root=f"{scratch}/waiting", namespace=f"w_{uuid.uuid4().hex[:6]}")
    run = lambda: {r.SalesOrderID: r.header_at and r.header_at.replace(tzinfo=dt.timezone.utc) for r in waiting.run_stream_orders_without_header(spark, folder, target).collect()}
    write("order_detail_feed", 1, [(1, hours(0)), (2, hours(0)), (3, hours(0)), (None, hours(0))])
    write("order_header_feed", 1, [(1, hours(24)), (9, hours(1))])
    assert run() == {}  # the deadlines of 2 and 3 are just reached, not passed
    write("order_header_feed", 2, [(9, hours(25))])
    assert run() == {2: None, 3: None} == run()
    write("order_header_feed", 3, [(2, hours(30)), (3, hours(12))])
    assert run() == {2: hours(30)}
