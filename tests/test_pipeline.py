"""End-to-end refresh over small invented exports, and its failure paths."""

import uuid
from decimal import Decimal

import pytest

from compare import rows_of_spark
from golden import DETAIL_HEADER, GOLDEN_DETAIL, GOLDEN_HEADERS, HEADER_HEADER, write_feeds
from orderlake import schema as S
from orderlake.plans import refresh
from orderlake.plans.refresh import Refresh, RefreshResult, fingerprint
from orderlake.sources.feeds import read_csv_raw, read_feeds, write_csv_raw
from orderlake.sources.tables import TableStore

EXPECTED_COUNTS = {
    "raw_products": 9, "raw_sales_order_header": 8, "raw_sales_order_detail": 9,
    "store_products": 7, "store_sales_order_header": 8, "store_sales_order_detail": 9,
    "publish_product": 7, "publish_orders": 9, "analysis_top_color_by_year": 3, "analysis_avg_leadtime_by_category": 5,
}


def fresh_store(spark, scratch):
    return TableStore(spark, root=f"{scratch}/stores", namespace=f"t_{uuid.uuid4().hex[:8]}")


def test_full_refresh_writes_ten_tables(spark, scratch, golden):
    target = fresh_store(spark, scratch)
    out = refresh.run_full_refresh(spark, golden, target)
    assert dict((r["table_name"], r["row_count"]) for r in out.collect()) == EXPECTED_COUNTS

    product = {r["ProductID"]: (r["Color"], r["ProductCategoryName"]) for r in target.read(S.PUBLISH_PRODUCT).collect()}
    assert product == {1: ("Red", "Bikes"), 2: ("N/A", "Clothing"), 3: ("N/A", "Accessories"), 4: ("Black", "Components"),
                       5: ("Blue", "Components"), 6: ("Blue", None), 7: ("White", None)}
    kept = {r["ProductID"]: r for r in target.read(S.STORE_TABLES[S.PRODUCTS]).collect()}
    assert kept[2]["StandardCost"] == Decimal("9.1594")
    assert kept[5]["ProductNumber"] == "WH-5" and kept[4]["ProductNumber"] == "FR-4"
    assert kept[7]["ProductSubCategoryName"] == "Socks "

    orders = {r["SalesOrderDetailID"]: (r["LeadTimeInBusinessDays"], r["TotalLineExtendedPrice"]) for r in target.read(S.PUBLISH_ORDERS).collect()}
    assert orders == {1: (5, Decimal("199.8000")), 2: (5, Decimal("60.0000")), 3: (1, Decimal("140.0000")), 4: (0, Decimal("50.0000")),
                      5: (5, Decimal("120.0000")), 6: (0, Decimal("60.0000")), 7: (None, Decimal("60.0000")),
                      8: (None, Decimal("10.0000")), 9: (5, Decimal("-100.0000"))}

    top = sorted(((r["OrderYear"] or 0), r["Color"], r["Revenue"]) for r in target.read(S.TOP_COLOR).collect())
    assert top == [(0, "White", Decimal("10.0000")), (2021, "N/A", Decimal("200.0000")), (2022, "Black", Decimal("120.0000"))]
    avg = {r["ProductCategoryName"]: r["AvgLeadTimeInBusinessDays"] for r in target.read(S.AVG_LEADTIME).collect()}
    assert avg.pop(None) is None
    assert avg == pytest.approx({"Accessories": 1.0, "Bikes": 5.0, "Clothing": 5.0, "Components": 5 / 3})


def test_rerun_changes_nothing(spark, scratch, golden):
    target = fresh_store(spark, scratch)
    first = sorted(refresh.run_full_refresh(spark, golden, target).collect())
    before = sorted(target.read(S.PUBLISH_ORDERS).collect())
    second = sorted(refresh.run_full_refresh(spark, golden, target).collect())
    assert first == second
    assert before == sorted(target.read(S.PUBLISH_ORDERS).collect())


def test_header_contract_failure_writes_nothing(spark, scratch):
    folder = write_feeds(spark, f"{scratch}/bad_header", header_columns={"sales_order_header": HEADER_HEADER[:-1] + ["freight"]})
    target = fresh_store(spark, scratch)
    report = refresh.run_raw_landing(spark, folder, target).collect()
    assert [(r["dataset"], r["file_id"], list(r["missing_columns"])) for r in report] == [("sales_order_header", 2, ["Freight"])]
    assert refresh.run_full_refresh(spark, folder, target).count() == 0
    assert not target.exists(S.RAW_TABLES[S.PRODUCTS])


def test_repeated_header_stops_at_store(spark, scratch):
    folder = write_feeds(spark, f"{scratch}/dup_header", headers=GOLDEN_HEADERS + [GOLDEN_HEADERS[0]])
    target = fresh_store(spark, scratch)
    result = Refresh(spark, read_feeds(spark, folder), target, folder).run()
    assert result.failed_stage == "store_layer" and "pk_store_sales_order_header has 1" in result.reason
    assert [t for t, _ in result.written] == [S.RAW_TABLES[d] for d in S.DATASETS]
    assert not target.exists(S.STORE_TABLES[S.HEADER])
    checks = {r["check_name"]: r["violations"] for r in refresh.run_store_layer(spark, folder, target).collect()}
    assert checks == {"pk_store_products": 0, "pk_store_sales_order_header": 1, "pk_store_sales_order_detail": 0,
                      "fk_detail_header": 0, "fk_detail_product": 0}


def test_null_and_unknown_product_are_orphans(spark, scratch):
    # Line 10 names a product that does not exist, line 11 names none.
    lines = GOLDEN_DETAIL + [(10, 10, "1", 99, "1", "0"), (10, 11, "1", None, "1", "0")]
    folder = write_feeds(spark, f"{scratch}/orphans", detail=lines)
    checks = {r["check_name"]: r["violations"] for r in refresh.run_store_layer(spark, folder, fresh_store(spark, scratch)).collect()}
    assert checks["fk_detail_product"] == 2 and checks["fk_detail_header"] == 0


def test_one_null_key_passes_two_fail(spark, scratch):
    one = write_feeds(spark, f"{scratch}/null_one", headers=GOLDEN_HEADERS + [(None, "2021-01-01", None, "1", "A", 1, None, "1")])
    two = write_feeds(spark, f"{scratch}/null_two", headers=GOLDEN_HEADERS + [(None, "2021-01-01", None, "1", "A", 1, None, "1")] * 2)
    c1 = {r["check_name"]: r["violations"] for r in refresh.run_store_layer(spark, one, fresh_store(spark, scratch)).collect()}
    c2 = {r["check_name"]: r["violations"] for r in refresh.run_store_layer(spark, two, fresh_store(spark, scratch)).collect()}
    assert c1["pk_store_sales_order_header"] == 0 and c2["pk_store_sales_order_header"] == 1


def test_resume_after_stop_matches_uninterrupted_run(spark, scratch, golden):
    target = fresh_store(spark, scratch)
    feeds = read_feeds(spark, golden)
    run = Refresh(spark, feeds, target, golden)
    fp = fingerprint(feeds, golden)
    partial = RefreshResult()
    run.raw_landing(fp, partial)
    run.store_layer(fp, partial)
    # A stop in the middle of the next write: the table is logged as started, never done.
    target._log(S.PUBLISH_PRODUCT, fp, "started", None)
    resumed = Refresh(spark, feeds, target, golden).run(resume=True)
    assert resumed.skipped_stages == ["raw_landing", "store_layer"]
    assert dict(resumed.written) == EXPECTED_COUNTS
    assert sorted(refresh.run_resume_refresh(spark, golden, target).collect()) == sorted(EXPECTED_COUNTS.items())


def test_extra_columns_reach_raw_not_store(spark, scratch):
    folder = write_feeds(spark, f"{scratch}/extra", header_columns={"sales_order_detail": DETAIL_HEADER + ["Comment"]})
    report = {r["file_id"]: r for r in refresh.file_contract_report(read_feeds(spark, folder).landed_files).collect()}
    assert report[3]["passes"] and list(report[3]["extra_columns"]) == ["Comment"]


def write_exports(feeds, folder):
    """The golden feeds as CSV exports, with their columns in reverse order."""
    paths = {ds: f"{folder}/{ds}" for ds in S.DATASETS}
    for ds, path in paths.items():
        write_csv_raw(feeds.feed(ds).select(*reversed(S.REQUIRED_COLUMNS[ds])), path)
    return paths


def test_refresh_from_csv_equals_refresh_from_feeds(spark, scratch, golden):
    paths = write_exports(read_feeds(spark, golden), f"{scratch}/exports")
    target = fresh_store(spark, scratch)
    answers = refresh.refresh_from_csv(spark, paths, target).collect()
    assert {t: target.read(t).count() for t in S.ALL_TABLES} == EXPECTED_COUNTS
    assert set(dict(target.read(S.RAW_TABLES[S.HEADER]).dtypes).values()) == {"string"}
    assert sorted((r["OrderYear"] or 0, r["Color"]) for r in answers if r["table_name"] == S.TOP_COLOR) == [(0, "White"), (2021, "N/A"), (2022, "Black")]
    assert sum(r["table_name"] == S.AVG_LEADTIME for r in answers) == 5
    write_csv_raw(read_feeds(spark, golden).header.select("SalesOrderID", "OrderDate"), f"{scratch}/short")
    other = fresh_store(spark, scratch)
    assert refresh.refresh_from_csv(spark, {**paths, S.HEADER: f"{scratch}/short"}, other).count() == 0
    assert not other.exists(S.RAW_TABLES[S.PRODUCTS])


def test_csv_keeps_text_as_it_is(spark, scratch):
    # Made-up awkward text: separators, quotes, backslashes, line breaks and outer spaces.
    rows = [("1", 'a "b", c'), ("2", "back\\slash\\"), ("3", "two\nlines\r\nand more"), ("4", "  spaces "), ("5", '"'), ("6", None), ("7", '\\"')]
    write_csv_raw(spark.createDataFrame(rows, "id string, text string"), f"{scratch}/awkward")
    assert sorted(map(tuple, read_csv_raw(spark, f"{scratch}/awkward").collect())) == rows


def test_row_counts_match_the_refreshed_tables(spark, scratch, golden):
    counts = lambda folder: dict(map(tuple, refresh.run_row_count_audit(spark, folder).collect()))
    assert counts(golden) == EXPECTED_COUNTS
    # A repeated header doubles its two lines; an unknown product and a missing date add groups of their own.
    odd = write_feeds(spark, f"{scratch}/odd_counts", headers=[*GOLDEN_HEADERS, GOLDEN_HEADERS[0]], detail=[*GOLDEN_DETAIL, (99, 10, "1", 1, "1", "0"), (None, 11, "1", None, "1", "0")])
    assert counts(odd) == EXPECTED_COUNTS | {
        "raw_sales_order_header": 9, "store_sales_order_header": 9, "raw_sales_order_detail": 11, "store_sales_order_detail": 11, "publish_orders": 11,
    }
    none = write_feeds(spark, f"{scratch}/no_rows", [], [], [])
    assert counts(none) == dict.fromkeys(EXPECTED_COUNTS, 0)


def test_refresh_with_quarantine_sets_faults_aside(spark, scratch, golden):
    faults = [(10, 10, "1", 99, "1", "0"), (99, 11, "1", 1, "1", "0"), (None, 12, "1", 1, "1", "0"), (10, None, "1", 1, "1", "0"), (10, 13, "1", None, "1", "0")]
    folder = write_feeds(spark, f"{scratch}/faults", headers=[*GOLDEN_HEADERS, GOLDEN_HEADERS[0], (None, *GOLDEN_HEADERS[0][1:])], detail=[*GOLDEN_DETAIL, GOLDEN_DETAIL[0], *faults])
    target, sound = fresh_store(spark, scratch), fresh_store(spark, scratch)
    answers = refresh.run_refresh_with_quarantine(spark, folder, target)
    refresh.run_full_refresh(spark, golden, sound)
    assert rows_of_spark(answers) == rows_of_spark(refresh.both_answers(sound))
    for table in S.ALL_TABLES[3:]:
        assert rows_of_spark(target.read(table)) == rows_of_spark(sound.read(table))
    reasons = sorted((r["dataset"], r["reason"]) for r in target.read(refresh.STORE_QUARANTINE).collect())
    assert reasons == [(S.DETAIL, reason) for reason in ("no ProductID", "no SalesOrderDetailID", "no SalesOrderID", "unknown order", "unknown product")] + [(S.HEADER, "no SalesOrderID")]
    # All rows of a file that fails the contract are set aside, and the refresh still ends.
    short = write_feeds(spark, f"{scratch}/faulty_file", header_columns={"sales_order_detail": DETAIL_HEADER[:-1]})
    other = fresh_store(spark, scratch)
    assert refresh.run_refresh_with_quarantine(spark, short, other).count() == 0
    assert other.read("raw_quarantine").count() == 9
