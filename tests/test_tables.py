"""The table store, tables kept in buckets, and streams that are stopped and run again."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from golden import GOLDEN_DETAIL, GOLDEN_HEADERS, write_feeds
from orderlake.sources.tables import TableStore


def store(spark, scratch):
    return TableStore(spark, root=f"{scratch}/tables", namespace=f"t_{uuid.uuid4().hex[:8]}")


def files_of(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.startswith("part-")}


def test_table_is_replaced_whole_and_read_by_name(spark, scratch):
    target = store(spark, scratch)
    first = spark.range(5).withColumn("a", F.lit("x"))
    second = spark.range(3).select(F.col("id").alias("other"))
    assert target.write("t", first) == 5 and rows_of_spark(spark.table(target.qualified("t"))) == rows_of_spark(first)
    assert target.write("t", second) == 3
    named = spark.table(target.qualified("t"))
    assert named.columns == ["other"] and rows_of_spark(named) == rows_of_spark(second) == rows_of_spark(target.read("t"))


def test_clean_up_keeps_the_present_version_and_those_of_other_runs(spark, scratch):
    target = store(spark, scratch)
    target.write("t", spark.range(1))
    again = TableStore(spark, root=target.root, namespace=target.namespace)
    again.write("t", spark.range(2))
    again.write("t", spark.range(3))
    assert len(again.replaced_versions("t")) == 2
    again.remove_replaced("t")
    assert len(again.replaced_versions("t")) == 1 and again.read("t").count() == 3
    assert target.write("u", spark.range(1)) == 1
    target.remove_replaced("u")
    assert target.read("u").count() == 1


def corrected(spark, scratch, name):
    """Feeds in two files: the second moves order 10 from January to February."""
    folder = write_feeds(spark, f"{scratch}/{name}")
    moved = (10, "2021-02-09", "2021-02-10", *GOLDEN_HEADERS[0][3:])
    later = write_feeds(spark, f"{scratch}/{name}_later", headers=[moved], detail=GOLDEN_DETAIL[:1])
    return folder, later
