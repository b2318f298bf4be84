"""CSV exports as the inputs of a refresh, in place of landed feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema as S
from orderlake.sources.contract import ContractError
from orderlake.sources.feeds import Feeds, read_csv_raw


def csv_headers(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    """One row per CSV file under ``path``, shaped like the landed-file registry.

    The header is a file's first line; column names hold no commas or line breaks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"),
        "value",
    )
    first = lines.groupBy("file_name", "landed_at").agg(F.min_by("value", "at").alias("header"))
    names = F.split(F.regexp_replace("header", "[\\uFEFF\"\\r]", ""), ",")
    return first.select(F.xxhash64("file_name").alias("file_id"), F.lit(dataset).alias("dataset"), "file_name", names.alias("header_columns"), "landed_at")


def read_csv_exports(spark: SparkSession, paths: Mapping[str, str]) -> Feeds:
    """The exports of the three datasets as feeds whose columns are all text.

    ``paths`` maps each dataset to a CSV file or a folder of them. Columns may
    stand in any order, but files of one dataset must agree on it, since Spark
    reads them by position.
    """
    headers = None
    for dataset in S.DATASETS:
        found = csv_headers(spark, dataset, paths[dataset])
        headers = found if headers is None else headers.unionByName(found)
    mixed = headers.groupBy("dataset").agg(F.min("header_columns").alias("a"), F.max("header_columns").alias("b")).where("a != b").collect()
    if mixed:
        raise ContractError("files differ in their header: " + "; ".join(f"{r['dataset']} has {r['a']} and {r['b']}" for r in mixed))
    return Feeds(headers, *[read_csv_raw(spark, paths[dataset]) for dataset in S.DATASETS], registry_names_feed_files=True)
