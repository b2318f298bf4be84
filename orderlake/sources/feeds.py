"""Readers for the landed feed tables and for raw CSV exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake import schema as S


@dataclass(frozen=True)
class Feeds:
    """The landed inputs: the file registry and one feed per dataset.

    Feed rows keep the export's text exactly as written, plus the landed
    ``file_id`` and the ``loaded_at`` write time. ``registry_names_feed_files``
    says that the registry lists the very files that the feeds are read from.
    """

    landed_files: DataFrame
    products: DataFrame
    header: DataFrame
    detail: DataFrame
    registry_names_feed_files: bool = False

    def feed(self, dataset: str) -> DataFrame:
        return {S.PRODUCTS: self.products, S.HEADER: self.header, S.DETAIL: self.detail}[dataset]


def read_feeds(spark: SparkSession, source_dir: str) -> Feeds:
    """Lazily open the four landed tables stored as Parquet under ``source_dir``."""
    base = source_dir.rstrip("/")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}.parquet")

    return Feeds(
        landed_files=table(S.LANDED_FILES),
        products=table(S.FEED_TABLES[S.PRODUCTS]),
        header=table(S.FEED_TABLES[S.HEADER]),
        detail=table(S.FEED_TABLES[S.DETAIL]),
    )


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every column as text.

    Type inference is off so nothing is coerced on landing. Doubled quotes
    inside quoted fields are read as one quote, and leading and trailing
    spaces are kept, since spaces are significant to the blank rule. Quoted
    fields may hold line breaks, so each file is read by one task: export large
    tables as many files.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv_raw(df: DataFrame, path: str) -> None:
    """Write text columns as headed CSV without trimming their spaces."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
