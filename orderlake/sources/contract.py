"""The header contract every landed file must meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schema as S


class ContractError(ValueError):
    """Raised when landed files lack required columns or keys fail checks."""


def required_columns_array(dataset: str | Column = "dataset") -> Column:
    """The required column names of a row's dataset, as an array literal."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    out = None
    for name, cols in S.REQUIRED_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        out = F.when(ds == name, arr) if out is None else out.when(ds == name, arr)
    return out.otherwise(F.array().cast("array<string>"))


def file_contract_report(landed_files: DataFrame) -> DataFrame:
    """One row per landed file with its missing and extra header columns.

    Names compare case-sensitively and order does not matter. Missing names
    follow the required order; extra names follow the header order, repeats
    kept. A file passes when nothing is missing.
    """
    required = required_columns_array("dataset")
    header = F.col("header_columns")
    missing = F.filter(required, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda c: ~F.array_contains(required, c))
    return landed_files.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("dataset"),
        F.col("file_name"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("passes"),
    )
