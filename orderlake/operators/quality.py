"""Key checks and row counts, returned as DataFrames.

The checks return counts, never the violating rows themselves, so a failed
check costs one small result whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _pairs(child_columns: Sequence[str], parent_columns: Sequence[str]) -> list[tuple[str, str]]:
    if not child_columns or len(child_columns) != len(parent_columns):
        raise ValueError("key lists must be non-empty and of equal length")
    return list(zip(child_columns, parent_columns))


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with their row counts.

    NULL counts as one key value. The grouped count aggregates partially on
    each map task, so a hot key costs one partial row per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of distinct key values that occur more than once."""
    return primary_key_violations(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_columns: Sequence[str], parent_columns: Sequence[str]) -> DataFrame:
    """Child rows whose key equals no parent key; a NULL child key is an orphan.

    A left anti join against the parent's distinct keys; repeated child rows
    are each kept.
    """
    pairs = _pairs(child_columns, parent_columns)
    pk = parent.select(*[F.col(p).alias(f"__pk{i}") for i, (_, p) in enumerate(pairs)]).distinct()
    cond = None
    for i, (c, _) in enumerate(pairs):
        term = child[c] == pk[f"__pk{i}"]
        cond = term if cond is None else cond & term
    return child.join(pk, cond, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, child_columns: Sequence[str], parent_columns: Sequence[str]) -> DataFrame:
    """One row: the number of orphan child rows."""
    cols = list(child_columns)
    return foreign_key_orphans(child.select(*cols), parent, cols, parent_columns).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    )


def key_check_report(checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row ``violations`` results into ``(check_name, violations, passed)``."""
    parts = [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def row_count_report(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, row_count)`` for each named DataFrame, as one lazy plan."""
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
