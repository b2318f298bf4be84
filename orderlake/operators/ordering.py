"""Global positions in a total order without a single-task window.

A window with no ``partitionBy`` moves every row to one task. Instead the
rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the sizes of the partitions before them. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import pinned

_LOCAL_BITS = 33


def _in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """``df`` sorted over range partitions, each row with its partition and its place there, computed once."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({"__part": F.shiftright("__mid", _LOCAL_BITS), "__local": F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1)})
    # Sizes and positions must come from one partitioning.
    return pinned(tagged).drop("__mid")


def _offsets(tagged: DataFrame, value: Column) -> DataFrame:
    """For each partition the sum of ``value`` over the partitions before it."""
    sums = tagged.groupBy("__part").agg(F.sum(value).alias("__sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(F.col("__part").alias("__p"), F.sum("__sum").over(before).alias("__offset"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under the total ``order``.

    ``order`` must break all ties (end it with a unique key) for the result
    to be deterministic.
    """
    tagged = _in_ranges(df, order, partitions)
    offsets = _offsets(tagged, F.lit(1))
    out = tagged.join(F.broadcast(offsets), tagged["__part"] == offsets["__p"], "inner")
    return out.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local") + 1).cast("bigint")).drop("__part", "__local", "__p", "__offset")


def running_total_before(df: DataFrame, order: Sequence[Column], value: Column, name: str, partitions: int | None = None) -> tuple[DataFrame, Decimal]:
    """Add ``name`` = the sum of ``value`` over all rows ahead under the total ``order``; also return the sum over all rows.

    ``value`` is a decimal column. As with positions, ``order`` must break all ties.
    """
    tagged = _in_ranges(df.withColumn("__value", value), order, partitions)
    offsets = _offsets(tagged, F.col("__value"))
    ahead = Window.partitionBy("__part").orderBy("__local").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,4)")
    local = tagged.withColumn("__ahead", F.sum("__value").over(ahead))
    out = local.join(F.broadcast(offsets), local["__part"] == offsets["__p"], "inner")
    out = out.withColumn(name, (F.coalesce("__ahead", zero) + F.coalesce("__offset", zero)).cast("decimal(38,4)"))
    total = tagged.agg(F.sum("__value")).first()[0]
    return out.drop("__part", "__local", "__p", "__offset", "__value", "__ahead"), total or Decimal(0)


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """The 1-based ``ntile(buckets)`` group of a 1-based position among ``total`` rows.

    Groups are consecutive, sizes differ by at most one and larger groups
    come first, as with SQL ``ntile``.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
