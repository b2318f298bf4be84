"""Whitening of embeddings by refined principal components.

The covariance is summed on the cluster. Its eigenvectors are first found in
single precision, then corrected by matrix multiplications in double precision
(the iteration of Ogita and Aishima), which roughly doubles the number of right
digits each time. Eigenvalues too close to tell apart are solved as a small
problem of their own within the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable

#: From single precision, three corrections reach double precision; the rest is for clusters that come apart late.
MOST_CORRECTIONS = 12

#: Eigenvalues nearer than this share of the largest are solved together: dividing
#: rounding errors by a smaller gap would spoil the right angles between vectors.
CLOSE_SHARE = 1e-8


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    size = float(np.abs(matrix).max(initial=0.0))
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    whole = np.linalg.norm(scaled, 2)
    for _ in range(MOST_CORRECTIONS):
        skew = np.eye(len(scaled)) - vectors.T @ vectors
        inner = vectors.T @ scaled @ vectors
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        close = max(CLOSE_SHARE * whole, 2 * (np.linalg.norm(inner - np.diag(values), 2) + whole * np.linalg.norm(skew, 2)))
        order = np.argsort(-values, kind="stable")
        cluster = np.empty(len(values), int)
        cluster[order] = np.concatenate([[0], np.cumsum(-np.diff(values[order]) > close)])
        together = cluster[:, None] == cluster
        apart = np.where(together, 1.0, values - values[:, None])
        correction = np.where(together, skew / 2, (inner + values * skew) / apart)
        vectors = vectors + vectors @ correction
        for members in (np.flatnonzero(cluster == c) for c in np.flatnonzero(np.bincount(cluster) > 1)):
            part = vectors[:, members]
            # Taking off the cluster's centre first keeps the digits that tell its eigenvalues apart.
            centre = values[members].mean()
            block = part.T @ (scaled @ part - centre * part)
            vectors[:, members] = part @ np.linalg.eigh((block + block.T) / 2)[1]
        if np.abs(correction).max() < 4e-16 * len(scaled):
            break
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def numbered(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """floor(scale * c) + shift of each component c, as int.

    Null if the vector is null or holds a component that is null, not finite or
    too large for an int.
    """
    number = lambda c: F.floor(c.cast("double") * scale)
    limit = 2**31 - 1 - shift
    sound = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double") * scale) < limit), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: (number(c) + shift).cast("int")))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of one batch, all of the same width, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance over all rows of the centred vectors, or of their projections; divisor n."""
    width = len(sums) if project is None else project.shape[1]
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (n * _matrix(batch.column(0)) - sums) / n
            centred = centred if project is None else centred @ project
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0] * width + upper[1]), pa.array(total[upper])], ["cell", "total"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"]] = cells["total"] / n
    out = out.reshape(width, width)
    return out + np.triu(out, 1).T


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Projections of (id, vector array<int>) on the first principal components, each scaled to variance 1.

    Components are learned from every distinct vector once, so copies do not
    weigh more. Returns for each row and component: id, component from 1, n
    (distinct vectors), deviation (sum over dimensions of (n * x - sum)^2, exact;
    null where it exceeds a long), whitened, explained (share of the whole
    variance) and identity_error (largest difference between the covariance of
    ``whitened``, measured over the distinct vectors, and the identity).

    Rows with a null vector are left out; repeated rows and null ids stay.
    Shorter vectors count as filled up with their column's smallest number. A
    component without variance has null in ``whitened``. No rows give no rows.
    The driver holds one matrix of width x width numbers.
    """
    spark = rows.sparkSession
    rows = rows.select("id", "vector").where("vector is not null")
    widths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.min(F.array_min("vector"))).first()
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not widths[1]:
        return spark.createDataFrame([], schema)
    if widths[0] < widths[1]:
        fill = F.array_repeat(F.lit(widths[2]), F.lit(widths[1]) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", fill))
    fitted = durable(rows.select("vector").distinct())
    totals = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("total")).orderBy("at").toPandas()
    n, sums = int(totals["n"][0]), totals["total"].to_numpy(np.int64)

    covariance = _covariance(fitted, n, sums)
    values, vectors = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    count = min(components, len(values))
    varies = values[:count] > max(trace, 1e-300) * len(values) * 1e-15
    project = vectors[:, :count][:, varies] / np.sqrt(values[:count][varies])
    explained = values[:count] / trace if trace else np.zeros(count)
    error = float(np.abs(_covariance(fitted, n, sums, project) - np.eye(project.shape[1])).max()) if varies.any() else 0.0

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch.column(1)) - sums
            if float(np.abs(away).max(initial=0)) ** 2 * len(sums) < 2.0**62:
                deviation = pa.array((away * away).sum(axis=1))
            else:
                exact = [sum(x * x for x in row) for row in away.tolist()]
                deviation = pa.array([x if x < 2**63 else None for x in exact], pa.int64())
            whitened = np.full((len(away), count), np.nan)
            whitened[:, varies] = away / n @ project
            row = np.repeat(np.arange(len(away)), count)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(away))),
                pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(away))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("id").cast("long").alias("id"), "vector").mapInArrow(scores, schema)


def run_whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return whiten(table.select(F.col("vec_id").alias("id"), numbered(F.col("embedding")).alias("vector"))).withColumnRenamed("id", "vec_id")
