"""Exact top-k inner-product search with M-trees.

Vectors are dealt over trees of bounded size. A tree's pages keep, for each
routing object, a covering radius and the distance to its parent, so that the
best-first search skips most distances by the triangle inequality. Inner
products become distances by one more component that gives all vectors of a
tree the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.durable import durable

PAGE_ROWS = 256
FANOUT = 32
#: Vector components that one tree holds at most.
TREE_NUMBERS = 1 << 22
#: A table too small for so many trees is still dealt over them, if each gets this many rows.
LEAST_TREES, SMALL_TREE_ROWS = 16, 8192
QUERY_ROWS = 1024
NO_SCORE, NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


@dataclass
class Page:
    """Rows of a page, their distances to the routing object above, and for inner pages radii and children."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None
    children: list["Page"] | None = None


class MTree:
    """An M-tree over integer vectors whose best-first search returns exact largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.longest = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.root = self._page(np.arange(len(ids)), np.zeros(len(ids)))

    def _page(self, rows: np.ndarray, to_parent: np.ndarray) -> Page:
        if len(rows) <= PAGE_ROWS:
            return Page(rows, to_parent)
        count = min(FANOUT, -(-len(rows) // PAGE_ROWS))
        picked = np.linspace(0, len(rows) - 1, count).astype(int)
        centers = self.points[rows[picked]]
        apart = np.sqrt(np.maximum(0, 2 * self.longest - 2 * self.points[rows] @ centers.T))
        nearest = apart.argmin(axis=1)
        if np.bincount(nearest, minlength=count).max() > 0.9 * len(rows):  # mostly equal vectors: deal them out evenly
            nearest = np.arange(len(rows)) * count // len(rows)
        groups = [(k, np.flatnonzero(nearest == k)) for k in range(count)]
        groups = [(k, g) for k, g in groups if len(g)]
        return Page(
            rows[picked[[k for k, _ in groups]]],
            to_parent[picked[[k for k, _ in groups]]],
            np.array([apart[g, k].max() for k, g in groups]),
            [self._page(rows[g], apart[g, k]) for k, g in groups],
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of each query's k best, ties to the smaller id, without the query itself.

        The queries go through the tree together, pages near most of them first;
        a query leaves out every page and row that its k best so far rule out.
        """
        squares = (queries.astype(float) ** 2).sum(axis=1)
        # Floating-point products are exact as long as no sum can pass 2**53.
        kind = float if squares.max(initial=0) * self.longest < 2.0**104 else np.int64
        asked_for, vectors = queries.astype(kind), self.vectors.astype(kind, copy=False)
        slack = 1e-6 * (1 + squares**0.5 + self.longest**0.5)
        scores, ids = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), NO_ID)
        reach = np.full(len(queries), np.inf)
        everyone = np.arange(len(queries))
        heap: list[tuple[float, int, np.ndarray, np.ndarray, np.ndarray | None, Page]] = [(0.0, 0, everyone, np.zeros(len(queries)), None, self.root)]
        pushed = 1
        while heap:
            _, _, asked, least, from_parent, page = heapq.heappop(heap)
            still = least <= reach[asked] + slack[asked]
            asked = asked[still]
            if not len(asked):
                continue
            near = np.arange(len(page.rows))
            if from_parent is not None:
                covering = page.radii if page.radii is not None else 0.0
                limit = (reach[asked] + slack[asked])[:, None]
                near = np.flatnonzero((np.abs(from_parent[still][:, None] - page.to_parent) - covering <= limit).any(axis=0))
            rows = page.rows[near]
            products = asked_for[asked] @ vectors[rows].T
            if page.children is None:
                self._take_best(products.astype(np.int64), rows, asked, query_ids, scores, ids)
                full = asked[ids[asked, -1] != NO_ID]
                reach[full] = np.sqrt(np.maximum(0, squares[full] + self.longest - 2.0 * scores[full, -1]))
                continue
            away = np.sqrt(np.maximum(0, squares[asked][:, None] + self.longest - 2.0 * products))
            for column, place in enumerate(near):
                bound = np.maximum(0, away[:, column] - page.radii[place])
                open_ = bound <= reach[asked] + slack[asked]
                if open_.any():
                    heapq.heappush(heap, (float(bound[open_].mean()), pushed, asked[open_], bound[open_], away[open_, column], page.children[place]))
                    pushed += 1
        found = ids != NO_ID
        return np.repeat(query_ids, found.sum(axis=1)), ids[found], scores[found]

    def _take_best(self, products: np.ndarray, rows: np.ndarray, asked: np.ndarray, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put the rows of a page that are among the best of a query into its ``scores`` and ``ids``."""
        k, found = scores.shape[1], self.ids[rows]
        last, last_id = scores[asked, -1][:, None], ids[asked, -1][:, None]
        better = (products > last) | ((products == last) & (found < last_id))
        better &= found != query_ids[asked][:, None]
        who, what = np.nonzero(better)
        changed = np.unique(who)
        owner = np.concatenate([who, np.repeat(changed, k)])
        score = np.concatenate([products[who, what], scores[asked[changed]].ravel()])
        found_id = np.concatenate([found[what], ids[asked[changed]].ravel()])
        order = np.lexsort([found_id, -score, owner])
        first = np.searchsorted(owner[order], changed)
        best = order[first[:, None] + np.arange(k)]
        scores[asked[changed]], ids[asked[changed]] = score[best], found_id[best]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, shorter ones padded with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector is null or holds a null or non-finite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own.

    Both take (id long, vector array<long>); shorter vectors count as padded
    with zeros, null ids or vectors take no part, and rows that repeat an id
    count once, as the least vector. Returns query_id, rank from 1, vec_id,
    score, with ties to the smaller id; fewer rows where fewer vectors exist.
    Every query meets every tree, so work grows with both. A task holds one
    tree and a batch of queries, however many there are.
    """
    once = lambda df: df.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = durable(once(vectors))
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    trees = max(1, -(-rows * max(1, width) // TREE_NUMBERS), min(LEAST_TREES, -(-rows // SMALL_TREE_ROWS)))
    planted = vectors.select(F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree_no"), F.lit(False).alias("asks"), "id", "vector")
    asked = once(queries).select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree_no"), F.lit(True).alias("asks"), "id", F.slice("vector", 1, width).alias("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, tree = [np.zeros(0, np.int64)], [np.zeros((0, width), np.int64)], None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            numbers, given = batch["id"].to_numpy(), _matrix(batch["vector"], width)
            ids.append(numbers[~asks])
            parts.append(given[~asks])
            if not asks.any():
                continue
            if tree is None:  # the tree's own rows come first
                tree = MTree(np.concatenate(ids), np.concatenate(parts))
            ids, parts = [], []
            numbers, given = numbers[asks], given[asks]
            for start in range(0, len(numbers), QUERY_ROWS):
                found = tree.search(numbers[start : start + QUERY_ROWS], given[start : start + QUERY_ROWS], k)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], ["query_id", "vec_id", "score"])

    dealt = planted.unionByName(asked).repartitionById(trees, "tree_no").sortWithinPartitions("asks")
    found = dealt.select("asks", "id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return search_top_k(rows, rows.where("id % 50 = 0"))
