"""The highest inner products of every vector with all candidates, without scoring every pair.

The longest candidates are scored for every query; mostly they hold its best.
The others lie in boxes of near vectors. A box's corners limit the score that
any of its vectors can reach, so a query meets only those that may still beat
what it has. The result is exact for any vectors; the more alike they all are
in length and the more they differ in direction, the more boxes are met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import pinned

#: Longest candidates, which every query is scored with.
LONGEST_ROWS = 4096
#: Candidates that lie in one box, and that one task holds.
BOX_ROWS, PART_ROWS = 1024, 1 << 18
#: Queries that one task looks up in a part, and that are scored together.
SLICE_ROWS, BATCH_ROWS = 1 << 16, 1024
#: Scores kept for a batch before all but the best are dropped.
PENDING_SCORES = 1 << 20


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive values as one list per count."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def _boxes(vectors: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The rows in groups of at most ``size`` near vectors: halved again and again where they spread most."""
    if len(rows) <= size:
        yield rows
        return
    apart = vectors[rows] - vectors[rows].mean(axis=0)
    order = np.argsort(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], kind="stable")
    yield from _boxes(vectors, rows[order[: len(rows) // 2]], size)
    yield from _boxes(vectors, rows[order[len(rows) // 2 :]], size)


def _limits(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest score of each query with any vector between the corners of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` best of each owner, ties to the smaller id, with their places from 0."""
    order = np.lexsort([ids, -scores, owner])
    owner = owner[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    keep = place < n
    return owner[keep], ids[order][keep], scores[order][keep], place[keep]


def _look_up(queries: np.ndarray, reach: np.ndarray, boxes: list[tuple[np.ndarray, np.ndarray]], limits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``n`` best in the boxes that score above the query's ``reach``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    for box, (ids, vectors) in enumerate(boxes):
        asked = np.flatnonzero(limits[:, box] > reach)
        scores = (queries[asked] @ vectors.T).astype(np.float32)
        who, what = np.nonzero(scores > reach[asked][:, None])
        found.append((asked[who], ids[what], scores[who, what]))
        if sum(len(f[0]) for f in found) > PENDING_SCORES:
            *best, place = _best(*map(np.concatenate, zip(*found, strict=True)), n)
            found = [tuple(best)]
            reach = reach.copy()
            reach[best[0][place == n - 1]] = best[2][place == n - 1]
    return _best(*map(np.concatenate, zip(*found, strict=True)), n)[:3]


def top_scores(queries: DataFrame, candidates: DataFrame, n: int, longest_rows: int = LONGEST_ROWS, box_rows: int = BOX_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """The ``n`` candidates with the highest inner product for each query: query, rank from 1, candidate, score.

    Both take (id int, features array<float>) with ids that don't repeat and
    vectors of one width. Only the longest candidates and the corners of the
    boxes, one pair for ``box_rows`` candidates, are sent to every task. Where
    candidates tie for the last place, any of them may be listed.
    """
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    measured = candidates.select("id", "features", length.alias("length"))
    longest = measured.orderBy(F.desc("length"), "id").limit(max(n, longest_rows)).toArrow()
    if not longest.num_rows:
        return queries.sparkSession.createDataFrame([], "query int, rank int, candidate int, score float")
    head_ids, head = longest["id"].to_numpy(), _matrix(longest["features"])
    turn = np.linalg.eigh(head.T @ head)[1]  # boxes are tighter along the directions in which vectors spread
    last_id, last_length = longest["id"][-1].as_py(), longest["length"][-1].as_py()
    others = measured.where((F.col("length") < last_length) | ((F.col("length") == last_length) & (F.col("id") > last_id)))
    parts = -(-others.count() // part_rows)

    def boxed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["features"])
        turned = vectors @ turn
        groups = list(_boxes(turned, np.arange(len(ids)), box_rows))
        sizes, order = np.array([len(g) for g in groups]), np.concatenate(groups)
        width = np.full(len(groups), turn.shape[0])
        corners = [_lists(np.concatenate([pick(turned[g], axis=0) for g in groups]), width) for pick in (np.min, np.max)]
        part = pa.array(np.full(len(groups), rows["part"][0].as_py(), np.int32))
        return pa.Table.from_arrays([part, *corners, _lists(ids[order], sizes), _lists(vectors[order].astype(np.float32).ravel(), sizes * width)], ["part", "low", "high", "ids", "vectors"])

    low = high = np.zeros((0, turn.shape[0]))
    starts = part_of = np.zeros(0, np.int64)
    if parts:
        dealt = others.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "features")
        boxes = pinned(dealt.groupBy("part").applyInArrow(boxed, "part int, low array<double>, high array<double>, ids array<int>, vectors array<float>"))
        corners = boxes.select("part", "low", "high").orderBy("part").toArrow()
        low, high = _matrix(corners["low"]), _matrix(corners["high"])
        part_of, starts = np.unique(corners["part"].to_numpy(), return_index=True)

    def with_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                vectors = _matrix(batch["features"])
                scores = (vectors @ head.T).astype(np.float32)
                nth = max(0, len(head) - n)
                reach = np.partition(scores, nth, axis=1)[:, nth]
                who, what = np.nonzero(scores >= reach[:, None])
                who, ids, best, _ = _best(who, head_ids[what], scores[who, what], n)
                open_ = np.zeros((len(vectors), 0), bool)
                if len(starts):
                    open_ = np.logical_or.reduceat(_limits(vectors @ turn, low, high) > reach[:, None], starts, axis=1)
                each = np.bincount(who, minlength=len(vectors))
                columns = [_lists(ids, each), _lists(best, each), pa.array(reach), _lists(part_of[np.nonzero(open_)[1]].astype(np.int32), open_.sum(axis=1))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["features"], *columns], ["id", "features", "ids", "scores", "reach", "parts"])

    first = queries.select("id", "features").mapInArrow(with_longest, "id int, features array<float>, ids array<int>, scores array<float>, reach float, parts array<int>")
    listed = lambda rows: rows.select(F.col("id").alias("query"), F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "x")).select(
        "query", (F.col("place") + 1).cast("int").alias("rank"), F.col("x.ids").alias("candidate"), F.col("x.scores").alias("score")
    )
    if not parts:
        return listed(first)

    def search(given: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if given.num_rows and asked.num_rows:
            held = [(ids.values.to_numpy(), vectors.values.to_numpy().reshape(len(ids.values), -1).astype(float)) for ids, vectors in zip(given["ids"], given["vectors"], strict=True)]
            corners = _matrix(given["low"]), _matrix(given["high"])
            names, vectors, reach = asked["id"].to_numpy(), _matrix(asked["features"]), asked["reach"].to_numpy()
            for start in range(0, len(names), BATCH_ROWS):
                some = slice(start, start + BATCH_ROWS)
                who, ids, scores = _look_up(vectors[some], reach[some], held, _limits(vectors[some] @ turn, *corners), n)
                out.append((names[some][who], ids, scores))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else ([], [], [])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float32()), strict=True)], ["query", "candidate", "score"])

    first = pinned(first)
    still = first.select("id", "features", "reach", F.explode("parts").alias("part"))
    # Only as many tasks hold a part as its queries fill.
    slices = still.groupBy("part").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
    asked = still.join(slices, "part").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).drop("slices")
    given = boxes.join(slices, "part").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    more = given.groupBy("part", "slice").cogroup(asked.groupBy("part", "slice")).applyInArrow(search, "query int, candidate int, score float")
    is_open = F.size("parts") > 0
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "candidate"))
    both = listed(first.where(is_open)).drop("rank").unionByName(more).withColumn("rank", rank).where(F.col("rank") <= n)
    return listed(first.where(~is_open)).unionByName(both)
