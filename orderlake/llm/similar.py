"""Near-duplicate documents by an exact Jaccard join of word shingles.

Documents link when their shingle sets have a Jaccard similarity of at least
75 %. In one order of all shingles, two such documents share at least ``m``
shingles within prefixes that are ``m`` longer than a quarter of each set. So
a document whose prefix shares fewer with all others has no partner. Those
left are clustered by the rarest shingles that they share, and each cluster is
joined block by block, with prefixes lengthened as long as that is cheaper
than checking the candidates at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.durable import durable
from orderlake.llm.textbytes import IS_SPACE, LOWER, RangeHash, mix, text_slices, word_bounds
from orderlake.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
#: Matches asked for beyond the first, as a percentage of a document's shingles.
MORE_MATCHES = 10
#: Documents compared with each other in one task.
BLOCK_ROWS = 1024
#: Bits of the filter that keeps texts without partners from being read again.
FILTER_BITS = 1 << 20


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; none for a text without words."""
    step = np.uint64(0x9E3779B97F4A7C15)
    for _, data, offsets in text_slices(column):
        starts, ends, rows = word_bounds(~IS_SPACE[data], offsets)
        words = RangeHash(LOWER[data]).of(starts, ends)
        first = np.searchsorted(rows, np.arange(len(offsets)))
        joined = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
        for k in range(1, SHINGLE_WORDS):
            joined = mix(joined * step + words[k : k + len(joined)])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(joined[a : b - SHINGLE_WORDS + 1])
                continue
            whole = np.full(min(1, b - a), b - a, np.uint64)  # a shorter text is one shingle, unlike any of full length
            for k in range(a, b):
                whole = mix(whole * step + words[k : k + 1])
            yield whole


def _overlap(n: Column | np.ndarray) -> Column | np.ndarray:
    """Shingles that a set of ``n`` shares with any partner at least."""
    return (n * PERCENT + 99) // 100


def _matches(n):
    return 1 + n * MORE_MATCHES // 100


def _body(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) ^ (shingles * shingles).sum(dtype=np.uint64)) >> 1 if len(shingles) else -1


def _identified(column: pa.Array) -> pa.Array:
    sets = [(len(s), _body(s)) for s in shingle_sets(column)]
    return pa.StructArray.from_arrays([pa.array([n for n, _ in sets], pa.int64()), pa.array([b for _, b in sets], pa.int64())], ["n", "body"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, body, n) for the prefix of each distinct set of a partition."""
    seen: set[int] = set()
    for batch in batches:
        parts, bodies = [], []
        for shingles in shingle_sets(batch.column(0)):
            body, n = _body(shingles), len(shingles)
            if n and body not in seen:
                seen.add(body)
                parts.append(shingles[: n - _overlap(n) + _matches(n)])
                bodies.append((body, n))
        if parts:
            sizes = [len(p) for p in parts]
            ids = np.repeat(np.array(bodies, np.int64), sizes, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(ids[:, 0]), pa.array(ids[:, 1].astype(np.int32))], ["shingle", "body", "n"])


def _sets_of(docs: DataFrame, text: str, bodies: DataFrame) -> DataFrame:
    """(body, n, shingles) of the given sets, each once.

    A bitmap of fixed size spares the other texts; where it fills up, the join
    after it still keeps just the given sets.
    """
    bits = np.zeros(FILTER_BITS, bool)
    bits[[r[0] for r in bodies.select(F.pmod("body", F.lit(FILTER_BITS))).distinct().collect()]] = True

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch.column(0)):
                body = _body(shingles)
                if len(shingles) and bits[body % FILTER_BITS] and body not in seen:
                    seen.add(body)
                    found.append((body, len(shingles), shingles.tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["body", "n", "shingles"])

    return docs.select(text).mapInArrow(sets, "body long, n long, shingles binary").join(bodies, "body", "left_semi").dropDuplicates(["body"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def _join_block(frame: pd.DataFrame) -> pd.DataFrame:
    """Links that join all similar asking and answering sets of one block, by adaptive multi-match prefixes.

    Of the links found only those that connect something new are returned, so
    a large group of near copies gives no more links than it has sets.
    """
    answering = frame[~frame["asks"]]
    if len(answering) in (0, len(frame)):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [np.frombuffer(x, np.uint64) for x in answering["shingles"]]
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner, bodies = shingles[order], owner[order], answering["body"].to_numpy()
    links, above = [], {body: body for body in frame["body"]}

    def group(body: int) -> int:
        while above[body] != body:
            above[body] = body = above[above[body]]
        return body

    for body, payload in zip(frame["body"][frame["asks"]], frame["shingles"][frame["asks"]], strict=True):
        mine = np.frombuffer(payload, np.uint64)
        low = np.searchsorted(shingles, mine, "left")
        found = np.searchsorted(shingles, mine, "right") - low
        rare = np.argsort(found, kind="stable")
        low, found = low[rare], found[rare]
        cost = np.concatenate([[0], np.cumsum(found)])
        fits = (sizes * 100 >= len(mine) * PERCENT) & (len(mine) * 100 >= sizes * PERCENT)
        counts, done, matches = np.zeros(len(sets), np.int64), 0, 1
        while True:
            until = min(len(mine), len(mine) - _overlap(len(mine)) + matches)
            shift = np.repeat(low[done:until] - (cost[done:until] - cost[done]), found[done:until])
            counts += np.bincount(owner[shift + np.arange(len(shift))], minlength=len(sets))
            done = until
            near = np.flatnonzero(fits & (counts >= matches))
            # Lengthen the prefix while its next shingles cost less than checking the candidates at hand.
            longer = min(len(mine), done + matches)
            if done == len(mine) or cost[longer] - cost[done] >= len(near) * len(mine):
                break
            matches += longer - done
        if done == len(mine):  # all shingles are counted, so the counts are the overlaps
            near = near[100 * counts[near] >= PERCENT * (len(mine) + sizes[near] - counts[near])]
        else:
            near = np.array([k for k in near if _similar(mine, sets[k])], np.int64)
        for other in bodies[near]:
            if (there := group(other)) != (here := group(body)):
                above[there] = here
                links.append((body, other))
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def _candidates(sets: DataFrame) -> DataFrame:
    """(body, cluster): sets that share a shingle in their rarest-first prefixes are in one cluster."""
    exploded = sets.select("body", "n", F.explode(F.arrow_udf(_as_numbers, "array<long>")("shingles")).alias("shingle"))
    common = exploded.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    mine = Window.partitionBy("body")
    placed = common.withColumn("shared", F.count("*").over(mine)).withColumn("place", F.row_number().over(mine.orderBy("df", "shingle")))
    # Shingles that no other set has come first in the prefix.
    overlap = F.expr(f"(n * {PERCENT} + 99) div 100")
    rows = durable(placed.where((F.col("shared") >= overlap) & (F.col("place") <= F.col("shared") - overlap + 1)).select("shingle", "body"))
    heads = rows.groupBy("shingle").agg(F.min("body").alias("head"), F.max("body").alias("last")).where("head < last")
    edges = rows.join(heads, "shingle").select("body", "head").distinct()
    return connected_components(edges, "body", "head", durable).select(F.col("node").alias("body"), F.col("component").alias("cluster"))


def _as_numbers(column: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x, np.int64) for x in column.to_pylist()], pa.list_(pa.int64()))


def _links(docs: DataFrame, text: str) -> DataFrame:
    """Links (a, b) between similar sets; every two similar sets are joined by a path of them."""
    shingle = Window.partitionBy("shingle")
    prefixes = docs.select(text).mapInArrow(_prefixes, "shingle long, body long, n int")
    shared = prefixes.withColumn("least", F.min("body").over(shingle)).withColumn("most", F.max("body").over(shingle)).where("least != most")
    # Rows of one shingle stand together here, so repeats go before anything moves, and counts are summed on the way.
    support = shared.dropDuplicates(["shingle", "body"]).groupBy("body", "n").agg(F.count("*").alias("support"))
    hopeful = durable(support.where(F.col("support") >= F.expr(f"1 + (n * {PERCENT} + 99) div 100 * {MORE_MATCHES} div 100")).select("body"))
    sets = durable(_sets_of(docs, text, hopeful))
    members = durable(_candidates(sets))
    # Each pair of a cluster's blocks is one task's work.
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks")).where("cluster is not null")
    placed = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("body"), F.col("blocks"))).join(sets.select("body", "shingles"), "body")
    asking = placed.select("cluster", "body", "shingles", F.col("block").alias("low"), F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("high"), F.lit(True).alias("asks"))
    answering = placed.select("cluster", "body", "shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.col("block"))).alias("low"), F.col("block").alias("high"), F.lit(False).alias("asks"))
    return durable(asking.unionByName(answering).groupBy("cluster", "low", "high").applyInPandas(_join_block, "a long, b long"))


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    parts = connected_components(links, "a", "b", durable).select(F.col("node").alias("body"), "component")
    return rows.join(parts, "body", "left").withColumn("component", F.coalesce("component", "body"))


def similar_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of each row.

    Texts with fewer than five words are one shingle; null texts and texts
    without words have none and link with nothing. Rows with equal sets form
    one set, by a 64-bit signature, so copies are never paired. Rows that
    repeat a doc_id are grouped each.
    """
    found = durable(docs.select("doc_id", F.arrow_udf(_identified, "n long, body long")(F.col(text)).alias("x")).select("doc_id", F.col("x.n").alias("n_shingles"), F.col("x.body").alias("body")))
    full = _with_component(found.where("n_shingles > 0"), _links(docs, text))
    least = full.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = full.join(least, "component").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def run_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
