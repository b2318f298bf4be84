"""Mix sources to target weights.

Each source's words, laid end to end, are packed into fixed-length blocks.
Output shards draw how many blocks they take of each source from a
multinomial distribution; a source's slots run through a pseudorandom
permutation of its block indexes, once an epoch, and are joined with the
blocks by index. Each shard puts its blocks in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.durable import durable

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 512
SHARD_BLOCKS = 2048
#: Documents that share one running sum; a source of any size spreads over many.
DOCS_IN_RUN = 20_000


def share_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = 2.0) -> np.ndarray:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess is shared again."""
    caps, targets, left = sizes * most, np.zeros(len(sizes)), float(total)
    free = sizes > 0
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share >= caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of range(size) takes each index.

    A four-round Feistel network over the next even power of two; places
    beyond ``size`` are sent through again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for step in range(1, 5):
            f = (right + k + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(31)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _laid_out(known: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the same source that stand before the row."""
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = runs.select("source_no", "run", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("source_no", "run").orderBy("doc_id", "size", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(firsts, ["source_no", "run"]).withColumn("start", F.col("first") + F.col("inside")).drop("run", "first", "inside")


def _packed(placed: DataFrame, block_words: int) -> DataFrame:
    """(source_no, block, parts): the blocks of each source with the piece of every document in them, in order."""
    first = lambda block: F.greatest(block * block_words - F.col("start"), F.lit(0))

    def piece(words: Column, block: Column) -> Column:
        n = F.least(F.col("size"), (block + 1) * block_words - F.col("start")) - first(block)
        text = F.array_join(F.slice(words, (first(block) + 1).cast("int"), n.cast("int")), " ")
        place = F.col("start") + first(block) - block * block_words
        return F.struct(block.alias("block"), F.struct(place.alias("place"), n.alias("words"), "start", "doc_id", "size", text.alias("text")).alias("part"))

    blocks = F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")
    # The words go through an array of one, so that they are taken out of the text once and not for each block.
    pieces = F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), 0)), lambda words: F.transform(blocks, lambda block: piece(words, block)))[0]
    return placed.select("source_no", F.inline(pieces)).groupBy("source_no", "block").agg(F.array_sort(F.collect_list("part")).alias("parts"))


def _drawn_slots(spark: SparkSession, plan: pd.DataFrame, block_words: int, seed: int) -> DataFrame:
    """(source_no, block, shard, place, words): one row for each block the mix takes, where it goes and how many of its words."""
    quotas = plan["slots"].to_numpy()
    total = int(quotas.sum())
    shards = -(-total // SHARD_BLOCKS)
    odds = quotas / max(1, total)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                n = np.random.default_rng([seed, shard]).multinomial(min(SHARD_BLOCKS, total - shard * SHARD_BLOCKS), odds)
                some = np.flatnonzero(n)
                yield pd.DataFrame({"source_no": some, "shard": shard, "n": n[some]})

    def block_at(slot: pa.Array, blocks: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(slot.to_numpy(), blocks.to_numpy(), key.to_numpy()), pa.int64())

    draws = spark.range(shards).mapInPandas(draw, "source_no long, shard long, n long")
    # The draws miss a source's quota by chance; a last shard settles what is short, and no slot exceeds it.
    sources = spark.createDataFrame(plan[["source_no", "size", "words", "slots"]], "source_no long, size long, words long, slots long")
    last = sources.select("source_no", F.lit(shards).cast("long").alias("shard"), F.col("slots").alias("n"))
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = draws.unionByName(last).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).join(F.broadcast(sources), "source_no")
    runs = runs.withColumn("end", F.least(F.col("first") + F.col("n"), F.col("slots"))).where("first < end")
    length = F.lit(block_words)
    slots = (
        runs.select("*", F.explode(F.sequence(F.col("first"), F.col("end") - 1)).alias("slot"))
        .withColumn("blocks", F.expr(f"size div {block_words}"))
        .withColumn("in_epoch", F.ceil(F.col("size") / length))
        .withColumn("epoch", F.expr("slot div in_epoch"))
        .withColumn("turn", F.expr("slot % in_epoch"))
    )
    key = F.abs(F.xxhash64("source_no", "epoch", F.lit(seed)) % (1 << 40))
    # Whole epochs take every block. One that is cut short takes full blocks first, so that it meets its target to the word.
    whole = F.col("epoch") < F.expr("words div size")
    turns = F.when(whole, F.col("in_epoch")).otherwise(F.col("blocks"))
    permuted_block = F.arrow_udf(block_at, "long")(F.least("turn", F.greatest(turns - 1, F.lit(0))), F.greatest(turns, F.lit(1)), key)
    left = F.when(whole, length).otherwise(F.least(F.col("words") - F.col("epoch") * F.col("size") - F.col("turn") * length, length))
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("source_no", "slot", F.lit(seed)), "source_no", "slot"))
    return slots.select("source_no", F.when(F.col("turn") < turns, permuted_block).otherwise(F.col("turn")).alias("block"), "shard", place.cast("long").alias("place"), left.cast("long").alias("words"))


def _plan(docs: DataFrame, text: str, source: str, weights: tuple[int, ...], ratio: float, most: float, block_words: int) -> tuple[pd.DataFrame, DataFrame]:
    """Each source's number, size, target and slots, sources in code-point order and null last; and the words of its runs."""
    n_runs = max(1, -(-docs.where(F.col(text).rlike(WORD)).count() // DOCS_IN_RUN))
    runs = durable(docs.groupBy(F.col(source).alias("source"), _run(n_runs)).agg(F.sum(_size(text)).alias("size")))
    plan = runs.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    sizes = plan["size"].to_numpy(np.int64)
    plan["source_no"] = np.arange(len(plan))
    plan["target"] = share_targets(sizes.astype(float), np.resize(np.array(weights, float), len(plan)), ratio * sizes.sum(), most)
    plan["words"] = np.floor(plan["target"] + 0.5).astype(np.int64)
    epochs = plan["words"] // np.maximum(sizes, 1)
    plan["slots"] = epochs * -(-sizes // block_words) + -(-(plan["words"] - epochs * sizes) // block_words)
    plan["runs"] = n_runs
    return plan, _with_source(runs, plan).select("source_no", "run", "size")


def _run(n_runs: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_runs)).alias("run")


def _with_source(rows: DataFrame, plan: pd.DataFrame) -> DataFrame:
    """Adds the number, size and target of each row's ``source``."""
    sources = [(i, None if pd.isna(s) else s, int(n), float(t)) for i, s, n, t in zip(plan["source_no"], plan["source"], plan["size"], plan["target"], strict=True)]
    names = rows.sparkSession.createDataFrame(sources, "source_no long, name string, source_size long, target double")
    return rows.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(docs: DataFrame, plan: pd.DataFrame, runs: DataFrame, text: str, source: str, block_words: int, seed: int) -> DataFrame:
    """(source_no, shard, place, parts): every block once for each time that the mix takes it.

    ``parts`` holds what the mix takes of each document in the block. Blocks
    never taken come once, without shard and with empty parts.
    """
    n_runs = int(plan["runs"].max()) if len(plan) else 1
    known = _with_source(docs.where(F.col(text).rlike(WORD)).select(_run(n_runs), "doc_id", F.col(text).alias("text"), F.col(source).alias("source"), _size(text).alias("size")), plan)
    packed = _packed(_laid_out(known.select("source_no", "run", "doc_id", "text", "size"), runs), block_words)
    mixed = packed.join(_drawn_slots(docs.sparkSession, plan, block_words, seed), ["source_no", "block"], "left")

    def taken(part: Column) -> Column:
        n = F.coalesce("words", F.lit(0)) - part["place"]
        cut = F.array_join(F.slice(F.split(part["text"], " "), 1, n.cast("int")), " ")
        return F.struct("source_no", part["start"].alias("start"), part["doc_id"].alias("doc_id"), part["size"].alias("size"), F.when(n <= 0, "").when(n < part["words"], cut).otherwise(part["text"]).alias("text"))

    return mixed.select("source_no", "shard", "place", F.transform("parts", taken).alias("parts"))


def mixed_blocks(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[int, ...] = SOURCE_WEIGHTS, ratio: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mix itself: shard, place (from 1 in its shard), source and text of every block.

    A block holds ``block_words`` words with a space between them, fewer only
    where its source or its target ends. Targets are those of ``mix_sources``.
    ``docs`` is read more than once and must give the same rows each time.
    """
    plan, runs = _plan(docs, text, source, weights, ratio, most, block_words)
    names = docs.sparkSession.createDataFrame([(i, None if pd.isna(s) else s) for i, s in zip(plan["source_no"], plan["source"], strict=True)], "source_no long, source string")
    mixed = _mixed(docs, plan, runs, text, source, block_words, seed).where("shard is not null").join(F.broadcast(names), "source_no")
    return mixed.select("shard", "place", "source", F.array_join(F.array_remove("parts.text", ""), " ").alias("text"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[int, ...] = SOURCE_WEIGHTS, ratio: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """How many words a weighted mix takes of each document, counted in the finished mix.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``ratio`` times all words; none gets more than ``most`` (a whole number of
    epochs) times its own. Returns one row for each input row: doc_id, size,
    source_size, target, taken. A null or blank text has size 0 and gives
    nothing; repeated rows count each. The same input and seed give the same
    mix. One row for each source is held by the Spark driver and each task.
    ``docs`` is read more than once and must give the same rows each time.
    """
    plan, runs = _plan(docs, text, source, weights, ratio, most, block_words)
    parts = _mixed(docs, plan, runs, text, source, block_words, seed).select(F.inline("parts"))
    # One space stands between the words of a part.
    words = F.when(F.col("text") == "", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1)
    counted = parts.groupBy("source_no", "start", "doc_id", "size").agg(F.sum(words.cast("long")).alias("taken"))
    targets = docs.sparkSession.createDataFrame(plan[["source_no", "size", "target"]], "source_no long, source_size long, target double")
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    blank = docs.where(~F.coalesce(F.col(text), F.lit("")).rlike(WORD)).select("doc_id", F.col(source).alias("source"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("taken"))
    return counted.join(F.broadcast(targets), "source_no").select(*columns).unionByName(_with_source(blank, plan).select(*columns))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the standard mix takes of every document."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
