"""Find benchmark items that leaked into documents, with small edits.

An item that may have k edits is cut into k + 1 pieces, so that any copy keeps
a piece whole. Each piece found in a text proposes a window. A copy also keeps a
least number of the item's short runs; windows with as many are checked by
their exact edit distance. No step loses a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable
from orderlake.llm.textbytes import LOWER, RangeHash, text_slices

#: Largest edit distance, as a percentage of the item's length.
EDIT_PERCENT = 10
#: Items with fewer letters and digits say too little: answers like "No" stand in many clean texts.
LEAST_LETTERS = 16
#: Length of the runs counted in a window; an edit changes as many of them at most.
RUN_BYTES = 5
#: Places of windows looked at together.
MOST_PLACES = 1 << 20
#: Items are held by every task; a larger benchmark is searched in parts of about this size.
PART_BYTES = 64 << 20

#: Letters and digits of any script; all else is left out before comparing.
_KEPT = np.zeros(256, bool)
_KEPT[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def edits_within(item: bytes, text: bytes) -> int:
    """Least edit distance between the item and any stretch of the text (Myers' bit vectors)."""
    masks: dict[int, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), len(item)
    for char in text:
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        raised, lowered = down | (~(diagonal | up) & full), up & diagonal
        score += bool(raised & last) - bool(lowered & last)
        best = min(best, score)
        raised, lowered = (raised << 1) & full, (lowered << 1) & full
        up, down = lowered | (~(diagonal | raised) & full), raised & diagonal
    return best


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, and the offsets among them."""
    low = LOWER[data]
    kept = _KEPT[low]
    return low[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


class Benchmark:
    """Items prepared for the search: pieces by hash, and the short runs of each item."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        plain = [(item_id, _plain(np.frombuffer(text.encode(), np.uint8), 0)[0]) for item_id, text in items]
        plain = [(item_id, x) for item_id, x in plain if len(x)]
        self.ids, self.texts = [i for i, _ in plain], [x for _, x in plain]
        self.lengths = np.array([len(x) for x in self.texts], np.int64)
        self.most = self.lengths * EDIT_PERCENT // 100
        self.least_runs = self.lengths - RUN_BYTES + 1 - RUN_BYTES * self.most
        self.sizes = self.lengths // (self.most + 1)
        bits = min(28, max(20, int(8 * self.lengths.sum()).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.salt = np.random.default_rng(11).integers(0, 1 << bits, len(plain))
        self.runs, self.maybe = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
        pieces, offsets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for x, most, size, salt in zip(self.texts, self.most, self.sizes, self.salt, strict=True):
            hashes = RangeHash(x)
            offsets.append(np.arange(most + 1) * len(x) // (most + 1))
            pieces.append(hashes.grams(size)[offsets[-1]])
            if len(x) >= RUN_BYTES:
                self.runs[(hashes.grams(RUN_BYTES) >> self.shift).astype(np.int64) ^ salt] = True
        self.pieces, self.offset = np.concatenate(pieces), np.concatenate(offsets)
        self.item = np.repeat(np.arange(len(plain)), self.most + 1)
        order = np.argsort(self.pieces, kind="stable")
        self.pieces, self.item, self.offset = self.pieces[order], self.item[order], self.offset[order]
        self.maybe[self.pieces >> self.shift] = True

    def windows(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(row, item, first, end) of the stretches that may hold an item; ``offsets`` bound the rows."""
        hashes, found = RangeHash(text), [np.zeros((0, 4), np.int64)]
        runs = np.zeros(len(text), np.int64)
        if len(text) >= RUN_BYTES:
            runs[: 1 - RUN_BYTES] = hashes.grams(RUN_BYTES) >> self.shift
        for size in np.unique(self.sizes[self.sizes <= len(text)]):
            grams = hashes.grams(size)
            places = np.flatnonzero(self.maybe[grams >> self.shift])
            low, high = np.searchsorted(self.pieces, grams[places], "left"), np.searchsorted(self.pieces, grams[places], "right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            places, item = np.repeat(places, n), self.item[at]
            row = np.searchsorted(offsets, places, "right") - 1
            start = places - self.offset[at]
            first = np.maximum(offsets[row], start - self.most[item])
            end = np.minimum(offsets[row + 1], start + self.lengths[item] + self.most[item])
            near = self._near(runs, item, first, end)
            found.append(np.column_stack([row, item, first, end])[near])
        found = np.unique(np.concatenate(found), axis=0)
        # Stretches of one row and item that overlap are looked at as one.
        new = np.flatnonzero(np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1) | (found[1:, 2] > found[:-1, 3])])[: len(found)])
        return np.column_stack([found[new, :3], np.maximum.reduceat(found[:, 3], new)]) if len(new) else found

    def _near(self, runs: np.ndarray, item: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each stretch has as many runs of its item as a copy must keep."""
        out = np.zeros(len(item), bool)
        step = max(1, MOST_PLACES // int((end - first).max(initial=1)))
        for begin in range(0, len(item), step):
            part = slice(begin, begin + step)
            n = end[part] - first[part]
            ends = np.cumsum(n)
            places = np.repeat(first[part] - ends + n, n) + np.arange(ends[-1])
            same = np.concatenate([[0], np.cumsum(self.runs[runs[places] ^ np.repeat(self.salt[item[part]], n)])])
            out[part] = same[ends] - same[ends - n] >= self.least_runs[item[part]]
        return out

    def found(self, text: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """For each row, the ids of the items that stand in it within the largest edit distance."""
        out: list[set[int]] = [set() for _ in offsets[1:]]
        for row, item, first, end in self.windows(text, offsets).tolist():
            if self.ids[item] not in out[row] and edits_within(self.texts[item].tobytes(), text[first:end].tobytes()) <= self.most[item]:
                out[row].add(self.ids[item])
        return [sorted(ids) for ids in out]


def _letters(item: str) -> Column:
    """Letters and digits of an item, counted as the search compares them."""
    return F.length(F.regexp_replace(F.col(item), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", ""))


def short_items(benchmark: DataFrame, item: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """The rows of ``benchmark`` that ``with_leaks`` leaves out: null items and those too short to tell a leak."""
    return benchmark.where(F.coalesce(_letters(item), F.lit(0)) < least_letters)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text", least_letters: int = LEAST_LETTERS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``leaked``, the sorted ids of the benchmark items found in its text.

    Case, spaces and punctuation don't count. Null items and those with fewer
    letters and digits than ``least_letters`` are not searched; ``short_items``
    lists them. Null and empty texts hold none. A benchmark of over
    ``part_bytes`` is searched in parts, one after another, so that no task
    holds more. An input column ``leaked`` is replaced.
    """
    items = benchmark.where((_letters(item) >= least_letters) & F.col(item_id).isNotNull()).select(F.col(item_id).cast("long"), item).distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length(item))).first()[0] or 0) // part_bytes
    part = F.pmod(F.xxhash64(item_id, item), F.lit(parts))
    found = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "leaked"], F.array().cast("array<long>").alias("leaked"))
    for k in range(parts):
        searched = Benchmark([tuple(row) for row in items.where(part == k).orderBy(item_id, item).collect()])
        ids = F.arrow_udf(_leaked_items(searched), "array<long>")(F.col(text))
        found = found.withColumn("leaked", F.array_sort(F.array_union("leaked", ids)) if parts > 1 else ids)
        if k < parts - 1:
            found = durable(found)
    return found


def _leaked_items(benchmark: Benchmark) -> Callable[[pa.Array], pa.Array]:
    def leaked(column: pa.Array) -> pa.Array:
        return pa.array(list(search(column, benchmark)), pa.list_(pa.int64()))

    return leaked


def search(column: pa.Array, benchmark: Benchmark) -> Iterator[list[int]]:
    """The sorted ids of the benchmark items found in each text."""
    for _, data, offsets in text_slices(column):
        yield from benchmark.found(*_plain(data, offsets))


def run_leak_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select("doc_id", "leaked", (F.size("leaked") > 0).alias("contaminated"))
