"""Remove long byte strings that occur more than once anywhere.

Every string of the wanted length holds an anchor: the place whose next bytes
hash lowest. Strings that are equal have it at the same offset, so only
suffixes that start at anchors with equal next bytes need comparing. Each such
group gets an enhanced suffix array; one scan with a stack visits its
common-prefix intervals from the deepest up, and within an interval the
order of the text to the left shows how far each occurrence extends that way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable
from orderlake.llm.textbytes import RangeHash, text_slices

REPEAT_BYTES = 400
GRAM_BYTES = 100
#: Different surroundings of one anchor compared in one task.
BLOCK_ROWS = 2048
FILTER_BITS = 1 << 25


def anchors(hashes: RangeHash, begin: int, end: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): for bytes begin to end, each anchor and the string starts it belongs to."""
    count = end - begin - length + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    down = hashes.of(np.arange(begin, end - GRAM_BYTES + 1), np.arange(begin + GRAM_BYTES, end + 1))
    least = (down & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(down), dtype=np.uint64)
    width, span = 1, length - GRAM_BYTES + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    return at[first] + begin, first + begin, last + begin


def _anchor_batches(batches: Iterator[pa.RecordBatch], length: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows for each anchor; with ``wanted`` only those whose hash it may hold, and with their text."""
    for batch in batches:
        ids, keys = batch.column(0), batch.column(1)
        for row, data, offsets in text_slices(batch.column(2)):
            hashes = RangeHash(data)
            found = [(k, *anchors(hashes, int(a), int(b), length)) for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)) if b - a >= length]
            if not found:
                continue
            rows = np.concatenate([np.full(len(at), k) for k, at, _, _ in found])
            at, first, last = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
            gram = hashes.of(at, at + GRAM_BYTES).view(np.int64)
            if wanted is not None:
                keep = wanted[gram & (FILTER_BITS - 1)]
                rows, at, first, last, gram = rows[keep], at[keep], first[keep], last[keep], gram[keep]
            around = hashes.of(first, last + length).view(np.int64) ^ (at - first)
            start = offsets[rows]
            columns = [ids.take(pa.array(row + rows)), keys.take(pa.array(row + rows)), pa.array(gram), pa.array(around), pa.array(first - start), pa.array(last - start), pa.array(at - start)]
            names = ["doc_id", "text_key", "gram", "around", "first", "last", "at"]
            if wanted is not None:
                columns.append(pa.array([data[a : b + length].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()))
                names.append("bytes")
            yield pa.RecordBatch.from_arrays(columns, names)


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeated_starts(texts: list[bytes], at: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """(row, from, to): how far left of its anchor a string of ``length`` may start that another row also has.

    All rows have equal bytes at their anchors ``at``.
    """
    right = [t[k:] for t, k in zip(texts, at, strict=True)]
    left = [t[:k][::-1] for t, k in zip(texts, at, strict=True)]
    by_left = sorted(range(len(texts)), key=left.__getitem__)
    rank = {row: r for r, row in enumerate(by_left)}
    order = sorted(range(len(texts)), key=right.__getitem__)
    reach = [-1] * len(texts)
    stack: list[tuple[int, list[int]]] = []

    def merge(depth: int) -> Iterator[tuple[int, int, int]]:
        """Join the two topmost intervals into one whose rows share ``depth`` bytes to the right."""
        _, some = stack.pop()
        link, many = stack.pop()
        if len(some) > len(many):
            some, many = many, some
        for r in some:
            place = bisect_left(many, r)
            for other in many[max(0, place - 1) : place + 1]:
                extent = _common(left[by_left[r]], left[by_left[other]])
                for row in (by_left[r], by_left[other]):
                    if extent > reach[row]:  # only a longer extension to the left tells anything new
                        reach[row] = extent
                        if extent + depth >= length:
                            yield row, max(0, length - depth), extent
            many.insert(place, r)
        stack.append((link, many))

    for place, row in enumerate(order):
        link = _common(right[order[place - 1]], right[row]) if place else 0
        while len(stack) > 1 and stack[-1][0] >= link:
            yield from merge(stack[-1][0])
        stack.append((link, [rank[row]]))
    while len(stack) > 1:
        yield from merge(stack[-1][0])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (gram, low, high), which come sorted and may run over several batches."""
    open_rows: list[pa.RecordBatch] = []
    before = None
    for batch in batches:
        keys = np.column_stack([batch.column(k).to_numpy() for k in range(3)])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            key = tuple(keys[a])
            if before is not None and key != before:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_rows.append(batch.slice(a, b - a))
            before = key
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def _scan_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batch for batch in batches if batch.num_rows):
        first, last, at = (group.column(k).to_numpy() for k in range(5, 8))
        out = list(repeated_starts(group.column(8).to_pylist(), (at - first).tolist(), length))
        if out:
            row, near, far = np.array(out, np.int64).T
            start, end = np.maximum(at[row] - far, first[row]), np.minimum(at[row] - near, last[row])
            keep = start <= end
            of = pa.array(row[keep])
            ids = [group.column(k).combine_chunks().take(of) for k in (3, 4)]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(start[keep]), pa.array(end[keep] + length)], ["doc_id", "text_key", "start", "end"])


def repeated_ranges(docs: DataFrame, text: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """(doc_id, text_key, start, end): byte ranges covered by strings of ``length`` that start elsewhere too."""
    source = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    fields = "doc_id long, text_key long, gram long, around long, first long, last long, at long"
    found = durable(source.mapInArrow(lambda x: _anchor_batches(x, length, None), fields))
    # Counts are summed before they move, so that a very common string fills no task.
    counts = found.groupBy("gram", "around").agg(F.count("*").alias("copies"))
    mixed_grams = counts.groupBy("gram").agg((F.min("around") != F.max("around")).alias("mixed"))
    repeated = counts.join(mixed_grams, "gram").where("copies > 1 or mixed")
    seen = durable(found.join(repeated, ["gram", "around"]))
    # Equal surroundings repeat as a whole. One row stands for them among the different ones.
    whole = seen.where("copies > 1").select("doc_id", "text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    mixed = seen.where("mixed").groupBy("gram", "around").agg(F.min(F.struct("doc_id", "text_key", "first", "last")).alias("x")).select("gram", "around", "x.*")
    bit = F.col("gram").bitwiseAND(FILTER_BITS - 1)
    maps = mixed.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS + 32768, bool)
    for part, bits in maps:  # parts count from 1, but bit 0 is in part 0
        begin = (part - 1) * 32768 + 1 if part else 0
        wanted[begin : begin + 32768] |= np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little").astype(bool)
    texts = source.mapInArrow(lambda x: _anchor_batches(x, length, wanted), fields + ", bytes binary")
    rows = durable(texts.join(mixed, [texts[c].eqNullSafe(mixed[c]) for c in ("gram", "around", "doc_id", "text_key", "first", "last")], "left_semi").dropDuplicates(["gram", "around"]))
    sizes = rows.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks"))
    placed = rows.join(sizes, "gram").withColumn("block", F.pmod("around", F.col("blocks")))
    # Every two blocks of a large group meet in one task.
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    keys = ["gram", "low", "high"]
    dealt = pairs.select(*keys, "doc_id", "text_key", "first", "last", "at", "bytes").repartition(*keys).sortWithinPartitions(*keys)
    partly = dealt.mapInArrow(lambda batches: _scan_groups(batches, length), "doc_id long, text_key long, start long, end long")
    return whole.unionByName(partly)


def _cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    starts, ends = starts.to_pylist(), ends.to_pylist()
    for row, data, offsets in text_slices(text):
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = data[a:b]
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, np.array(starts[row + k] or [], np.int64), 1)
            np.add.at(edge, np.array(ends[row + k] or [], np.int64), -1)
            gone = np.cumsum(edge)[:-1] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"n_bytes": len(own), "n_removed": int(gone.sum()), "n_spans": runs, "kept": own[~gone].tobytes()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left of each text.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same document or another; all copies go. Null texts
    are empty, and texts shorter than ``length`` lose nothing. Repeated rows
    are copies of each other. ``kept`` may end within a character.
    """
    ranges = repeated_ranges(docs, text, length).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    source = docs.select("doc_id", F.xxhash64(text).alias("_text_key"), F.col(text).alias("text"))
    joined = source.join(ranges, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
    schema = "n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.select("doc_id", F.arrow_udf(_cut, schema)("text", "ranges.start", "ranges.end").alias("x")).select("doc_id", "x.*")


def run_repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings, also as text; a cut character shows as a replacement sign."""
    cut = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
