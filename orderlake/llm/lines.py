"""Delete later copies of repeated runs of lines.

Every place in a document's sequence of lines starts a suffix. Prefix doubling
names the first 1, 2, 4, ... lines of all suffixes: the name of 2n lines joins
the names of its halves. From these names follows, for each suffix, the name of
its shortest prefix with enough words. Suffixes that share it form an interval
with a common prefix that long. The same from the end of each run covers its
last lines, so that the pieces add up to the maximal repeated runs. Everything
runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short enough for boilerplate of one line; a repeated line of fewer words says too little to be a copy.
LEAST_WORDS = 5
_WORD = r"[^\x20\x09-\x0D]+"


def _key(text: str) -> Column:
    return F.xxhash64(F.col(text))


def _shortest_runs(rows: DataFrame, lines: str, runs: str, least_words: int) -> DataFrame:
    """``rows`` with ``runs``: for each of its lines the shortest run from there with enough words.

    ``lines`` holds (words, name) structs with a word at least. A run is
    (size, words, name); its words are null where the lines end too early.
    """

    def joined(a: Column, b: Column, size: Column) -> Column:
        return F.struct(size.alias("size"), (a["words"] + b["words"]).alias("words"), F.xxhash64(a["name"], b["name"]).alias("name"))

    def doubled(level: str, size: int) -> Column:
        return F.transform(level, lambda x, i: joined(x, F.get(F.col(level), i + size), F.lit(2 * size)))

    def lengthened(level: str, size: int) -> Column:
        def longer(run: Column, i: Column) -> Column:
            more = F.get(F.col(level), i + run["size"])
            return F.when(run["words"] + more["words"] < least_words, joined(run, more, run["size"] + size)).otherwise(run)

        return F.transform(runs, longer)

    levels = {1: lines}
    while 2 * max(levels) < least_words:
        size = max(levels)
        levels[2 * size] = f"_{runs}_{2 * size}"
        rows = rows.withColumn(levels[2 * size], doubled(levels[size], size))
    nothing = F.struct(F.lit(0).alias("size"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("name"))
    rows = rows.withColumn(runs, F.transform(lines, lambda x: nothing))
    # The longest run with too few words, put together from the largest pieces down, and then one line more.
    for size in sorted(levels, reverse=True):
        rows = rows.withColumn(runs, lengthened(levels[size], size))
    rows = rows.withColumn(runs, F.transform(runs, lambda run, i: joined(run, F.get(F.col(lines), i + run["size"]), run["size"] + 1)))
    return rows.drop(*[level for size, level in levels.items() if size > 1])


def repeated_lines(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text_key, dropped): the places, from 0 among the lines with words, of later copies."""
    named = F.transform(F.split(F.col(text), "\n"), lambda line: F.struct(F.regexp_count(line, F.lit(_WORD)).alias("words"), F.xxhash64(line).alias("name")))
    rows = docs.where(F.col(text).isNotNull()).select("doc_id", _key(text).alias("text_key"), F.filter(named, lambda x: x["words"] > 0).alias("lines"))
    rows = rows.withColumn("back", F.reverse("lines"))
    rows = _shortest_runs(_shortest_runs(rows, "lines", "ahead", least_words), "back", "behind", least_words)

    def placed(runs: str, at, backward: bool) -> Column:
        return F.transform(runs, lambda run, i: F.struct(at(run, i).alias("at"), run["size"].alias("size"), run["words"].alias("words"), run["name"].alias("name"), F.lit(backward).alias("backward")))

    ahead = placed("ahead", lambda run, i: i, False)
    # A single line is the same run from both ends.
    behind = F.filter(placed("behind", lambda run, i: F.size("lines") - i - run["size"], True), lambda run: run["size"] > 1)
    runs = rows.select("doc_id", "text_key", F.explode(F.concat(ahead, behind)).alias("run")).select("doc_id", "text_key", "run.*").where("words is not null").drop("words")
    place, run = F.struct("doc_id", "text_key", "at"), ["name", "size", "backward"]
    first = runs.groupBy(run).agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    later = runs.join(first, run).where(~place.eqNullSafe(F.col("first")))
    gone = later.select("doc_id", "text_key", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)).alias("at"))
    return gone.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs, and with ``n_removed``, the lines taken out.

    A run counts from ``least_words`` words up. The first copy by doc_id stays,
    so every line's text is kept somewhere. Documents that lose all their words
    go; null and blank texts lose nothing and stay. Lines without words are
    skipped in runs and never removed. Rows that repeat a doc_id and text are
    one document and keep the same lines. An input column ``n_removed`` is replaced.
    """
    dropped = repeated_lines(docs, text, least_words).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "dropped")
    kept = [c for c in docs.columns if c != "n_removed"]
    joined = docs.select(*kept).join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (_key(text) == F.col("_key")), "left")
    lines = F.when(F.col("dropped").isNotNull(), F.split(F.col(text), "\n"))
    worded = F.filter(F.transform("_lines", lambda line, i: F.when(F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")), i + 1)), lambda i: i.isNotNull())
    gone = F.transform("dropped", lambda at: F.get(F.col("_worded"), at))
    left = F.array_except(F.sequence(F.lit(1), F.size("_lines")), F.col("_gone"))
    cut = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i - 1)), "\n")
    marked = joined.withColumn("_lines", lines).withColumn("_worded", worded).withColumn("_gone", gone)
    some = marked.where(F.col("_gone").isNull() | (F.size("_gone") < F.size("_worded")))
    return some.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(cut)).select(*kept, F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
