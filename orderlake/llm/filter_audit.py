"""How text filters act together: what each removes in every order, and its fair share.

Each document is marked with the filters that it fails. From the counts of the
marks follows how many documents any set of filters removes together; every
order of the filters is a walk through these sets. A filter's fair share
(Shapley value) is the exact solution of a weighted least-squares problem over
all sets, with the shares bound to add up to what all filters remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_checks(text: Column) -> dict[str, Column]:
    """Failure conditions that need only the text: short, repetitive, loud, and holding symbols."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right, strict=True)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(len(rows)):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k], strict=True)]
    return [row[-1] for row in rows]


def fair_shares(removed: list[int], n: int) -> list[Fraction]:
    """Shapley values of ``n`` filters, given what each set of them (by bit mask) removes.

    Minimises the sum over all proper sets of weight * (removed - shares in the
    set)^2 with all shares adding up to ``removed`` by all; the last unknown is
    the multiplier of that condition.
    """
    if n == 1:
        return [Fraction(removed[1])]
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * (n + 1)
    for chosen in range(1, 2**n - 1):
        members = [i for i in range(n) if chosen >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i] += weight * removed[chosen]
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    right[n] = Fraction(removed[-1])
    return solve(matrix, right)[:n]


def audit_steps(part: str, names: str, marks: list[dict]) -> list[tuple]:
    """All orders and steps of one part from its (mark, docs, good, toxic) counts."""
    n = len(names)
    together = {
        kind: [sum(m[kind] for m in marks if m["mark"] & chosen) for chosen in range(2**n)] for kind in ("docs", "good", "toxic")
    }
    docs, everything = together["docs"], 2**n - 1
    total = sum(m["docs"] for m in marks)
    shares = [int(share * factorial(n)) for share in fair_shares(docs, n)]
    out = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = {kind: values[after] - values[before] for kind, values in together.items()}
            unique = docs[everything] - docs[everything ^ 1 << i]
            out.append((part, "".join(names[k] for k in order), step, total - docs[after], gone["docs"], docs[1 << i] - gone["docs"], unique, gone["good"], gone["toxic"], shares[i]))
            before = after
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Counts for every source, every order of the filters and every step.

    ``checks`` gives one-letter filters as conditions on ``text`` that fail a
    document; a filter E is added for texts that a smaller doc_id has too,
    whether or not that document is removed. ``labels`` has (doc_id, quality,
    toxic). Null texts count as empty and null sources as the empty string. A
    document without doc_id never fails E and has no labels; rows that repeat
    both doc_id and text are all firsts. A doc_id labelled more than once counts
    as good or toxic if any of its rows says so. No documents give no rows.
    """
    names = "".join(checks) + "E"
    text = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    mark = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(checks.values())), F.lit(0))
    marked = durable(text.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mark.alias("mark")))
    first = marked.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    said = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    # The first document of a text is found by text and doc_id together, so that a text with many copies is no hot key.
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    count = lambda name: F.count(F.when(F.col(name), 1)).alias(name)
    counts = (
        marked.join(first, ["digest", "doc_id"], "left")
        .join(said, "doc_id", "left")
        .groupBy("part", (F.col("mark") + F.when(copy, 1 << len(checks)).otherwise(0)).alias("mark"))
        .agg(F.count("*").alias("docs"), count("good"), count("toxic"))
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mark", "docs", "good", "toxic")).alias("marks"))

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in AUDIT_SCHEMA.split(", ")]
        for frame in frames:
            for part, marks in zip(frame["part"], frame["marks"], strict=True):
                yield pd.DataFrame(audit_steps(part, names, list(marks)), columns=columns)

    return parts.mapInPandas(steps, AUDIT_SCHEMA)


def run_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five filters over all documents, in all 120 orders, for each source."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return audit_filters(read("documents"), read("labels"), text_checks(F.col("text")))
