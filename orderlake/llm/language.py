"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams by rank. A
document gets the language whose ranks differ least, in total, from the ranks
of the document's own most frequent n-grams (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.textbytes import text_slices

UNDETERMINED = "und"

#: N-grams are counted in this many hash buckets.
BUCKETS = 1 << 16
PROFILE_SIZE = 300
LONGEST_GRAM = 3


def _letter_table() -> np.ndarray:
    """Lower-case code of each letter of the basic plane; 0 for any other character."""
    table = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_tables: dict[str, np.ndarray] = {}


def _letters(data: np.ndarray) -> np.ndarray:
    if "letters" not in _tables:
        _tables["letters"] = _letter_table()
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = _tables["letters"][np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]):
        letters[codes == code] = code if chr(code).isalpha() else 0
    return letters


def _gram_buckets(letters: np.ndarray) -> np.ndarray | None:
    """Buckets of all n-grams of a text's words, each word between two blanks; None without a letter."""
    keep = letters != 0
    if not keep.any():
        return None
    keep[1:] |= keep[:-1].copy()  # one blank after each word
    text = np.concatenate([[0], letters[keep], [0]]).astype(np.uint64)
    grams, code = [text[text != 0]], text
    for size in range(2, LONGEST_GRAM + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + text[size - 1 :]
        inside = np.ones(len(code), bool)
        for k in range(1, size - 1):
            inside &= text[k : k + len(code)] != 0
        grams.append(code[inside] + np.uint64(size << 56))
    return (np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def _texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    for _, data, offsets in text_slices(column):
        letters = _letters(data)
        starts = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
        cuts = starts[offsets]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield _gram_buckets(letters[a:b])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, grams in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
            if grams is not None:
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(grams.astype(np.int64), minlength=BUCKETS)
    for lang, n in counts.items():
        bucket = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(n[bucket])], ["lang", "bucket", "n"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> pd.DataFrame:
    """The ``PROFILE_SIZE`` most frequent n-grams of each language, counted over every given row.

    Returns (lang, bucket, place), at most ``PROFILE_SIZE`` rows a language.
    Rows without a language, text or letter teach nothing.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count_by_language, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")) - 1
    return counts.withColumn("place", place).where(F.col("place") < PROFILE_SIZE).select("lang", "bucket", "place").orderBy("lang", "place").toPandas()


def with_language(docs: DataFrame, profiles: pd.DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher: closer to the profile).

    Texts that are null or hold no letter, and all texts when no profile was
    learned, get ``und`` and 0. Of equally near languages the first by name
    wins. Input columns named like a result are replaced.
    """
    names = sorted(profiles["lang"].unique())
    places = np.full((len(names), BUCKETS), PROFILE_SIZE, np.int64)
    for row, name in enumerate(names):
        of = profiles[profiles["lang"] == name]
        places[row, of["bucket"]] = of["place"]

    def predict(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for grams in _texts(column):
            if grams is None or not names:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            counts = np.bincount(grams.astype(np.int64), minlength=BUCKETS)
            found = np.flatnonzero(counts)
            n = counts[found]
            if len(found) > PROFILE_SIZE:
                least = np.partition(n, -PROFILE_SIZE)[-PROFILE_SIZE]
                found, n = found[n >= least], n[n >= least]
            top = found[np.argsort(-n, kind="stable")][:PROFILE_SIZE]
            away = np.abs(places[:, top] - np.arange(len(top))).sum(axis=1)
            best = int(away.argmin())
            langs.append(names[best])
            scores.append(1 - float(away[best]) / (PROFILE_SIZE * len(top)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Marked so that a filter on the result does not predict a second time.
    guess = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, guess(F.col(text)).alias("_guess")).select(*kept, "_guess.lang_pred", "_guess.score")


def run_language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside a held-out quarter."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
