"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike as far as they share three-letter subsequences in which
one letter may stand between neighbours, at a discount; a word's start counts
as a letter, and signs are skipped. So ``s.t.u.p.i.d`` equals ``stupid``, and
``stuupid`` is still like it. A text's similarity to a landmark word is that of
its most similar word. Nystroem features over learned landmarks feed a linear
support vector machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable
from orderlake.llm.textbytes import IS_SPACE, LOWER, text_slices, word_bounds

LANDMARKS = 64
#: The classifier is fitted on so many different labelled texts of each class at most.
SAMPLE_ROWS = 4000
#: A landmark is commoner in toxic texts by more standard errors than this.
LEAST_LEAN = 4.0
#: A word less similar to every landmark than this counts as unlike them all.
LEAST_SIMILARITY = 0.35
#: Places of the second and third letter after the first, and the discount for skipped characters.
GAPS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (2, 4, 0.25))
#: The same for a word's start, its first letter and a letter after it.
START_GAPS = ((1, 2.0), (2, 1.0))
#: Similarities are raised to this power (again a kernel), so that a few shared syllables count for little.
POWER = 2

#: Letters of any script are told apart, digits are not. 0 is a word's start.
_CLASS = np.arange(256)
_CLASS[48:58] = 1
#: The code of three letters combines one random number for each.
_NUMBERS = np.random.default_rng(5).integers(0, 1 << 15, (3, 256))


#: Signs inside words are skipped, and so is the first byte of longer characters, which many letters of a script share.
_KEPT = IS_SPACE.copy()
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 192)]] = True


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text that tell words apart, and the offsets among them."""
    kept = _KEPT[data]
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(place, code, weight) of every subsequence; ``ends`` holds the end of each byte's word."""
    kind = _CLASS[LOWER[data]]
    first, second, third = _NUMBERS
    out = []
    for c, weight in START_GAPS:
        places = starts[starts + c < ends[starts]]
        out.append((places, first[0] ^ second[kind[places]] ^ third[kind[places + c]], weight))
    for b, c, weight in GAPS:
        places = np.flatnonzero(np.arange(c, len(data) + c) < ends)
        out.append((places, first[kind[places]] ^ second[kind[places + b]] ^ third[kind[places + c]], weight))
    return out


def _word_vector(word: str) -> np.ndarray:
    data, _ = _letters(np.frombuffer(word.encode(), np.uint8), 0)
    vector = np.zeros(1 << 15)
    for _, codes, weight in _codes(data, np.zeros(min(1, len(data)), int), np.full(len(data), len(data))):
        np.add.at(vector, codes, weight)
    return vector


@dataclass
class ToxicityModel:
    """Landmark words and the linear function of a text's similarities to them."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Each code's weight in every landmark of unit length, and the largest of them."""
        vectors = np.array([_word_vector(w) for w in self.landmarks]).reshape(len(self.landmarks), 1 << 15)
        vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
        return np.ascontiguousarray(vectors.T, np.float32), vectors.max(axis=0, initial=0).astype(np.float32)


def similarities(column: pa.Array, by_landmark: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each text and landmark, the similarity (0 to 1) of the text's most similar word."""
    out = np.zeros((len(column), by_landmark.shape[1]), np.float32)
    for row, data, offsets in text_slices(column):
        data, offsets = _letters(data, offsets)
        starts, ends, rows = word_bounds(~IS_SPACE[data], offsets)
        if not len(starts) or not len(most):
            continue
        end_of = np.zeros(len(data), np.int64)
        end_of[starts] = ends - np.concatenate([[0], ends[:-1]])
        end_of = np.cumsum(end_of)
        codes = _codes(data, starts, end_of)
        bound, squares = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
        for places, code, weight in codes:
            bound[places + 1] += weight * most[code]
            squares[places + 1] += weight * weight
        bound, squares = np.cumsum(bound), np.cumsum(squares)
        # No landmark can be more similar to a word than the largest weights of its codes allow.
        length = np.sqrt(np.maximum(1e-9, squares[ends] - squares[starts]))
        near = np.flatnonzero(bound[ends] - bound[starts] >= LEAST_SIMILARITY * length)
        if not len(near):
            continue
        place_of = np.full(len(data), -1, np.int32)
        spread = np.repeat(np.arange(len(near)), ends[near] - starts[near])
        inside = np.arange(len(spread)) - np.repeat(np.cumsum(ends[near] - starts[near]) - (ends[near] - starts[near]), ends[near] - starts[near])
        place_of[starts[near][spread] + inside] = spread
        kernel = np.zeros((len(near), by_landmark.shape[1]), np.float32)
        for places, code, weight in codes:
            of = place_of[places]
            np.add.at(kernel, of[of >= 0], weight * by_landmark[code[of >= 0]])
        kernel /= length[near, None]
        kernel[kernel < LEAST_SIMILARITY] = 0
        np.maximum.at(out, row + rows[near], np.minimum(kernel, 1))
    return out**POWER


def _fit_svm(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2, steps: int = 500) -> tuple[np.ndarray, float]:
    """Squared-hinge linear SVM by accelerated gradient; both classes weigh the same."""
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn landmarks and a classifier from at most ``sample_rows`` different texts of each class.

    Takes (doc_id, text) and (doc_id, toxic). Copies of a text with the same
    label count once. Rows without a doc_id, text or label teach nothing.
    Without texts of both classes the model has no landmarks and scores every
    text 0. Only hashes of texts meet the labels; of the texts themselves just
    the sample moves.
    """
    key = F.xxhash64("text").alias("key")
    told = labels.where("toxic is not null").select("doc_id", (F.col("toxic") != 0).alias("toxic")).distinct()
    known = docs.where("text is not null").select("doc_id", key).join(told, "doc_id").groupBy("toxic", "key").agg(F.min("doc_id").alias("doc_id"))
    chosen = known.where("toxic").orderBy("key").limit(sample_rows).unionByName(known.where("not toxic").orderBy("key").limit(sample_rows))
    sample = durable(docs.select("doc_id", "text", key).join(F.broadcast(chosen), ["doc_id", "key"]).select("toxic", "text").distinct().repartition(F.xxhash64("text")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], np.zeros(0), -1.0)
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x20\x09-\x0D]{4,24}"), F.lit(0)))).alias("word"))
    bad, good = F.count_if("toxic") / sizes[True], F.count_if(~F.col("toxic")) / sizes[False]
    chance = F.sqrt(F.count("*") / sum(sizes.values()) * (1 / sizes[True] + 1 / sizes[False]))
    lean = words.groupBy("word").agg(((bad - good) / chance).alias("lean"), (bad > 3 * good).alias("mostly"))
    telling = [r["word"] for r in lean.where(f"mostly and lean > {LEAST_LEAN}").orderBy(F.desc("lean"), "word").limit(16 * LANDMARKS).collect()]
    landmarks: list[str] = []
    vectors = np.zeros((0, 1 << 15))
    for word in telling:
        vector = _word_vector(word)
        vector /= max(1e-9, np.linalg.norm(vector))
        if vector.any() and len(landmarks) < LANDMARKS and (vectors @ vector).max(initial=0) < 0.7:
            landmarks.append(word)
            vectors = np.vstack([vectors, vector])
    by_landmark, most = ToxicityModel(landmarks, np.zeros(0), 0.0).tables()
    features = F.arrow_udf(lambda column: pa.array(list(similarities(column, by_landmark, most)), pa.list_(pa.float32())), "array<float>")
    seen = sample.select(features("text").alias("x"), "toxic").toPandas()
    values, axes = np.linalg.eigh((vectors @ vectors.T) ** POWER)
    keep = values > 1e-3
    whiten = axes[:, keep] / np.sqrt(values[keep])
    weights, bias = _fit_svm(np.stack(seen["x"].to_list()).astype(float) @ whiten, seen["toxic"].to_numpy(bool))
    return ToxicityModel(landmarks, whiten @ weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    Null and empty texts are scored as texts unlike every landmark. Input
    columns named like a result are replaced.
    """
    by_landmark, most = model.tables()
    weights, bias = model.weights, model.bias

    def score(column: pa.Array) -> pa.Array:
        margin = similarities(column, by_landmark, most) @ weights + bias if len(weights) else np.full(len(column), -30.0)
        return pa.array(1 / (1 + np.exp(-4 * np.clip(margin, -100, 100))), pa.float64())

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, F.arrow_udf(score, "double")(F.col(text)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out), labels)
    return with_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
