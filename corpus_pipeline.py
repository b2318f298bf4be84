"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is
written as Parquet and reread as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language, leaks, lines, mixing, similar


#: A document that keeps less than this share of its text after line removal is a near copy of others.
LEAST_LEFT = 0.25


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct ``_rest``, where their names cannot clash with an operator's own."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col(f"_rest.`{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` filled in where it was missing.

    Null and empty texts and those without any letter go. Where no document has
    a language there is nothing to learn from, and all stay as they are.
    """
    profiles = language.learn_profiles(docs)
    if profiles.empty:
        return docs
    told = language.with_language(_packed(docs, "text", "lang"), profiles).where(F.col("lang_pred") != language.UNDETERMINED)
    return _unpacked(told.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "text", "lang")


def drop_line_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Later copies of line runs go, and with them documents of which under a quarter is left.

    What is left of a near copy are its few changed lines, which say nothing by
    themselves; the document that it copies stays whole. Null and blank texts stay.
    """
    whole = F.length("text")
    rows = _packed(docs, "doc_id", "text").withColumn("_rest", F.struct(F.col("_rest"), whole.alias("length")))
    cut = lines.drop_repeated_lines(rows).where((F.col("n_removed") == 0) | (F.length("text") >= F.col("_rest.length") * LEAST_LEFT))
    cut = _unpacked(cut.withColumn("_rest", F.col("_rest._rest")), docs, "doc_id", "text")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; ``docs`` is read from files.

    A row is known by its place in the files, as doc_ids may be null or repeat.
    Null and empty texts are like no other and stay.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = docs.select(place.alias("_row"), "doc_id", "text")
    groups = similar.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    packed = docs.select(place.alias("_row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    return packed.join(kept, "_row", "left_semi").select("_doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark item; null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _unpacked(leaks.with_leaks(_packed(docs, "text"), benchmark).where(F.size("leaked") == 0), docs, "text")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the weighted mix draws on, with ``taken``, their words in it; an input column of that name is replaced.

    A row is known by doc_id and text, as doc_ids may be null or repeat; equal
    texts are gone by now. Texts without words are never drawn.
    """
    row = F.xxhash64("doc_id", "text").alias("_row")
    sources = docs.select(row.alias("doc_id"), "text", "source")
    taken = mixing.mix_sources(sources).where("taken > 0").select(F.col("doc_id").alias("_row"), F.col("taken").alias("_taken"))
    kept = [c for c in docs.columns if c != "taken"]
    packed = docs.select(row, F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_doc"))
    return packed.join(taken, "_row").select("_doc.*", F.col("_taken").alias("taken"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_line_copies),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in the shared folder of ``spark.checkpoint.dir``, else the warehouse."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
