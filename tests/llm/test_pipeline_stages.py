"""The corpus pipeline as a whole on small rows. All texts are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "which river runs through the old town of the northern province and how long is it"


def text(seed, lines=8):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(25)) for _ in range(lines))


def folder(spark, scratch, name, rows):
    path = f"{scratch}/{name}"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns named like those that operators work with.
    extra = {c: F.concat(F.lit(f"{c}-"), F.col("doc_id").cast("string")) for c in ("score", "dropped", "taken", "_row", "_doc", "lang_pred", "n_removed", "leaked")}
    docs.withColumns(extra).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("lang", ["en", None])
def test_pipeline_keeps_clean_documents_whole(spark, scratch, lang):
    clean = {i: text(i) for i in range(6)}
    near = {10 + i: clean[i].rsplit("\n", 1)[0] + "\n" + text(100 + i, 1) for i in range(3)}
    rows = [(i, t, lang, "web" if i % 2 else None) for i, t in [*clean.items(), *near.items()]]
    rows += [(20, text(50) + "\n" + ITEM, lang, "web"), (21, None, lang, "web"), (22, "", lang, "web"), (23, " 12 \n", lang, "web"), (24, clean[5], lang, "web")]
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder(spark, scratch, f"pipeline_{lang}", rows)).collect()}
    words = {i for i, r in got.items() if r.text and r.text.strip(" 12\n")}
    assert words == set(clean) and all(got[i].text == t for i, t in clean.items())
    for i in clean:
        assert got[i].score == f"score-{i}" and got[i].dropped == f"dropped-{i}" and got[i]["_row"] == f"_row-{i}" and 0 < got[i].taken <= 400


def test_pipeline_on_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, folder(spark, scratch, "pipeline_empty", [])).count() == 0


def test_missing_languages_are_filled_in(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "the dog and the cat", None), (4, "123", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert got == {1: "en", 2: "de", 3: "en"}
