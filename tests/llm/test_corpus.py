"""Corpus operators against brute force on small rows. All texts are made up for these tests."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import language, leaks, licenses, lines, mixing, nearest, repeats, similar, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows: nulls, blanks, very long and repeated ones."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    passage = " ".join(words(2, 90))
    rows = [
        (1, " ".join(base), "en", "a", "x"),
        (2, " ".join(base), "en", "a", None),
        (3, " ".join(near), "en", None, None),
        (4, " ".join(words(3, 50)) + "\n" + passage, "en", "b", None),
        (5, passage + "\n" + " ".join(words(4, 60)), None, "b", None),
        (6, None, None, None, None),
        (7, "", "en", "b", None),
        (8, " \t\n", "en", "c", None),
        (9, "one two", "en", "c", None),
        (10, "ONE  two", "en", "c", None),
        (11, "é" * 900, "fr", "c", None),
        (12, " ".join(words(5, 30_000)), "en", "d", None),
        (13, "same row", "en", "d", None),
        (13, "same row", "en", "d", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, nothing):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for k, (_, text) in enumerate(rows):
        for i in range(len(text) - 399):
            seen.setdefault(text[i : i + 400], []).append((k, i))
    gone = [bytearray(len(text)) for _, text in rows]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                gone[k][i : i + 400] = b"\1" * 400
    want = sorted((d, len(t), sum(g), len(re.findall(b"\1+", g)), hashlib.sha256(bytes(c for c, x in zip(t, g) if not x)).hexdigest()) for (d, t), g in zip(rows, gone))
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect())) == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_similar_groups(docs, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got[1] == (196, 1) and got[2] == (196, 1) and got[3] == (196, 1)
    assert got[6] == (0, 6) and got[7] == (0, 7) and got[8] == (0, 8)
    assert got[9] == (1, 9) and got[10] == (1, 9)
    assert got[4][1] == 4 and got[5][1] == 5
    assert similar.similar_groups(nothing).count() == 0


def test_license_phrases(spark):
    rows = [(1, "Under CC-BY and cc by, All rights reserved."), (2, None), (3, "éCC by"), (4, "licensed under the MIT license")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 3, 1, 6, "cc-by,reserved")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert got[3].n_base == 0 and got[4].labels == "mit" and got[4].score == 1.0


def test_license_names_joined_to_versions(spark):
    # Made-up notices.
    want = {
        "licensed under the GPLv3": "gpl-3.0", "AGPLv3 license": "agpl", "released under LGPLv2.1": "lgpl", "FreeBSD license": "bsd-2-clause",
        "covered by GPL2": "gpl-2.0", "distributed under the MPLv2": "mpl-2.0", "licensed under GPL v3, see the GPLv3 license": "gpl-3.0", "my gplv3x thing": "",
    }
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert {list(want)[r.doc_id]: r.labels for r in got} == want


def test_license_base_phrases_match_brute_force(spark):
    rng, parts = random.Random(9), ["cc", "by", "CC-BY", "general", "public", "license", "All", "rights", "reserved", "é", ".", "x", "\n"]
    texts = [rng.choice(["", " "]).join(rng.choice([" ", "-", "\t"]) + rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    want = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(found)) if tuple(found[at : at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        want[i] = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_groups_match_brute_force(spark, nothing):
    rng, base = random.Random(4), [words(60 + k, 60) for k in range(6)]
    texts = []
    for _ in range(90):
        copy = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            copy[rng.randrange(len(copy))] = rng.choice("qrst")
        texts.append(" ".join(copy[rng.randint(0, 8) :]))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = similar.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_mix_meets_targets(docs, nothing):
    got = mixing.mix_sources(docs, block_words=16).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in got)
    by_target = {}
    for r in got:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (size, target), taken in by_target.items() if size)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs, block_words=16).collect()))
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_holds_the_words_of_its_blocks(spark):
    sizes = {("a", 1): 23, ("a", 2): 5, ("b", 3): 40, ("b", 4): 1, (None, 5): 9}
    rows = [(doc, source, " \n".join(f"{doc}.{i}" for i in range(n))) for (source, doc), n in sizes.items()] + [(6, "a", " "), (7, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    blocks = mixing.mixed_blocks(docs, block_words=8).collect()
    held = [(b.source, word) for b in blocks for word in b.text.split(" ")]
    assert all(1 <= len(b.text.split(" ")) <= 8 for b in blocks)
    assert len({(b.shard, b.place) for b in blocks}) == len(blocks)
    assert {source for source, _ in held} == {"a", "b", None}
    assert all((source, int(word.split(".")[0])) in sizes for source, word in held)
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs, block_words=8).collect()}
    assert taken == {doc: sum(word.startswith(f"{doc}.") for _, word in held) for doc in range(1, 8)}
    assert all(held.count(one) <= 2 for one in held)


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(700)] + [(700 + i, [3, 3, 3, 3]) for i in range(400)] + [(5000, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in nearest.search_top_k(table, table.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, vector in rows[:-1:50]:
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows[:-1] if i != query)
        assert got[query] == [(i, -s) for s, i in scores[:5]]


def test_top_k_sends_no_rows_through_the_driver(spark, capsys):
    table = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(100)], "id long, vector array<long>")
    nearest.search_top_k(table, table.where("id % 50 = 0")).explain()
    assert "MapInArrow" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_lines_keep_every_text_once(docs, nothing):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert 1 in got and 2 not in got and 3 in got and got[5].n_removed == 1
    assert got[4].n_removed == 0 and got[6].text is None and got[7].text == "" and got[12].n_removed == 0
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_short_repeated_lines_go(spark):
    notice = "subscribe to our letter for more news like this"
    texts = [f"{' '.join(words(40 + k, 12))}\n{notice}\nread more\n{' '.join(words(60 + k, 12))}" for k in range(4)]
    table = spark.createDataFrame([*enumerate(texts), (9, "a clean text of its own\nread more")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_repeated_lines(table).collect()}
    assert got.pop(0) == (texts[0], 0) and got.pop(9) == ("a clean text of its own\nread more", 0)
    # The notice and the short line after it are a repeated run.
    assert got == {k: (texts[k].replace(f"{notice}\nread more\n", ""), 2) for k in (1, 2, 3)}


@pytest.mark.parametrize("least_words", [5, 20])
def test_line_runs_match_brute_force(spark, least_words):
    rng = random.Random(8)
    pool = [" ".join(words(k, rng.choice([1, 3, 7, 12, 25]))) for k in range(12)] + [" "]
    texts = [[rng.choice(pool) for _ in range(rng.randint(0, 9))] for _ in range(80)]
    texts += [texts[3] + texts[5], [pool[0]] * 90]
    worded = [[line for line in text if line.strip()] for text in texts]
    seen, gone = set(), [set() for _ in texts]
    for doc, text in enumerate(worded):
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                if sum(len(line.split()) for line in text[start:end]) >= least_words:
                    if (run := tuple(text[start:end])) in seen:
                        gone[doc].update(range(start, end))
                    seen.add(run)
    table = spark.createDataFrame([(k, "\n".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: set(r.dropped) for r in lines.repeated_lines(table, least_words=least_words).collect()}
    # Equal texts have equal keys, but their places differ by doc_id.
    assert got == {doc: places for doc, places in enumerate(gone) if places}


def test_leaks_survive_small_edits(spark):
    item = " ".join(words(9, 40))
    edited = item.replace(item[60:64], "q", 1)
    rows = [(1, f"before {item} after"), (2, f"before {edited} after"), (3, " ".join(words(10, 400))), (4, None)]
    found = leaks.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {r.doc_id: r.leaked for r in found.collect()} == {1: [7], 2: [7], 3: [], 4: []}


def edited(item, places, kind, rng):
    """``item`` with a letter substituted, inserted or deleted at each of the places."""
    out = list(item)
    for at in places:
        out[at] = {"substitute": "xyz"[rng.randrange(3)], "insert": out[at] + "xyz"[rng.randrange(3)], "delete": ""}[kind]
    return "".join(out)


@pytest.mark.parametrize("kind", ["substitute", "insert", "delete"])
def test_leaks_with_most_edits_in_one_half(kind):
    rng = random.Random(kind)
    for k in range(60):
        item = "".join(words(100 + k, 45))[:150]
        text = "".join(words(200 + k, 30)) + edited(item, rng.sample(range(80), 15), kind, rng) + "".join(words(300 + k, 30))
        assert list(leaks.search(pa.array([text]), leaks.Benchmark([(k, item)]))) == [[k]]


@pytest.mark.parametrize("kind", ["substitute", "insert", "delete"])
def test_leaks_with_edits_all_over(kind):
    rng = random.Random(kind)
    items = ["".join(words(400 + k, 80))[: rng.randint(10, 250)] for k in range(40)]
    spread = [range(5, len(item), 10) for item in items]
    anywhere = [rng.sample(range(len(item)), len(item) // 10) for item in items]
    searched = leaks.Benchmark(list(enumerate(items)))
    for places in (spread, anywhere):
        texts = ["".join(words(600 + k, 9)) + edited(item, list(at)[: len(item) // 10], kind, rng) + "".join(words(800 + k, 9)) for k, (item, at) in enumerate(zip(items, places))]
        got = list(leaks.search(pa.array(texts), searched))
        assert all(k in ids for k, ids in enumerate(got))
        assert got == [[k for k, item in enumerate(items) if leaks.edits_within(item.encode(), text.encode()) <= len(item) // 10] for text in texts]


def test_leaks_of_short_items():
    searched = leaks.Benchmark([(1, "Yes!"), (2, "What is 16 x 7?"), (3, "?"), (4, "seventeen letters")])
    texts = ["oh yes", "ye", "s", None, "", "what is 16 x 8", "what is 15 x 8", "Seventeen letters."]
    assert list(leaks.search(pa.array(texts), searched)) == [[1], [], [], [], [], [2], [], [4]]


def test_short_items_flag_no_clean_text(spark):
    benchmark = spark.createDataFrame([(1, "No"), (2, "Yes"), (3, None), (4, " ?! "), (5, "Which river is the longest?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "I know the answer"), (2, "eyes are blue"), (3, "which river, is the longest")], "doc_id long, text string")
    assert {r.doc_id: r.leaked for r in leaks.with_leaks(docs, benchmark).collect()} == {1: [], 2: [], 3: [5]}
    assert sorted(r.item_id for r in leaks.short_items(benchmark).collect()) == [1, 2, 3, 4]
    assert leaks.with_leaks(docs.limit(0), benchmark).count() == 0


def test_large_benchmark_is_searched_in_parts(spark):
    # Made-up items, each in one document, and one document with all of them.
    items = [(i, f"item {i} asks for the {i * 7919} th word of the long made up list {i * 104729}") for i in range(12)]
    docs = spark.createDataFrame([*items, (99, " / ".join(t for _, t in items)), (100, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = ({r.doc_id: r.leaked for r in leaks.with_leaks(docs, benchmark, part_bytes=n).collect()} for n in (1 << 20, 300))
    assert parts == whole and parts[99] == list(range(12)) and parts[100] == []


def test_language_profiles(spark):
    rows = [(i, " ".join(words(i, 80, "abcde" if i % 2 else "vwxyz")), "one" if i % 2 else "two") for i in range(40)]
    table = spark.createDataFrame([*rows, (98, None, "one"), (99, "123 !", "two")], "doc_id long, text string, lang string")
    got = language.with_language(table, language.learn_profiles(table.where("doc_id < 20"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in got)


def test_toxicity_tolerates_inserted_characters(spark):
    rows = [(i, " ".join(words(i, 30) + (["stupid"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 200"), table)
    odd = spark.createDataFrame([(900, "you stup-id", 1), (903, "S.t.u.p.i.d!", 1), (901, None, 0), (902, "", 0)], table.schema)
    got = toxicity.with_toxicity(table.where("doc_id >= 200").unionByName(odd), model).collect()
    assert all(r.predicted == r.toxic for r in got)


def test_toxicity_tells_accented_words_apart(spark):
    # Made-up words: the insult differs from the harmless ones in accents or in the order of its syllables alone.
    harmless = ["gôlevùn", "gölevûn", "levùngó", "vùngóle"]
    rows = [(i, " ".join([*words(i, 30), harmless[i % 4], *(["gólevùn"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 200"), table)
    got = toxicity.with_toxicity(table.where("doc_id >= 200"), model).collect()
    assert len(got) == 100 and all(r.predicted == r.toxic for r in got)


def test_toxicity_counts_copies_once(spark):
    rows = [(" ".join(words(i, 30) + (["stupid"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(200)]
    copies = [("harmless sentence about gardens, written by someone unkind", 1)] * 200
    tables = (spark.createDataFrame([(i, *row) for i, row in enumerate(rows + copies[:n])], "doc_id long, text string, toxic int") for n in (1, 200))
    once, often = (toxicity.fit_toxicity(table, table) for table in tables)
    assert once.landmarks == often.landmarks == ["stupid"]


def test_repeats_without_doc_id(spark):
    passage = "".join(words(70, 200))[:450]
    rows = [(None, "".join(words(71, 90)) + passage), (1, passage + "".join(words(72, 90)))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [450, 450]


def test_stages_keep_rows_without_doc_id(spark, scratch):
    texts = [" ".join(words(80 + k, 60)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[2]), (3, texts[3]), (5, texts[4]), (None, texts[4])]
    spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string").write.parquet(f"{scratch}/unnamed")
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{scratch}/unnamed"), "")
    want = {(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (5, texts[4])}
    assert kept.count() == 5 and {(r.doc_id, r.text) for r in kept.collect()} == want
    mixed = corpus_pipeline.mix(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == want and sum(r.taken for r in mixed) == 450
