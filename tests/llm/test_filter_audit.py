"""The filter audit against applying every order document by document. All texts are made up for these tests."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from orderlake.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(210))
ROWS = [
    (1, LONG, "a"),
    (2, LONG, "b"),
    (3, LONG.upper(), "a"),
    (4, "same " * 250, "a"),
    (5, "same " * 250, None),
    (6, "short | text", ""),
    (7, None, "a"),
    (8, "", "b"),
    (9, " \t\n ", "b"),
    (10, "ÄÖÜ " * 300 + "$", "b"),
    (11, LONG + " \x0b\x0c extra\r\n", "a"),
    (0, LONG, "c"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (4, None, 1), (6, 1, 1), (99, 1, 1), (None, 1, 1)]


def by_hand():
    good = {d for d, q, _ in LABELS if q == 1}
    toxic = {d for d, _, t in LABELS if t == 1}
    fails, parts = {}, {}
    for doc, text, source in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc] = {
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc and (t or "") == text for other, t, _ in ROWS),
            }.items()
            if failed
        }
        parts.setdefault(source or "", []).append(doc)
    out = {}
    for part, members in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                failing = {d for d in members if name in fails[d]}
                left -= gone
                total[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), sum(fails[d] == {name} for d in members), len(gone & good), len(gone & toxic)]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(total[name])
    return out


def test_audit_equals_every_order_applied(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("mark", F.lit("x"))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels, filter_audit.text_checks(F.col("text"))).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == by_hand()
    assert len(got) == 4 * 600


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "x", "a"), (None, "x", "a"), (5, "x", "a"), (5, "x", "a"), (6, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    audit = lambda docs: filter_audit.audit_filters(docs, labels, filter_audit.text_checks(F.col("text")))
    assert audit(docs).where("filter_order = 'EABCD' and step = 1").first().removed == 1
    assert audit(docs.limit(0)).count() == 0
