"""Web archives: exact round trips, and recovery from damage. Pages and damaged bytes are made up for these tests."""

import gzip
import hashlib
import os

import pytest

from orderlake.llm import archives

STAMP = "2024-01-01T00:00:00Z"


def record(k, payload, packed=True):
    data = archives.record_bytes(f"urn:page:{k}", "http://a.example/", payload, None, STAMP)
    return archives.gzip_member(data) if packed else data


def read(data):
    return [(f.offset, f.end, f.problem is None, f.payload) for f in archives.salvage(data)]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_skips_damage(packed):
    payloads = [os.urandom(300), b"WARC/1.1\r\n\x1f\x8b\x08 inside", b"", b"last" * 50]
    parts = [record(k, p, packed) for k, p in enumerate(payloads)]
    whole = b"".join(parts)
    assert [x[3] for x in read(whole)] == payloads

    broken = bytearray(whole)
    broken[len(parts[0]) - 100] ^= 0xFF
    got = read(bytes(broken))
    assert got[0][:3] == (0, len(parts[0]), False) and [x[3] for x in got[1:]] == payloads[1:]

    cut = parts[0] + parts[1][:60] + b"noise" + parts[2] + parts[3][:-9]
    got = read(cut)
    assert [x[3] for x in got if x[2]] == [payloads[0], payloads[2]]
    gaps = [x[:2] for x in got if not x[2]]
    assert gaps[0] == (len(parts[0]), len(parts[0]) + 65) and gaps[-1][1] == len(cut)
    assert sum(end - start for start, end, *_ in got) == len(cut)


def test_salvage_of_odd_bytes():
    assert read(b"") == []
    assert read(b"nothing here") == [(0, 12, False, None)]
    assert read(archives.EMPTY_MEMBER) == []
    assert read(b"junk" + archives.EMPTY_MEMBER + b"junk")[0][:2] == (0, 4)


def test_large_members_end_with_zero():
    data = bytes(0x0A000000 // 10) * 10
    member = archives.gzip_member(data)
    assert member.endswith(b"\0") and gzip.decompress(member) == data


def test_round_trip(spark, scratch):
    shared = "<p>" + "é" * 60
    rows = [(5, "http://a/", shared), (3, "http://b/ x\r\ny", shared), (9, None, shared), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "line\nline\0end" * 100_000), (-8, "u", "x" * 100), (8, "u", "x" * 100)]
    folder = f"{scratch}/archive-source"
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archives.run_archive_round_trip(spark, folder).collect()}
    refers = {5: 3, 9: 3, 8: -8}
    want = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        want[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if page_id in refers else "response", refers.get(page_id))
    assert got == want


def test_files_are_valid_gzip_and_gaps_are_reported(spark, scratch):
    rows = [(f"urn:x:{i}", None, bytes([i]) * 500, None) for i in range(40)]
    folder = f"{scratch}/archive-files"
    archives.write_archives(spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string").coalesce(1), folder)
    [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
    data = open(f"{folder}/{name}", "rb").read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 40

    damaged = f"{scratch}/archive-damaged"
    os.makedirs(damaged)
    with open(f"{damaged}/one.warc.gz", "wb") as file:
        file.write(data[:1000] + data[1100:])
    found = archives.read_archives(spark, damaged).collect()
    assert 37 <= sum(r.problem is None for r in found) < 40
    assert sum(r.n_bytes for r in found) == len(data) - 100
    nothing = spark.createDataFrame([], "record_id string, uri string, payload binary, refers_to string")
    archives.write_archives(nothing, f"{scratch}/archive-empty")
    assert archives.read_archives(spark, f"{scratch}/archive-empty").count() == 0
