"""Web archives (WARC 1.1) written and read on the cluster, with recovery from damage.

Every record is a gzip member of its own. The reader checks each member and
record; where a check fails it searches on for the next member or version line
that holds a sound record, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.durable import durable, shared_folder

#: Members are written in pieces of about this size, and so many pieces make a file.
PIECE_BYTES = 1 << 20
FILE_PIECES = 32

#: Bytes of a member that are unpacked at once.
READ_BYTES = 1 << 14

#: A payload shorter than this is stored again rather than referred to.
LEAST_SHARED_BYTES = 100

VERSION_LINE = b"WARC/1."
MEMBER_START = b"\x1f\x8b\x08"
#: A member without content; it ends with a zero byte, as every member does that holds less than 16 MiB.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")

RECORD_SCHEMA = "path string, offset long, n_bytes long, problem string, headers map<string,string>, payload binary"


@dataclass
class Found:
    """One sound record or one gap of an archive."""

    offset: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


class Damaged(Exception):
    """A check of a member or record failed."""


def _clean(value: str) -> str:
    """A header value on one line: control characters and spaces are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_clean(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _clean(uri or "urn:unknown"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{_clean(refers_to)}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member that ends with a zero byte; the largest ones are followed by an empty member."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member.endswith(b"\0") else member + EMPTY_MEMBER


def _header_lines(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name. Only WARC-Concurrent-To may repeat; anything else that does is two headers run together."""
    out: dict[str, str] = {}
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if not colon or name in out and name != "warc-concurrent-to":
            raise Damaged("record header is damaged")
        out[name] = value.strip()
    return out


def parse_record(data: bytes, start: int) -> Found:
    """The record at ``start``, checked for its length, its end and its payload digest."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0 or not re.match(rb"WARC/1\.\d\r\n", data[start : start + 10]):
        raise Damaged("no record header")
    headers = _header_lines(data[start:head])
    if not re.fullmatch(r"[0-9]+", headers.get("content-length", "")):
        raise Damaged("no content length")
    body, end = head + 4, head + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    payload = data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", http)
        headers["http-content-length"] = length[1].decode() if length else ""
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and headers.get("warc-type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise Damaged("payload does not match its digest")
    return Found(start, end + 4, None, headers, payload)


def parse_member(data: bytes, start: int) -> list[Found]:
    """The records in the gzip member at ``start``; an empty member holds none."""
    unpacker, content, end = zlib.decompressobj(31), bytearray(), start
    while not unpacker.eof:
        if end == len(data):
            raise Damaged("gzip member is cut off")
        part = data[end : end + READ_BYTES]
        try:
            content += unpacker.decompress(part)
        except zlib.error as problem:
            raise Damaged("gzip member is damaged") from problem
        end += len(part)
    content, end, at, found = bytes(content), end - len(unpacker.unused_data), 0, []
    while at < len(content):
        record = parse_record(content, at)
        at = record.end
        found.append(Found(start, end, None, record.headers, record.payload))
    return found or [Found(start, end)]


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive in order, and a gap for each stretch of bytes between them that is none."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            found = parse_member(data, at) if data.startswith(MEMBER_START, at) else [parse_record(data, at)]
        except Damaged as failure:
            if gap is None:
                gap, problem = at, str(failure)
            following = [place for mark in (MEMBER_START, VERSION_LINE) if (place := data.find(mark, at + 1)) >= 0]
            at = min(following, default=len(data))
            continue
        if gap is not None:
            yield Found(gap, at, problem)
            gap = None
        yield from (record for record in found if record.headers)
        at = found[0].end
    if gap is not None:
        yield Found(gap, len(data), problem)


def write_archives(records: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write (record_id, uri, payload binary, refers_to) as files of gzip members to a new folder on any storage.

    A record with ``refers_to`` becomes a revisit without payload. Null payloads
    are empty and a null uri is ``urn:unknown``. Files hold about 32 MiB each.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = bytearray()
        for frame in frames:
            for row in frame.itertuples(index=False):
                piece += gzip_member(record_bytes(row.record_id, row.uri, row.payload or b"", row.refers_to, stamp))
                if len(piece) >= PIECE_BYTES:
                    yield pd.DataFrame({"piece": [bytes(piece[:-1])]})
                    piece.clear()
        if piece:
            yield pd.DataFrame({"piece": [bytes(piece[:-1])]})

    pieces = records.select("record_id", "uri", "payload", "refers_to").mapInPandas(pack, "piece binary")
    # The writer ends each row with a separator: the zero byte that was cut off above.
    pieces.select(F.col("piece").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_PIECES).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every sound record and every gap of the archives in a folder, compressed or not.

    Records have null in ``problem``, their headers in lower case and their
    payload, without HTTP headers. Gaps have the reason in ``problem`` and
    neither headers nor payload. ``offset`` and ``n_bytes`` say where in the file
    either stands. An empty file gives no rows. Each file is held in memory by
    one task, so files of other origin must fit there.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"], strict=True):
                rows, held = [], 0
                for found in salvage(content):
                    rows.append((path, found.offset, found.end - found.offset, found.problem, found.headers or None, found.payload))
                    held += len(found.payload or b"")
                    if held >= PIECE_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = ["path", "offset", "n_bytes", "problem", "headers", "payload"]
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInPandas(read, RECORD_SCHEMA)


def with_first_copies(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``pages`` (page_id, uri, payload binary) with ``refers_to``: the smallest page_id with an equal payload.

    It is null for that page itself, for payloads under ``least_bytes`` and for
    pages without page_id. Only ids and digests are grouped; payloads move once, by page_id.
    """
    digests = durable(pages.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    later = digests.distinct().join(first, "digest").where("page_id > refers_to")
    matches = (pages["page_id"] == later["page_id"]) & (F.unhex(F.sha2(pages["payload"], 256)) == later["digest"])
    return pages.join(later, matches, "left").select(pages["page_id"], "uri", "payload", "refers_to")


def run_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its size, digest and kind of record."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    named = lambda page_id: F.concat(F.lit("urn:page:"), page_id.cast("string"))
    records = with_first_copies(pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")))
    folder = shared_folder(spark, "archives")
    write_archives(records.select(named(F.col("page_id")).alias("record_id"), "uri", "payload", named(F.col("refers_to")).alias("refers_to")), folder)

    found = read_archives(spark, folder).where("problem is null")
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(header(name), r"^<urn:page:(-?\d+)>$", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    return found.select(
        number(page("warc-record-id")).alias("page_id"),
        header("http-content-length").cast("long").alias("payload_bytes"),
        F.substring_index(header("warc-payload-digest"), ":", -1).alias("payload_digest"),
        header("warc-type").alias("record_type"),
        number(page("warc-refers-to")).alias("refers_to"),
    )
