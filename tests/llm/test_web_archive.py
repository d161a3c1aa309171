"""Web archives: the round trip of captures, revisits, and archives that other programs write."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.web_archive import field, read_captures, write_archives

SCHEMA = "page_id long, url string, html string, type string"


def archived(spark, rows, path, **options):
    pages = spark.createDataFrame([(*row, "clashing") for row in rows], SCHEMA)
    write_archives(pages, path, "page_id", "url", "html", **options)
    return {r.id: r for r in read_captures(spark, path).collect()}


def test_payloads_come_back_unchanged_and_once(spark, lake_root):
    long = "é\r\n" * 300_000
    rows = [(1, "http://a.b/c d?x#y", "<p>é</p>"), (2, None, None), (3, "x", "<p>é</p>"), (4, "u", "a\r\n\r\nWARC/1.1\r\nb"), (5, "", ""), (6, "u", "\r\n\r\nWARC/"), (7, "u", long), (8, "u", "x\r\n")]
    found = archived(spark, rows, f"{lake_root}/a")
    assert len(found) == len(rows)
    for key, _, html in rows:
        capture = found[f"<urn:capture:main:{key}>"]
        assert capture.metadata[0].value == str(key) and capture.request.start_line.startswith("GET /")
        first = {3: 1, 5: 2}.get(key)
        assert capture.response.refers_to == (first and f"<urn:capture:main:{first}>")
        assert bytes(capture.response.payload) == (b"" if first else (html or "").encode())


def test_small_payloads_are_always_responses(spark, lake_root):
    found = archived(spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], f"{lake_root}/a", least_bytes=4)
    assert [found[f"<urn:capture:main:{k}>"].response.type for k in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]


def test_rows_without_or_with_repeated_keys_are_kept(spark, lake_root):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (None, "u", "c"), (None, "v", "c"), (None, "u", "a")], "page_id long, url string, html string")
    write_archives(pages, f"{lake_root}/a", "page_id", "url", "html")
    rows = read_captures(spark, f"{lake_root}/a").select("id", "response.type", "response.payload").collect()
    assert sorted((r.id, r.type, bytes(r.payload)) for r in rows) == sorted(
        [("<urn:capture:main:1>", "response", b"a")] * 2 + [("<urn:capture:main:1>", "response", b"b")]
        + [("<urn:capture:main:>", "response", b"c")] * 2 + [("<urn:capture:main:>", "revisit", b"")]
    )


def test_no_rows_give_no_captures(spark, lake_root):
    assert archived(spark, [], f"{lake_root}/a") == {}


def record(kind, name, block, *headers):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}"]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up archives: each record compressed by itself, links in either direction, and a request that got no answer."""
    http, fields = "Content-Type: application/http", "Content-Type: application/warc-fields"
    first = [
        record("warcinfo", "i", b"software: x", fields),
        record("request", "q1", b"GET /1 HTTP/1.1\r\nHost: h\r\n\r\n", http),
        record("response", "r1", b"HTTP/1.1 404 Not Found\r\nA: b: c\r\n\r\n\x00\xff", http, "WARC-Concurrent-To: <q1>"),
        record("metadata", "m1", b"time: 5", fields, "WARC-Concurrent-To: <q1>"),
        record("request", "q2", b"GET /2 HTTP/1.1\r\n\r\n", http, "WARC-Concurrent-To: <r2>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in first))
    (tmp_path / "b.warc").write_bytes(record("resource", "r3", b"plain", "Content-Type: text/plain"))
    found = {r.id: r for r in read_captures(spark, str(tmp_path)).withColumn("status", field("response.fields", "a")).collect()}
    assert set(found) == {"<r1>", "<r2>", "<r3>"}
    one = found["<r1>"]
    assert (one.status, bytes(one.response.payload), one.request.start_line, one.metadata[0].value) == ("b: c", b"\x00\xff", "GET /1 HTTP/1.1", "5")
    assert found["<r2>"].response is None and found["<r2>"].request.start_line == "GET /2 HTTP/1.1"
    assert bytes(found["<r3>"].response.payload) == b"plain" and found["<r3>"].request is None


def test_an_archive_cut_short_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("resource", "r", b"x" * 100, "Content-Type: text/plain")[:-50])
    with pytest.raises(Exception, match="ends within a record"):
        read_captures(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_all_pages_come_back(spark, scale, request):
    folder = request.getfixturevalue(scale)
    pages = queries.read(spark, folder, "pages").select("page_id", F.coalesce("html", F.lit("")).alias("html")).collect()
    first = {}
    for page in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(page.html, page.page_id)
    want = set()
    for page in pages:
        data, again = page.html.encode(), first[page.html] != page.page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((page.page_id, len(data), digest, "revisit" if again else "response", first[page.html] if again else None))
    rows = queries.archived_pages(spark, folder).drop("url").collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == want
