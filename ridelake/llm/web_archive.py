"""Web captures written as WARC archives, and archives read back as one nested row for each capture.

A capture is a transaction of several records: the request, the response (or a revisit, which only refers to an earlier
response with the same payload) and metadata. The records name each other in ``WARC-Concurrent-To``. Archives are
written and read by Spark's own text format, whose line separator is set to the end of a record, so they can lie in
any storage that Spark opens, and a lost task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.session import fixed, join_checked

END = "\r\n\r\n"
#: Archives are read in pieces that end where a record may begin. A payload can hold these characters too; its length tells.
NEXT_RECORD = END + "WARC/"
_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ID = "urn:capture:"
_FIELDS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_RECORD = pa.schema(
    [("type", pa.string()), ("id", pa.string()), ("concurrent", pa.list_(pa.string())), ("uri", pa.string()), ("date", pa.string()), ("digest", pa.string()), ("refers_to", pa.string())]
    + [("start_line", pa.string()), ("fields", _FIELDS), ("payload", pa.binary())]
)
RECORD = (
    "type string, id string, concurrent array<string>, uri string, date string, digest string, refers_to string, "
    "start_line string, fields array<struct<name:string,value:string>>, payload binary"
)
#: Bytes of payloads in one batch of records read.
BATCH_BYTES = 1 << 24
#: Records that hold what was fetched; a capture has one.
MAIN = ("response", "revisit", "resource")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def _header(value: Column) -> Column:
    """A value that fits on one header line: white space is percent-encoded."""
    for character in " \t\r\n":
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return value


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines of the fields that are not null, each ended."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def _record(kind: Column | str, block: Column, *fields: tuple[str, Column | str]) -> Column:
    """A record without the empty lines that end it."""
    length = F.octet_length(block).cast("string")
    return F.concat(F.lit("WARC/1.1\r\n"), _lines(("WARC-Type", kind), *fields, ("Content-Length", length)), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, least_bytes: int = 0) -> None:
    """Write every row of ``pages`` as a request, a response or revisit, and a metadata record to new archives in ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the smallest key is a response and the
    others are revisits of it, without the payload; smaller payloads are all responses. A text payload is stored in
    UTF-8, a null one is empty. A null url is left out, and white space in a url is percent-encoded. Rows that repeat
    the key of a response are responses too. A row without a key is a response unless an equal payload has a key.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", payload_digest("body"))
    equal = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    originals = fixed(equal.where("n > 1 and first is not null").select("digest", "first"))
    rows = join_checked(rows, originals, "digest", "left")

    again = F.coalesce(F.col("first") != F.col("key"), F.col("first").isNotNull()) & (F.octet_length("body") >= least_bytes)
    record_id = lambda name, kind: F.concat(F.lit(f"<{_ID}{kind}:"), F.coalesce(F.url_encode(name), F.lit("")), F.lit(">"))
    main, date = record_id("name", "main"), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = ("WARC-Target-URI", _header(F.col("url")))
    host, target = F.regexp_extract(uri[1], r"^[^/?#]*//([^/?#]*)", 1), F.regexp_extract(uri[1], r"^[^/?#]*//[^/?#]*([^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.coalesce(F.when(F.startswith(target, F.lit("/")), target), F.concat(F.lit("/"), target), F.lit("/")), F.lit(" HTTP/1.1\r\n"), _lines(("Host", host)), F.lit("\r\n"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("body").cast("string"))), F.lit("\r\n"))
    about = _lines(("key", F.url_encode("name")))

    request = _record("request", asked, ("WARC-Record-ID", record_id("name", "request")), ("WARC-Date", date), ("WARC-Concurrent-To", main), uri, ("Content-Type", "application/http;msgtype=request"))
    profile = F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    response = _record(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")), F.concat(answer, F.when(again, F.lit("")).otherwise(F.col("body").cast("string"))),
        ("WARC-Record-ID", main), ("WARC-Date", date), uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Profile", profile),
        ("WARC-Refers-To", F.when(again, record_id(F.col("first").cast("string"), "main"))), ("Content-Type", "application/http;msgtype=response"),
    )
    metadata = _record("metadata", about, ("WARC-Record-ID", record_id("name", "metadata")), ("WARC-Date", date), ("WARC-Concurrent-To", main), uri, ("Content-Type", "application/warc-fields"))
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _fields(lines: list[bytes]) -> list[dict[str, str]]:
    """Header fields in order, names in lower case."""
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line]
    return [{"name": name.strip().lower(), "value": value.strip()} for name, _, value in pairs]


def _parsed(head: bytes, block: bytes) -> dict:
    """A record from its header and block."""
    fields = _fields(head.split(b"\r\n")[1:])
    of = {f["name"]: f["value"] for f in fields}
    row = {name: of.get(f"warc-{name.replace('_', '-')}") for name in ("type", "date", "refers_to")}
    row |= {"id": of.get("warc-record-id"), "uri": of.get("warc-target-uri"), "digest": of.get("warc-payload-digest")}
    row["concurrent"] = [f["value"] for f in fields if f["name"] == "warc-concurrent-to"]
    kind = of.get("content-type", "")
    if kind.startswith("application/http"):
        top, _, row["payload"] = block.partition(b"\r\n\r\n")
        start, *lines = top.split(b"\r\n")
        return row | {"start_line": start.decode("utf-8", "replace"), "fields": _fields(lines)}
    if kind.startswith("application/warc-fields"):
        return row | {"fields": _fields(block.split(b"\r\n"))}
    return row | {"payload": block}


def _records(batches: Iterator[pa.RecordBatch], kinds: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Records of the given types from the pieces of archives, which come in order. A record may span several pieces."""
    rows: list[dict] = []
    size, file, open_ = 0, None, []
    for batch in batches:
        for name, piece in zip(batch.column("file"), batch.column("value")):
            if open_ and name != file:
                raise ValueError(f"{file} ends within a record")
            open_.append(piece.as_py())
            file = name
            head, gap, start = open_[0].partition(b"\r\n\r\n")
            length = next((int(f["value"]) for f in _fields(head.split(b"\r\n")) if f["name"] == "content-length"), 0)
            if len(start) + sum(len(p) + len(NEXT_RECORD) for p in open_[1:]) < length:
                continue
            block = NEXT_RECORD.encode().join([start, *open_[1:]])[:length]
            open_ = []
            row = _parsed(head, block) if gap else {}
            if row.get("type") in kinds:
                rows.append(row)
                size += len(block)
            if size > BATCH_BYTES or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                rows, size = [], 0
    if open_:
        raise ValueError(f"{file} ends within a record")
    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_records(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of the given types in all archives under ``path``, each with its header, start line, fields and payload.

    Compressed archives are read as a whole, each by one task and record by record. An archive that ends within a record raises ``ValueError``.
    """
    pieces = spark.read.option("lineSep", NEXT_RECORD).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))
    return pieces.mapInArrow(lambda batches: _records(batches, kinds), RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture in the archives under ``path``, assembled from its records.

    Returns ``id`` (of the response), ``uri``, ``date``, ``response`` with ``type``, ``digest``, ``refers_to``, ``start_line``,
    ``fields`` and ``payload``, ``request`` with ``start_line`` and ``fields``, and the ``metadata`` fields. Records belong to a
    capture when they name its response in ``WARC-Concurrent-To``, the response names them, or both name the same record. A request or
    metadata record without a response is a capture with a null ``response``. Payloads are as stored; an encoded one is not decoded.
    """
    main = read_records(spark, path, MAIN)
    names = main.select(F.col("id").alias("capture"), F.explode(F.array_distinct(F.concat(F.array("id"), "concurrent"))).alias("name"))
    about = read_records(spark, path, ("request", "metadata")).select("type", "id", "uri", "date", "concurrent", "start_line", "fields")
    called = about.withColumn("name", F.explode(F.array_distinct(F.concat("concurrent", F.array("id")))))
    found = called.join(names.distinct(), "name", "left").groupBy(*about.columns).agg(F.max("capture").alias("capture"))
    found = found.withColumn("capture", F.coalesce("capture", F.get("concurrent", F.lit(0)), "id"))
    of = lambda kind, *columns: F.when(F.col("type") == kind, F.struct(*columns) if len(columns) > 1 else F.col(columns[0]))
    about = found.groupBy("capture").agg(
        F.max("uri").alias("about_uri"), F.max("date").alias("about_date"),
        F.max(of("request", "start_line", "fields")).alias("request"), F.array_distinct(F.flatten(F.collect_set(of("metadata", "fields")))).alias("metadata"),
    )
    response = F.struct("type", "digest", "refers_to", "start_line", "fields", "payload").alias("response")
    joined = main.select(F.col("id").alias("capture"), "uri", "date", response).join(about, "capture", "full")
    return joined.select(F.col("capture").alias("id"), F.coalesce("uri", "about_uri").alias("uri"), F.coalesce("date", "about_date").alias("date"), "response", "request", "metadata")


def field(fields: Column | str, name: str) -> Column:
    """The first value of a header field; null without one."""
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def key_of(record: Column) -> Column:
    """The key of the row that a response written by ``write_archives`` came from, as text."""
    return F.url_decode(F.regexp_extract(record, f"^<{_ID}main:(.*)>$", 1))
