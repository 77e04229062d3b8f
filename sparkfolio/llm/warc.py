"""Web archives: writing pages as linked WARC records and assembling records into captures.

Every page becomes a response (or a revisit of an equal payload), a request and a metadata
record; the last two name the first in ``WARC-Concurrent-To``. Reading goes the other way: records
are parsed from the files and joined through those identifiers into one nested row per capture.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import new_output_dir, ship_package, store
from sparkfolio.sources.tables import read_table

MIN_REVISIT_BYTES = 100
_LINE = "\r\n"
_DATE = "2000-01-01T00:00:00Z"
RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, "
          "payload binary, payload_bytes bigint, payload_digest string")


def _urn(kind: str, *parts: Column) -> Column:
    """A stable record identifier in the form of a UUID."""
    h = F.md5(F.concat_ws("|", F.lit(kind), *(F.coalesce(p.cast("string"), F.lit("-")) for p in parts)))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: str | Column, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """Text of one record without the two line ends that close it; null fields are left out."""
    named = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", record_id),
             ("WARC-Date", F.lit(_DATE)), *fields.items(), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = F.concat_ws(_LINE, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in named))
    return F.concat(lines, F.lit(_LINE * 2), block)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as WARC 1.1 files (gzip) in a new folder.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest page id is stored
    whole and the others revisit it. A null html is an empty payload, and a null id counts as the
    largest. Rows that repeat both id and payload get equal record identifiers: they are one capture.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace("url", r"\s", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha2(F.encode("html", "utf-8"), 256), F.octet_length("html")
    order = F.coalesce("page_id", F.lit((1 << 63) - 1))
    firsts = store(rows.where(size >= MIN_REVISIT_BYTES).groupBy(digest.alias("digest"))
                   .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    known = (rows.withColumn("digest", digest).join(firsts, "digest", "left")
             .withColumn("revisits", F.coalesce(order > F.col("first"), F.lit(False))))
    capture = _urn("capture", order, F.col("digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    size.cast("string"), F.lit(_LINE * 2))
    uri = F.col("url")
    main = _record(F.when(F.col("revisits"), "revisit").otherwise("response"), capture, {
        "WARC-Target-URI": uri, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(F.col("revisits"), _urn("capture", F.col("first"), F.col("digest"))),
        "WARC-Profile": F.when(F.col("revisits"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response")},
        F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("html"))))
    request = _record("request", _urn("request", capture), {
        "WARC-Target-URI": uri, "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_LINE * 2}")))
    metadata = _record("metadata", _urn("metadata", capture), {
        "WARC-Target-URI": uri, "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_LINE)))
    (known.select(F.concat_ws(_LINE * 2, main, request, metadata).alias("value"))
     .write.option("lineSep", _LINE * 2).option("compression", "gzip").text(path))


def parse_records(content: bytes) -> Iterator[dict]:
    """Every record of one archive file, gzip or plain, in order.

    Compressed files are unpacked a piece at a time. ``payload`` is what follows the HTTP header of
    a response, or the whole block of other records; a revisit has none, and its size and digest
    are those that its headers give for the payload it stands for.
    """
    source, held, at = _unpacked(content), b"", 0

    def reach(end: int) -> bool:
        """Read on until ``held`` has ``end`` bytes after ``at``."""
        nonlocal held, at
        parts, size = [held[at:]], len(held) - at
        while size < end and (more := next(source, None)) is not None:
            parts.append(more)
            size += len(more)
        if len(parts) > 1:
            held, at = b"".join(parts), 0
        return size >= end

    while True:
        while reach(2) and held[at:at + 2] == b"\r\n":
            at += 2
        if not reach(1):
            return
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not reach(len(held) - at + 1):
                raise ValueError("archive ends inside a record header")
        fields: dict[str, list[str]] = {}
        for line in held[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        head, size = end + 4 - at, int(fields["content-length"][0])
        if not reach(head + size):
            raise ValueError("archive ends inside a record")
        yield _parsed(fields, held[at + head:at + head + size])
        at += head + size


def _unpacked(content: bytes, step: int = 1 << 18) -> Iterator[bytes]:
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    unzip = zlib.decompressobj(wbits=31)
    for i in range(0, len(content), step):
        rest = content[i:i + step]
        while rest:
            if unzip.eof:
                unzip = zlib.decompressobj(wbits=31)
            yield unzip.decompress(rest)
            rest = unzip.unused_data
    if not unzip.eof:
        raise ValueError("archive ends inside a compressed member")


def _parsed(fields: dict[str, list[str]], block: bytes) -> dict:
    first = {k: v[0] for k, v in fields.items()}
    kind, payload, size, digest = first.get("warc-type"), block, len(block), None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
    if kind == "revisit":
        payload, digest = None, first.get("warc-payload-digest", "").removeprefix("sha256:")
        size = next((int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), 0)
    return {"record_id": first.get("warc-record-id"), "type": kind, "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": first.get("warc-refers-to"), "target_uri": first.get("warc-target-uri"), "payload": payload,
            "payload_bytes": size, "payload_digest": digest or hashlib.sha256(payload or b"").hexdigest()}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of every archive file in a folder; see ``RECORD`` for the columns."""
    ship_package(spark)
    names = [x.split()[0] for x in RECORD.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(),
                                        pa.binary(), pa.int64(), pa.string()], strict=True)))

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_buffer().to_pybytes()):
                    rows.append(record)
                    held += record["payload_bytes"]
                    if held > 1 << 23 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    A capture is a response or revisit record. Requests and metadata belong to it if either side
    names the other in its concurrent-to identifiers; a metadata record may also name the request.
    Records linked to no capture are left out; a capture without request or metadata has an empty
    array there.
    """
    main = records.where("type in ('response', 'revisit')")
    links = store(records.select("record_id", "type", F.explode("concurrent_to").alias("other")).distinct(), "record-links")
    to_main = links.where("type in ('request', 'metadata')").select("record_id", F.col("other").alias("capture_id"))
    from_main = links.where("type in ('response', 'revisit')").select(F.col("other").alias("record_id"),
                                                                     F.col("record_id").alias("capture_id"))
    direct = to_main.unionAll(from_main)
    via = (to_main.withColumnRenamed("capture_id", "middle")
           .join(direct.select(F.col("record_id").alias("middle"), "capture_id"), "middle").select("record_id", "capture_id"))
    side = (records.where("type in ('request', 'metadata')")
            .select("record_id", F.struct("record_id", "type", "target_uri", "payload").alias("r"))
            .join(direct.unionAll(via).distinct(), "record_id").groupBy("capture_id").agg(F.collect_set("r").alias("all")))
    rest = F.coalesce("all", F.array().cast("array<struct<record_id:string,type:string,target_uri:string,payload:binary>>"))
    return (main.select(F.col("record_id").alias("capture_id"),
                        F.struct("type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest").alias("response"))
            .join(side, "capture_id", "left")
            .select("capture_id", "response", F.filter(rest, lambda r: r["type"] == "request").alias("requests"),
                    F.filter(rest, lambda r: r["type"] == "metadata").alias("metadata")))


def page_of(metadata: Column) -> Column:
    """The page id that a capture's metadata record holds."""
    found = F.regexp_extract(F.element_at(metadata, 1)["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    return F.when(found != "", found.cast("bigint"))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and return one row per page.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and, for revisits,
    ``refers_to``: the page whose response holds the payload.
    """
    path = new_output_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    small = F.when(F.col("type") == "metadata", F.col("payload"))
    records = store(read_records(spark, path).withColumn("payload", small), "records")
    captures = store(assemble_captures(records).select(
        "capture_id", page_of(F.col("metadata")).alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("refers_to_id")).distinct(), "captures")
    responses = captures.where("record_type = 'response'").select(F.col("capture_id").alias("refers_to_id"),
                                                                  F.col("page_id").alias("refers_to"))
    return captures.join(responses, "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
