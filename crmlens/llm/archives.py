"""Writing and reading WARC archives with segmented records.

Pages are written as HTTP responses with chunked bodies. A record longer than
a segment goes on in continuation records, which readers group by the
identifier of the first, put in the order of their segment numbers and check
against the total length. A payload that the archive already holds is written
as a revisit of the record that has it.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import read
from crmlens.session import job_dir

CRLF = "\r\n"
END = CRLF * 2
SEGMENT_CHARS = 8192
CHUNK_CHARS = 4096
FILE_RECORDS = 2000
LEAST_REVISITED = 1000  # bytes; smaller payloads are written again
URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # of records whose capture time isn't known


def named(pages: DataFrame) -> DataFrame:
    """`pages` with record_name, which tells apart rows that share a page_id but not their url and html."""
    return pages.withColumn("record_name", F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.hex(F.xxhash64("url", "html"))))


def revisits(pages: DataFrame) -> DataFrame:
    """(record_name, refers_to) of pages whose payload a page with a larger id has too.

    Only names and digests are grouped and joined, not payloads.
    """
    sizes = pages.select("record_name", "page_id", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest")).where(F.col("size") >= LEAST_REVISITED)
    last = sizes.groupBy("digest", "size").agg(F.max(F.struct("page_id", "record_name")).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return sizes.join(last, ["digest", "size"]).where("page_id < last.page_id").select("record_name", F.col("last.record_name").alias("refers_to")).distinct()


def _record(headers: list[tuple[str, object]], block: str) -> str:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers if v is not None), f"Content-Length: {len(block.encode())}"]
    return CRLF.join(lines) + END + block


def page_records(name: str, url: str | None, html: str, digest: str, refers_to: str | None) -> Iterator[str]:
    """The records of a page, without the blank lines that end them."""
    urn = f"{URN}{name}"
    common = [("WARC-Target-URI", "".join((url or "").split()) or urn), ("WARC-Date", DATE)]
    status = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    kind = [("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        block = f"{status}Content-Length: {len(html.encode())}{END}"
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{urn}>"), *common, *kind, ("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{URN}{refers_to}>")], block)
        return
    chunks = (html[i : i + CHUNK_CHARS] for i in range(0, len(html), CHUNK_CHARS))
    body = "".join(f"{len(c.encode()):x}{CRLF}{c}{CRLF}" for c in chunks)
    block = f"{status}Transfer-Encoding: chunked{END}{body}0{END}"
    parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    first = ("WARC-Segment-Number", 1 if len(parts) > 1 else None)
    yield _record([("WARC-Type", "response"), ("WARC-Record-ID", f"<{urn}>"), *common, *kind, first], parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = len(block.encode()) if number == len(parts) else None
        own = [("WARC-Segment-Number", number), ("WARC-Segment-Origin-ID", f"<{urn}>"), ("WARC-Segment-Total-Length", total)]
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{urn}:{number}>"), *common, *own], part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) to gzipped archives in a new folder.

    A NULL html is an empty payload. Rows may share a page_id or lack one;
    repeated rows are written as often as they occur, under one record name.
    """
    pages = named(pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html")))
    rows = pages.join(revisits(pages), "record_name", "left").select("record_name", "url", "html", F.sha1(F.col("html").cast("binary")).alias("digest"), "refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                columns = (c.to_pylist() for c in batch.slice(at, 256).columns)
                yield pa.RecordBatch.from_arrays([pa.array([r for row in zip(*columns, strict=True) for r in page_records(*row)], pa.string())], names=["value"])

    out = rows.mapInArrow(records, "value string")
    out.write.options(lineSep=END, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record of an archive, gzipped or not."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(CRLF)[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]


def unchunked(body: bytes) -> bytes:
    """The data of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, segments put together.

    Columns: record_id, record_type, target_uri, refers_to, payload (NULL for
    revisits and for records whose segments don't add up to their total
    length), payload_length and payload_digest as stated for the full payload,
    and complete. A record that is stored several times gives as many rows.
    """
    fields = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    part = "origin string, number int, total long, block binary, " + ", ".join(f"{f} string" for f in fields)
    names = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary()), *((f, pa.string()) for f in fields)])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for h, block in parsed(content.as_py()):
                    number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                    first = {f: h.get(n, "").strip("<>") or None for f, n in names.items()} if h["warc-type"] != "continuation" else {}
                    origin = h.get("warc-segment-origin-id", h["warc-record-id"]).strip("<>")
                    rows.append({"origin": origin, "number": number and int(number), "total": total and int(total), "block": block, **first})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, lengths, complete = [], [], []
            for kind, total, blocks in zip(*(batch.column(n).to_pylist() for n in ("record_type", "total", "blocks")), strict=True):
                block = b"".join(blocks)
                whole = total is None and len(blocks) == 1 or total == len(block)
                head, _, body = block.partition(b"\r\n\r\n")
                http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split(CRLF)[1:])}
                payload = None if kind == "revisit" or not whole else unchunked(body) if http.get("transfer-encoding") == "chunked" else body
                payloads.append(payload)
                lengths.append(len(payload) if payload is not None else int(http["content-length"]) if "content-length" in http else None)
                complete.append(whole)
            yield pa.RecordBatch.from_arrays([*(batch.column(f) for f in fields), pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64()), pa.array(complete)], names=[*fields, "payload", "payload_length", "complete"])

    read_ = spark.read.format("binaryFile").load(path).select("content").mapInArrow(segments, part)
    whole = read_.where("number is null").select(*fields, F.lit(None).cast("long").alias("total"), F.array("block").alias("blocks"))
    ordered = F.array_sort(F.collect_set(F.struct("number", "block")))
    joined = read_.where("number is not null").groupBy("origin").agg(
        *(F.max(f).alias(f) for f in fields), F.max("total").alias("total"), F.transform(ordered, lambda x: x["block"]).alias("blocks"), F.count_if(F.col("number") == 1).alias("copies")
    )
    joined = joined.select("*", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)).cast("int"))))
    out = ", ".join(f"{f} string" for f in fields) + ", payload binary, payload_length long, complete boolean"
    return whole.union(joined.select(*whole.columns)).mapInArrow(decoded, out)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through archives in the shared folder."""
    path = job_dir(spark, "archives", fresh=True)
    write_archives(read(spark, folder, "pages"), path)
    records = read_archives(spark, path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, URN + r"(-?\d+):", 1).try_cast("long")

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload"))
    return records.select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
