"""Web archives (WARC 1.1): writing pages as segmented records, and putting them together again.

A page whose payload another page with a larger id also has becomes a revisit
of the largest one. Responses carry their payload in chunked transfer framing;
blocks over SEGMENT_BYTES go on in continuation records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerframe.llm.storage import broadcast_ids, free_buffers, new_folder, read_raw, write_raw

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
BATCH_BYTES = 4 << 20
# Each row written holds the records of about BATCH_BYTES.
FILE_ROWS = 4
# Revisits that are broadcast; each takes some hundred bytes on every machine.
BROADCAST_REVISITS = 200_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing."""
    parts = []
    for i in range(0, len(payload), CHUNK_BYTES):
        part = payload[i : i + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunk(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def record_id(page_id: int | None, digest: str) -> str:
    """Id of a page's record, which revisits of its payload can name without having seen it."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The records of one page; only rows with the same page id and payload share a record id."""
    payload = (html or "").encode()
    digest = payload_digest(payload)
    own = record_id(page_id, digest)
    uri = None if url is None else "".join(c if c > " " else "%%%02X" % ord(c) for c in url)
    headers = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": uri}
    headers |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(refers_to, digest)}
        yield record(headers, _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record(headers, block)
        return
    yield record(headers | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for i in range(SEGMENT_BYTES, len(block), SEGMENT_BYTES):
        number = i // SEGMENT_BYTES + 1
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date}
        more |= {"WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number}
        if i + SEGMENT_BYTES >= len(block):
            more["WARC-Segment-Total-Length"] = len(block)
        yield record(more, block[i : i + SEGMENT_BYTES])


def write_archive(
    pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", batch_bytes: int = BATCH_BYTES
) -> None:
    """Write every page to archives under `path`, each of about FILE_ROWS * `batch_bytes`.

    A null html is an empty payload. Pages without an id are always responses,
    as are all rows that repeat the largest page id of a payload.
    """
    payload = F.sha1(F.coalesce("html", F.lit("")))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html").withColumn("payload", payload)
    keys = pages.select("page_id", "payload")
    largest = keys.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(largest.drop("n"), "payload").where("page_id < refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            # The last line feed is written after the row.
            return pa.record_batch([pa.array([b"".join(held)[:-1]], pa.binary())], ["records"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                for data in page_records(*(x.as_py() for x in row), date):
                    held.append(data)
                    size += len(data)
                    if size >= batch_bytes:
                        yield out()
                        held, size = [], 0
        if held:
            yield out()
        free_buffers()

    marked = pages.join(broadcast_ids(revisits, BROADCAST_REVISITS), ["page_id", "payload"], "left")
    marked = marked.select("page_id", "url", "html", "refers_to")
    write_raw(marked.mapInArrow(run, "records binary"), path, b"\n", FILE_ROWS)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        begin = end + 4
        at = begin + int(headers["Content-Length"])
        yield headers, data[begin:at]
        if data[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"the record before byte {at} is cut off")
        at += 4


_RECORD = "id string, uri string, type string, refers_to string, digest string, number long, total long, block binary"


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Either the records that are in pieces or the others; `id` is that of the first piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "uri", "type", "refers_to", "digest", "number", "total", "block"]
        types = [pa.string()] * 5 + [pa.int64()] * 2 + [pa.binary()]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for h, block in records(content.as_py()):
                    number = h.get("WARC-Segment-Number")
                    if segmented == (number is not None):
                        total = h.get("WARC-Segment-Total-Length")
                        origin = h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"])
                        texts = [h.get(x) for x in ("WARC-Target-URI", "WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest")]
                        held.append((origin, *texts, number and int(number), total and int(total), block))
                        size += len(block)
                    if size >= BATCH_BYTES:
                        yield out(held)
                        held, size = [], 0
                yield out(held)
        free_buffers()

    return read_raw(spark, path).select("content").mapInArrow(run, _RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Pieces are gathered by the id of their first record, put in order and
    checked against the total length; a missing piece or a wrong digest is an
    error. A revisit has no payload of its own; its length and digest are
    those that its headers state.
    """
    # Repeated rows have repeated pieces: one record comes back for each first piece.
    firsts = F.filter("parts", lambda p: p["number"] == 1)
    copies = F.greatest(F.size(firsts), F.lit(1))
    whole = F.size("parts") == copies * F.element_at("parts", -1)["number"]
    own = F.when(whole, F.filter("parts", lambda p, i: i % copies == 0)).otherwise(F.col("parts"))
    first = F.col("first")
    parts = F.sort_array(F.collect_list(F.struct("number", "block", "uri", "type", "digest", "total")))
    joined = read_records(spark, path, True).groupBy("id").agg(parts.alias("parts"))
    joined = joined.select("id", "parts", F.explode_outer(firsts).alias("first")).select(
        "id",
        first["uri"].alias("uri"),
        first["type"].alias("type"),
        F.lit(None).cast("string").alias("refers_to"),
        first["digest"].alias("digest"),
        F.element_at("parts", -1)["number"].alias("number"),
        F.element_at("parts", -1)["total"].alias("total"),
        F.transform(own, lambda p: p["block"]).alias("blocks"),
    )
    single = read_records(spark, path, False).withColumn("blocks", F.array("block")).drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            held, size = [], 0
            for row in zip(*batch.columns, strict=True):
                held.append(decode(*(x.as_py() for x in row)))
                size += len(held[-1][-1] or b"")
                if size >= BATCH_BYTES:
                    yield out(held)
                    held, size = [], 0
            yield out(held)
        free_buffers()

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return single.unionByName(joined).mapInArrow(run, schema)


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").split(":")[0]
    return int(number) if number else None


def decode(id: str, uri: str | None, kind: str, refers_to: str | None, digest: str, number: int | None, total: int | None, blocks: list[bytes]) -> tuple:
    block = b"".join(blocks)
    if number and (number != len(blocks) or total != len(block)):
        raise ValueError(f"{id}: {len(blocks)} pieces of {len(block)} bytes, not {number} of {total}")
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    digest = digest.removeprefix("sha1:")
    if kind == "revisit":
        return page_of(id), uri, kind, page_of(refers_to), int(fields[b"Content-Length"]), digest, None
    payload = unchunk(body) if fields.get(b"Transfer-Encoding") == b"chunked" else body
    if payload_digest(payload) != digest:
        raise ValueError(f"{id}: the payload does not have the digest {digest}")
    return page_of(id), uri, kind, None, len(payload), digest, payload


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in a new folder and list what reading them back gives."""
    path = new_folder(pages.sparkSession, "archive")
    write_archive(pages, path)
    found = read_archive(pages.sparkSession, path)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
