"""Write pages to WARC archives, and read archives back record by record.

Long records are written in segments and put together again on reading; HTTP bodies use
chunked transfer framing. Spark's text source writes and splits the files, so archives may
lie in any store that Spark reaches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aula.llm.batches import PIECE_BYTES, pieces
from aula.llm.storage import stored

#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
_END = b"\r\n\r\n"
_VERSION = b"WARC/1.1"
#: What opens a record of version 1.0 or 1.1.
_MARK = b"WARC/1."
#: Headers that describe a page beyond the standard's own.
PAGE_ID, REFERS_TO, PAYLOAD_BYTES = "Page-ID", "Refers-To-Page-ID", "Payload-Length"
RECORD = "record_id string, record_type string, page_id long, refers_to long, payload_digest string, payload_bytes long, origin string, segment int, total_bytes long, block binary, whole boolean"


def chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing. A chunk also ends inside each ``WARC/`` of the payload, so
    the framed bytes never hold the mark that separates records."""
    cuts = {*range(0, len(payload), chunk_bytes), *(m.start() + 2 for m in re.finditer(b"WARC/", payload)), len(payload)}
    edges = sorted(cuts)
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(edges, edges[1:], strict=False)) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing; None if the framing is broken."""
    found, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(found)
        found.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if body[at - 2 : at] != b"\r\n":
            return None
    return None


def _record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"\r\n".join([_VERSION, *(re.sub(r"[\r\n]+", " ", x).encode() for x in lines), b"Content-Length: %d" % len(block), b"", block])


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped files in ``path``.

    The payload is the html in UTF-8; null is empty. Of equal payloads of MIN_REVISIT_BYTES
    or more, the page with the smallest page_id becomes a response and the others revisits
    without a body. Rows that repeat that smallest page_id are responses too; rows without a
    page_id can only revisit.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    copies = rows.filter(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1 and first_id is not null")
    # Written out, so that its size is known before the pages meet it.
    firsts = stored(copies.select(F.col("digest").alias("copied"), "first_id"), "copied-payloads")
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    plan = rows.join(firsts, F.col("digest") == F.col("copied"), "left").select(
        "page_id", "url", "digest", F.octet_length("payload").alias("size"), F.when(again, F.col("first_id")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "payload"):
            found = [r for row in batch.to_pylist() for r in _page_records(row, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    written = plan.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def _page_records(row: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    name = f"<urn:uuid:{uuid.uuid4()}>"
    revisit = row["refers_to"] is not None
    about = {PAGE_ID: row["page_id"], REFERS_TO: row["refers_to"], PAYLOAD_BYTES: row["size"], "WARC-Payload-Digest": f"sha256:{row['digest']}"}
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": row["url"], **about}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields, head + b"\r\n")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    count = -(-len(block) // segment_bytes)
    for number in range(1, count + 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
        last = {"WARC-Segment-Total-Length": len(block)} if number == count else {}
        yield _record({**fields, "WARC-Segment-Number": number, **last}, block[(number - 1) * segment_bytes : number * segment_bytes])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``, one row each, segments apart (see RECORD).

    Files are cut at the mark that opens a record. No part of that mark repeats its own
    start; for marks that do, as with leading line breaks, the line reader can miss one
    that lies across two of its buffers. A record of another writer may hold the mark itself:
    it is put together again by its length, unless it lies across two parts of a file that is
    not compressed. ``whole`` says whether a block is as long as its header promises.
    """
    lines = spark.read.option("lineSep", _MARK.decode()).text(path).select(F.col("value").cast("binary").alias("record"))

    def parsed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}[t]) for n, t in (x.split() for x in RECORD.split(","))])
        rows, held = [], 0
        for row in _by_length(x.as_py() for batch in pieces(source, "record") for x in batch.column("record")):
            rows.append(row)
            held += len(row["block"])
            if held >= PIECE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return lines.mapInArrow(parsed, RECORD)


def _extent(cut: bytes) -> int:
    """Where the record that ``cut`` opens ends by its header; 0 without one."""
    end = cut.find(_END)
    size = re.search(rb"(?im)^content-length:\s*(\d+)", cut[:end]) if end >= 0 else None
    return end + len(_END) + int(size[1]) if size else 0


def _by_length(cuts: Iterator[bytes]) -> Iterator[dict]:
    """Records from what stands between marks, in file order.

    What follows a record that is too short belongs to it if it then has just its length;
    otherwise the record was cut off, and the others stand for themselves.
    """
    waiting: list[bytes] = []
    held = 0  # bytes waiting, with the marks between them
    for cut in chain(cuts, [None]):
        if cut is not None and (waiting or cut.strip()):
            waiting.append(cut)
            held += len(cut) + len(_MARK)
        while waiting:
            extent, count = _extent(waiting[0]), 1
            if extent > held - len(_MARK) and cut is not None:
                break
            if extent > len(waiting[0]):
                ends = accumulate(len(x) + len(_MARK) for x in waiting)
                enough = next((n for n, end in enumerate(ends, 1) if end - len(_MARK) >= extent), 0)
                if enough and not _MARK.join(waiting[:enough])[extent:].strip():
                    count = enough
            record = _MARK.join(waiting[:count])
            held -= len(record) + len(_MARK)
            del waiting[:count]
            if record.strip():
                yield _parsed(record)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(_END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    number = lambda name: int(fields[name]) if fields.get(name, "").lstrip("-").isdigit() else None
    size = number("content-length")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": number(PAGE_ID.lower()),
        "refers_to": number(REFERS_TO.lower()),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": number(PAYLOAD_BYTES.lower()),
        "origin": fields.get("warc-segment-origin-id"),
        "segment": number("warc-segment-number"),
        "total_bytes": number("warc-segment-total-length"),
        "block": rest[:size],
        "whole": size is not None and len(rest) >= size,
    }


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in ``path``, segments put together.

    Returns page_id, record_type, refers_to, payload_digest and payload_bytes as the headers
    give them, payload (null for revisits) and intact: all segments are there, their total
    length is right, the framing ends properly and the payload has the digest given, if that
    is a SHA-256. Records of other writers have no page_id.
    Segments are grouped by the record that they continue, so a group is one record.
    """
    records = read_records(spark, path)
    own = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    single = records.filter("segment is null and record_type in ('response', 'revisit')").select(*own, F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total_bytes"), "whole")
    first = F.col("segment") == 1
    joined = (
        records.filter("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("record"))
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in own],
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
            F.coalesce(F.max("total_bytes"), F.lit(-1).cast("long")).alias("total_bytes"),
            (F.every("whole") & (F.max("segment") == F.count("*"))).alias("whole"),
        )
        .select(*own, F.col("parts.block").alias("blocks"), "total_bytes", "whole")
    )

    def bodies(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                read = [_payload(*x) for x in zip(*(part.column(c).to_pylist() for c in ("blocks", "total_bytes", "whole", "record_type")), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array([p for p, _ in read], pa.binary()), pa.array([w for _, w in read], pa.bool_())], [*own, "payload", "whole"])

    types = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, whole boolean"
    unchecked = F.col("payload_digest").isNull() | F.col("payload_digest").contains(":")
    same = F.col("payload").isNull() | unchecked | F.sha2("payload", 256).eqNullSafe(F.col("payload_digest"))
    return single.union(joined).mapInArrow(bodies, types).select(*own, "payload", (F.col("whole") & same).alias("intact"))


def _payload(blocks: list[bytes], total: int | None, whole: bool, kind: str) -> tuple[bytes | None, bool]:
    message = b"".join(blocks)
    if kind == "revisit":
        return None, whole
    head, _, body = message.partition(_END)
    if b"transfer-encoding: chunked" in head.lower():
        body = dechunked(body)
    return body, whole and body is not None and total in (None, len(message))
