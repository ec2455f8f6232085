import hashlib
import random

from pyspark.sql import functions as F

from aula.llm.storage import scratch_dir
from aula.llm.warc import chunked, dechunked, read_pages, read_records, write_archive


def test_chunks_hide_marks_and_come_back():
    for payload in (b"", b"x", b"WARC/1.1\r\n" * 9, bytes(range(256)) * 99):
        assert dechunked(chunked(payload, 100)) == payload
        assert b"WARC/" not in chunked(payload, 100)
    assert dechunked(b"5\r\nabc") is None and dechunked(b"") is None and dechunked(b"zz\r\nabc\r\n0\r\n\r\n") is None


def test_pages_come_back_from_the_archive(spark):
    rnd = random.Random(9)
    texts = ["", "short", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, "é" * 70, "🙂\r\n\r\n" * 30_000]
    rows = [(i, f"http://x/{i}\n", rnd.choice(texts), "x") for i in range(90, 0, -1)]
    rows += [(200, None, None, "x"), (None, "u", texts[3], "x"), (None, "u", "alone" * 50, "x"), (7, "u", "twice" * 50, "x"), (7, "u", "twice" * 50, "x"), (8, "u", "twice" * 50, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    path = scratch_dir(spark, "archive")
    write_archive(pages, path, segment_bytes=1000)
    assert read_records(spark, path).filter("record_type = 'continuation'").count() > 100
    first = {}
    for page_id, _, html, _ in rows:
        if len((html or "").encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    want = []
    for page_id, _, html, _ in rows:
        to = first.get(html)
        to = None if to == page_id else to
        payload = (html or "").encode()
        want.append((page_id, "response" if to is None else "revisit", to, hashlib.sha256(payload).hexdigest(), len(payload), None if to is not None else payload, True))
    assert sorted(map(str, (tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in read_pages(spark, path).collect()))) == sorted(map(str, want))


def test_missing_segments_are_told(spark):
    path = scratch_dir(spark, "archive")
    write_archive(spark.createDataFrame([(1, "u", "z" * 5000)], "page_id long, url string, html string"), path, segment_bytes=900)
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).filter("value <> ''").filter(~F.col("value").contains("WARC-Segment-Number: 3"))
    cut = scratch_dir(spark, "archive")
    records.select(F.concat(F.lit("WARC/1.1\r\n"), F.regexp_replace("value", "\r\n\r\n$", ""))).write.option("lineSep", "\r\n\r\n").text(cut)
    assert [r.intact for r in read_pages(spark, cut).collect()] == [False]


def test_no_record_is_lost_between_read_buffers(spark):
    # Records a few bytes off a divisor of the buffer size end at every place in a buffer.
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lpad("id", 7, "0"), F.lit("x" * 93)).alias("html"))
    path = scratch_dir(spark, "archive")
    write_archive(pages.coalesce(1), path)
    assert read_pages(spark, path).filter("intact").count() == 6000


def test_empty_table(spark):
    path = scratch_dir(spark, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_pages(spark, path).count() == 0


def test_archives_of_other_writers_are_read_by_length(spark):
    # Made-up records of both versions; some bodies hold the marks of other records, and one record is cut off.
    bodies = [b"plain %d" % i for i in range(20)] + [b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 300, b"see WARC/1.1", b""]
    records = []
    for i, body in enumerate(bodies):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n" + body
        size = len(block) + (9999 if i == 5 else 0)
        head = f"WARC/1.{i % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{i}>\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {size}\r\n\r\n"
        records.append(head.encode() + block + b"\r\n\r\n")
    path = scratch_dir(spark, "archive")
    spark.createDataFrame([(b"".join(records).decode(),)], "value string").write.option("compression", "gzip").text(path)
    got = {r.record_id: r.whole for r in read_records(spark, path).collect()}
    assert got == {f"<urn:{i}>": i != 5 for i in range(len(bodies))}
    read = sorted(bytes(r.payload) for r in read_pages(spark, path).filter("intact").collect())
    assert read == sorted(body for i, body in enumerate(bodies) if i != 5)
