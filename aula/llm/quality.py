"""Quality rules: plain counts of a text, and lines that many documents of a host repeat."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.batches import pieces
from aula.llm.storage import stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate of its host if more than MAX_DOCUMENTS documents with it
#: differ in the lines that are their own.
MAX_DOCUMENTS = 10
#: An edited line is known by its first or last END_WORDS words, or by half of it if it is
#: shorter; a line of less than SHORT_WORDS words is known only as a whole.
END_WORDS, SHORT_WORDS = 6, 8
#: A document is depleted if less than this share of its words is left.
MIN_LEFT_PERCENT = 25

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINE_FIELDS = ("line", "words", "head", "tail")
LINES = f"array<struct<{','.join(f'{n}:bigint' for n in LINE_FIELDS)}>>"
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW_WORDS words that the text holds twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for offset, multiplier in enumerate(_MULTIPLIERS):
        windows += codes[offset : offset + n] * multiplier
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW_WORDS : WINDOW_WORDS + n] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _key(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63)


def line_key(line: bytes) -> int | None:
    """Hash of a line without regard to ASCII case and white space; None without words."""
    words = line.lower().split()
    return _key(words) if words else None


def line_ends(line: bytes) -> tuple[int, int]:
    """Hashes of the first and last words of a line, of which an edit leaves one as it is."""
    words = line.lower().split()
    if len(words) < SHORT_WORDS:
        return _key(words), _key(words)
    n = min(END_WORDS, len(words) // 2)
    return _key([b"<", *words[:n]]), _key([b">", *words[-n:]])


def counts_and_lines(text: str) -> tuple[tuple[int, ...], list[dict]]:
    """The COUNTS of a text, and its distinct lines with their words and ends."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    totals: dict[int, int] = {}
    ends: dict[int, tuple[int, int]] = {}
    for line in lines:
        key = line_key(line)
        totals[key] = totals.get(key, 0) + len(line.split())
        if key not in ends:
            ends[key] = line_ends(line)
    counts = (
        len(words),
        len(text) - sum(text.count(c) for c in " \t\n\v\f\r"),
        sum(data.count(c) for c in b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )
    return counts, [dict(zip(LINE_FIELDS, (k, n, *ends[k]), strict=True)) for k, n in totals.items()]


def described(docs: DataFrame) -> DataFrame:
    """Counts and lines of every row of ``docs`` (doc_id, source, text), and hashes of the text and of all three."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "text"):
            found = [counts_and_lines(t.as_py() or "") for t in batch.column("text")]
            numbers = [pa.array([counts[i] for counts, _ in found], pa.int64()) for i in range(5)]
            lines = pa.array([x for _, x in found], pa.list_(pa.struct([(n, pa.int64()) for n in LINE_FIELDS])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *numbers, lines], [*batch.schema.names[:4], *re.findall(r"(\w+) long", COUNTS), "lines"])

    rows = docs.select("doc_id", F.col("source").alias("host"), _row_key().alias("row_key"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(batches, f"doc_id long, host string, row_key long, text_key long, {COUNTS}, lines {LINES}")


def _row_key():
    return F.xxhash64("doc_id", "source", "text")


def shared_lines(rows: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(row, host, doc_id, own, lines) of the rows with lines that many different texts of a host hold.

    ``lines`` has only those lines. ``own`` tells different pages apart: it is a hash of the
    lines that are neither such lines nor edited from one, or, where a page has none of its
    own, of the choice of shared lines that it is made of. Copies with edits are alike in it,
    since an edited line counts as the one it comes from.
    """
    each = rows.select("row", "host", "text_key", F.explode("lines").alias("x"))
    keys = each.select("row", "host", "text_key", "x.line", F.explode(F.array_distinct(F.array("x.line", "x.head", "x.tail"))).alias("key"))
    texts = keys.drop("row").distinct().groupBy("host", "key", "line").agg(F.count("*").alias("texts"))
    # What most texts with the same words at a line's start or end have there is the line itself.
    texts = texts.groupBy("host", "key").agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "line")).alias("most"))
    # Written out, so that its size is known before the lines meet it.
    common = texts.filter(F.col("texts") > max_documents).select(F.col("host").alias("at"), F.col("key").alias("common"), F.col("most.line").alias("meant"))
    common = stored(common, "common-lines")
    met = keys.drop("text_key", "line").distinct().join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("key") == F.col("common")))
    met = met.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("key", "meant"))).alias("common"))

    def told_apart(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
        for batch in source:
            own, shared = [], []
            for lines, known in zip(batch.column("lines"), batch.column("common"), strict=True):
                known, lines = dict(known.as_py()), lines.as_py()
                meant = [next((known[x[k]] for k in ("line", "head", "tail") if x[k] in known), None) for x in lines]
                mine = sorted(x["line"] for x, m in zip(lines, meant, strict=True) if m is None) or sorted({0, *meant})
                own.append(xxhash.xxh64_intdigest(np.array(mine, np.int64).tobytes()) - (1 << 63))
                shared.append([{"line": x["line"], "words": x["words"]} for x in lines if x["line"] in known])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(own, pa.int64()), pa.array(shared, kind)], ["row", "host", "doc_id", "own", "lines"])

    both = rows.select("row", "host", "doc_id", "lines").join(met, "row")
    return both.mapInArrow(told_apart, "row long, host string, doc_id long, own long, lines array<struct<line:bigint,words:bigint>>")


def boilerplate(lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line, first) of the lines that too many different documents of a host share.

    ``first`` is the smallest doc_id with the line. Exact copies, and copies with edits, have
    the same lines of their own, so they count as one document, however many there are.
    """
    alike = lines.groupBy("host", "line", "own").agg(F.min("doc_id").alias("first"))
    spread = alike.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
    return spread.filter(F.col("documents") > max_documents).select("host", "line", "first")


def judge(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, source, text).

    Returns doc_id, row_key, the COUNTS, base_failed (too short or too repetitive), removed
    (keys of its boilerplate lines, null if none), removed_words and kept. The source stands
    for the host; rows without one form a host of their own. A null text has no words. A document
    that would be depleted keeps the lines of which it is the first holder, so that no text
    goes with all of its copies.
    """
    rows = stored(described(docs), "line-counts").withColumn("row", F.monotonically_increasing_id())
    lines = stored(shared_lines(rows, max_documents), "shared-lines").select("row", "host", "doc_id", "own", F.inline("lines"))
    common = boilerplate(lines, max_documents).withColumnsRenamed({"host": "at", "line": "common"})
    later = ~F.coalesce(F.col("doc_id") == F.col("first"), F.lit(False))
    removed = (
        lines.join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("common")))
        .groupBy("row")
        .agg(
            F.collect_list("line").alias("all_lines"),
            F.sum("words").alias("all_words"),
            F.collect_list(F.when(later, F.col("line"))).alias("later_lines"),
            F.sum(F.when(later, F.col("words")).otherwise(0)).alias("later_words"),
        )
    )
    share = lambda words: 100 * (F.col("n_words") - F.col(words)) < MIN_LEFT_PERCENT * F.col("n_words")
    some_later = F.when(F.size("later_lines") > 0, F.col("later_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.drop("lines", "host", "text_key")
        .join(removed, "row", "left")
        .withColumn("removed", F.when(share("all_words"), some_later).otherwise(F.col("all_lines")))
        .withColumn("removed_words", F.coalesce(F.when(share("all_words"), F.col("later_words")).otherwise(F.col("all_words")), F.lit(0).cast("long")))
        .drop("row", "all_lines", "all_words", "later_lines", "later_words")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~((F.col("removed_words") > 0) & share("removed_words")))
    )


def clean(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others.

    All columns stay; a text that loses no line stays as it is.
    """
    verdicts = judge(docs, max_documents)
    # Equal rows get equal verdicts. Only documents that change need to meet their text.
    changes = verdicts.filter(~F.col("kept") | F.col("removed").isNotNull()).groupBy("row_key").agg(F.first("kept").alias("kept"), F.first("removed").alias("removed"))
    names = docs.columns
    inner = docs.select(F.struct(*names).alias("doc"), _row_key().alias("row_key")).join(changes, "row_key", "left")
    left = inner.filter(F.coalesce("kept", F.lit(True))).select("doc.*", F.col("removed").alias("__removed"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "text"):
            texts = [
                t.as_py() if not gone.is_valid else _without(t.as_py(), set(gone.as_py()))
                for t, gone in zip(batch.column("text"), batch.column("__removed"), strict=True)
            ]
            at = names.index("text")
            columns = batch.columns[: len(names)]
            yield pa.RecordBatch.from_arrays([*columns[:at], pa.array(texts, pa.string()), *columns[at + 1 :]], names)

    return left.mapInArrow(cut, docs.schema)


def _without(text: str, gone: set[int]) -> str:
    return "\n".join(line for line in text.split("\n") if line_key(line.encode()) not in gone)
