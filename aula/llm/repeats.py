"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``WINDOW`` bytes has an anchor: the place in it whose next ``GRAM`` bytes
hash lowest, wherever the string stands. So two equal strings have the same anchor, and only
suffixes that start at anchors need to meet. They are dealt to ranges of their leading bytes
by sampled splitters, sorted there, and equal neighbours compared. Equal leading bytes fall
into one range, so no comparison has to cross a boundary.

Copies within a piece of input are settled there: of equal suffixes, only that of the smallest
id is dealt out. So a passage that very many documents share does not fill its range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.batches import pieces

WINDOW, GRAM = 50, 16
_REACH = WINDOW - GRAM + 1
_STEP = 1 << 18
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: Hashes are compared within a range of leading bytes, where 48 bits tell them apart.
_CODE = np.uint64((1 << 48) - 1)
#: Share of the documents whose suffixes place the splitters; they affect balance only.
SAMPLE = 0.02
#: Suffixes in a range, about. Every piece of input sends a row to each range that it has
#: suffixes for, so ranges follow the size of the texts, not the number of partitions.
RANGE_SUFFIXES = 100_000


def _words(data: bytes | np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as unsigned integers."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor: place, hash, and the first and last start of the windows that it anchors."""
    found = []
    words = _words(text)
    for at in range(0, len(text) - WINDOW + 1, _STEP):  # window starts, some at a time
        starts = min(_STEP, len(text) - WINDOW + 1 - at)
        low = np.ascontiguousarray(words[at : at + starts + _REACH - 1])
        high = words[at + 8 : at + 8 + len(low)]
        codes = low * _MIX[0] ^ (high + _MIX[2]) * _MIX[1]
        codes = (codes ^ codes >> np.uint64(32)) * _MIX[2]
        codes ^= codes >> np.uint64(29)
        # The lowest hash within reach, and the first place that has it.
        best = (codes & np.uint64(~((1 << 20) - 1) & (1 << 64) - 1)) | np.arange(len(codes), dtype=np.uint64)
        width = 1
        while width * 2 <= _REACH:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = np.minimum(best[: starts], best[_REACH - width : _REACH - width + starts])
        places = (best & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        last = np.append(first[1:], starts) - 1
        found.append((places[first] + at, codes[places[first]] & _CODE, first + at, last + at))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _leads(text: bytes, places: np.ndarray) -> np.ndarray:
    """Leading bytes at the places, as integers in byte order."""
    return (_words(text)[places].byteswap() >> np.uint64(1)).astype(np.int64)


def sorted_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows (n x m, m a multiple of 8), and which of them in order differ from the one before.

    A multikey sort: by the first eight bytes, then, only where those are equal, by the next.
    """
    keys = rows.view(">u8").astype(np.uint64)
    order = np.argsort(keys[:, 0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:], 0] != keys[order[:-1], 0]
    for column in range(1, keys.shape[1]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group, values = np.cumsum(new)[at], keys[order[at], column]
        inner = np.lexsort((values, group))
        order[at], values = order[at][inner], values[inner]
        new[at[1:]] |= values[1:] != values[:-1]
    return order, new


def _later(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows equal a row of a smaller id."""
    order, new = sorted_groups(rows)
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    later = np.empty(len(rows), bool)
    later[order] = ids[order] > smallest[np.cumsum(new) - 1]
    return later


def _spans(buffer: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Byte rows of the given width: ``sizes`` bytes from each offset, then zeros and the size."""
    rows = np.lib.stride_tricks.sliding_window_view(np.append(buffer, np.zeros(width, np.uint8)), width)[offsets]
    rows[np.arange(width) >= sizes[:, None]] = 0
    rows[:, -1] = sizes
    return rows


def _later_windows(texts: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows, of WINDOW bytes from each offset, equal one of a smaller id.

    Compared some at a time, dealt by their first bytes, which equal windows share.
    """
    hit = np.empty(len(offsets), bool)
    parts = 1 + len(offsets) // _STEP
    part = ((_words(texts)[offsets] * _MIX[0] >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    for n in range(parts):
        at = np.flatnonzero(part == n)
        if len(at):
            hit[at] = _later(_spans(texts, offsets[at], np.full(len(at), WINDOW), 56), ids[at])
    return hit


def repeated_spans(texts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of suffixes with the text around their anchor: which starts repeat a smaller id's.

    ``texts`` holds them one after another. Returns suffix, first and last start, in runs.
    """
    offsets = np.cumsum(sizes) - sizes
    whole = _later(_spans(texts, offsets, sizes, 88), ids)
    # Equal texts are settled; of the others, each window is compared by itself.
    rest = np.flatnonzero(~whole)
    counts = sizes[rest] - WINDOW + 1
    owner = np.repeat(rest, counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = _later_windows(texts, offsets[owner] + start, ids[owner])
    owner, start = owner[hit], start[hit]
    edge = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)))) if len(owner) else np.empty(0, np.int64)
    ends = np.append(edge[1:], len(owner)) - 1 if len(edge) else edge
    gone = np.flatnonzero(whole)
    return np.concatenate((gone, owner[edge])), np.concatenate((np.zeros(len(gone), np.int64), start[edge])), np.concatenate((sizes[gone] - WINDOW, start[ends]))


def _beyond_two(codes: np.ndarray) -> np.ndarray:
    """Which codes have stood twice before."""
    order = np.argsort(codes, kind="stable")
    again = np.zeros(len(codes), bool)
    again[order[2:]] = codes[order[2:]] == codes[order[:-2]]
    return again


def _copied(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which texts equal one of a smaller id."""
    smallest: dict[bytes, int] = {}
    numbers = ids.tolist()
    for text, number in zip(texts, numbers, strict=True):
        if number < smallest.get(text, number + 1):
            smallest[text] = number
    return np.fromiter((smallest[t] < i for t, i in zip(texts, numbers, strict=True)), bool, len(texts))


def _by_range(rows: DataFrame) -> DataFrame:
    return rows.repartition("range").sortWithinPartitions("range")


def _ranges(source: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each range, from batches sorted by range."""
    held: list[dict] = []
    for batch in source:
        for at in range(batch.num_rows):
            row = {n: batch.column(n)[at].as_py() for n in batch.schema.names}
            if held and held[0]["range"] != row["range"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _shipped(name: str, values: np.ndarray) -> bytes:
    """A column's values for the shuffle. Texts and small integers are compressed, the latter
    by byte place, since their high bytes are alike; hashes would not shrink."""
    if name == "texts":
        return pa.compress(b"".join(values), "zstd", asbytes=True)
    if name in ("ids", "starts"):
        return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)
    return values.tobytes()


def _integers(rows: list[dict], name: str, kind: str) -> np.ndarray:
    """Small integers of all rows, one for each of their sizes."""
    found = []
    for row in rows:
        count = len(row["sizes"])
        places = np.frombuffer(pa.decompress(row[name], count * np.dtype(kind).itemsize, "zstd"), np.uint8)
        found.append(places.reshape(-1, count).T.copy().view(kind).ravel())
    return np.concatenate(found).astype(np.int64)


def _joined(rows: list[dict], name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every text the bytes covered by a WINDOW-byte string that also starts in a
    document with a smaller doc_id, judged on the texts as given.

    ``docs`` has doc_id and text. Returns its other columns, and n_bytes, n_removed, n_spans
    (runs removed) and kept (the bytes left, in order). A null text is empty. Rows with equal
    ids do not affect each other; rows with a null id count as last.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    base = docs.drop(*added, "row_key", "row_order").withColumns(
        {"row_key": F.xxhash64("doc_id", "text"), "row_order": F.coalesce("doc_id", F.lit((1 << 63) - 1))}
    )
    data = lambda value: (value.as_py() or "").encode()

    def leads(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "text"):
            for text in map(data, batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(_leads(text, anchors(text)[0]))], ["lead"])

    most = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / most for i in range(1, most)]
    sample = base.select("text").sample(SAMPLE, seed=5).mapInArrow(leads, "lead long")
    places, seen = sample.agg(F.percentile_approx("lead", quantiles, 10 * most), F.count("lead")).first()
    count = min(most, 1 + int(seen / SAMPLE / RANGE_SUFFIXES))
    splitters = np.array([places[i * most // count - 1] for i in range(1, count)] if places else [], np.int64)

    def dealt(ranges: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
        """A row for each range, with its share of the columns as bytes."""
        order = np.argsort(ranges, kind="stable")
        edges = np.flatnonzero(np.diff(ranges[order])) + 1
        for a, b in zip([0, *edges], [*edges, len(order)], strict=True) if len(order) else ():
            yield {"range": int(ranges[order[a]]), **{n: _shipped(n, c[order[a:b]]) for n, c in columns.items()}}

    def settled(keys: np.ndarray) -> int:
        """A range, apart from those of the suffixes, for what needs no comparison."""
        return -1 - int(keys[0]) % count if len(keys) else -1

    def hashes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int64()), ("keys", pa.binary()), ("codes", pa.binary())])
        for batch in pieces(source, "text"):
            keys, codes, ranges = [], [], []
            for key, text in zip(batch.column("row_key").to_pylist(), map(data, batch.column("text")), strict=True):
                places, found, _, _ = anchors(text)
                keys.append(np.full(len(places), key))
                codes.append(found.view(np.uint8).reshape(-1, 8)[:, :6])
                ranges.append(np.searchsorted(splitters, _leads(text, places), side="right"))
            keys, codes, ranges = np.concatenate(keys).astype(np.int64), np.concatenate(codes), np.concatenate(ranges)
            # Two of a kind tell the others; what this piece holds more often is settled already.
            ranges[_beyond_two(np.pad(codes, ((0, 0), (0, 2))).view(np.uint64).ravel())] = settled(keys)
            rows = dealt(ranges, keys=keys, codes=np.ascontiguousarray(codes))
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    def shared(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _ranges(source):
            keys, packed = _joined(rows, "keys", "i8"), _joined(rows, "codes", "u1").reshape(-1, 6)
            codes = np.pad(packed, ((0, 0), (0, 2))).view(np.uint64).ravel()
            if rows[0]["range"] < 0:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(codes.view(np.int64))], ["row_key", "code"])
                continue
            order = np.argsort(codes)
            same = codes[order[1:]] == codes[order[:-1]]
            often = np.zeros(len(codes), bool)
            often[order[1:][same]] = often[order[:-1][same]] = True
            yield pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(codes[often].view(np.int64))], ["row_key", "code"])

    # 1. Anchors whose hash stands more than once in the whole table.
    often = _by_range(base.select("row_key", "text").mapInArrow(hashes, "range long, keys binary, codes binary")).mapInArrow(shared, "row_key long, code long")
    often = often.groupBy("row_key").agg(F.collect_set("code").alias("codes")).withColumnRenamed("row_key", "at")

    def suffixes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int64()), *((n, pa.binary()) for n in ("texts", "sizes", "ids", "keys", "starts"))])
        for batch in pieces(source, "text"):
            texts, found = [], []
            for key, order, codes, value in zip(*(batch.column(n) for n in ("row_key", "row_order", "codes", "text")), strict=True):
                if not codes.is_valid:
                    continue
                text = data(value)
                places, hashes_here, first, last = anchors(text)
                use = np.isin(hashes_here, codes.values.to_numpy().view(np.uint64))
                places, first, end = places[use], first[use], last[use] + WINDOW
                texts += [text[i:j] for i, j in zip(first.tolist(), end.tolist(), strict=True)]
                ranges = np.searchsorted(splitters, _leads(text, places), side="right")
                found.append(np.stack((ranges, end - first, np.full(len(places), order.as_py()), np.full(len(places), key.as_py()), first)))
            if texts:
                ranges, sizes, ids, keys, starts = np.concatenate(found, axis=1)
                copied = _copied(texts, ids)
                ranges[copied] = settled(keys)
                texts = [b"" if c else t for t, c in zip(texts, copied.tolist(), strict=True)]
                rows = dealt(ranges, texts=np.array(texts, object), sizes=sizes.astype(np.uint8), ids=ids, keys=keys, starts=starts.astype(np.int32))
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    def compared(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _ranges(source):
            ids, keys, starts = _integers(rows, "ids", "i8"), _joined(rows, "keys", "i8"), _integers(rows, "starts", "i4")
            sizes = _joined(rows, "sizes", "u1").astype(np.int64)
            if rows[0]["range"] < 0:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts << 8 | sizes)], ["at", "span"])
                continue
            texts = b"".join(pa.decompress(r["texts"], sum(r["sizes"]), "zstd", asbytes=True) for r in rows)
            which, first, last = repeated_spans(np.frombuffer(texts, np.uint8), sizes, ids)
            # A span is its start and, in the low byte, its length: below 2 * WINDOW.
            yield pa.RecordBatch.from_arrays([pa.array(keys[which]), pa.array((starts[which] + first) << 8 | last - first + WINDOW)], ["at", "span"])

    # 2. Suffixes at those anchors, sorted and compared. Both joins deal out the texts alike, so Spark does it once.
    met = base.join(often, F.col("row_key") == F.col("at"), "left").drop("at")
    spans = _by_range(met.mapInArrow(suffixes, "range long, texts binary, sizes binary, ids binary, keys binary, starts binary"))
    spans = spans.mapInArrow(compared, "at long, span long").groupBy("at").agg(F.collect_set("span").alias("spans"))

    names = [n for n in docs.columns if n not in (*added, "row_key", "row_order", "text")]

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "text"):
            rows = [_cut(data(t), s) for t, s in zip(batch.column("text"), batch.column("spans"), strict=True)]
            results = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *results], [*names, *added])

    schema = docs.select(*names, *(F.lit(0).cast("long").alias(n) for n in added[:3]), F.lit(b"").alias("kept")).schema
    return base.join(spans, F.col("row_key") == F.col("at"), "left").drop("at").mapInArrow(cut, schema)


def _cut(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    if not spans.is_valid:
        return len(text), 0, 0, text
    packed = spans.values.to_numpy()
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, packed >> 8, 1)
    np.add.at(edges, (packed >> 8) + (packed & 255), -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), len(text) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept


def cut_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the passages of ``remove_repeats`` cut out of ``text``; all columns stay.

    Of a character that a cut falls into, nothing is left. A null text becomes empty, and a
    document that loses all of its words goes.
    """
    names = ["doc_id", "text", "beside"]
    beside = F.struct(F.lit(0).alias("none"), *[c for c in docs.columns if c not in names[:2]]).alias("beside")
    left = remove_repeats(docs.select("doc_id", "text", beside)).select("doc_id", "kept", "n_removed", "beside")

    def decoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [(x.as_py() or b"").decode("utf-8", "ignore") for x in batch.column("kept")]
            alive = [not n or bool(t.strip(" \t\n\v\f\r")) for n, t in zip(batch.column("n_removed").to_pylist(), texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("beside")], names).filter(pa.array(alive, pa.bool_()))

    schema = docs.select("doc_id", "text", beside).schema
    return left.mapInArrow(decoded, schema).select(*[c if c in names[:2] else F.col("beside")[c].alias(c) for c in docs.columns])
