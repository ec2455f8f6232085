"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aula.llm.components import connected_components
from aula.llm.storage import stored

#: Rows of one grid cell that one task compares at a time; larger cells are cut into blocks.
BLOCK_ROWS = 100_000
_SMALL_CELL = 48


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text: the majority of each bit over the XXH64 (seed 42) of all
    its word shingles. A text with fewer words is one shingle; one without words gives 0."""
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), ">u8", len(words) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp, row_key) for every row of ``docs``; fp is the fingerprint as a signed
    64-bit integer, row_key a hash of id and text.

    A null text counts as empty. Repeated rows and null ids are kept as they are.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), batch.column(2)], ["doc_id", "fp", "row_key"])

    return docs.select(F.col("doc_id").cast("long"), "text", row_key()).mapInArrow(batches, "doc_id long, fp long, row_key long")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def grid_cells(fps: DataFrame, max_bits: int) -> DataFrame:
    """Place fingerprints in the cells of a grid over their per-segment bit counts.

    The 64 bits form 32 segments of two bits, each described by its number of ones. The
    Manhattan distance of two count vectors is at most the number of differing bits. With
    the segments in ``max_bits + 2`` groups, two vectors at most ``max_bits`` apart agree
    wholly in two groups at least, so they share the cell of that pair of groups.
    """
    even, high = F.lit(0x5555555555555555), F.shiftrightunsigned("fp", 1)
    some, both = F.col("fp").bitwiseOR(high).bitwiseAND(even), F.col("fp").bitwiseAND(high).bitwiseAND(even)
    counts = some.bitwiseOR(F.shiftleft(both, 1))  # 00, 01 or 11: no, one or two ones in a segment
    groups = [0] * (max_bits + 2)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    cells = [
        F.xxhash64(F.lit(number), F.col("counts").bitwiseAND(F.lit(signed(groups[i] | groups[j]))))
        for number, (i, j) in enumerate(combinations(range(len(groups)), 2))
    ]
    return fps.withColumn("counts", counts).select("fp", F.explode(F.array(*cells)).alias("cell"))


def _links_in_cells(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, cell by cell, all fingerprints at most ``max_bits`` apart. Rows are sorted by cell."""
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(first, len(cells)))
    ends = np.repeat(first + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes <= _SMALL_CELL, sizes))
    left, right = [], []
    for step in range(1, _SMALL_CELL):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= max_bits]
        left.append(fps[near])
        right.append(fps[near + step])
    for k in np.flatnonzero(sizes > _SMALL_CELL):
        # A search from fingerprint to fingerprint: what is reached leaves the rest, so a
        # dense group costs little more than its rows and gives one link for each.
        rest = fps[first[k] : first[k] + sizes[k]]
        while len(rest):
            todo, rest = [rest[0]], rest[1:]
            while todo and len(rest):
                here = todo.pop()
                near = np.bitwise_count(rest ^ here) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    todo.extend(found)
                    left.append(np.full(len(found), here))
                    right.append(found)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(fps: DataFrame, max_bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints such that exactly those joined by a chain
    of steps of at most ``max_bits`` differing bits are connected.

    Every cell's fingerprints are compared exactly. A cell of over ``block_rows`` is cut
    into blocks and each pair of blocks compared apart, so no task holds a whole hot cell.
    """
    placed = grid_cells(fps, max_bits)
    hot = placed.groupBy("cell").count().filter(F.col("count") > block_rows).select("cell", F.ceil(F.col("count") / block_rows).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    cut = placed.join(hot, "cell", "left").select(
        "fp", "cell", "blocks",
        F.pmod(F.xxhash64("fp"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    )
    pair = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    cut = cut.select("fp", F.when(F.col("blocks").isNull(), F.col("cell")).otherwise(pair).alias("cell"))

    def links(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(source, [None]):
            if batch is not None:
                rows = np.concatenate((rows, batch.column(0).to_numpy().view(np.uint64)))
                cells = np.concatenate((cells, batch.column(1).to_numpy()))
            # The last cell may go on in the next batch.
            whole = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if whole:
                a, b = _links_in_cells(cells[:whole], rows[:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                cells, rows = cells[whole:], rows[whole:]

    return cut.repartition("cell").sortWithinPartitions("cell").mapInArrow(links, "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits), component_id, the smallest doc_id that
    chains of links reach, and row_key, a hash of id and text. Texts without words share fingerprint zero and are linked like
    any other. Rows with a null doc_id are linked too but never name a component; one made
    of such rows alone has a null component_id. Other columns of ``docs`` are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(firsts, max_bits))
    linked = groups.join(firsts.withColumnRenamed("fp", "node"), "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    moved = groups.join(smallest, "component").select(F.col("node").alias("fp"), "smallest")
    named = firsts.join(moved, "fp", "left").select("fp", F.coalesce("smallest", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(named, "fp").select("doc_id", digits.alias("fingerprint"), "component_id", "row_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: that of its smallest doc_id.

    All columns stay. Rows that repeat id and text are one document. A component without
    any id keeps all its different rows, since nothing tells which came first.
    """
    rows = stored(simhash_components(docs, shingle_words, max_bits), "components")
    firsts = rows.filter("doc_id = component_id").groupBy("component_id").agg(F.min("row_key").alias("first"))
    # Few rows go, so these tables are the small side; written out, their size is known.
    gone = stored(rows.join(firsts, "component_id").filter("row_key <> first").select("row_key").distinct(), "dropped-rows")
    twice = stored(rows.groupBy("row_key").count().filter("count > 1").select("row_key"), "repeated-rows")
    left = docs.withColumn("__row", row_key())
    gone, twice = (t.withColumnRenamed("row_key", "__key") for t in (gone, twice))
    left = left.join(gone, F.col("__row") == F.col("__key"), "left_anti")
    single = left.join(twice, F.col("__row") == F.col("__key"), "left_anti")
    repeated = left.join(twice, F.col("__row") == F.col("__key"), "left_semi").dropDuplicates(["__row"])
    return single.union(repeated).drop("__row")
