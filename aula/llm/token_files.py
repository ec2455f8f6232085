"""Token ids in binary files, in the order of the documents.

A file holds whole documents. Its ids are cut into blocks of BLOCK ids: each block stores its
smallest id, the differences to it in as many bits as one of a few percentiles needs, and the
few larger differences apart (patched frame of reference). The start of every block is
indexed, so a reader gets at any place of a file without unpacking what stands before.

Layout, all integers little-endian:

    magic, file (its place in the order), documents, tokens, blocks    8 bytes each
    document ids; 1 for each id that is not null                       8 and 1 bytes each
    tokens of each document; byte start of each block, and the end     8 bytes each
    blocks: smallest id (4), exceptions (2), bits (1), packed differences,
            places of the exceptions (2 each), their differences (4 each)

Spark's text source writes the files, so they may lie in any store that Spark reaches, and a
lost executor leaves no half-written file. It ends each file with a line break.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aula.llm.batches import pieces

MAGIC = b"TOKPFOR1"
BLOCK = 512
#: The cheapest of these percentiles of a block's differences sets its width.
PERCENTILES = (50, 75, 90, 95, 98, 100)
#: A file is closed after the document that brings it to so many tokens.
FILE_TOKENS = 8 << 20
#: Bytes of distinct pieces of text and their ids after which a worker forgets them.
MEMORY_BYTES = 64 << 20
_HEAD = 40
#: The first two bytes of characters of three bytes among which are all white ones.
_WHITE_LEADS = (0xE19A, 0xE280, 0xE281, 0xE380)
#: Parts of a text that may follow each other in one text without becoming other tokens.
_BETWEEN_SEAMS = r"(?s)^[ \n].*[^\x00-\x20\x{85}\pZ]$"


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """Where each of 64 values of ``width`` bits stands in ``width`` 64-bit words: (value, word, bit)."""
    return ((k, k * width // 64, k * width % 64) for k in range(64))


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values of ``width`` bits as rows of bytes."""
    groups = values.reshape(-1, 64)
    words = np.zeros((len(groups), width), np.uint64)
    for k, word, bit in _shifts(width):
        words[:, word] |= groups[:, k] << np.uint64(bit)
        if bit + width > 64:
            words[:, word + 1] |= groups[:, k] >> np.uint64(64 - bit)
    return words.astype("<u8").view(np.uint8).reshape(len(values), -1)


def _unpacked(data: np.ndarray, width: int) -> np.ndarray:
    words = data.view("<u8").reshape(-1, width)
    groups = np.zeros((len(words), 64), np.uint64)
    for k, word, bit in _shifts(width):
        groups[:, k] = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            groups[:, k] |= words[:, word + 1] << np.uint64(64 - bit)
    return (groups & np.uint64((1 << width) - 1)).reshape(len(data), BLOCK)


def _widths(rest: np.ndarray) -> np.ndarray:
    """The bits for each block: of its percentiles, the one that makes the block smallest."""
    ordered = np.sort(rest.astype(np.uint32), axis=1)
    marks = ordered[:, [max(0, -(-BLOCK * p // 100) - 1) for p in PERCENTILES]]
    bits = np.maximum(np.ceil(np.log2(marks + 1.0)), 1).astype(np.int64)
    beyond = np.stack([(ordered > ((1 << b) - 1)[:, None].astype(np.uint32)).sum(axis=1) for b in bits.T], axis=1)
    return bits[np.arange(len(rest)), np.argmin(BLOCK * bits + 48 * beyond, axis=1)]


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``ids`` (unsigned 32-bit). The last one is filled up with its last id."""
    if not len(ids):
        return []
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK).astype(np.uint64)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    widths = _widths(rest)
    done: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        part = rest[rows]
        large = part >> np.uint64(width) > 0
        packed = _packed(np.where(large, np.uint64(0), part), width)
        for row, data, over, values in zip(rows.tolist(), packed, large, part, strict=True):
            at = np.flatnonzero(over)
            head = int(least[row]).to_bytes(4, "little") + len(at).to_bytes(2, "little") + bytes([width])
            done[row] = head + data.tobytes() + at.astype("<u2").tobytes() + values[at].astype("<u4").tobytes()
    return done


def unpack_blocks(blocks: list[bytes]) -> np.ndarray:
    found = np.zeros((len(blocks), BLOCK), np.uint64)
    by_width: dict[int, list[int]] = {}
    for row, block in enumerate(blocks):
        by_width.setdefault(block[6], []).append(row)
    for width, rows in by_width.items():
        size = BLOCK * width // 8
        data = np.frombuffer(b"".join(blocks[row][7 : 7 + size] for row in rows), np.uint8)
        found[rows] = _unpacked(data.reshape(len(rows), size), width)
    for row, block in enumerate(blocks):
        if count := int.from_bytes(block[4:6], "little"):
            at = len(block) - 6 * count
            found[row, np.frombuffer(block, "<u2", count, at)] = np.frombuffer(block, "<u4", count, at + 2 * count)
        found[row] += np.uint64(int.from_bytes(block[:4], "little"))
    return found.ravel().astype(np.uint32)


def file_bytes(place: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One file: the ids of each document, in order."""
    blocks = pack_blocks(np.concatenate([np.empty(0, np.uint32), *ids]))
    counts = [len(x) for x in ids]
    head = np.array([place, len(ids), sum(counts), len(blocks)], "<i8").tobytes()
    table = np.array([x or 0 for x in doc_ids], "<i8").tobytes() + bytes(x is not None for x in doc_ids) + np.array(counts, "<i8").tobytes()
    first = _HEAD + len(table) + 8 * (len(blocks) + 1)
    starts = np.cumsum([first, *map(len, blocks)]).astype("<i8").tobytes()
    return b"".join((MAGIC, head, table, starts, *blocks))


class TokenFile:
    """Random access to the content of one file."""

    def __init__(self, content: bytes) -> None:
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self.content = content
        self.place, documents, self.tokens, blocks = np.frombuffer(content, "<i8", 4, 8).tolist()
        known = np.frombuffer(content, np.uint8, documents, _HEAD + 8 * documents)
        ids = np.frombuffer(content, "<i8", documents, _HEAD).tolist()
        self.doc_ids = [x if k else None for x, k in zip(ids, known, strict=True)]
        self.counts = np.frombuffer(content, "<i8", documents, _HEAD + 9 * documents)
        self._starts = np.frombuffer(content, "<i8", blocks + 1, _HEAD + 17 * documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` to before ``end``, from the blocks that hold them alone."""
        first, last = start // BLOCK, -(-end // BLOCK)
        edges = self._starts[first : last + 1].tolist()
        found = unpack_blocks([self.content[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)])
        return found[start - first * BLOCK : end - first * BLOCK]


def split_at_seams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space or line feed that follows a character which is not white.

    Returns the parts of all texts, and how many parts there are up to the end of each text.
    Some rare characters count as white here, which only leaves longer parts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    gaps = np.flatnonzero((data == 0x20) | (data == 0x0A))
    gaps = gaps[gaps > 2]
    third, second, last = (data[gaps - k] for k in (3, 2, 1))
    white = (last <= 0x20) | (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    white |= (last >= 0x80) & np.isin(third.astype(np.uint16) << 8 | second, _WHITE_LEADS)
    cut = np.zeros(len(data) + 1, bool)
    cut[gaps[~white]] = cut[ends] = True
    edges = np.flatnonzero(cut)
    parts = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
    return parts, np.searchsorted(edges, ends[1:])


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encodes whole texts with a byte-level vocabulary in the JSON format of the tokenizers library.

    Such a vocabulary never joins white space to a character before it, so a text falls into
    pieces that are encoded by themselves, each distinct one once. Returns the ids of all texts,
    and how many there are up to the end of each text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    table = tokenizer.get_vocab(with_added_tokens=False)
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(token) for token in table]  # one character for each byte
    nothing = pa.array([], pa.string()), np.zeros(1, np.int64), np.empty(0, np.uint32)
    # Distinct pieces, where the ids of each start (and the end), and these ids.
    known, starts, known_ids = nothing

    def ids_of(joined: pa.Array, alone: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and these ids; ``joined`` are encoded as one text."""
        whole, *rest = tokenizer.encode_batch_fast(["".join(joined.to_pylist()), *alone.to_pylist()], add_special_tokens=False)
        ids = np.array(whole.ids, np.uint32)
        edges = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(pc.binary_length(joined).to_numpy()), side="right")
        others = [np.array(e.ids, np.uint32) for e in rest]
        return np.append(np.diff(edges, prepend=0), [len(x) for x in others]).astype(np.int64), np.concatenate((ids, *others))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, starts, known_ids
        if known.nbytes + starts.nbytes + known_ids.nbytes > MEMORY_BYTES:
            known, starts, known_ids = nothing
        parts, ends = split_at_seams(texts)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = np.flatnonzero(place < 0)
        if len(new):
            joins = pc.match_substring_regex(distinct.take(pa.array(new)), _BETWEEN_SEAMS).to_numpy(zero_copy_only=False)
            joined, alone = (distinct.take(pa.array(x)) for x in (new[joins], new[~joins]))
            counts, ids = ids_of(joined, alone)
            place[np.concatenate((new[joins], new[~joins]))] = len(known) + np.arange(len(new))
            known = pa.concat_arrays([known, joined, alone])
            starts = np.append(starts, starts[-1] + np.cumsum(counts))
            known_ids = np.concatenate((known_ids, ids))
        place = place[coded.indices.to_numpy()]
        counts = starts[place + 1] - starts[place]
        before = np.append(0, np.cumsum(counts))
        ids = known_ids[np.arange(before[-1]) + np.repeat(starts[place] - before[:-1], counts)]
        return ids, before[ends]

    return encode


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int, file_tokens: int = FILE_TOKENS) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to files in ``path``, by ascending doc_id.

    Every text is encoded whole, null as empty, and ``end_id`` is added. Rows without a doc_id
    come first; rows that repeat one are in order of their texts' hashes. The vocabulary is
    read on the driver.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def files(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        encode, doc_ids, ids, held = _encoder(vocabulary), [], [], 0
        for batch in pieces(source, "text"):
            found, ends = encode(batch.column("text"))
            each = np.split(np.insert(found, ends, end_id), (ends + np.arange(1, len(ends) + 1))[:-1])
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), each, strict=True):
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(ids[-1])
                if held >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([file_bytes(place, doc_ids, ids)], pa.binary())], ["file"])
                    place, doc_ids, ids, held = place + 1, [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([file_bytes(place, doc_ids, ids)], pa.binary())], ["file"])

    # The hash splits one id with very many rows over several ranges.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = ordered.select("doc_id", "text").mapInArrow(files, "file binary").select(F.col("file").cast("string").alias("value"))
    written.write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files of ``path``.

    Returns file (its place in the order), start (ids before the document in that file), doc_id,
    n_tokens and token_ids (unsigned 32-bit little-endian integers, packed).
    """

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for content in batch.column("content"):
                file = TokenFile(content.as_py())
                ends = np.cumsum(file.counts)
                at = 0
                while at < len(ends):  # some documents at a time
                    start = int(ends[at - 1]) if at else 0
                    to = max(at + 1, int(np.searchsorted(ends, start + (1 << 20), side="right")))
                    ids = file.ids(start, int(ends[to - 1])).astype("<u4")
                    edges = np.append(start, ends[at:to]) - start
                    packed = [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    columns = [np.full(to - at, file.place), start + edges[:-1], file.doc_ids[at:to], file.counts[at:to], packed]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 4, pa.binary()), strict=True)], ["file", "start", "doc_id", "n_tokens", "token_ids"])
                    at = to

    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(documents, "file long, start long, doc_id long, n_tokens long, token_ids binary")


