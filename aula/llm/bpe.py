"""Byte-level BPE token ids of whole texts, and the bytes behind token ids.

A long text is encoded as a tree: each half by itself, then the halves are joined. Token
sequences with that join form a monoid, so the shape of the tree does not change the ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.batches import pieces

#: How the vocabulary's texts are cut before merging: the public byte-level BPE pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
_SEAM = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content, and each token's length in bytes."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def encode_text(ranks: bytes, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of one text, by halves."""
    encoder, lengths = _encoder(ranks)

    def tree(start: int, end: int) -> np.ndarray:
        if end - start <= leaf_chars:
            return encoder.encode_to_numpy(text[start:end], disallowed_special=())
        middle = (start + end) // 2
        return join(start, tree(start, middle), middle, tree(middle, end), end)

    def join(start: int, left: np.ndarray, middle: int, right: np.ndarray, end: int) -> np.ndarray:
        # No match of the split pattern has white space after another character, so at
        # such a seam one match always ends and the next depends on later text alone.
        # The window grows until it reaches a seam, or the end, on either side; tokens
        # outside can then not change.
        a = b = None
        reach = 64
        while a is None or b is None:
            if a is None:
                low = max(start, middle - reach)
                seams = [m.start() for m in _SEAM.finditer(text, max(start, low), middle)]
                a = seams[-1] if seams and seams[-1] > start else start if low == start else None
            if b is None:
                high = min(end, middle + reach)
                seam = _SEAM.search(text, middle, high)
                b = seam.start() if seam else end if high == end else None
            reach *= 2
        again = encoder.encode_to_numpy(text[a:b], disallowed_special=())
        keep = _tokens_from_end(lengths, left, len(text[a:middle].encode()))
        skip = int(np.searchsorted(np.cumsum(lengths[right]), len(text[middle:b].encode()), side="left")) + 1 if b > middle else 0
        return np.concatenate((left[: len(left) - keep], again, right[skip:]))

    return tree(0, len(text))


def _tokens_from_end(lengths: np.ndarray, ids: np.ndarray, size: int) -> int:
    """How many of the last tokens make up ``size`` bytes."""
    return int(np.searchsorted(np.cumsum(lengths[ids[::-1]]), size, side="left")) + 1 if size else 0


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (unsigned 32-bit little-endian integers, packed) to ``docs``.

    ``text`` is encoded whole, without special tokens; null counts as empty. Columns of
    these two names are replaced, all others stay. The rank file is read on the driver.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    kept = docs.drop("n_tokens", "token_ids")

    def encoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "text"):
            ids = [encode_text(ranks, t.as_py() or "") for t in batch.column("text")]
            counts = pa.array([len(x) for x in ids], pa.int64())
            packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts, packed], [*batch.schema.names, "n_tokens", "token_ids"])

    schema = kept.limit(0).select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("token_ids")).schema
    return kept.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes behind ``token_ids``; null ids give no bytes. Other columns stay."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    kept = encoded.drop("decoded")

    def joined(ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_CHARS:
            return _encoder(ranks)[0].decode_bytes(ids.tolist())
        return joined(ids[: len(ids) // 2]) + joined(ids[len(ids) // 2 :])

    def decoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(source, "token_ids"):
            texts = [joined(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decoded, kept.select("*", F.lit(b"").alias("decoded")).schema)
