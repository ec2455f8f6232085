import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aula.llm import token_files
from aula.llm.storage import scratch_dir
from aula.llm.token_files import BLOCK, TokenFile, file_bytes, pack_blocks, read_tokens, split_at_seams, unpack_blocks, write_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_give_back_every_value():
    rng = np.random.default_rng(4)
    for high in (1, 2, 3, 100, 50_000, 1 << 20, 1 << 32):
        for size in (0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 7):
            ids = rng.integers(0, high, size, dtype=np.uint64)
            ids[:: 37] = rng.integers(0, 1 << 32, len(ids[::37]), dtype=np.uint64)  # outliers
            blocks = pack_blocks(ids.astype(np.uint32))
            assert (unpack_blocks(blocks)[:size] == ids).all() and len(blocks) == -(-size // BLOCK)
    few = np.full(BLOCK, 1000, np.uint32)
    few[[3, 500]] = 1 << 31
    assert len(pack_blocks(few)[0]) < 100  # one bit each, and two exceptions


def test_any_part_of_a_file_can_be_read():
    rng = np.random.default_rng(5)
    ids = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (3, 0, 2000, 512, 1)]
    file = TokenFile(file_bytes(9, [5, None, 7, 7, -1], ids) + b"\n")
    assert (file.place, file.tokens, file.doc_ids, file.counts.tolist()) == (9, 2516, [5, None, 7, 7, -1], [3, 0, 2000, 512, 1])
    whole = np.concatenate(ids)
    for a, b in ((0, 0), (0, 2516), (511, 513), (512, 1024), (2000, 2516), (2515, 2516)):
        assert (file.ids(a, b) == whole[a:b]).all()
    with pytest.raises(ValueError):
        TokenFile(b"something else")


def test_texts_are_cut_before_white_space_that_follows_a_word():
    texts = ["left out", "one two\nthree", None, "", "città  è\u00a0 più\u2003 \n", " end"]
    parts, ends = split_at_seams(pa.array(texts)[1:])
    assert parts.to_pylist() == ["one", " two", "\nthree", "città", "  è\u00a0 più\u2003 \n", " end"]
    assert ends.tolist() == [3, 3, 3, 5, 6]


def test_pieces_met_again_or_forgotten_keep_their_ids(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        encode = token_files._encoder.__wrapped__(file.read())
    tokenizer = Tokenizer.from_file(vocabulary)
    for texts in (["a word, a word", "other  words\n"], ["", None], ["words a word", "new words, other\u2003 ends è"]):
        for size in (1 << 20, 0):
            monkeypatch.setattr(token_files, "MEMORY_BYTES", size)
            ids, ends = encode(pa.array(texts, pa.string()))
            assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_files_hold_the_ids_of_whole_texts_in_order(spark, vocabulary):
    # Made-up texts with runs of white space, odd characters and the name of a special token.
    rnd = random.Random(6)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", "\x1c", "it's", "we'll", "Éa", "日本語", "12", "$$", "word", "🙂", "<|endoftext|>", "x" * 90]
    texts = [None, "", " ", "a" * 3000, " " * 900, *("".join(rnd.choices(parts, k=rnd.randrange(1, 300))) for _ in range(150))]
    rows = [(rnd.randrange(10**6), t) for t in texts] + [(None, "no id"), (7, "twice"), (7, "twice"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tie", F.lit("mine")).repartition(3)
    path = scratch_dir(spark, "tokens")
    write_tokens(docs, path, vocabulary, end_id=2, file_tokens=3000)
    read = read_tokens(spark, path).orderBy("file", "start").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    ids = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert sorted((str(r.doc_id), bytes(r.token_ids)) for r in read) == sorted((str(i), ids(t)) for i, t in rows)
    order = [-1 if r.doc_id is None else r.doc_id for r in read]
    assert order == sorted(order) and len({r.file for r in read}) > 3
    write_tokens(docs.limit(0), path + "-none", vocabulary, end_id=2)
    assert read_tokens(spark, path + "-none").count() == 0


def test_digests_count_tokens_over_all_files(spark, vocabulary, sf_small):
    from aula.llm.jobs import token_file_digests

    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for row in token_file_digests(spark, sf_small).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(documents.pop(row.doc_id), add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not documents
