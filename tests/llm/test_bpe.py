import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aula.llm.bpe import _encoder, decode, encode, encode_text


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    # Made-up texts with runs of white space, contractions, long words and odd characters.
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", "\x1c", "it's", "we'll", "Éa", "日本語", "12", "$$", "word", "🙂", "<|endoftext|>"]
    return ["", " ", "a" * 5000, " " * 900, "a b", *("".join(rnd.choices(parts, k=rnd.randrange(1, 400))) for _ in range(150))]


def test_tree_gives_the_ids_of_one_pass(ranks_path):
    ranks = open(ranks_path, "rb").read()
    plain = _encoder(ranks)[0]
    for text in texts():
        for leaf in (1, 7, 50):
            assert encode_text(ranks, text, leaf).tolist() == plain.encode_ordinary(text)


def test_round_trip_keeps_other_columns(spark, ranks_path):
    rows = [(i, t, "old") for i, t in enumerate(texts())] + [(None, None, "old"), (3, "a b", "old"), (3, "a b", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").withColumn("token_ids", F.lit(7))
    got = decode(encode(docs, ranks_path), ranks_path)
    assert got.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    for row in got.collect():
        assert row.decoded == (row.text or "").encode()
        assert row.n_tokens == len(np.frombuffer(row.token_ids, "<u4"))
    assert decode(encode(docs.limit(0), ranks_path), ranks_path).count() == 0
