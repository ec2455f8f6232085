import random

import numpy as np
from pyspark.sql import functions as F

from aula.llm import repeats
from aula.llm.repeats import _beyond_two, _copied, remove_repeats


def slow(rows):
    first = {}
    order = lambda i: 2**63 if i is None else i
    data = [(order(i), (t or "").encode()) for i, t in rows]
    for i, text in data:
        for s in range(len(text) - 49):
            w = text[s : s + 50]
            first[w] = min(i, first.get(w, i))
    for (doc_id, _), (i, text) in zip(rows, data, strict=True):
        gone = [False] * len(text)
        for s in range(len(text) - 49):
            if first[text[s : s + 50]] < i:
                gone[s : s + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield str((doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g)))


def test_equals_brute_force(spark):
    # Made-up texts: shared passages of every length near 50 bytes, periodic runs, copies, odd bytes.
    rnd = random.Random(12)
    word = lambda n=1: "".join(rnd.choice("abcdé \0") for _ in range(n))
    shared = [word(n) for n in (30, 45, 48, 49, 50, 51, 60, 90, 400)]
    rows = [(rnd.randrange(500), "".join(rnd.choice([word(rnd.randrange(40)), rnd.choice(shared), "ab" * rnd.randrange(60)]) for _ in range(rnd.randrange(9)))) for _ in range(150)]
    rows += [(7000, None), (7001, ""), (None, shared[-1]), (None, shared[-1] + "x"), (3, "\0" * 80), (4, "\0" * 70), *rows[:3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x"))
    got = remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(str((*r[:4], bytes(r.kept))) for r in got) == sorted(slow(rows))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_partitions_of_short_texts_only(spark):
    passage = "a passage that is long enough to be found again in another text"
    rows = [(1, passage), (2, f"x {passage} y"), (3, "short"), (4, None), (5, ""), (6, "s" * 49)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    apart = docs.filter("doc_id < 3").coalesce(1).union(docs.filter("doc_id > 2").coalesce(1))
    got = sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in remove_repeats(apart).collect())
    assert got == sorted(slow(rows))


def test_large_groups_of_copies(spark):
    # Made-up texts: one passage in every document, and copies that differ at their end.
    rnd = random.Random(13)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    hot, copy = word(130), word(300)
    rows = [(i, word(20) + hot + word(30)) for i in range(300)] + [(1000 - i, copy + word(i % 3)) for i in range(300)] + [(5, hot), (5, hot)]
    rnd.shuffle(rows)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in got) == sorted(slow(rows))


def test_only_first_copies_are_compared():
    codes = np.array([7, 7, 8, 7, 8, 7], np.uint64)
    assert _beyond_two(codes).tolist() == [False, False, False, True, False, True]
    assert _copied([b"a", b"a", b"b", b"a"], np.array([3, 2, 5, 2])).tolist() == [True, False, False, False]


def test_windows_compared_in_parts(monkeypatch):
    rng = np.random.default_rng(14)
    rows = np.tile(rng.integers(97, 100, (40, 80), dtype=np.uint8), (3, 1))
    rows[40:80, 60], rows[80:, 55] = 65, 66
    sizes, ids = rng.integers(50, 81, len(rows)), rng.permutation(len(rows))
    texts = np.concatenate([row[:size] for row, size in zip(rows, sizes, strict=True)])
    whole = [part.tolist() for part in repeats.repeated_spans(texts, sizes, ids)]
    monkeypatch.setattr(repeats, "_STEP", 100)
    assert [part.tolist() for part in repeats.repeated_spans(texts, sizes, ids)] == whole
