import random

from pyspark.sql import functions as F

from aula.llm.runs import find_runs, periodic_runs, runs_of


def slow(words, least=2):
    """Every run by comparing the words with themselves, shifted by each period."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(least, 2 * q) and not any(words[i : i + length - d] == words[i + d : i + length] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_words(rnd):
    words = []
    while len(words) < rnd.randrange(70):
        words += rnd.choice([[rnd.randrange(4)], words[-rnd.randrange(1, 9) :] * rnd.randrange(1, 4)])
    return words


def test_all_runs_equal_brute_force():
    rnd = random.Random(1)
    for _ in range(1500):
        words = some_words(rnd)
        assert sorted(runs_of(words), key=lambda r: (r[0], r[2])) == slow(words)
        # Made-up words; a passage that comes back far away is no run.
        text = [b"%d" % w for w in words] + [b"once", b"more"] + [b"%d" % w for w in words[:20]]
        assert find_runs(text) == slow(text, 12)


def test_long_loops():
    assert runs_of([7] * 50_000) == [(0, 50_000, 1)]
    assert runs_of(list(range(20_000)) * 3) == [(0, 60_000, 20_000)]


def test_texts_without_repetitions(spark):
    # Made-up looping text.
    rows = [(1, "so " + "it goes on " * 9 + "until\x1c it ends"), (2, "a\n" * 12), (3, "a " * 11), (4, None), (5, ""), (6, " \t\n"), (6, "é \x1f x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit("mine")})
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.start) for r in periodic_runs(docs).orderBy("doc_id", "text").collect()]
    want = [
        (1, [(1, 27, 3)], "so it goes on until\x1c it ends", "mine"),
        (2, [(0, 12, 1)], "a", "mine"),
        (3, [], " ".join("a" * 11), "mine"),
        (4, [], "", "mine"),
        (5, [], "", "mine"),
        (6, [], "", "mine"),
        (6, [], "é \x1f x", "mine"),
    ]
    assert got == want
    assert periodic_runs(docs.limit(0)).count() == 0
