import random
import re

import pytest

from aula.llm.mixing import mix


def slow_targets(sizes):
    """The target of each source by sharing out, capping and sharing the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_amounts(spark):
    rnd = random.Random(2)
    rows = []
    for doc_id in range(1500):
        source = rnd.choice(["a"] * 8 + ["B", "é", "\U0001f600", "z", "", None, "tiny"])
        words = 2 if source == "tiny" else int(rnd.paretovariate(1.2) * 5) % 3000
        rows.append((doc_id, " \t".join("w" * rnd.randrange(1, 4) for _ in range(words)), source, "x"))
    rows += [(None, None, "a", None), (5, "", None, "x"), rows[3], rows[3], (None, "one\x0btwo three", "only", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    count = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    by_source, source_of = {}, {}
    for doc_id, text, source, _ in rows:
        by_source[source] = by_source.get(source, 0) + count(text)
        source_of[doc_id, count(text)] = source
    want = slow_targets(by_source)
    taken = dict.fromkeys(by_source, 0)
    for row in got:
        source = source_of[row.doc_id, row["size"]]
        assert row.source_size == by_source[source]
        assert row.target == pytest.approx(want[source])
        assert row.taken % max(row["size"], 1) == 0 and row.taken <= 3 * row["size"]
        taken[source] += row.taken
    for source in by_source:
        assert want[source] - taken[source] == pytest.approx(0, abs=max(12, 0.002 * want[source]))
    again = mix(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).count() == 0
    wordless = spark.createDataFrame([(1, " ", "a"), (2, None, None)], docs.schema)
    assert [(r.target, r.taken) for r in mix(wordless).collect()] == [(0.0, 0), (0.0, 0)]
