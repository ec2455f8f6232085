import random
import re
from collections import Counter

from pyspark.sql import functions as F

from aula.llm.quality import clean, judge


def slow_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dups, len(covered)


def prose(rnd, lines=6):
    return "\n".join(" ".join(f"w{rnd.randrange(10**6)}" for _ in range(12)) for _ in range(lines))


def test_counts_equal_brute_force(spark):
    rnd = random.Random(6)
    texts = [None, "", " \n ", "é ü\x0bx\x1cy", "a\na\n a\n\n\n", "<b>&|#$%* x", " ".join("abcdefg" * 9)]
    texts += [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(60))) for _ in range(60)]
    texts += [prose(rnd) + "\n" + prose(rnd, 1) * 3, prose(rnd, 2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"source": F.lit(None).cast("string"), "kept": F.lit(3)})
    for row in judge(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == slow_counts(texts[row.doc_id])
        assert row.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert row.kept == (not row.base_failed)
    assert judge(docs.limit(0)).count() == 0


def test_common_lines_go_and_depleted_documents_with_them(spark):
    rnd = random.Random(8)
    menu = prose(rnd, 2)
    rows = [(i, f"{menu}\n{prose(rnd)}", "site") for i in range(40)]  # clean, with a menu
    rows += [(100 + i, f"{menu}\nonly {i}x", "site") for i in range(3)]  # nothing but the menu
    rows += [(200 + i, f"{menu}\n{prose(rnd)}", None) for i in range(5)]  # the menu is rare here
    copy = prose(rnd, 8)
    rows += [(300 + i, copy, "site") for i in range(50)]
    rows += [(400 + i, copy.replace(copy.split()[(i * 7) % 90], f"edit{i}"), "site") for i in range(80)]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, source string").withColumn("removed", F.lit("mine"))
    got = clean(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.count() == len(rows) - 3 + 1
    for doc_id, text, source in rows:
        if source == "site" and doc_id < 100:
            assert texts[doc_id] == text[len(menu) + 1 :]
        elif 100 <= doc_id < 200:
            assert doc_id not in texts
        else:
            assert texts[doc_id] == text


def test_pages_that_are_mostly_template_are_different_documents(spark):
    rnd = random.Random(9)
    template = prose(rnd, 8)
    rows = [(i, f"{template}\n{prose(rnd, 1)}", "site") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Only the first holder of the template's lines stays.
    assert [tuple(r) for r in clean(docs).collect()] == rows[:1]


def test_copies_of_one_page_do_not_protect_a_menu_elsewhere(spark):
    rnd = random.Random(10)
    menu, copy = prose(rnd, 1), prose(rnd)
    rows = [(i, f"{menu}\n{prose(rnd)}", "site") for i in range(30)] + [(100 + i, f"{menu}\n{copy}", "site") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in clean(docs).collect()} == {i: t[len(menu) + 1 :] for i, t, _ in rows}


def test_pages_made_of_shared_lines_alone_go(spark):
    rnd = random.Random(11)
    lines = [prose(rnd, 1) for _ in range(40)]
    rows = [(i, "\n".join(rnd.sample(lines, 6)), "site") for i in range(300)]
    copy = "\n".join(prose(rnd, 1) for _ in range(6))
    rows += [(1000 + i, copy.replace(copy.split()[i % 72], f"edit{i}"), "site") for i in range(90)]  # one page, edited
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in clean(docs).collect()}
    # By brute force: a line stays only with its first holder, and a page needs a quarter of its words.
    first = {}
    for i, text, _ in rows[:300]:
        for line in text.split("\n"):
            assert sum(line in t.split("\n") for _, t, _ in rows[:300]) > 10
            first.setdefault(line, i)
    want = {i: "\n".join(x for x in t.split("\n") if first[x] == i) for i, t, _ in rows[:300]}
    want = {i: t for i, t in want.items() if 4 * len(t.split()) >= 72}
    assert {i: t for i, t in kept.items() if i < 1000} == want
    assert {i: t for i, t in kept.items() if i >= 1000} == {i: t for i, t, _ in rows[300:]}
