import random

import corpus_pipeline
from aula.llm.storage import scratch_dir


def test_stages_keep_clean_documents_and_columns(spark):
    rnd = random.Random(21)
    prose = lambda n=60: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    shared, copy = prose(20), prose(300)
    rows = [(i, f"{prose()}\n{shared}\n{prose()}", "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(50 + i, copy + f" end{i}" * (i % 2), "en", "s0", 1) for i in range(6)]
    rows += [(80, "too short", "en", "s0", 1), (81, None, None, None, None), (None, prose(), None, None, None), (90, prose(), "en", "s1", 1), (90, prose(), "en", "s1", 1), rows[0]]
    folder = scratch_dir(spark, "corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != "tokens":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(seen["quality_rules"]) == {*range(30), *range(50, 56), None, 90}
    assert set(seen["near_duplicates"]) == {*range(30), 50, None, 90}
    passages = seen["repeated_passages"]
    assert shared in passages[0].text and shared not in passages[1].text and passages[1].n_chars == len(passages[1].text)
    assert set(seen["source_mix"]) <= set(passages)
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_stages_keep_further_columns_of_any_name(spark):
    rnd = random.Random(22)
    prose = lambda n=60: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    names = "row_key row_order kept n_bytes n_removed n_spans spans removed __removed __row __key times size slot doc source_size fp range at further_columns row host".split()
    # Made-up texts with a genuine replacement character, and a cut inside an accented letter.
    passage = "é" * 40
    texts = [f"{prose()}\n� {passage}{'éà'[i]} �" for i in range(2)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, "s", 1, *names) for i, t in enumerate(texts)], schema)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert all(tuple(r[n] for n in names) == tuple(names) for r in docs.collect()) and docs.count() > 0, name
        empty = stage(spark, docs.limit(0), "")
        assert empty.columns == docs.columns and empty.count() == 0
        if name == "repeated_passages":
            assert docs.filter("doc_id = 1").first().text == texts[1].split("\n")[0] + " �"
