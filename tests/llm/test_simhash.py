import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aula.llm.simhash import fingerprint, near_links, simhash_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()
    words = [w for w in words.replace(b"\t", b" ").replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)


def slow_components(rows, bits=4):
    label = {i: i for i in range(len(rows))}
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= bits and label[j] > label[i]:
                    label[j], changed = label[i], True
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[label[i]] = min(doc_id, smallest.get(label[i], doc_id))
    return [smallest.get(label[i]) for i in range(len(rows))]


def test_fingerprint_equals_plain_count():
    texts = ["", " \n\t", "One", "Éa TWO three", "a b c d", "a b c d e", "Ünï " * 50, " ".join(map(str, range(40000)))]
    assert [fingerprint(t.encode()) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_components_equal_brute_force(spark):
    # Made-up texts: chains of small edits, exact copies, short, empty and null ones.
    rnd = random.Random(3)
    base = [f"w{rnd.randrange(10**6)}" for _ in range(400)]
    rows = [(9, None), (4, ""), (None, "alone and without an id"), (12, "same"), (12, "same"), (None, "same")]
    for k in range(120):
        base[rnd.randrange(400)] = f"edit{k}"
        rows.append((200 - k, " ".join(base)))
    rows += [(1000 + k, " ".join(f"x{rnd.randrange(10**6)}" for _ in range(30))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"fp": F.lit(1), "component": F.lit("x"), "cell": F.lit(2)})
    fps = [(i, slow_fingerprint(t)) for i, t in rows]
    want = sorted((str(i), f"{fp:016x}", str(c)) for (i, fp), c in zip(fps, slow_components(fps), strict=True))
    assert sorted((str(a), b, str(c)) for a, b, c, _ in simhash_components(docs).collect()) == want
    assert simhash_components(docs.limit(0)).count() == 0


def test_hot_cells_cut_into_blocks_lose_no_link(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(64)
    near = {centre}
    while len(near) < 300:
        near.add(centre ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randrange(1, 5))}))
    fps = np.array(sorted(near), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(x,) for x in fps], "fp long")
    for block_rows in (40, 10**6):
        links = near_links(frame, 4, block_rows).collect()
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
        label = {x: x for x in fps}

        def root(x, label=label):
            while label[x] != x:
                x = label[x]
            return x

        for a, b in links:
            label[root(a)] = root(b)
        assert len({root(x) for x in fps}) == 1
