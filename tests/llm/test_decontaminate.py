import random
import re

from tabsynth.llm.decontaminate import find_leaks


def shingles(text, width=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set()


def brute(docs, items):
    out = {}
    for i, t in docs:
        for j, u in items:
            width = min(5, len([w for w in re.split(r"[\W_]+", (u or "").lower()) if w]))  # shorter items count as one shingle
            want = shingles(u, width)
            share = len(want & shingles(t, width))
            if i is not None and j is not None and want and share >= 0.8 * len(want):
                out[i, j] = max(out.get((i, j), (0, 0)), (share / len(want), share))
    return {(i, j, share) for (i, j), (_, share) in out.items()}


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(4)  # invented words
    soup = lambda n: " ".join(f"{rng.choice('abcdefg')}{rng.randrange(30)}" for _ in range(n))
    items = [(i, soup(rng.choice([2, 3, 5, 6, 9, 20, 60]))) for i in range(40)] + [(90, None), (91, ""), (None, "a b c d e f"), (92, "Été, DÉJÀ vu: deux fois!")]
    docs = []
    for i in range(90):
        leak = rng.choice(items)[1] or ""
        words = leak.split()
        for _ in range(rng.randrange(3)):
            if words:
                words[rng.randrange(len(words))] = "edited"
        docs.append((i, f"{soup(rng.randrange(200))}. {' '.join(words).upper()}\n{soup(30)}"))
    docs += [(100, None), (101, ""), (None, items[4][1]), (102, "été déjà vu deux fois"), (3, items[5][1]), docs[5]]
    d = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item_id int, hash string").repartition(3)
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    want = brute(docs, items)
    assert len(want) > 30
    for most in (500_000, 0):
        assert {(r.doc_id, r.item_id, r.n_shared) for r in find_leaks(d, b, broadcast_hashes=most).collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(none, some).count() == 0
    assert find_leaks(some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0
