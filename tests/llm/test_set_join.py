import random
import re

from tabsynth.llm.set_join import join_similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    smallest = {k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None) for k in set(label)}
    return sorted(((rows[i][0], rows[i][1], len(sets[i]), smallest[label[i]]) for i in range(len(rows))), key=str)


def made_up_rows(n, seed):
    """Invented texts: edited copies of a few bases, a shared passage, and odd rows."""
    rng = random.Random(seed)
    soup = lambda k: [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(k)]
    bases, passage = [soup(k) for k in (5, 20, 60, 60, 150)], soup(40)
    rows = []
    for i in range(n):
        words = list(rng.choice(bases)) if i % 3 else soup(30) + passage
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = soup(rng.randrange(2)) or ["Z"]
        rows.append((n - i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one"), (906, rows[0][1]), (906, rows[0][1]), (3, "x y z"), (None, None)]
    return rows


def test_same_as_all_pairs(spark):
    for n, block_rows, most in ((160, 512, 1000), (260, 8, 0)):
        rows = made_up_rows(n, n)
        docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, key int, row string, size int").repartition(4)
        got = join_similar_documents(docs, block_rows=block_rows, broadcast_ids=most)
        assert got.columns == ["doc_id", "text", "key", "row", "size", "n_shingles", "component_id"]
        assert sorted(((r.doc_id, r.text, r.n_shingles, r.component_id) for r in got.collect()), key=str) == brute(rows)


def test_empty_table(spark):
    assert join_similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
