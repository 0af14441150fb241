import random
import re

from pyspark.sql import Row

from tabsynth.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, width):
    """Windows compared word by word."""
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    smallest = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            if i is not None:
                key = tuple(w[k : k + width])
                smallest[key] = min(smallest.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if i is not None and smallest[tuple(w[k : k + width])] < i:
                gone.update(range(k, k + width))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Invented word soup with shared passages, repeats within a text and odd rows."""
    rng = random.Random(5)
    soup = lambda n: " ".join(rng.choice("ab cd éf g hi jk lm no p qr".split()) + rng.choice("0123456789") for _ in range(n))
    shared = [soup(12), soup(8), soup(30)]
    rows = []
    for i in range(60):
        parts = [soup(rng.randrange(0, 15)) for _ in range(3)]
        rows.append((rng.randrange(40) if i % 9 == 0 else i + 100, "\n".join([parts[0], rng.choice(shared), parts[1], rng.choice(shared) + " " + rng.choice(shared), parts[2]])))
    rows += [(7, None), (8, ""), (9, " \t\n"), (None, shared[2]), (500, "one"), (501, shared[2] * 40), (-3, shared[0]), (502, rows[0][1]), (503, "x y " * 30), (504, "x y " * 30), (503, "x y " * 30)]
    return rows


def test_same_as_comparing_every_window(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([Row(doc_id=i, text=t, tag="extra", part=1) for i, t in rows], "doc_id long, text string, tag string, part int").repartition(5)
    for size in (4_000_000, 50):
        got = remove_repeated_passages(docs, width=8, windows_per_task=size, bytes_per_task=size * 4).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == brute(rows, 8)
        assert all(sum(s.length for s in r.removed) == r.n_removed for r in got)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_in_even_steps_and_null_ids_share_no_part(spark):
    from tabsynth.llm import substring_dedup

    assert [substring_dedup._prime(n) for n in (1, 2, 4, 1000, 1009)] == [1, 2, 5, 1009, 1009]
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(300).selectExpr("if(id < 100, null, id * 1000) as doc_id", f"concat('own', id, ' {text}') as text")
    got = remove_repeated_passages(docs, bytes_per_task=4000).groupBy("n_removed").count().collect()
    assert {r.n_removed: r["count"] for r in got} == {0: 101, 60: 199}
