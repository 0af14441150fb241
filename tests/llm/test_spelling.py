import random
import re
from collections import Counter

import pytest

from tabsynth.llm import spelling
from tabsynth.llm.spelling import group_spellings


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, by trying all places."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(texts, shortest=7, min_count=2, ratio=10):
    fold = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= min_count}
    rows, forms = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        rows[w] = (n, len(near), counts[forms[w]] if forms[w] else None)
    out = set()
    for w, (n, k, m) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, k, m))
    return out


def misspelled(seed: int) -> list[str | None]:
    """Texts made up for this test: few letters, so many words are one edit apart, and some are much more frequent."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 9))) for _ in range(40)]
    words = []
    for i, stem in enumerate(stems):
        words += [stem] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(30):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "ba", "B"]) + stem[at + 1 :]] * rng.choice([1, 2])
    words += ["chained"] * 2 + ["chainedd"] * 20 + ["chaineddd"] * 200
    rng.shuffle(words)
    return [None, "", " . 12 ", "É" * 5000, "É" * 5000 + " " + "É" * 4999, "É" * 4999] + [rng.choice([" ", ", ", "1"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]


@pytest.mark.parametrize("block_words", [512, 16])
def test_equals_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block_words)  # small blocks put words with the same half in several tiles
    texts = misspelled(block_words)
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = [tuple(r) for r in group_spellings(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(texts)
    assert ("chained", "chainedd", "chaineddd", 2, 1, 20) in got


def test_ties_go_to_the_first_by_code_point(spark):
    docs = spark.createDataFrame([("stationx " * 2 + "stationy " * 20 + "stationé " * 20,)], "text string")
    rows = {r.word: r for r in group_spellings(docs).collect()}
    assert rows["stationx"].form == rows["stationx"].root == "stationy" and rows["stationy"].form is None
    assert rows["stationx"].n_near == 2 and rows["stationx"].form_n == 20


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).isEmpty()
