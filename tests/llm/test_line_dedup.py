import random
import re

from tabsynth.llm import line_dedup
from tabsynth.llm.line_dedup import remove_repeated_lines
from tabsynth.llm.stored import stored


def brute(rows):
    """Every two neighbouring lines compared in one loop over the corpus."""
    first, out = {}, {}
    for i, t in sorted(set(rows), key=lambda x: (x[0] is not None, x[0] or 0)):
        out[i, t] = t
        if i is None or not t:
            continue
        lines = [m.span() for m in re.finditer(r"[^\n]+", t)]
        gone = set()
        for k, ((a, _), (_, b)) in enumerate(zip(lines, lines[1:])):
            seen = first.setdefault(t[a:b], (i, k))
            if seen != (i, k):
                gone |= {k + 1} if seen == (i, k - 1) else {k, k + 1}
        ends = [a for a, _ in lines[1:]] + [lines[-1][1]] if lines else []
        if gone:
            out[i, t] = t[: lines[0][0]] + "".join(t[a:b] for k, ((a, _), b) in enumerate(zip(lines, ends)) if k not in gone) + t[lines[-1][1] :]
    return out


def test_same_as_one_loop_over_the_corpus(spark):
    rng = random.Random(3)  # invented lines
    line = lambda: " ".join(rng.choice(["ä", "bc", "d", "ef", "g"]) for _ in range(6))
    shared = ["\n".join(line() for _ in range(12)) for _ in range(4)]
    rows = [(i, "\n".join([line(), line(), rng.choice(shared), "", line(), rng.choice(shared) + "\n\n"])) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (93, "one line"), (None, shared[0]), (94, shared[1]), (95, "same\n" * 50), (96, "\n\n" + rows[3][1])]
    rows.append(rows[7])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, tag int, row string").repartition(4)
    want = brute(rows)
    got = remove_repeated_lines(docs, count_col="gone")
    assert got.columns == ["doc_id", "text", "tag", "row", "gone"]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(((i, want[i, t]) for i, t in rows), key=str)
    assert sum(want[i, t] != t for i, t in rows) > 30
    assert want[95, "same\n" * 50] == "same\nsame\n\n"


def test_chunks_hold_long_runs_and_pairs_the_rest(spark, monkeypatch):
    run = "\n".join(f"shared {i * i}" for i in range(200))
    docs = spark.createDataFrame([(i, f"own {i}\n{run}\nend {i}") for i in range(20)], "doc_id long, text string")
    places = []
    keep = lambda df, name: places.append((name, df.count())) or stored(df, name)
    monkeypatch.setattr(line_dedup, "stored", keep)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {i: f"own {i}\n{run}\nend {i}" if i == 0 else f"own {i}\nend {i}" for i in range(20)}
    # Most of the 199 shared pairs are never looked up one by one: their chunks are.
    assert dict(places)["repeated-lines"] < 150


def test_two_lines_go_wherever_they_stand(spark):
    own = lambda i, part: "\n".join(f"{part} {i} {k}" for k in range(5))
    rows = [(i, f"{own(i, 'before')}\nshared one\nshared two\n{own(i, 'after')}") for i in range(30)]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), count_col="gone").collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].gone == 2 and got[i].text == f"{own(i, 'before')}\n{own(i, 'after')}" for i in range(1, 30))


def test_inserted_text_hides_no_repeated_line(spark):
    body = "\n".join(f"line {i * i}" for i in range(60))
    docs = spark.createDataFrame([(1, body), (2, "new\n" + body)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: body, 2: "new\n"}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
