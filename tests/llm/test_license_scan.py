import random

from tabsynth.llm.license_scan import Templates, candidate_blocks, identify, scan_licenses
from tabsynth.llm.license_texts import WORDINGS


def test_every_wording_is_told_from_the_others():
    templates = Templates(WORDINGS)
    for name, texts in WORDINGS.items():
        for text in texts:
            for block in (text, text.upper(), "x1 y2\n" + text.replace(" ", "\n  ") + " z"):
                found = identify(block, templates, 8, 0.1)
                assert [f[0] for f in found] == [name], (block, found)
                assert found[0][4] == []


def test_statements_in_documents(spark):
    mit = WORDINGS["MIT"][2]
    rows = [
        (1, "Soup of words.\nReleased under the MIT License.\nmore"),
        (2, "a\n" * 50 + "Licensed under CC BY-NC 4.0.\n" + "b\n" * 5 + "Licensed under the Apache License, Version 2.0."),
        (3, mit.replace("publish", "print").replace(" to ", "\nto ")),
        (4, "You need a driving license and the permission of your parents."),
        (5, None), (6, ""), (None, "Released under the MIT License."),
        (7, "Released under the MIT License.\nLicensed under CC BY 4.0."),
        (1, "Soup of words.\nReleased under the MIT License.\nmore"),
        (8, "Licensed under the Apache License, Version 1.1."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string").repartition(3)
    got = scan_licenses(docs).collect()
    assert sorted(((r.doc_id, r.license) for r in got), key=str) == sorted([(1, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "Apache-2.0"), (3, "MIT"), (None, "MIT"), (7, "MIT"), (7, "CC-BY-4.0")], key=str)
    assert {r.doc_id: r.differences for r in got}[3] == ["-publish", "+print"]
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start : r.start + r.length] == r.statement for r in got)


def test_statements_in_one_long_line():
    templates, rng = Templates(WORDINGS), random.Random(5)
    soup = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(30_000)]  # words made up for this test
    texts = {"MIT": WORDINGS["MIT"][2], "CC0-1.0": WORDINGS["CC0-1.0"][1], "GPL-3.0-only": WORDINGS["GPL-3.0-only"][0]}
    for at in (0, 1, 333, 440, 15_017, 29_990, 30_000):
        for name, text in texts.items():
            line = " ".join([*soup[:at], text, *soup[at:]])
            found = [(f[0], f[4], line[f[1] : f[2]]) for a, b in candidate_blocks(line) for f in identify(line[a:b], templates, 8, 0.1)]
            assert found == [(name, [], text.rstrip(".:"))], (at, name)
    every = " ".join(soup[i * 100] + " " + " ".join(soup[i * 300 : i * 300 + 250]) + " " + t for i, t in enumerate(list(texts.values()) * 9))
    assert [f[0] for f in identify(every, templates, 8, 0.1)] == list(texts) * 9


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
