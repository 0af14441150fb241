import random

from tabsynth.session import scratch_path

import corpus_pipeline


def test_stages_on_made_up_documents(spark):
    rng = random.Random(9)  # invented English-like and French-like soup
    english, french = "the and of with that this from have were".split(), "le la une des avec pour dans était déjà".split()
    soup = lambda words, n: " ".join(rng.choice(words) + ("s" if rng.random() < 0.2 else "") for _ in range(n))
    text = lambda words: "\n".join(soup(words, 12) for _ in range(12))
    docs = [(i, text(french if i % 2 else english), "fr" if i % 2 else "en") for i in range(40)]
    item = soup(english, 25)
    line = " ".join(f"w{i}" for i in range(80))
    docs += [(100, "12 34 !!", "en"), (101, None, None), (102, f"{soup(english, 40)} {item} {soup(english, 40)}", "en"), (103, docs[4][1], None), (104, f"{soup(english, 60)} {line}", None)]
    docs += [(105, docs[-1][1] + " and", "en"), docs[6]]
    folder = scratch_path(spark, "made-up")
    rows = spark.createDataFrame([(i, t, lang, "src", len(t or "")) for i, t, lang in docs], "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, left = rows, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == rows.columns
        found = kept.collect()
        left[name] = {r.doc_id: r for r in found}
        assert len(found) - len(left[name]) == (name in ("language", "repeated lines"))
    ids = {i for i, *_ in docs}
    assert set(left["language"]) == ids - {100, 101}
    assert left["language"][104].lang == "en"
    assert len(left["repeated lines"].get(103, [""] * 2)[1]) < len(docs[4][1]) / 2
    assert set(left["similar documents"]) == set(left["repeated lines"]) - {105}
    assert set(left["benchmark leaks"]) == set(left["similar documents"]) - {102}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(left["benchmark leaks"])


def test_texts_stay_where_no_document_has_a_label(spark):
    rows = [(1, "some words", None), (2, "12 34 !!", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == [rows[0], rows[3]]
