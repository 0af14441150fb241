import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabsynth.llm.language_id import ByteTagger, _gradients, document_scores, fit_language_model, identify_languages


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger(["a", "b"], *(rng.normal(size=s) for s in ((2, 9, 256), (2, 9, 3), (2, 7))))
    strands, target = rng.integers(97, 100, (6, 4)), np.array([0, 1, 1, 0])
    # In single precision, as the network runs, a step of 1e-2 keeps rounding small.
    grads, _ = _gradients(model, strands, target)
    for weight, grad in zip((model.inputs, model.recurrent, model.output), grads):
        for at in np.argwhere(np.abs(grad) > 1e-3)[:20]:
            at = tuple(at)
            losses = []
            for step in (1e-2, -2e-2):
                weight[at] += step
                losses.append(_gradients(model, strands, target)[1])
            weight[at] += 1e-2
            assert abs((losses[0] - losses[1]) / 2e-2 - grad[at]) < 1e-3


def test_held_out_accuracy_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    told = identify_languages(docs.where(held_out), model)
    right, n = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97

    odd = [None, "", " \n", "123 !?", "the", "\N{GREEK SMALL LETTER ALPHA}", "the and of with " * 5000]
    rows = identify_languages(spark.createDataFrame([(i, t, "q") for i, t in enumerate(odd)], "row long, text string, score string"), model, score_name="sure").orderBy("row").collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 3
    assert all(0 <= r.sure <= 1 for r in rows) and rows[0].sure == 0
    assert all(r.score == "q" for r in rows)
    # Strands of a long text are read side by side, to the same end as one text at a time.
    pair = document_scores(model, pa.array([odd[-1], odd[4]]))
    assert np.allclose(pair[0], document_scores(model, pa.array([odd[-1]]))[0], atol=1e-5)


def test_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(none)
    assert model is None
    assert identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"
