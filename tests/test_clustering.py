import numpy as np

from tabsynth.operators import fidelity


def test_missing_numbers_are_a_value_of_their_own(spark):
    shape = "member string, amount double, kind string"
    real = spark.createDataFrame([("r", float(i % 2), "a") if i < 10 else ("r", None, "a") for i in range(20)], shape).drop("member")
    synth = spark.createDataFrame([("m", float(i % 2), "a") for i in range(20)], shape)
    report = fidelity.quality_report(real, synth, ["amount"], ["kind"]).first()
    assert abs(report.pair_trends - 0.5) < 1e-9
