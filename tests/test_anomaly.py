"""Isolation forest ranks planted outliers above ordinary rows."""

import numpy as np

from budgetlens.operators import anomaly as an


def test_planted_outliers_score_highest(spark):
    # Made-up rows for the test: a Gaussian cloud plus five far points.
    rng = np.random.default_rng(11)
    rows = [(f"k{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(600, 2)))]
    rows += [(f"out{i}", 8.0 + i, -8.0 - i) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, a double, b double")
    nodes, psi = an.grow_forest(df, ["a", "b"], ["key"], n_trees=50, sample_size=128, seed=1)
    scores = an.score(df, ["a", "b"], nodes, psi, ["key"]).orderBy("score", ascending=False).limit(5)
    assert {r["key"] for r in scores.collect()} == {f"out{i}" for i in range(5)}
