"""Profile statistics against brute-force NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetlens.operators import profile as pf


def test_pairwise_complete_pearson(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): (r["r"], r["n_pairs"]) for r in pf.pearson_pairs(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == pytest.approx(0.785714, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "b")][1] == 3
    assert got[("a", "c")][0] is None
    assert got[("a", "a")][0] == pytest.approx(1.0)


def test_histogram_last_bin_closed_and_empty_bins_listed(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = pf.equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 2, 0, 0, 1]
    assert rows[-1]["upper"] == 10.0
    const = pf.equal_width_histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 3).collect()
    assert sorted((r["bin"], r["n"]) for r in const) == [(1, 2), (2, 0), (3, 0)]


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    data = {g: rng.normal(size=40).tolist() + [8.0] for g in ("a", "b")}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: r for r in pf.box_stats(df, "g").collect()}
    for g, vs in data.items():
        v = np.array(vs)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r["q1"] == pytest.approx(q1) and r["median"] == pytest.approx(med)
        assert r["whisker_lo"] == pytest.approx(v[v >= lo].min())
        assert r["whisker_hi"] == pytest.approx(v[v <= hi].max())
        assert r["n_outliers"] == int(((v < lo) | (v > hi)).sum())


def test_describe_matches_pandas(spark):
    vals = [1.0, 2.0, 3.0, 4.0, None]
    df = spark.createDataFrame([("x", v) for v in vals], "variable string, value double")
    r = pf.describe(df).first()
    assert r["median"] == pytest.approx(2.5) and r["q25"] == pytest.approx(1.75)
    assert r["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert r["missing_pct"] == pytest.approx(20.0)
    assert r["cv"] == pytest.approx(100 * np.std([1, 2, 3, 4], ddof=1) / 2.5)
