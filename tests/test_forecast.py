"""Forecasts use earlier years only, and learn what is there to learn."""

import random

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import panel as pn
from budgetlens.operators.forecast import regime_forecast

SCHEMA = ("country_code string, function string, year int, budget_recurrent double, exec_recurrent double, "
          "budget_capital double, exec_capital double, " + ", ".join(f"{i} double" for i in pn.INDICATORS))


@pytest.fixture(scope="module")
def panel(spark):
    """Functions named U, N and O mostly spend 60, 95 and 130 percent of their plan."""
    pick, rows = random.Random(4), []
    for country in ("AAA", "BBB", "CCC"):
        for i in range(12):
            usual = {"U": 0.6, "N": 0.95, "O": 1.3}
            for year in range(1996, 2024):
                kind = "UNO"[i % 3] if pick.random() < 0.85 else pick.choice("UNO")
                gap = pick.random() < 0.1
                rows.append((country, f"{'UNO'[i % 3]}{i}", year, None if gap else 100.0, 100 * usual[kind], 0.0, None,
                             *[pick.random() for _ in pn.INDICATORS]))
    rows += [("DDD", "new", y, *[None] * (4 + len(pn.INDICATORS))) for y in range(1996, 2024)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_usual_regimes_are_foreseen(panel):
    found = regime_forecast(panel, 2024).collect()
    assert len(found) == 37 and {r.year for r in found} == {2024}
    named = {"U": "under", "N": "normal", "O": "over"}
    assert sum(r.regime == named[r.function[0]] for r in found if r.function != "new") >= 33
    for r in found:
        assert r.p_under + r.p_normal + r.p_over == pytest.approx(1) and min(r[3:6]) >= 0
    # Calibrated: what is foreseen with about 0.9 was true in about 0.9 of the cases.
    sure = [max(r[3:6]) for r in found if r.function != "new"]
    assert 0.8 < sum(sure) / len(sure) < 0.97
    ranked = sorted(found, key=lambda r: r.risk_rank)
    assert [r.risk_rank for r in ranked] == list(range(1, 38))
    assert ranked == sorted(found, key=lambda r: (-r.p_under, r.country_code, r.function))


def test_later_years_change_nothing(panel):
    later = F.col("year") >= 2015
    changed = panel.withColumns({c: F.when(later, F.lit(7.0)).otherwise(F.col(c))
                                 for c in ("budget_recurrent", "exec_recurrent", *pn.INDICATORS)})
    before, after = ({tuple(r) for r in regime_forecast(df, 2015).collect()} for df in (panel, changed))
    assert before == after


def test_nothing_known(spark, panel):
    found = regime_forecast(panel.filter("country_code = 'DDD'"), 2024).collect()
    assert [tuple(r) for r in found] == [("DDD", "new", 2024, 1 / 3, 1 / 3, 1 / 3, "under", 1)]
    assert regime_forecast(panel.limit(0), 2024).count() == 0
