"""Rates in percent, totals in dollars and the area under the curve on hand-worked rows."""

import pytest

from budgetlens.operators import panel


def test_only_columns_of_ratios_are_rescaled(spark):
    rows = [("A", "f", 2000, 0.5, 80.0, None), ("A", "f", 2001, 3.5, None, None)]
    df = spark.createDataFrame(rows, "country_code string, function string, year int, x double, y double, z double")
    found = {(r.year, r.variable): (r.always_pct, r.auto_pct, r.auto_rescaled)
             for r in panel.rescale_percent(df, ["x", "y", "z"]).collect()}
    assert found == {
        (2000, "x"): (50.0, 50.0, True), (2001, "x"): (350.0, 350.0, True),
        (2000, "y"): (8000.0, 80.0, False), (2001, "y"): (None, None, False),
        (2000, "z"): (None, None, False), (2001, "z"): (None, None, False)}


def test_totals_in_million_dollars(spark):
    totals = spark.createDataFrame(
        [("A", 2000, 4000.0, 2000.0, None, 0.0), ("B", 2000, 3.0, 1.0, 1.0, 1.0), ("C", 2000, 9.0, 9.0, 9.0, 9.0)],
        "country_code string, year int, " + ", ".join(f"{m} double" for m in panel.MEASURES))
    countries = spark.createDataFrame([("A", "Aland", "Thousands"), ("B", "Bland", "Billions"), ("C", "Cland", "Millions")],
                                      "country_code string, country_name string, amount_scale string")
    rates = spark.createDataFrame([("A", 2000, 2.0), ("B", 2000, 100.0), ("C", 2000, 0.0)],
                                  "country_code string, year int, exchange_rate_lcu_usd double")
    found = {r.country_code: tuple(r)[3:] for r in panel.in_million_usd(totals, countries, rates).collect()}
    assert found == {"A": (2.0, 1.0, None, 0.0, 2), "B": (30.0, 10.0, 10.0, 10.0, 1), "C": (None, None, None, None, 3)}
