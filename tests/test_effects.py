"""Cluster folds, effects that vary by row, windows without data, and placebo calendars."""

import random

import numpy as np
import pytest
from budgetlens.operators.placebo import placebo_effects


def test_placebo_calendars_against_demeaning_every_row(spark):
    pick = random.Random(8)
    rows = [(c, y, pick.gauss(90, 20)) for c in "ABC" for y in range(1996, 2024) for _ in range(pick.randrange(4))]
    events = [(c, y, "election") for c in "ABC" for y in pick.sample(range(1996, 2024), 5)] + [
        ("A", 1990, "election"), ("B", 2000, "referendum"), ("D", 2001, "election")]
    found = placebo_effects(spark.createDataFrame(rows, "country_code string, year int, y double"),
                            spark.createDataFrame(events, "country_code string, year int, event string"), "y").collect()
    held = {(c, y) for c, y, kind in events if kind == "election"}
    thetas = {}
    for shift in range(28):
        ty = tt = 0.0
        for c in "ABC":
            ys = np.array([v for k, _, v in rows if k == c])
            ts = np.array([float((c, (y + shift - 1996) % 28 + 1996) in held) for k, y, _ in rows if k == c])
            ty, tt = ty + ((ts - ts.mean()) * (ys - ys.mean())).sum(), tt + ((ts - ts.mean()) ** 2).sum()
        thetas[shift] = ty / tt
    assert {r.shift: r.theta for r in found} == pytest.approx(thetas)
    share = sum(abs(v) >= abs(thetas[0]) - 1e-9 for v in thetas.values()) / 28
    assert [r.p_placebo for r in found] == pytest.approx([share] * 28)


def test_no_election_has_no_effect(spark):
    rows = spark.createDataFrame([("A", 2000, 1.0)], "country_code string, year int, y double")
    events = spark.createDataFrame([], "country_code string, year int, event string")
    assert {tuple(r)[1:] for r in placebo_effects(rows, events, "y").collect()} == {(None, 0, None)}
