"""Newest non-null amount per key across report vintages."""

import datetime as dt

from budgetlens.operators import consolidate as cons

LINE_SCHEMA = ("report_id string, admin_code string, country_code string, label_norm string, "
               "year int, measure string, amount double")
REPORT_SCHEMA = "report_id string, admin_code string, vintage int, release int, received_at timestamp_ntz"


def _reports(spark):
    d = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        ("R05", "A", 2005, 1, d), ("R14", "A", 2014, 1, d), ("R14b", "A", 2014, 2, d),
        ("R23", "A", 2023, 1, d),
    ], REPORT_SCHEMA)


def _canonical(spark):
    return spark.createDataFrame([("SANTE", "SANTE"), ("MIN SANTE", "SANTE"), ("PLAN", "PLAN")],
                                 "label_norm string, canonical_label string")


def test_newest_non_null_wins_and_repeated_labels_sum(spark):
    rows = [
        ("R05", "A", "X", "SANTE", 2005, "budget_recurrent", 10.0),
        ("R14", "A", "X", "SANTE", 2005, "budget_recurrent", 12.0),
        ("R14", "A", "X", "MIN SANTE", 2005, "budget_recurrent", 1.0),
        ("R14b", "A", "X", "SANTE", 2005, "budget_recurrent", None),
        ("R05", "A", "X", "PLAN", 2005, "budget_recurrent", None),
        ("R14", "A", "X", "PLAN", 2005, "budget_recurrent", None),
        ("R14", "A", "X", "PLAN", 2014, "exec_recurrent", 0.0),
        ("R23", "A", "X", "PLAN", 2014, "exec_recurrent", None),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {(r["canonical_label"], r["year"], r["measure"]): (r["amount"], r["source_report_id"], r["n_reports"])
           for r in cons.consolidate(lines, _canonical(spark), _reports(spark)).collect()}
    assert got[("SANTE", 2005, "budget_recurrent")] == (13.0, "R14", 3)
    assert got[("PLAN", 2005, "budget_recurrent")] == (None, "R14", 2)
    assert got[("PLAN", 2014, "exec_recurrent")] == (0.0, "R14", 2)


def test_merge_two_vintages_prefers_newer_even_zero(spark):
    rows = [
        ("R05", "A", "X", "SANTE", 2005, "budget_recurrent", 10.0),
        ("R14", "A", "X", "SANTE", 2005, "budget_recurrent", 0.0),
        ("R05", "A", "X", "PLAN", 2005, "budget_recurrent", 7.0),
        ("R14", "A", "X", "PLAN", 2005, "budget_recurrent", None),
        ("R14", "A", "X", "PLAN", 2010, "budget_recurrent", 3.0),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {(r["canonical_label"], r["year"]): (r["amount"], r["in_old"], r["in_new"])
           for r in cons.merge_two_vintages(lines, _canonical(spark), _reports(spark)).collect()}
    assert got == {("SANTE", 2005): (0.0, True, True), ("PLAN", 2005): (7.0, True, True),
                   ("PLAN", 2010): (3.0, False, True)}
