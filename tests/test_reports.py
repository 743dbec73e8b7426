"""The profile document, exported tables, and amounts extracted from report grids."""

import json

import pytest
from budgetlens.plans import export_jobs


def test_items_are_ordered_and_have_all_keys(spark):
    df = spark.createDataFrame([("b", None, 0.1 + 0.2), ("a", 2, None), (None, None, None)], "k string, n int, x double")
    found = export_jobs.json_items(df).first()
    assert found.n_items == 3
    assert json.loads(found.content) == [{"k": None, "n": None, "x": None}, {"k": "a", "n": 2, "x": None},
                                         {"k": "b", "n": None, "x": 0.3}]


def test_two_runs_give_the_same_profile(spark, small_root):
    one, two = ({r.section: r.content for r in export_jobs.profile_panel_report(spark, small_root).collect()} for _ in "ab")
    assert one == two and len(one) == 8
    for content in one.values():
        items = json.loads(content)
        assert items and all(item.keys() == items[0].keys() for item in items)


def test_exported_tables_can_be_read_back(spark, small_root, tmp_path):
    out = str(tmp_path)
    for row in export_jobs.export_result_tables(spark, small_root, out).collect():
        written = spark.read.parquet(f"{out}/datasets/{row.dataset}")
        text = spark.read.option("header", True).csv(f"{out}/csv/{row.dataset}")
        assert written.count() == text.count() == row.rows > 0
        assert {*written.columns} == {*text.columns}
