"""Numbering, publishing several tables together, rule audits and printed totals, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import ingest, publish, taxonomy
from budgetlens.plans import publish_jobs
from budgetlens.sources import versions


def test_rows_are_numbered_across_partitions(spark):
    rows = [(i * 7919 % 1000 // 3, chr(97 + i % 3)) for i in range(3000)] + [(None, "z"), (None, "z")]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = publish.number_rows(df, ["a", "b"]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    found.sort(key=lambda r: r.position)
    assert [r.position for r in found] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    assert len({r.part for r in found}) > 1
    assert publish.number_rows(df.limit(0), ["a"]).count() == 0


def test_filled_gaps_can_be_told_from_zeros(spark):
    rated = spark.createDataFrame(
        [("AAA", "X", 2001, 2.0, None, 0.0, 0.12344444, 0.5, None), ("ZZZ", "É", 2000, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
         ("ZZZ", "Z", 2001, None, None, None, None, None, None)],
        "country_code string, function string, year int, budget_recurrent double, exec_recurrent double, "
        "budget_capital double, exec_capital double, rate_recurrent double, rate_capital double")
    countries = spark.createDataFrame([("AAA", "Aland", "Billions")], "country_code string, country_name string, amount_scale string")
    found = [tuple(r) for r in publish.readable_panel(rated, countries).orderBy("position").collect()]
    assert found == [
        (1, "Aland", "AAA", "X", 2001, 2000.0, 0.0, 0.0, 123.4444, 50.0, 0.0, 2),
        (2, "ZZZ", "ZZZ", "Z", 2001, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 6),
        (3, "ZZZ", "ZZZ", "É", 2000, 0.0, 0.0, 0.0, 0.0, 100.0, 100.0, 4)]


def test_a_job_that_stops_between_two_tables_changes_neither(spark, tmp_path):
    base = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, base, "a")
    one, two = spark.range(1), spark.range(2)
    versions.publish(spark, base, {"a": one, "b": one})
    broken = two.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish(spark, base, {"a": two, "b": broken})
    assert [versions.read_published(spark, base, name).count() for name in "ab"] == [1, 1]
    versions.publish(spark, base, {"a": two, "b": two})
    assert [versions.read_published(spark, base, name).count() for name in "ab"] == [2, 2]


def test_series_come_wide_long_and_by_vintage(spark, small_root, tmp_path):
    out = str(tmp_path)
    wide = publish_jobs.publish_budget_series(spark, small_root, out)
    long = versions.read_published(spark, out, "long")
    assert long.count() == 28 * wide.count()
    again = long.where("year = 2014").join(wide, ["admin_code", "canonical_label"])
    assert again.where(~F.col("amount").eqNullSafe(F.col("2014"))).count() == 0
    merged = {(r.admin_code, r.canonical_label, r.year): r.amount for r in
              publish_jobs.cons.merge_two_vintages(*(lambda p: (p.ministry_lines, p.canonical, p.tables.report_files))(
                  publish_jobs.Pipeline(spark, small_root)), older=2005, newer=2014).where("in_new").collect()}
    newer = versions.read_published(spark, out, "vintage_2014")
    assert newer.columns[3:] == [str(y) for y in range(2005, 2015)]
    stated = [(r, y) for r in newer.collect() for y in range(2005, 2015) if r[str(y)] is not None]
    assert stated and all(merged[r.admin_code, r.canonical_label, y] == pytest.approx(r[str(y)]) for r, y in stated)


def test_rules_that_never_decide(spark):
    canonical = spark.createDataFrame(
        [("MIN SANTE", "SANTE"), ("SANTE PUBLIQUE", "SANTE"), ("PECHE", "PECHE"), ("DIVERS", "DIVERS")],
        "label_norm string, canonical_label string")
    rules = spark.createDataFrame(
        [("alias", 1, "SANTE", "SANTE"), ("alias", 2, "^MIN SANTE", "SANTE"), ("alias", 3, "ARMEE", "DEFENSE"),
         ("function_v2", 5, "SANTE", "HEALTH"), ("override", 1, "SANTE", "HEALTH"), ("override", 2, "PECHE|SANTE", "FISH"),
         ("function_v1", 1, "E$", "X")],
        "rule_set string, priority int, pattern string, label string")
    found = {(r.rule_set, r.priority): (r.n_matched, r.n_decided, r.status) for r in taxonomy.audit_rules(canonical, rules).collect()}
    assert found == {
        ("alias", 1): (2, 2, "active"), ("alias", 2): (1, 0, "shadowed"), ("alias", 3): (0, 0, "unmatched"),
        ("function_v2", 5): (1, 1, "active"), ("override", 1): (2, 0, "shadowed"), ("override", 2): (3, 1, "active"),
        ("function_v1", 1): (2, 2, "active")}


def test_the_lowest_total_of_a_sheet_counts(spark):
    rows = [(1, "r", 1, "Santé", 2001, "m", "30"), (2, "r", 2, "Pêche", 2001, "m", "20"), (2, "r", 2, "Pêche", 2001, "m", "20"),
            (3, "r", 3, "Total", 2001, "m", "40"), (4, "r", 9, "  total   général.", 2001, "m", "100"),
            (5, "r", 10, "Sous-total", 2001, "m", "7"), (6, "r", 3, "TOTAL", 2002, "m", "0"), (7, "r", 1, "Santé", 2002, "m", "5"),
            (8, "r", 1, "Santé", 2003, "m", None)]
    lines = spark.createDataFrame(rows, "line_id long, report_id string, sheet_row int, ministry_label string, year int, "
                                        "measure string, amount_text string")
    found = {r.year: tuple(r)[3:] for r in ingest.reconcile_totals(ingest.ingest_lines(lines, lines.columns)).collect()}
    assert found == {2001: (100.0, 50.0, 2, 50.0), 2002: (0.0, 5.0, 1, None), 2003: (None, None, 0, None)}
