"""Incremental and streaming refreshes end equal to the one-shot jobs."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from budgetlens.plans import panel_jobs
from budgetlens.streaming import revisions
from compare import assert_same_rows
from budgetlens.plans import panel_sql


def test_incremental_with_stops_equals_full_panel(spark, small_root):
    base = tempfile.mkdtemp(prefix="incr-")
    revisions.refresh_incremental(spark, small_root, base, n_batches=4, stop_after=1)
    revisions.refresh_incremental(spark, small_root, base, n_batches=2, stop_after=1)
    final = revisions.refresh_incremental(spark, small_root, base, n_batches=3)
    again = revisions.refresh_incremental(spark, small_root, base, n_batches=3)
    assert_same_rows(final, small_root, panel_sql.BUILD_BUDGET_PANEL)
    assert_same_rows(again, small_root, panel_sql.BUILD_BUDGET_PANEL)


def test_stream_equals_consolidated_and_restarts(spark, small_root):
    base = tempfile.mkdtemp(prefix="stream-")
    first = revisions.stream_revisions(spark, small_root, base)
    assert_same_rows(first, small_root, panel_sql.CONSOLIDATE_VINTAGES)
    second = revisions.stream_revisions(spark, small_root, base)
    assert_same_rows(second, small_root, panel_sql.CONSOLIDATE_VINTAGES)
    assert panel_jobs is not None


def split_root(spark, root, parts):
    """The tables of ``root``, with the lines in a folder of several files."""
    copy = tempfile.mkdtemp(prefix="split-")
    for name in os.listdir(root):
        if name != "execution_lines.parquet":
            os.symlink(os.path.join(root, name), os.path.join(copy, name))
    lines = spark.read.parquet(os.path.join(root, "execution_lines.parquet"))
    lines.repartition(parts).write.parquet(os.path.join(copy, "execution_lines.parquet"))
    return copy


def test_stream_reads_a_folder_of_files(spark, small_root):
    found = revisions.stream_revisions(spark, split_root(spark, small_root, 3), tempfile.mkdtemp(prefix="stream-"))
    assert_same_rows(found, small_root, panel_sql.CONSOLIDATE_VINTAGES)


def test_many_files_take_few_batches(spark, small_root):
    base = tempfile.mkdtemp(prefix="stream-")
    found = revisions.stream_revisions(spark, split_root(spark, small_root, 20), base)
    assert revisions.current_version(spark, base) <= 2
    assert_same_rows(found, small_root, panel_sql.CONSOLIDATE_VINTAGES)


def test_lines_that_come_again_in_later_batches_count_once(spark, small_root):
    base = tempfile.mkdtemp(prefix="stream-")
    found = revisions.stream_revisions(spark, split_root(spark, small_root, 3), base, max_files_per_trigger=1)
    assert revisions.current_version(spark, base) >= 3
    assert_same_rows(found, small_root, panel_sql.CONSOLIDATE_VINTAGES)
    # The ids are kept with the versions; a state store would run for each use of a batch.
    assert not os.path.exists(os.path.join(base, "stream", "state"))


def test_each_slice_writes_only_its_own_sums(spark, small_root):
    base = tempfile.mkdtemp(prefix="incr-")
    revisions.refresh_incremental(spark, small_root, base, n_batches=6)
    files = [pq.ParquetFile(os.path.join(at, x)) for at, _, names in os.walk(base) for x in names if x.endswith(".parquet")]
    sums = sum(f.metadata.num_rows for f in files if "amount_sum" in f.schema_arrow.names)
    assert 0 < sums <= spark.read.parquet(os.path.join(small_root, "execution_lines.parquet")).count()


def test_copies_count_once_and_lines_are_shuffled_once(spark):
    line = (1, "R1", "A-1", "AAA", "Santé", 2001, "budget_recurrent", "1,5")
    lines = spark.createDataFrame([line, line, (2, *line[1:4], "SANTE", *line[5:])], (
        "line_id long, report_id string, admin_code string, country_code string, ministry_label string, "
        "year int, measure string, amount_text string"))
    labels = spark.createDataFrame([("Santé", "SANTE", True), ("SANTE", "SANTE", True)],
                                   "ministry_label string, label_norm string, is_ministry boolean")
    canonical = spark.createDataFrame([("SANTE", "HEALTH")], "label_norm string, canonical_label string")
    sums = revisions.batch_report_sums(lines, F.broadcast(labels), F.broadcast(canonical))
    assert [(r["canonical_label"], r["amount_sum"], r["has_amount"]) for r in sums.collect()] == [("HEALTH", 3.0, True)]
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_overrides_match_the_normalised_label(spark):
    rules = spark.createDataFrame(
        [("alias", 1, "sante", "HEALTH OFFICE"), ("override", 1, "sante publique", "SANTE")],
        "rule_set string, priority int, pattern string, label string")
    labels = spark.createDataFrame([("HEALTH OFFICE", "sante publique")], "canonical_label string, label_norm string")
    amounts = spark.createDataFrame([("AAA", "HEALTH OFFICE", 2001, "budget_recurrent", 5.0)],
                                    "country_code string, canonical_label string, year int, measure string, amount double")
    found = revisions.panel_from_consolidated(amounts, labels, rules).collect()
    assert {r["function"] for r in found} == {"SANTE"}


def test_highest_marker_counts(spark):
    base = tempfile.mkdtemp(prefix="marks-")
    assert revisions.current_version(spark, base) is None
    for version in (1, 2, 10):
        revisions.commit_version(spark, base, version)
    assert revisions.current_version(spark, base) == 10


def test_lines_again_are_those_of_an_earlier_slice_or_version(spark):
    lines = spark.createDataFrame([(1, 0), (1, 0), (1, 1), (1, 2), (2, 1), (None, 0), (None, 1), (3, 2), (4, 0), (5, None)],
                                  "line_id long, slice int")
    again = revisions.lines_again(lines, None)
    assert sorted(map(tuple, again.collect())) == [(1, 1), (1, 2)]
    seen = spark.createDataFrame([(4,), (3,), (None,)], "line_id long")
    assert sorted(map(tuple, revisions.lines_again(lines, seen).collect())) == [(1, 1), (1, 2), (3, 2), (4, 0)]


def test_slices_share_one_comparison_of_ids_and_end_at_their_bounds(spark, small_root, monkeypatch):
    compared = []
    real = revisions.lines_again
    monkeypatch.setattr(revisions, "lines_again", lambda *args: compared.append(1) or real(*args))
    base = tempfile.mkdtemp(prefix="incr-")
    revisions.refresh_incremental(spark, small_root, base, n_batches=4)
    assert len(compared) == 1
    lines = spark.read.parquet(os.path.join(small_root, "execution_lines.parquet")).select(
        "line_id", F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("at"))
    ended = [spark.read.parquet(revisions.version_path(base, "progress", v)).first()[0] for v in range(1, 5)]
    for version, end in enumerate(ended, 1):
        counted = revisions.shares(spark, base, "seen", version).distinct()
        assert counted.count() == lines.where(F.col("at") <= end).select("line_id").distinct().count()
        assert lines.where(F.col("at") == end).count() > 0


def test_a_line_loaded_again_later_counts_once_in_its_first_slice(spark, small_root):
    root = tempfile.mkdtemp(prefix="again-")
    for name in os.listdir(small_root):
        if name != "execution_lines.parquet":
            os.symlink(os.path.join(small_root, name), os.path.join(root, name))
    lines = spark.read.parquet(os.path.join(small_root, "execution_lines.parquet"))
    later = lines.where("line_id % 3 = 0").withColumn("loaded_at", F.expr("loaded_at + INTERVAL 9 YEARS"))
    lines.unionByName(later).write.parquet(os.path.join(root, "execution_lines.parquet"))
    found = revisions.refresh_incremental(spark, root, tempfile.mkdtemp(prefix="incr-"), n_batches=5)
    assert_same_rows(found, small_root, panel_sql.BUILD_BUDGET_PANEL)
