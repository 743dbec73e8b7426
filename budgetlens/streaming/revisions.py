"""Keeping the consolidated table current as lines arrive, late ones included.

Two ways to feed it:

* ``stream_revisions`` — Structured Streaming: a file stream of execution
  lines with a ``foreachBatch`` sink that adds each micro-batch's per-report
  sums to the state and rewrites the consolidated result.
* ``refresh_incremental`` — scheduled batch runs over the lines loaded since
  the last run, in ``loaded_at`` order, with a progress record.

Both keep the ids of all lines counted (no lateness cut, so a line loaded
years late still counts once) and per-(report, key) sums, which are additive:
a late line from a newer report changes the newest non-null amount, one from
an older report does not. Each version adds only its own ids, sums and labels;
readers take those of all versions up to the committed one. Each commit writes a new version folder and then a small marker
naming it, so a stop at any point leaves the previous version intact and a
rerun of the same step replaces its half-written folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import consolidate as cons
from budgetlens.operators import ingest, panel, taxonomy
from budgetlens.session import join_lookup, materialize, passing_stages, short_lived_shuffles
from budgetlens.sources.tables import SCHEMAS, Tables
from budgetlens.sources.versions import commit_version, current_version, file_system, version_path

SUM_KEY = ["report_id", "admin_code", "country_code", "canonical_label", "year", "measure"]


# --- per-batch work -----------------------------------------------------------


def batch_report_sums(lines: DataFrame, labels: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per-(report, key) sums of a batch, whose identical lines count once.

    ``labels`` is the lines' label table and ``canonical`` has its canonical labels.
    ``has_amount`` records whether any summed amount was present, so that
    adding up keeps "all null" apart from 0.
    """
    parsed = ingest.ministry_lines(ingest.parse_lines(lines, labels=labels))
    labelled = join_lookup(parsed, canonical.select("label_norm", "canonical_label"), "label_norm")
    # Copies of a line share their report and label, so one shuffle serves both steps. A label's
    # amounts stay side by side in it, which makes it small.
    dealt = labelled.select(*ingest.CONSOLIDATION_COLUMNS, "canonical_label", "amount").repartition(
        "report_id", "canonical_label")
    return dealt.distinct().groupBy(*SUM_KEY).agg(
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount_sum"),
        F.bool_or(F.col("amount").isNotNull()).alias("has_amount"),
    )


def share_path(base: str, table: str, version: int) -> str:
    """Folder of what ``version`` adds to a table that grows with each version."""
    return os.path.join(base, table, f"version={version}")


def shares(spark: SparkSession, base: str, table: str, version: int) -> DataFrame:
    """What all versions up to ``version`` have added to ``table``."""
    return spark.read.parquet(os.path.join(base, table)).where(F.col("version") <= version).drop("version")


def add_lines(spark: SparkSession, base: str, fresh: DataFrame, printed: DataFrame,
              rules: DataFrame, version: int) -> None:
    """Write the ids, sums and labels of ``fresh``, lines that no version has counted yet.

    ``printed`` has their printed labels, in any number of rows.
    """
    with passing_stages(spark, keep=0):
        labels = ingest.label_lookup(printed)
        canonical = materialize(taxonomy.canonical_labels(ingest.ministry_label_norms(labels), rules), "canonical-labels")
        for table, added in (("report_sums", batch_report_sums(fresh, labels, canonical)),
                             ("label_forms", canonical.select("canonical_label", "label_norm")),
                             ("seen", fresh.select("line_id"))):
            with short_lived_shuffles(spark):
                added.write.mode("overwrite").parquet(share_path(base, table, version))


def lines_again(lines: DataFrame, seen: DataFrame | None) -> DataFrame:
    """``(line_id, slice)`` of the lines whose id is in ``seen`` or in an earlier slice of ``lines``.

    Only ids are compared, all slices at once. The few that come again are then left out by a
    lookup, so the lines themselves are not shuffled for it. Ids take few bytes in a file but
    many in memory, so they are merged and never broadcast.
    """
    ids = lines.select("line_id", "slice")
    earlier = ids if seen is None else ids.unionByName(seen.select("line_id", F.lit(-1).alias("slice")))
    return ids.alias("line").join(
        earlier.alias("earlier").hint("merge"),
        F.expr("line.line_id = earlier.line_id AND earlier.slice < line.slice"), "left_semi")


def report_sums(spark: SparkSession, base: str, version: int) -> DataFrame:
    """The per-(report, key) sums of all versions up to ``version``.

    They are dealt out by label within an administration, as the consolidated table is built
    from them: all its keys of a label are then in one place, and side by side in the shuffle.
    """
    return shares(spark, base, "report_sums", version).repartition(
        "admin_code", "country_code", "canonical_label").groupBy(*SUM_KEY).agg(
        F.sum("amount_sum").alias("amount_sum"), F.bool_or("has_amount").alias("has_amount"))


def consolidated_from_sums(sums: DataFrame, reports: DataFrame) -> DataFrame:
    as_amount = sums.select(*SUM_KEY, F.when(F.col("has_amount"), F.col("amount_sum")).alias("amount"))
    ordered = cons.with_report_order(as_amount, reports)
    return cons.newest_non_null(ordered, cons.KEY + ["country_code"],
                                cons.report_ranks(reports)).select(
        *cons.CONSOLIDATED_COLUMNS)


def panel_from_consolidated(consolidated: DataFrame, labels: DataFrame, rules: DataFrame) -> DataFrame:
    """The panel; ``labels`` holds the normalised labels behind each canonical one, which overrides match."""
    classified = taxonomy.classify_labels(labels, rules)
    return panel.budget_panel(panel.label_functions(consolidated, classified)).select(
        *panel.PANEL_COLUMNS)


# --- Structured Streaming -------------------------------------------------------


def stream_revisions(spark: SparkSession, root: str, base: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the late-revision stream over the lines under ``root`` until caught up.

    Each batch rewrites the sums and the result, so it takes many files at once.

    The stream's own checkpoint (``base/stream``) keeps the source offsets and
    the committed version the lines counted, so a restarted stream resumes where
    it stopped; the result table is ``base/result`` at the committed version.
    """
    t = Tables(spark, root)
    rules = t.label_rules
    reports = t.report_files
    # A stream reads folders. A table that is a single file is picked out of its folder by name.
    fs, table = file_system(spark, os.path.join(root, "execution_lines.parquet"))
    folder, names = (table.toString(), "*.parquet") if fs.getFileStatus(table).isDirectory() else (root, table.getName())
    lines = (spark.readStream.schema(SCHEMAS["execution_lines"])
             .option("pathGlobFilter", names)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(folder))

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        done = current_version(spark, base)
        if done is not None and done >= version:
            return
        fresh = batch.select(*ingest.CONSOLIDATION_COLUMNS)
        with passing_stages(spark, keep=0):
            if done is not None:
                again = fresh.select("line_id").join(shares(spark, base, "seen", done), "line_id", "left_semi")
                fresh = fresh.join(materialize(again, "lines-again"), "line_id", "left_anti")
            add_lines(spark, base, fresh, fresh, rules, version)
        consolidated_from_sums(report_sums(spark, base, version), reports).write.mode("overwrite").parquet(
            version_path(base, "result", version))
        commit_version(spark, base, version)

    query = (lines.writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(base, "stream"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    version = current_version(spark, base)
    if version is None:
        return spark.createDataFrame([], consolidated_schema(spark, root))
    return spark.read.parquet(version_path(base, "result", version)).select(
        *cons.CONSOLIDATED_COLUMNS)


def consolidated_schema(spark: SparkSession, root: str):
    return ("admin_code string, country_code string, canonical_label string, year int, "
            "measure string, amount double, source_report_id string, n_reports long")


# --- incremental batch refresh ---------------------------------------------------


def refresh_incremental(spark: SparkSession, root: str, base: str, n_batches: int = 4,
                        stop_after: int | None = None) -> DataFrame:
    """Bring the consolidated table and panel up to date with new lines.

    Lines loaded after the recorded ``loaded_at`` are taken in ``n_batches``
    slices of ``loaded_at``; for each slice, lines already seen (by
    ``line_id``) are skipped, and the per-report sums, the labels and the ids of
    the others and the progress record are written as a new version before the
    marker moves; the consolidated table and the panel are built once, for the
    version the run ends on. ``stop_after`` ends the run early
    after that many slices (a planned stop). Returns the committed panel.
    """
    t = Tables(spark, root)
    rules, reports = t.label_rules, t.report_files
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    all_lines = t.execution_lines.withColumn("_micros", micros)
    version = current_version(spark, base)
    last = None
    if version is not None:
        last = spark.read.parquet(version_path(base, "progress", version)).first()["last_micros"]
    # Lines may arrive later with the same load time; those already seen are skipped below.
    loaded_at = F.col("loaded_at")

    def moment(at: int):
        """A load time in the column's own type, so that the scan skips other lines."""
        return F.timestamp_micros(F.lit(at)).cast(t.execution_lines.schema["loaded_at"].dataType)

    pending = all_lines if last is None else all_lines.filter(loaded_at >= moment(last))
    fractions = [i / n_batches for i in range(1, n_batches)]
    cuts = pending.agg(F.percentile_approx("_micros", fractions).alias("q"),
                       F.max("_micros").alias("hi")).first()
    if cuts["hi"] is not None:
        bounds = sorted({int(q) for q in (cuts["q"] or [])})
        slices, prev = [], None
        for b in bounds:
            upper = loaded_at <= moment(b)
            slices.append(upper if prev is None else upper & (loaded_at > moment(prev)))
            prev = b
        slices.append(F.lit(True) if prev is None else loaded_at > moment(prev))
        # What the slices need to know of each other comes from one pass over all of them.
        sliced = pending.withColumn("slice", F.coalesce(*[F.when(cond, i) for i, cond in enumerate(slices)]))
        with passing_stages(spark, keep=0):
            seen = None if version is None else shares(spark, base, "seen", version)
            again = materialize(lines_again(sliced, seen), "lines-again")
            fresh = sliced.join(again, ["line_id", "slice"], "left_anti")
            printed = materialize(fresh.select("slice", "ministry_label").distinct(), "printed-labels")
            # A bound is the load time of some line, so each slice ends at its own.
            for i, (cond, progress) in enumerate(zip(slices, [*bounds, cuts["hi"]])):
                if stop_after is not None and i >= stop_after:
                    break
                new_version = (current_version(spark, base) or 0) + 1
                add_lines(spark, base, fresh.filter(cond).select(*ingest.CONSOLIDATION_COLUMNS),
                          printed.filter(F.col("slice") == i), rules, new_version)
                spark.createDataFrame([(progress,)], "last_micros long").write.mode(
                    "overwrite").parquet(version_path(base, "progress", new_version))
                commit_version(spark, base, new_version)
    version = current_version(spark, base)
    if version is None:
        return spark.createDataFrame([], ", ".join(
            ["country_code string", "function string", "year int"]
            + [f"{m} double" for m in panel.MEASURES]))
    publish_version(spark, base, version, rules, reports)
    return spark.read.parquet(version_path(base, "panel", version)).select(*panel.PANEL_COLUMNS)


def publish_version(spark: SparkSession, base: str, version: int, rules: DataFrame,
                    reports: DataFrame) -> None:
    """Write the consolidated table and panel of a committed version, once.

    Both are functions of the version's per-report sums, so the slices of a
    run only commit sums, seen lines and progress; the two tables are built
    for the version the run ends on. A run stopped between a commit and this
    step leaves a version without a panel, which the next run builds.
    """
    fs, done = file_system(spark, os.path.join(version_path(base, "panel", version), "_SUCCESS"))
    if fs.exists(done):
        return
    consolidated_from_sums(report_sums(spark, base, version), reports).write.mode("overwrite").parquet(
        version_path(base, "consolidated", version))
    consolidated = spark.read.parquet(version_path(base, "consolidated", version))
    labels = shares(spark, base, "label_forms", version).distinct()
    panel_from_consolidated(consolidated, labels, rules).write.mode("overwrite").parquet(
        version_path(base, "panel", version))
