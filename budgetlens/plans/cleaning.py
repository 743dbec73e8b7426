"""Jobs that load, clean and classify raw execution lines.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
source tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import ingest, taxonomy
from budgetlens.plans.pipeline import Pipeline
from budgetlens.session import output_dir
from budgetlens.sources.tables import SCHEMAS


def ingest_execution_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load lines with the declared schema, drop re-delivered copies, parse.

    Writes the clean table partitioned by country and, apart, the lines
    whose amount text could not be parsed (with their original columns).
    Returns the clean table as written.
    """
    out = out or output_dir(spark, "ingest", root)
    lines = Pipeline(spark, root).lines
    lines.write.mode("overwrite").partitionBy("country_code").parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    raw_columns = SCHEMAS["execution_lines"].fieldNames()
    (clean.filter(~F.col("parse_ok")).select(*raw_columns)
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return clean.select(*ingest.INGEST_COLUMNS)


def parse_amount_text(spark: SparkSession, root: str) -> DataFrame:
    """Printed amount text of every distinct line and its parsed value."""
    raw = Pipeline(spark, root).tables.execution_lines
    return ingest.ingest_lines(raw, ["line_id", "amount_text"]).select(
        "line_id", "amount_text", "amount")


def normalize_ministry_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct printed label, its normalised form and its line count."""
    return (
        ingest.ingest_lines(Pipeline(spark, root).tables.execution_lines,
                            ["line_id", "ministry_label"]).groupBy("ministry_label")
        .agg(F.first("label_norm").alias("label_norm"),
             F.count(F.lit(1)).alias("n_lines"))
        .select("ministry_label", "label_norm", "n_lines")
    )


def drop_non_ministry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose label names a ministry (totals, headings, captions dropped)."""
    return Pipeline(spark, root).ministry_lines.select(
        "line_id", "report_id", "admin_code", "ministry_label", "label_norm",
        "year", "measure", "amount_text",
    )


def canonicalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ministry name of each distinct normalised label."""
    return Pipeline(spark, root).canonical


def classify_functions(spark: SparkSession, root: str,
                       rule_set: str = "function_v2") -> DataFrame:
    """Spending function of each canonical ministry under ``rule_set``."""
    return Pipeline(spark, root).classified(rule_set)


def taxonomy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Labels per function and the unclassified share with a verdict."""
    return taxonomy.taxonomy_coverage(Pipeline(spark, root).functions)


def compare_taxonomies(spark: SparkSession, root: str) -> DataFrame:
    """Unclassified canonical labels under the old and the new rules."""
    p = Pipeline(spark, root)
    return taxonomy.compare_taxonomies(p.canonical, p.rules)


def category_members(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ministries of each function, for taxonomy review."""
    return taxonomy.category_members(Pipeline(spark, root).functions)


def report_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Expected report files, their line counts and arrival status."""
    p = Pipeline(spark, root)
    counts = (
        p.tables.execution_lines.select("report_id", "line_id").distinct()
        .groupBy("report_id").agg(F.count(F.lit(1)).alias("n_lines"))
    )
    files = p.tables.report_files
    arrived = F.col("received_at").isNotNull()
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("long")
    return files.join(counts, "report_id", "left").select(
        "report_id", "admin_code", "country_code", "vintage", "release", "file_name",
        "byte_size", "pages", arrived.alias("arrived"), n_lines.alias("n_lines"),
        F.when(~arrived, "missing").when(n_lines == 0, "empty").otherwise("ok").alias("status"),
    )


def audit_label_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that never decide a label, because none fits them or an earlier rule always wins."""
    p = Pipeline(spark, root)
    return taxonomy.audit_rules(p.canonical, p.rules)


def reconcile_printed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each report's printed grand total against the sum of its ministry lines."""
    p = Pipeline(spark, root)
    columns = ["line_id", "report_id", "sheet_row", "ministry_label", "year", "measure", "amount_text"]
    return ingest.reconcile_totals(ingest.ingest_lines(p.tables.execution_lines, columns, labels=p.labels))
