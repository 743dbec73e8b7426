"""Export and reporting jobs: named datasets, CSV files, the profile document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import panel as pn
from budgetlens.plans import profile_jobs
from budgetlens.plans.pipeline import Pipeline
from budgetlens.session import output_dir
from budgetlens.sources.sinks import write_csv, write_dataset


def export_result_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the panel, its column statistics and the annual totals.

    Each is written as a Parquet dataset and as a CSV folder with a header;
    rewriting replaces earlier output. Returns one row per dataset with the
    row count read back from what was written.
    """
    out = out or output_dir(spark, "exports", root, every_run=False)
    p = Pipeline(spark, root)
    tables = {
        "build_budget_panel": (p.panel.select(*pn.PANEL_COLUMNS), ["country_code"]),
        "describe_panel_columns": (profile_jobs.describe_panel_columns(spark, root, p=p), None),
        "annual_execution_totals": (profile_jobs.annual_totals(p), None),
    }
    rows = []
    for name, (df, parts) in tables.items():
        path = write_dataset(df, out, name, parts)
        write_csv(spark.read.parquet(path), out, name)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "dataset string, rows long")


def json_items(df: DataFrame) -> DataFrame:
    """``n_items`` and ``content``: the rows of a small table as one JSON array.

    The items are in ascending order of their fields and have all keys, null ones too.
    Decimals keep ten digits, so that sums added up in another order give the same text.
    """
    fields = [F.format_string("%.9e", F.col(f.name)).cast("double").alias(f.name)
              if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in df.schema]
    # A null double would be printed as text.
    fields = [F.when(F.col(f.name).isNotNull(), c).alias(f.name) for f, c in zip(df.schema, fields, strict=True)]
    return df.select(*fields).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.to_json(F.array_sort(F.collect_list(F.struct(*df.columns))), {"ignoreNullFields": "false"}).alias("content"))


def profile_panel_report(spark: SparkSession, root: str) -> DataFrame:
    """The panel profile as a document: a row per section with its items as JSON.

    Sections: overview, rate summaries, yearly totals, top functions by
    budget, mean rates by function, completeness, correlations with the
    recurrent rate, and the yearly macro series. Each section is a small
    aggregate collected into an array of structs inside Spark.
    """
    p = Pipeline(spark, root)
    sections = {
        "overview": profile_jobs.panel_overview(spark, root, p=p),
        "rate_summaries": profile_jobs.regime_summary(spark, root, p=p),
        "annual_totals": profile_jobs.annual_totals(p),
        "top_functions": profile_jobs.top_functions_by_budget(spark, root, p=p),
        "rates_by_function": profile_jobs.mean_rate_by_function(spark, root, p=p),
        "completeness": profile_jobs.completeness_by_variable(spark, root, p=p),
        "correlations": profile_jobs.top_correlations(spark, root, p=p),
        "macro_series": profile_jobs.mean_by_year(spark, root, p=p),
    }
    parts = None
    for name, df in sections.items():
        part = json_items(df).select(F.lit(name).alias("section"), "n_items", "content")
        parts = part if parts is None else parts.unionByName(part)
    return parts
