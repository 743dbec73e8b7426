"""Jobs that consolidate vintages and build and enrich the budget panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import consolidate as cons
from budgetlens.operators import panel as pn
from budgetlens.plans.pipeline import Pipeline
from budgetlens.session import join_lookup, output_dir


def consolidate_vintages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest non-null amount per (administration, ministry, year, measure).

    Writes the consolidated long table and returns it as written.
    """
    out = out or output_dir(spark, "consolidated", root)
    Pipeline(spark, root).consolidated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merge_two_vintages(spark: SparkSession, root: str, older: int = 2005,
                       newer: int = 2014) -> DataFrame:
    """Outer merge of two vintages per administration; the newer wins overlaps."""
    p = Pipeline(spark, root)
    return cons.merge_two_vintages(
        p.ministry_lines, p.canonical, p.tables.report_files, older, newer
    )


def build_budget_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete country × function × year panel of the four amounts.

    Writes the panel partitioned by country and returns it as written.
    """
    out = out or output_dir(spark, "panel", root)
    (Pipeline(spark, root).panel.select(*pn.PANEL_COLUMNS)
     .write.mode("overwrite").partitionBy("country_code").parquet(out))
    return spark.read.parquet(out).select(*pn.PANEL_COLUMNS)


def execution_rates(spark: SparkSession, root: str) -> DataFrame:
    """Recurrent and capital execution rates (spent ÷ planned) per panel row."""
    return Pipeline(spark, root).rated.select(*pn.PANEL_KEY, *pn.RATES)


def unpivot_macro_series(spark: SparkSession, root: str) -> DataFrame:
    """Macro series in long form: one row per series and year, nulls kept."""
    return pn.macro_long(Pipeline(spark, root).tables.macro_series).select(
        "dataset", "series_code", "country_code", "indicator", "unit_scale", "year", "value"
    )


def replace_faulty_series(spark: SparkSession, root: str) -> DataFrame:
    """Primary series with implausible magnitudes replaced by the fallback."""
    return pn.repaired_series(pn.macro_long(Pipeline(spark, root).tables.macro_series))


def flag_election_years(spark: SparkSession, root: str) -> DataFrame:
    """Election flag for every country and year of the panel span."""
    t = Pipeline(spark, root).tables
    return pn.election_flags(t.event_years, t.countries)


def attach_macro_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the eleven country-year indicators and election flag."""
    return Pipeline(spark, root).enriched


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous year's rates and indicators per country and function."""
    return Pipeline(spark, root).features.select(
        *pn.PANEL_KEY, *[f"{c}_lag1" for c in pn.LAGGED]
    )


def classify_regime(spark: SparkSession, root: str) -> DataFrame:
    """Under, normal or over execution of each panel row."""
    rated = Pipeline(spark, root).rated
    pct = 100.0 * F.col("rate_recurrent")
    return rated.select(
        *pn.PANEL_KEY,
        pct.alias("rate_recurrent_pct"),
        pn.regime(pct).alias("regime"),
        pn.regime(100.0 * F.col("rate_capital")).alias("regime_capital"),
    )


def period_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Era of each panel year."""
    years = Pipeline(spark, root).panel.select("year").distinct()
    return years.select("year", pn.period_bucket(F.col("year")).alias("era"))


def flag_quantile_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Crisis-year rows outside the whole panel's 10th–90th percentile band."""
    return Pipeline(spark, root).flagged.select(*pn.PANEL_KEY, "rate_recurrent", "anomaly")


def filtered_panel(p: Pipeline, year_from: int = 1999, year_to: int = 2023,
                   functions=(), countries=()) -> DataFrame:
    """Slice of the rated, flagged panel; flags are computed before slicing."""
    return pn.slice_panel(p.flagged, year_from, year_to, functions, countries)


def filter_panel(spark: SparkSession, root: str, year_from: int = 1999,
                 year_to: int = 2023, functions=(), countries=()) -> DataFrame:
    """Slice of the enriched panel by years, functions and countries."""
    return filtered_panel(Pipeline(spark, root), year_from, year_to, functions, countries).select(
        *pn.PANEL_KEY, "budget_recurrent", "exec_recurrent", "rate_recurrent",
        "rate_capital", "anomaly",
    )


def assign_function_groups(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows of grouped functions with their group; others dropped."""
    p = Pipeline(spark, root)
    groups = p.tables.function_groups.dropDuplicates(["function"])
    return join_lookup(p.panel, groups, "function", "inner").select(
        *pn.PANEL_KEY, "fgroup", "budget_recurrent", "exec_recurrent"
    )


def encode_function_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """0-based code of each function in sorted order."""
    return Pipeline(spark, root).function_codes


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Causal-model table: capped percent rates, log budget, complete cases."""
    return Pipeline(spark, root).model_table.select(
        *pn.PANEL_KEY, "rate_recurrent_pct", "rate_capital_pct", "log_budget",
        "function_code", "election_year",
    )


def temporal_split(spark: SparkSession, root: str, cutoff: int = 2015,
                   last: int = 2023) -> DataFrame:
    """Training rows up to ``cutoff``, test rows after it up to ``last``."""
    model = Pipeline(spark, root).model_table.filter(F.col("year") <= last)
    return model.select(
        *pn.PANEL_KEY,
        F.when(F.col("year") <= cutoff, "train").otherwise("test").alias("split"),
    )


def rescale_percent(spark: SparkSession, root: str) -> DataFrame:
    """Execution rates and last year's in percent, always or only where a column holds ratios."""
    return pn.rescale_percent(Pipeline(spark, root).features, [*pn.RATES, *[f"{r}_lag1" for r in pn.RATES]])
