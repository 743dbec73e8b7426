"""Jobs that publish results for readers outside the engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators import consolidate as cons
from budgetlens.operators import panel as pn
from budgetlens.operators import publish as pb
from budgetlens.plans.pipeline import Pipeline
from budgetlens.session import join_lookup, materialize, output_dir
from budgetlens.sources.versions import publish, read_published

VINTAGES = (2005, 2014, 2023)
#: Years that a report covers.
VINTAGE_YEARS = 10
SERIES_KEY = ["admin_code", "canonical_label", "function"]


def publish_panel_table(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """The panel as a table to read; with ``n``, only its first rows as a preview."""
    p = Pipeline(spark, root)
    table = pb.readable_panel(p.rated, p.tables.countries)
    return table if n is None else table.where(F.col("position") <= n)


def publish_budget_series(spark: SparkSession, root: str, out: str | None = None,
                          measure: str = "budget_recurrent") -> DataFrame:
    """Every ministry's yearly budget, as tables ``wide``, ``long`` and ``vintage_<year>``.

    ``wide`` has a column per year and is returned, ``long`` a row per year. Each vintage's
    table holds what its reports alone say about their ten years. Readers switch to all new
    tables at once (see ``budgetlens.sources.versions``).
    """
    out = out or output_dir(spark, "budget-series", root, every_run=False)
    p = Pipeline(spark, root)
    reports = p.tables.report_files
    # The lines are read and added up once, for the series and for every vintage.
    sums = materialize(cons.with_report_order(
        cons.report_sums(p.ministry_lines.where(F.col("measure") == measure), p.canonical), reports), "report-sums")
    ranks = cons.report_ranks(reports)
    functions = p.functions.select("canonical_label", "function")

    def wide(values: DataFrame, first: int, last: int) -> DataFrame:
        return pb.wide_years(join_lookup(values, functions, "canonical_label"), SERIES_KEY, first, last)

    series = materialize(wide(cons.newest_non_null(sums, cons.KEY + ["country_code"], ranks),
                              pn.FIRST_YEAR, pn.LAST_YEAR), "budget-series")
    by_vintage = cons.vintage_values(sums, reports)
    publish(spark, out, {"wide": series, "long": pb.long_years(series, SERIES_KEY)} | {
        f"vintage_{v}": wide(by_vintage.where(F.col("vintage") == v), v - VINTAGE_YEARS + 1, v) for v in VINTAGES})
    return read_published(spark, out, "wide")
