"""Profiling jobs over the budget panel: sizes, rates, regimes, correlations.

They all start from the shared pipeline stages; the panel is small and
checkpointed, so each job is a handful of aggregations over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetlens.operators import panel as pn
from budgetlens.operators import profile as pf
from budgetlens.plans.panel_jobs import filtered_panel
from budgetlens.plans.pipeline import Pipeline

NUMERIC_PANEL = pn.MEASURES + pn.INDICATORS + ["election_year"] + pn.RATES
CORRELATION_VARIABLES = ["rate_recurrent", "rate_capital", "log_budget", *pn.INDICATORS,
                         "election_year"]


def panel_overview(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Rows, columns, distinct keys, year range and filled/missing cells."""
    df = (p or Pipeline(spark, root)).enriched
    cols = df.columns
    filled = sum((F.count(F.col(c)) for c in cols[1:]), F.count(F.col(cols[0])))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("country_code").alias("n_countries"),
        F.countDistinct("function").alias("n_functions"),
        F.countDistinct("year").alias("n_years"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        filled.alias("filled_cells"),
    ).select(
        "n_rows", F.lit(len(cols)).alias("n_columns"), "n_countries", "n_functions",
        "n_years", "year_min", "year_max", "filled_cells",
        (F.col("n_rows") * len(cols) - F.col("filled_cells")).alias("missing_cells"),
    )


def _rated_enriched(p: Pipeline) -> DataFrame:
    return pn.execution_rates(p.enriched)


def describe_panel_columns(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Count, mean, spread, quartiles, extremes, missing % and CV per variable."""
    long = pf.to_long(_rated_enriched((p or Pipeline(spark, root))), pn.PANEL_KEY, NUMERIC_PANEL)
    return pf.describe(long)


def completeness_by_variable(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Filled share of every panel column with its dictionary entry and band."""
    p = (p or Pipeline(spark, root))
    df = _rated_enriched(p)
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("variable"), F.col(c).alias("filled")) for c in cols]
    filled = row.select("_rows", F.inline(F.array(*entries)))
    dictionary = p.tables.variable_dictionary.dropDuplicates(["variable"])
    pct = pf.pct_of(F.col("filled"), F.col("_rows"))
    return filled.join(F.broadcast(dictionary), "variable", "left").select(
        "variable",
        pct.alias("filled_pct"),
        (F.col("_rows") - F.col("filled")).alias("n_missing"),
        "vtype",
        "category",
        pn.status_band(pct, 60, 80, ("low", "medium", "high")).alias("band"),
    )


def missing_by_year(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Missing amount cells per year, with a warning at half or more."""
    df = (p or Pipeline(spark, root)).panel
    missing = sum((F.count_if(F.col(m).isNull()) for m in pn.MEASURES[1:]),
                  F.count_if(F.col(pn.MEASURES[0]).isNull()))
    return df.groupBy("year").agg(
        (4 * F.count(F.lit(1))).alias("cells"), missing.alias("missing")
    ).select(
        "year", "cells", "missing",
        pf.pct_of(F.col("missing"), F.col("cells")).alias("missing_pct"),
    ).withColumn("warn", F.col("missing_pct") >= 50)


def annual_totals(p: Pipeline) -> DataFrame:
    """Per country and year, summed amounts and ratio-of-sums rates in percent."""
    sums = p.panel.groupBy("country_code", "year").agg(
        *[F.sum(m).alias(m) for m in pn.MEASURES]
    )
    return sums.withColumns(
        {
            "rate_recurrent_pct": F.try_divide(100.0 * F.col("exec_recurrent"),
                                               F.nullif("budget_recurrent", F.lit(0.0))),
            "rate_capital_pct": F.try_divide(100.0 * F.col("exec_capital"),
                                             F.nullif("budget_capital", F.lit(0.0))),
        }
    )


def annual_execution_totals(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Total planned and spent amounts per country and year with their rates."""
    return annual_totals((p or Pipeline(spark, root)))


def status_bands(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Red, amber or green bands of each country-year's execution rates."""
    totals = annual_totals((p or Pipeline(spark, root)))
    return totals.select(
        "country_code", "year",
        pn.status_band(F.col("rate_recurrent_pct"), 60, 80).alias("band_recurrent"),
        pn.status_band(F.col("rate_capital_pct"), 40, 80).alias("band_capital"),
    )


def mean_rate_by_function(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Mean of row-level rates per country and function (a mean of ratios)."""
    return (p or Pipeline(spark, root)).rated.groupBy("country_code", "function").agg(
        (100.0 * F.avg("rate_recurrent")).alias("mean_recurrent_pct"),
        (100.0 * F.avg("rate_capital")).alias("mean_capital_pct"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def mean_by_year(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Mean rates per country and year and the year's growth and inflation."""
    df = _rated_enriched((p or Pipeline(spark, root)))
    return df.groupBy("country_code", "year").agg(
        (100.0 * F.avg("rate_recurrent")).alias("mean_recurrent_pct"),
        (100.0 * F.avg("rate_capital")).alias("mean_capital_pct"),
        pf.first_non_null("gdp_growth_pct", "function").alias("gdp_growth_pct"),
        pf.first_non_null("inflation_cpi_pct", "function").alias("inflation_cpi_pct"),
    )


def regime_summary(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Mean, median, std and regime shares of both rates in percent."""
    rated = (p or Pipeline(spark, root)).rated
    long = rated.select(
        F.inline(F.array(
            F.struct(F.lit("recurrent").alias("rate"), (100.0 * F.col("rate_recurrent")).alias("pct")),
            F.struct(F.lit("capital").alias("rate"), (100.0 * F.col("rate_capital")).alias("pct")),
        ))
    ).filter(F.col("pct").isNotNull())
    reg = pn.regime(F.col("pct"))
    return long.groupBy("rate").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("pct").alias("mean"),
        F.percentile("pct", 0.5).alias("median"),
        F.stddev_samp("pct").alias("std"),
        F.count_if(reg == "under").alias("_u"),
        F.count_if(reg == "normal").alias("_m"),
        F.count_if(reg == "over").alias("_o"),
    ).select(
        "rate", "n", "mean", "median", "std",
        pf.pct_of(F.col("_u"), F.col("n")).alias("under_pct"),
        pf.pct_of(F.col("_m"), F.col("n")).alias("normal_pct"),
        pf.pct_of(F.col("_o"), F.col("n")).alias("over_pct"),
    )


def regime_value_counts(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Rows per recurrent regime (null included) and share of all rows."""
    rated = (p or Pipeline(spark, root)).rated
    counts = rated.groupBy(pn.regime(100.0 * F.col("rate_recurrent")).alias("regime")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "regime", "n", pf.pct_of(F.col("n"), total).alias("share_pct"),
        pf.rank_column([F.col("n").desc(), F.col("regime").asc_nulls_last()]).alias("rank"),
    )


def correlation_table(p: Pipeline) -> DataFrame:
    df = _rated_enriched(p).withColumn("log_budget", pn.log_amount(F.col("budget_recurrent")))
    return pf.pearson_pairs(df, CORRELATION_VARIABLES)


def correlation_matrix(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of panel variables."""
    return correlation_table((p or Pipeline(spark, root)))


def top_correlations(spark: SparkSession, root: str, k: int = 10, p: Pipeline | None = None) -> DataFrame:
    """Variables most correlated with the recurrent rate, by |r|."""
    pairs = correlation_table((p or Pipeline(spark, root))).filter(
        (F.col("var_a") == "rate_recurrent") & (F.col("var_b") != "rate_recurrent")
        & F.col("r").isNotNull()
    )
    ranked = pairs.select(
        pf.rank_column([F.abs("r").desc(), F.col("var_b")]).alias("rank"),
        F.col("var_b").alias("variable"), "r", "n_pairs",
    )
    return ranked.filter(F.col("rank") <= k)


def rate_histogram(spark: SparkSession, root: str, bins: int = 30, p: Pipeline | None = None) -> DataFrame:
    """Equal-width histogram of recurrent rates in percent."""
    rated = (p or Pipeline(spark, root)).rated
    pct = rated.select((100.0 * F.col("rate_recurrent")).alias("pct")).filter("pct IS NOT NULL")
    return pf.equal_width_histogram(pct, "pct", bins)


def box_stats_by_function(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Box-plot statistics of recurrent rates per function, ordered by median."""
    rated = (p or Pipeline(spark, root)).rated
    long = rated.select("function", (100.0 * F.col("rate_recurrent")).alias("value"))
    stats = pf.box_stats(long, "function")
    return stats.select(
        "function", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers",
        pf.rank_column([F.col("median"), F.col("function")]).alias("order"),
    )


def era_distribution(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Per era and indicator, the distribution of country-year means."""
    df = (p or Pipeline(spark, root)).enriched
    yearly = df.groupBy("country_code", "year").agg(*[F.avg(c).alias(c) for c in pn.INDICATORS])
    long = pf.to_long(yearly.withColumn("era", pn.period_bucket(F.col("year"))),
                      ["era"], pn.INDICATORS, "indicator", "value").filter("value IS NOT NULL")
    v = F.col("value")
    return long.groupBy("era", "indicator").agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"), F.max(v).alias("max"),
    ).select("era", "indicator", "n", "min", F.col("q")[0].alias("q1"),
             F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def kpi_alerts(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Headline indicators of the default slice and their alert flags."""
    sl = filtered_panel((p or Pipeline(spark, root)))
    under = pn.regime(100.0 * F.col("rate_recurrent")) == "under"
    agg = sl.agg(
        (100.0 * F.avg("rate_recurrent")).alias("mean_recurrent_pct"),
        (100.0 * F.avg("rate_capital")).alias("mean_capital_pct"),
        F.coalesce(F.sum("anomaly"), F.lit(0)).cast("long").alias("n_anomalies"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(under).alias("_under"),
    )
    return agg.select(
        "mean_recurrent_pct", "mean_capital_pct", "n_anomalies", "n_rows",
        pf.pct_of(F.col("_under"), F.col("n_rows")).alias("under_pct"),
    ).select(
        "*",
        F.coalesce(F.col("mean_recurrent_pct") < 60, F.lit(False)).alias("alert_low_execution"),
        (F.col("n_anomalies") > 0.15 * F.col("n_rows")).alias("alert_anomalies"),
        F.coalesce(F.col("under_pct") > 70, F.lit(False)).alias("alert_under"),
    )


def compare_two_functions(spark: SparkSession, root: str, a: str = "SANTE",
                          b: str = "DEFENSE", p: Pipeline | None = None) -> DataFrame:
    """Two functions side by side, per year and overall (one grouping-sets pass)."""
    df = (p or Pipeline(spark, root)).flagged.filter(F.col("function").isin(a, b))
    return df.groupingSets([["function", "year"], ["function"]], "function", "year").agg(
        (100.0 * F.avg("rate_recurrent")).alias("mean_recurrent_pct"),
        (100.0 * F.avg("rate_capital")).alias("mean_capital_pct"),
        F.sum("anomaly").cast("long").alias("n_anomalies"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# Named year ranges compared by ``era_summary``, inclusive.
ERA_RANGES = [("early", 1996, 2001), ("middle", 2006, 2011), ("late", 2018, 2023)]


def era_summary(spark: SparkSession, root: str, ranges=ERA_RANGES, p: Pipeline | None = None) -> DataFrame:
    """Unweighted mean of yearly rates per country over named year ranges."""
    totals = annual_totals((p or Pipeline(spark, root)))
    era = None
    for name, lo, hi in ranges:
        cond = F.col("year").between(lo, hi)
        era = F.when(cond, name) if era is None else era.when(cond, name)
    return totals.withColumn("era", era).filter(F.col("era").isNotNull()).groupBy(
        "country_code", "era").agg(
        F.avg("rate_recurrent_pct").alias("rate_recurrent_pct"),
        F.avg("rate_capital_pct").alias("rate_capital_pct"),
        F.count(F.lit(1)).alias("n_years"),
    )


def election_timeline(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Yearly mean recurrent rate, election flag and the country's overall mean."""
    df = _rated_enriched((p or Pipeline(spark, root)))
    yearly = df.groupBy("country_code", "year").agg(
        (100.0 * F.avg("rate_recurrent")).alias("mean_rate_pct"),
        F.max("election_year").alias("election_year"),
    )
    overall = F.avg("mean_rate_pct").over(Window.partitionBy("country_code"))
    return yearly.withColumn("overall_mean_pct", overall)


def pivot_rate_matrix(spark: SparkSession, root: str, country: str = "KVR", p: Pipeline | None = None) -> DataFrame:
    """Function × year matrix of one country's recurrent rates in percent."""
    rated = (p or Pipeline(spark, root)).rated.filter(F.col("country_code") == country)
    years = list(range(pn.FIRST_YEAR, pn.LAST_YEAR + 1))
    wide = rated.groupBy("function").pivot("year", years).agg(
        (100.0 * F.avg("rate_recurrent")))
    wide = wide.select("function", *[F.col(str(y)).cast("double").alias(str(y)) for y in years])
    any_value = F.coalesce(*[F.col(str(y)) for y in years]).isNotNull()
    return wide.filter(any_value)


def top_functions_by_budget(spark: SparkSession, root: str, k: int = 10, p: Pipeline | None = None) -> DataFrame:
    """The k functions with the largest mean planned recurrent budget per country."""
    means = (p or Pipeline(spark, root)).panel.groupBy("country_code", "function").agg(
        F.avg("budget_recurrent").alias("mean_budget")).filter("mean_budget IS NOT NULL")
    ranked = means.withColumn(
        "rank", pf.rank_column([F.col("mean_budget").desc(), F.col("function")], ["country_code"]))
    return ranked.filter(F.col("rank") <= k).select("country_code", "rank", "function", "mean_budget")


def rank_functions_by_rate(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Functions ordered by median recurrent rate across countries and years."""
    pct = 100.0 * F.col("rate_recurrent")
    stats = (p or Pipeline(spark, root)).rated.groupBy("function").agg(
        F.avg(pct).alias("mean_pct"), F.percentile(pct, 0.5).alias("median_pct"))
    return stats.withColumn(
        "rank", pf.rank_column([F.col("median_pct").desc_nulls_last(), F.col("function")]))


def list_anomalies(spark: SparkSession, root: str, p: Pipeline | None = None) -> DataFrame:
    """Flagged rows of the default slice and their share of the slice."""
    sl = filtered_panel((p or Pipeline(spark, root)))
    counts = sl.agg(F.sum("anomaly").alias("flagged"), F.count(F.lit(1)).alias("rows")).first()
    share = 100.0 * counts["flagged"] / counts["rows"] if counts["rows"] else None
    return sl.withColumn("share_pct", F.lit(share).cast("double")).filter(F.col("anomaly") == 1).select(
        *pn.PANEL_KEY, "budget_recurrent", "exec_recurrent",
        (100.0 * F.col("rate_recurrent")).alias("rate_recurrent_pct"), "share_pct",
    )


def compare_countries_usd(spark: SparkSession, root: str) -> DataFrame:
    """Planned and spent totals of every country in millions of US dollars, ranked by year."""
    p = Pipeline(spark, root)
    return pn.in_million_usd(annual_totals(p), p.tables.countries, p.indicator_table)
