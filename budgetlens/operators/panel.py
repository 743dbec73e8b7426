"""The country × function × year panel and its row-level features.

The panel is the consolidated table rolled up to spending functions. Its
size is bounded by countries × functions × years however many lines feed
it, so later steps may treat it as a small table; everything before it is
aggregated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.session import join_lookup

MEASURES = ["budget_recurrent", "exec_recurrent", "budget_capital", "exec_capital"]
PANEL_KEY = ["country_code", "function", "year"]
PANEL_COLUMNS = PANEL_KEY + MEASURES
FIRST_YEAR, LAST_YEAR = 1996, 2023

# Indicators attached to each country-year, in output order; each column is
# the lower-case name of the series' indicator code.
INDICATORS = [
    "gdp_per_capita_usd", "gdp_growth_pct", "inflation_cpi_pct",
    "exchange_rate_lcu_usd", "revenue_pct_gdp", "resource_rent_pct_gdp",
    "oda_usd", "gov_effectiveness", "control_corruption",
    "budget_balance_pct_gdp", "public_debt_pct_gdp",
]
RATES = ["rate_recurrent", "rate_capital"]
# Columns lagged by one year, per country and function.
LAGGED = ["rate_recurrent", "rate_capital", "gdp_growth_pct", "inflation_cpi_pct",
          "exchange_rate_lcu_usd", "revenue_pct_gdp"]
PRIMARY, FALLBACK = "PROV_A", "PROV_B"
FAULTY_BELOW = 1e-3
UNIT_FACTORS = {"Millions": 1e6}


def label_functions(consolidated: DataFrame, classified: DataFrame) -> DataFrame:
    """Attach each consolidated row's function (broadcast of distinct labels)."""
    return join_lookup(
        consolidated, classified.select("canonical_label", "function"), "canonical_label"
    )


def year_grid(pairs: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every year ``first..last`` for each row of ``pairs`` (no join)."""
    return pairs.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))


def budget_panel(labelled: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Complete panel of the four measures per country, function and year.

    Each measure sums the consolidated amounts, ignoring nulls (null when
    there is none). Every (country, function) with any consolidated row gets
    all years, so gaps are explicit null rows. After the per-year sums, one
    aggregation per (country, function) gathers its in-range year cells (at
    most ``last - first + 1``, bounded by the calendar) and every year of the
    range is looked up in them, so the consolidation runs once and no
    skeleton is joined or unioned back.
    """
    sums = labelled.groupBy(*PANEL_KEY).agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m) for m in MEASURES]
    )
    cell = F.struct(F.col("year").alias("key"),
                    F.struct(*[F.col(m) for m in MEASURES]).alias("value"))
    pairs = sums.groupBy("country_code", "function").agg(
        F.collect_list(F.when(F.col("year").between(first, last), cell)).alias("_cells"))
    years = pairs.select("country_code", "function", F.map_from_entries("_cells").alias("_m"),
                         F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    found = F.try_element_at(F.col("_m"), F.col("year"))
    return years.select("country_code", "function", "year",
                        *[found.getField(m).alias(m) for m in MEASURES])


def execution_rates(panel: DataFrame) -> DataFrame:
    """Spent ÷ planned per row as ratios; null for a missing or zero plan."""
    return panel.withColumns(
        {
            "rate_recurrent": F.try_divide("exec_recurrent", F.nullif("budget_recurrent", F.lit(0.0))),
            "rate_capital": F.try_divide("exec_capital", F.nullif("budget_capital", F.lit(0.0))),
        }
    )


def regime(rate_pct: Column, lo: float = 80.0, hi: float = 110.0) -> Column:
    """'under' below ``lo``, 'normal' within [lo, hi], 'over' above; null stays null."""
    return (
        F.when(rate_pct < lo, "under")
        .when(rate_pct <= hi, "normal")
        .when(rate_pct > hi, "over")
    )


def period_bucket(year: Column) -> Column:
    """Era of a year: up to 2005, up to 2015, then later."""
    return (
        F.when(year <= 2005, "1996-2005")
        .when(year <= 2015, "2006-2015")
        .otherwise("2016-2023")
    )


def status_band(value: Column, low_cut: float, mid_cut: float,
                labels=("red", "amber", "green")) -> Column:
    """Three levels with strict ``<`` cuts; null stays null."""
    return (
        F.when(value < low_cut, labels[0])
        .when(value < mid_cut, labels[1])
        .when(value.isNotNull(), labels[2])
    )


# --- macro indicators -------------------------------------------------------


def macro_long(macro: DataFrame) -> DataFrame:
    """Wide yearly series → one row per series and year, nulls kept."""
    year_cols = [c for c in macro.columns if c.startswith("y") and c[1:].isdigit()]
    ids = ["dataset", "series_code", "country_code", "indicator", "unit_scale"]
    return (
        macro.dropDuplicates(["series_code"])
        .unpivot(ids, year_cols, "year_col", "value")
        .select(*ids, F.substring("year_col", 2, 4).cast("int").alias("year"), "value")
    )


def _scaled(value: Column, unit: Column) -> Column:
    expr = value
    for name, factor in UNIT_FACTORS.items():
        expr = F.when(unit == name, value * factor).otherwise(expr)
    return expr


def repaired_series(long: DataFrame, fallback_only: bool = False) -> DataFrame:
    """Primary-provider series with implausible ones replaced by the fallback.

    A primary series is faulty when its largest absolute value, as stored,
    is below ``FAULTY_BELOW``. A sound one is kept and its gaps filled from
    the fallback; a faulty one is replaced by the fallback entirely. Values
    are rescaled to units first. Series that only the fallback has are added
    with ``fallback_only``.
    """
    key = ["country_code", "indicator"]
    value = _scaled(F.col("value"), F.col("unit_scale"))
    primary = long.filter(F.col("dataset") == PRIMARY)
    faulty = primary.groupBy(*key).agg(
        (F.coalesce(F.max(F.abs("value")), F.lit(0.0)) < FAULTY_BELOW).alias("faulty")
    )
    both = long.filter(F.col("dataset").isin(PRIMARY, FALLBACK)).groupBy(*key, "year").agg(
        F.max(F.when(F.col("dataset") == PRIMARY, value)).alias("a"),
        F.max(F.when(F.col("dataset") == FALLBACK, value)).alias("b"),
        F.bool_or(F.col("dataset") == PRIMARY).alias("in_primary"),
    )
    if not fallback_only:
        both = both.filter("in_primary")
    return both.join(faulty, key, "left" if fallback_only else "inner").select(
        *key,
        "year",
        F.when(F.col("faulty"), F.col("b")).otherwise(F.coalesce("a", "b")).alias("value"),
        F.when(F.col("faulty"), F.when(F.col("b").isNotNull(), F.lit(FALLBACK)))
        .when(F.col("a").isNotNull(), F.lit(PRIMARY))
        .when(F.col("b").isNotNull(), F.lit(FALLBACK))
        .alias("source"),
        "faulty",
    )


def indicator_table(repaired: DataFrame, indicators=INDICATORS) -> DataFrame:
    """One row per (country, year) with a column per indicator."""
    codes = [i.upper() for i in indicators]
    return (
        repaired.filter(F.col("indicator").isin(codes))
        .groupBy("country_code", "year")
        .pivot("indicator", codes)
        .agg(F.max("value"))
        .withColumnsRenamed(dict(zip(codes, indicators)))
    )


def election_flags(events: DataFrame, countries: DataFrame,
                   first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """1 for each country-year with an 'election' event, else 0."""
    grid = year_grid(countries.select("country_code").distinct(), first, last)
    elections = (
        events.filter(F.col("event") == "election")
        .select("country_code", "year").distinct()
        .withColumn("election_year", F.lit(1))
    )
    return grid.join(elections, ["country_code", "year"], "left").select(
        "country_code", "year", F.coalesce("election_year", F.lit(0)).alias("election_year")
    )


def attach_indicators(panel: DataFrame, indicators: DataFrame, events: DataFrame) -> DataFrame:
    """Panel rows with their country-year indicators and election flag.

    Both lookups are keyed by (country, year), bounded by countries × years,
    and broadcast after a size check.
    """
    elections = (
        events.filter(F.col("event") == "election")
        .select("country_code", "year").distinct()
        .withColumn("is_election", F.lit(1))
    )
    out = join_lookup(panel, indicators, ["country_code", "year"])
    out = join_lookup(out, elections, ["country_code", "year"])
    return out.withColumn(
        "election_year", F.coalesce("is_election", F.lit(0))
    ).select(*panel.columns, *INDICATORS, "election_year")


def lag_features(df: DataFrame, cols=LAGGED, by=("country_code", "function"),
                 period: str = "year", suffix: str = "_lag1") -> DataFrame:
    """Previous period's value of ``cols`` within each ``by`` group.

    Null when the previous row is not exactly ``period − 1``. The window is
    partitioned by entity, so each task holds one entity's years.
    """
    w = Window.partitionBy(*by).orderBy(period)
    prev_period = F.lag(period).over(w)
    adjacent = prev_period == F.col(period) - 1
    return df.withColumns(
        {f"{c}{suffix}": F.when(adjacent, F.lag(c).over(w)) for c in cols}
    )


def quantile_bounds(df: DataFrame, col: str, lo: float, hi: float):
    """Linearly interpolated ``lo`` and ``hi`` percentiles of non-null ``col``."""
    row = df.agg(F.percentile(F.col(col), [lo, hi]).alias("q")).first()
    q = row["q"]
    return (q[0], q[1]) if q else (None, None)


CRISIS_YEARS = [2008, 2009, 2015, 2016, 2020]


def flag_quantile_anomalies(rated: DataFrame, crisis_years=CRISIS_YEARS,
                            lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """1 for crisis-year rows whose recurrent rate is outside the [lo, hi] band.

    The percentiles are taken over the whole panel before any slicing, so a
    slice does not move its own thresholds.
    """
    q_lo, q_hi = quantile_bounds(rated, "rate_recurrent", lo, hi)
    rate = F.col("rate_recurrent")
    outside = (rate < F.lit(q_lo)) | (rate > F.lit(q_hi))
    return rated.withColumn(
        "anomaly",
        F.when(F.col("year").isin(crisis_years) & F.coalesce(outside, F.lit(False)), 1)
        .otherwise(0),
    )


def slice_panel(df: DataFrame, year_from: int = 1999, year_to: int = 2023,
                functions=(), countries=()) -> DataFrame:
    """Inclusive year range and optional function and country lists."""
    cond = F.col("year").between(year_from, year_to)
    if functions:
        cond = cond & F.col("function").isin(list(functions))
    if countries:
        cond = cond & F.col("country_code").isin(list(countries))
    return df.filter(cond)


def function_codes(panel: DataFrame) -> DataFrame:
    """0-based code of each function in ascending code-point order.

    Ranked over the distinct functions only (a small, aggregated table).
    """
    functions = panel.select("function").distinct()
    w = Window.orderBy("function")
    return functions.select("function", (F.row_number().over(w) - 1).cast("int").alias("code"))


def clip_upper(col: Column, hi: float) -> Column:
    """Cap at ``hi``; null stays null (``least`` would turn null into ``hi``)."""
    return F.when(col > hi, F.lit(hi)).otherwise(col)


def log_amount(col: Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.when(col.isNotNull(), F.log1p(F.when(col > 0, col).otherwise(F.lit(0.0))))


def model_table(features: DataFrame, codes: DataFrame, cap: float = 300.0,
                required=None) -> DataFrame:
    """Causal-model rows: percent rates capped at ``cap``, log budget, codes.

    ``features`` holds the panel with indicators, rates and lags. Only
    complete cases over the outcome, treatment and indicators are kept.
    """
    required = required or ["rate_recurrent_pct", "election_year", *INDICATORS]
    out = join_lookup(features, codes.withColumnRenamed("code", "function_code"), "function")
    out = out.withColumns(
        {
            "rate_recurrent_pct": clip_upper(100.0 * F.col("rate_recurrent"), cap),
            "rate_capital_pct": clip_upper(100.0 * F.col("rate_capital"), cap),
            "log_budget": log_amount(F.col("budget_recurrent")),
        }
    )
    return out.na.drop(subset=required)


def rescale_percent(df: DataFrame, variables: list[str], ratio_below: float = 3.5) -> DataFrame:
    """Ratios of ``variables`` in percent, one row per row of ``df`` and variable.

    ``always_pct`` is 100 times the value. ``auto_pct`` is so only where the
    variable holds ratios, that is if its largest value in all of ``df`` is at
    most ``ratio_below``; ``auto_rescaled`` tells whether.
    """
    largest = df.agg(*[F.max(v).alias(v) for v in variables]).first()
    ratios = {v: largest[v] is not None and largest[v] <= ratio_below for v in variables}
    entries = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), (100.0 * F.col(v)).alias("always_pct"),
                 ((100.0 if ratios[v] else 1.0) * F.col(v)).alias("auto_pct"), F.lit(ratios[v]).alias("auto_rescaled"))
        for v in variables]))
    return df.select(*PANEL_KEY, entries.alias("entry")).select(*PANEL_KEY, "entry.*")


# Factors from a country's scale of amounts to millions.
TO_MILLIONS = {"Thousands": 0.001, "Millions": 1.0, "Billions": 1000.0}


def in_million_usd(totals: DataFrame, countries: DataFrame, exchange: DataFrame) -> DataFrame:
    """Yearly totals of each country in millions of US dollars, ranked within the year.

    ``exchange`` has the local currency's price of a dollar per country and
    year. A total is null without a rate above 0.
    """
    scale, rate = F.col("amount_scale"), F.col("exchange_rate_lcu_usd")
    factor = None
    for name, value in TO_MILLIONS.items():
        factor = F.when(scale == name, value) if factor is None else factor.when(scale == name, value)
    both = totals.join(countries.dropDuplicates(["country_code"]), "country_code", "left").join(
        exchange.select("country_code", "year", "exchange_rate_lcu_usd"), ["country_code", "year"], "left")
    year = Window.partitionBy("year").orderBy(F.col("budget_recurrent_musd").desc_nulls_last(), "country_code")
    return both.select("country_code", "country_name", "year", *[
        F.when(rate > 0, F.col(m) * factor / rate).alias(f"{m}_musd") for m in MEASURES
    ]).withColumn("rank", F.row_number().over(year))
