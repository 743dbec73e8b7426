"""Panel slices, enrichments and profile statistics stated in plain SQL (DuckDB).

These statements extend the panel chain of ``panel_sql`` with the macro
indicators, lags, quantile flags, slices and the profile tables. They are
an independent statement of what each job returns; the tests run them with
DuckDB beside the Spark jobs and compare rows.
"""

from __future__ import annotations

from budgetlens.plans.panel_sql import CHAIN

# The eleven yearly indicators attached to the panel, in column order.
INDICATORS = [
    "GDP_PER_CAPITA_USD", "GDP_GROWTH_PCT", "INFLATION_CPI_PCT", "EXCHANGE_RATE_LCU_USD",
    "REVENUE_PCT_GDP", "RESOURCE_RENT_PCT_GDP", "ODA_USD", "GOV_EFFECTIVENESS",
    "CONTROL_CORRUPTION", "BUDGET_BALANCE_PCT_GDP", "PUBLIC_DEBT_PCT_GDP",
]

# Years a crisis may flag a quantile anomaly in.
CRISIS_YEARS = "(2008, 2009, 2015, 2016, 2020)"

_CELLS = ", ".join(f"{{'year': {y}, 'value': y{y}}}" for y in range(1972, 2026))

MACRO_CTE = r"""
series AS (SELECT DISTINCT ON (series_code) * FROM macro_series ORDER BY series_code),
cells AS (
  SELECT dataset, country_code, indicator, CAST(cell.year AS INTEGER) AS year,
    cell.value AS raw,
    cell.value * CASE WHEN unit_scale = 'Millions' THEN 1e6 ELSE 1 END AS value
  FROM (SELECT *, unnest([""" + _CELLS + r"""]) AS cell FROM series)
),
prov_a AS (SELECT * FROM cells WHERE dataset = 'PROV_A'),
prov_b AS (SELECT * FROM cells WHERE dataset = 'PROV_B'),
faulty AS (
  SELECT country_code, indicator, coalesce(max(abs(raw)) < 1e-3, false) AS faulty
  FROM prov_a GROUP BY country_code, indicator
),
repaired AS (
  SELECT a.country_code, a.indicator, a.year,
    CASE WHEN f.faulty THEN b.value ELSE coalesce(a.value, b.value) END AS value,
    CASE WHEN f.faulty THEN CASE WHEN b.value IS NOT NULL THEN 'PROV_B' END
         WHEN a.value IS NOT NULL THEN 'PROV_A'
         WHEN b.value IS NOT NULL THEN 'PROV_B' END AS source,
    f.faulty
  FROM prov_a a JOIN faulty f USING (country_code, indicator)
  LEFT JOIN prov_b b USING (country_code, indicator, year)
),
indicators AS (
  SELECT country_code, year, """ + ",\n    ".join(
    f"max(value) FILTER (WHERE indicator = '{i}') AS {i.lower()}" for i in INDICATORS) + r"""
  FROM repaired GROUP BY country_code, year
),
elections AS (
  SELECT DISTINCT country_code, year FROM event_years WHERE event = 'election'
),
enriched AS (
  SELECT p.*, """ + ", ".join(f"i.{i.lower()}" for i in INDICATORS) + r""",
    CASE WHEN e.country_code IS NOT NULL THEN 1 ELSE 0 END AS election_year
  FROM panel p
  LEFT JOIN indicators i USING (country_code, year)
  LEFT JOIN elections e USING (country_code, year)
)"""

FLAGS_CTE = r"""
bounds AS (
  SELECT quantile_cont(rate_recurrent, 0.1) AS q_lo, quantile_cont(rate_recurrent, 0.9) AS q_hi
  FROM rated WHERE rate_recurrent IS NOT NULL
),
flagged AS (
  SELECT r.*,
    CASE WHEN r.year IN """ + CRISIS_YEARS + r"""
          AND (r.rate_recurrent < b.q_lo OR r.rate_recurrent > b.q_hi) THEN 1 ELSE 0 END AS anomaly
  FROM rated r CROSS JOIN bounds b
),
sliced AS (SELECT * FROM flagged WHERE year BETWEEN 1999 AND 2023),
annual AS (
  SELECT country_code, year,
    CASE WHEN sum(budget_recurrent) <> 0 THEN 100.0 * sum(exec_recurrent) / sum(budget_recurrent) END
      AS rate_recurrent_pct,
    CASE WHEN sum(budget_capital) <> 0 THEN 100.0 * sum(exec_capital) / sum(budget_capital) END
      AS rate_capital_pct
  FROM panel GROUP BY country_code, year
)"""


def with_profile_chain(select: str) -> str:
    return "WITH " + CHAIN + "," + MACRO_CTE + "," + FLAGS_CTE + "\n" + select


REPAIRED_MACRO_SERIES = with_profile_chain("SELECT * FROM repaired")

PANEL_WITH_INDICATORS = with_profile_chain("SELECT * FROM enriched")

LAGGED_RATES_AND_INDICATORS = with_profile_chain("""
SELECT cur.country_code, cur.function, cur.year,
  prev.rate_recurrent AS rate_recurrent_lag1, prev.rate_capital AS rate_capital_lag1,
  prev.gdp_growth_pct AS gdp_growth_pct_lag1, prev.inflation_cpi_pct AS inflation_cpi_pct_lag1,
  prev.exchange_rate_lcu_usd AS exchange_rate_lcu_usd_lag1, prev.revenue_pct_gdp AS revenue_pct_gdp_lag1
FROM (SELECT e.*, r.rate_recurrent, r.rate_capital FROM enriched e
      JOIN rated r USING (country_code, function, year)) cur
LEFT JOIN (SELECT e.*, r.rate_recurrent, r.rate_capital FROM enriched e
      JOIN rated r USING (country_code, function, year)) prev
  ON prev.country_code = cur.country_code AND prev.function = cur.function
  AND prev.year = cur.year - 1""")

CRISIS_QUANTILE_FLAGS = with_profile_chain(
    "SELECT country_code, function, year, rate_recurrent, anomaly FROM flagged")

DEFAULT_PANEL_SLICE = with_profile_chain("""
SELECT country_code, function, year, budget_recurrent, exec_recurrent, rate_recurrent,
  rate_capital, anomaly FROM sliced""")

PANEL_WITH_FUNCTION_GROUPS = with_profile_chain("""
SELECT p.country_code, p.function, p.year, g.fgroup, p.budget_recurrent, p.exec_recurrent
FROM panel p JOIN function_groups g ON g.function = p.function""")

FUNCTION_ORDINAL_CODES = with_profile_chain("""
SELECT function, CAST(row_number() OVER (ORDER BY function COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT function FROM panel)""")

RATE_STATUS_BANDS = with_profile_chain("""
SELECT country_code, year,
  CASE WHEN rate_recurrent_pct < 60 THEN 'red' WHEN rate_recurrent_pct < 80 THEN 'amber'
       WHEN rate_recurrent_pct IS NOT NULL THEN 'green' END AS band_recurrent,
  CASE WHEN rate_capital_pct < 40 THEN 'red' WHEN rate_capital_pct < 80 THEN 'amber'
       WHEN rate_capital_pct IS NOT NULL THEN 'green' END AS band_capital
FROM annual""")

YEARLY_MEANS_WITH_INDICATORS = with_profile_chain("""
SELECT country_code, year, 100.0 * avg(rate_recurrent) AS mean_recurrent_pct,
  100.0 * avg(rate_capital) AS mean_capital_pct,
  first(gdp_growth_pct ORDER BY function) FILTER (WHERE gdp_growth_pct IS NOT NULL) AS gdp_growth_pct,
  first(inflation_cpi_pct ORDER BY function) FILTER (WHERE inflation_cpi_pct IS NOT NULL)
    AS inflation_cpi_pct
FROM (SELECT e.*, r.rate_recurrent, r.rate_capital FROM enriched e
      JOIN rated r USING (country_code, function, year))
GROUP BY country_code, year""")

REGIME_COUNTS = with_profile_chain("""
SELECT regime, n, 100.0 * n / sum(n) OVER () AS share_pct,
  CAST(row_number() OVER (ORDER BY n DESC, regime ASC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT CASE WHEN 100.0 * rate_recurrent < 80 THEN 'under'
              WHEN 100.0 * rate_recurrent <= 110 THEN 'normal'
              WHEN 100.0 * rate_recurrent > 110 THEN 'over' END AS regime,
    CAST(count(*) AS BIGINT) AS n
  FROM rated GROUP BY 1
)""")

RECURRENT_RATE_HISTOGRAM = with_profile_chain("""
, vals AS (SELECT 100.0 * rate_recurrent AS v FROM rated WHERE rate_recurrent IS NOT NULL),
lim AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
bins AS (
  SELECT CAST(b.range AS INTEGER) AS bin,
    CASE WHEN hi > lo THEN lo + (b.range - 1) * ((hi - lo) / 30) ELSE lo END AS lower,
    CASE WHEN hi > lo THEN lo + b.range * ((hi - lo) / 30) ELSE hi END AS upper,
    hi > lo AND b.range < 30 AS open_right
  FROM lim, range(1, 31) b
  WHERE hi > lo OR b.range = 1
)
SELECT bins.bin, bins.lower, bins.upper, CAST(count(vals.v) AS BIGINT) AS n
FROM bins LEFT JOIN vals
  ON vals.v >= bins.lower AND (vals.v < bins.upper OR NOT bins.open_right)
GROUP BY ALL""")

TOP_FUNCTIONS_BY_MEAN_BUDGET = with_profile_chain("""
SELECT country_code, CAST(rk AS INTEGER) AS rank, function, mean_budget FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY mean_budget DESC, function) AS rk
  FROM (SELECT country_code, function, avg(budget_recurrent) AS mean_budget FROM panel
        GROUP BY ALL HAVING count(budget_recurrent) > 0)
) WHERE rk <= 10""")

FUNCTIONS_BY_MEDIAN_RATE = with_profile_chain("""
SELECT function, mean_pct, median_pct,
  CAST(row_number() OVER (ORDER BY median_pct DESC NULLS LAST, function) AS INTEGER) AS rank
FROM (SELECT function, avg(100.0 * rate_recurrent) AS mean_pct,
        quantile_cont(100.0 * rate_recurrent, 0.5) AS median_pct
      FROM rated GROUP BY function)""")

ERA_MEAN_RATES = with_profile_chain("""
SELECT country_code, era, avg(rate_recurrent_pct) AS rate_recurrent_pct,
  avg(rate_capital_pct) AS rate_capital_pct, CAST(count(*) AS BIGINT) AS n_years
FROM (
  SELECT *, CASE WHEN year BETWEEN 1996 AND 2001 THEN 'early'
                 WHEN year BETWEEN 2006 AND 2011 THEN 'middle'
                 WHEN year BETWEEN 2018 AND 2023 THEN 'late' END AS era
  FROM annual
) WHERE era IS NOT NULL GROUP BY country_code, era""")

ELECTION_TIMELINE = with_profile_chain("""
SELECT country_code, year, mean_rate_pct, election_year,
  avg(mean_rate_pct) OVER (PARTITION BY country_code) AS overall_mean_pct
FROM (
  SELECT country_code, year, 100.0 * avg(rate_recurrent) AS mean_rate_pct,
    max(election_year) AS election_year
  FROM (SELECT e.*, r.rate_recurrent FROM enriched e JOIN rated r USING (country_code, function, year))
  GROUP BY country_code, year
)""")

TWO_FUNCTION_COMPARISON = with_profile_chain("""
SELECT function, year, 100.0 * avg(rate_recurrent) AS mean_recurrent_pct,
  100.0 * avg(rate_capital) AS mean_capital_pct, CAST(sum(anomaly) AS BIGINT) AS n_anomalies,
  CAST(count(*) AS BIGINT) AS n_rows
FROM flagged WHERE function IN ('SANTE', 'DEFENSE')
GROUP BY GROUPING SETS ((function, year), (function))""")

FLAGGED_ANOMALY_LIST = with_profile_chain("""
SELECT country_code, function, year, budget_recurrent, exec_recurrent,
  100.0 * rate_recurrent AS rate_recurrent_pct,
  100.0 * (SELECT count(*) FROM sliced WHERE anomaly = 1) / (SELECT count(*) FROM sliced) AS share_pct
FROM sliced WHERE anomaly = 1""")

SLICE_KPI_ALERTS = with_profile_chain("""
SELECT mean_recurrent_pct, mean_capital_pct, n_anomalies, n_rows, under_pct,
  coalesce(mean_recurrent_pct < 60, false) AS alert_low_execution,
  n_anomalies > 0.15 * n_rows AS alert_anomalies,
  coalesce(under_pct > 70, false) AS alert_under
FROM (
  SELECT 100.0 * avg(rate_recurrent) AS mean_recurrent_pct, 100.0 * avg(rate_capital) AS mean_capital_pct,
    CAST(sum(anomaly) AS BIGINT) AS n_anomalies, CAST(count(*) AS BIGINT) AS n_rows,
    100.0 * count_if(100.0 * rate_recurrent < 80) / count(*) AS under_pct
  FROM sliced
)""")

# Variables correlated pairwise, and the numeric and all columns profiled.
CORRELATED = ["rate_recurrent", "rate_capital", "log_budget",
              *[i.lower() for i in INDICATORS], "election_year"]
AMOUNTS = ["budget_recurrent", "exec_recurrent", "budget_capital", "exec_capital"]
DESCRIBED = [*AMOUNTS, *[i.lower() for i in INDICATORS], "election_year",
             "rate_recurrent", "rate_capital"]
ALL_COLUMNS = ["country_code", "function", "year", *DESCRIBED]


def _unpivot(columns: list[str], cast: str, nulls: bool) -> str:
    """Long (rid, var, val) rows of the rated and enriched panel."""
    keep = "INCLUDE NULLS" if nulls else "EXCLUDE NULLS"
    cols = ", ".join(f"CAST({c} AS {cast}) AS {c}" for c in columns)
    return f"""
, wide AS (
  SELECT row_number() OVER () AS rid, {cols}
  FROM (SELECT e.*, r.rate_recurrent, r.rate_capital,
          ln(1 + CASE WHEN e.budget_recurrent > 0 THEN e.budget_recurrent
                    WHEN e.budget_recurrent IS NOT NULL THEN 0 END) AS log_budget
        FROM enriched e JOIN rated r USING (country_code, function, year))
),
long AS (SELECT * FROM wide UNPIVOT {keep} (val FOR var IN ({", ".join(columns)})))"""


PAIRWISE_PEARSON = with_profile_chain(_unpivot(CORRELATED, "DOUBLE", False) + """,
pearson AS (
  SELECT a.var AS var_a, b.var AS var_b,
    CASE WHEN count(*) >= 2 AND var_pop(a.val) > 0 AND var_pop(b.val) > 0
         THEN greatest(-1.0, least(1.0, corr(a.val, b.val))) END AS r,
    CAST(count(*) AS BIGINT) AS n_pairs
  FROM long a JOIN long b USING (rid) GROUP BY ALL
)
SELECT * FROM pearson""")

STRONGEST_RATE_CORRELATIONS = PAIRWISE_PEARSON.replace("SELECT * FROM pearson", """
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, var_b) AS INTEGER) AS rank,
  var_b AS variable, r, n_pairs
FROM pearson WHERE var_a = 'rate_recurrent' AND var_b <> 'rate_recurrent' AND r IS NOT NULL
ORDER BY rank LIMIT 10""")

NUMERIC_COLUMN_SUMMARY = with_profile_chain(_unpivot(DESCRIBED, "DOUBLE", True) + """
SELECT var AS variable, CAST(count(val) AS BIGINT) AS n, avg(val) AS mean, stddev_samp(val) AS std,
  min(val) AS min, quantile_cont(val, 0.25) AS q25, quantile_cont(val, 0.5) AS median,
  quantile_cont(val, 0.75) AS q75, max(val) AS max,
  100.0 * count_if(val IS NULL) / count(*) AS missing_pct,
  CASE WHEN avg(val) <> 0 THEN 100.0 * stddev_samp(val) / abs(avg(val)) END AS cv
FROM long GROUP BY var""")

VARIABLE_COMPLETENESS = with_profile_chain(_unpivot(ALL_COLUMNS, "VARCHAR", True) + """
SELECT l.var AS variable, 100.0 * count(l.val) / count(*) AS filled_pct,
  CAST(count(*) - count(l.val) AS BIGINT) AS n_missing, d.vtype, d.category,
  CASE WHEN 100.0 * count(l.val) / count(*) < 60 THEN 'low'
       WHEN 100.0 * count(l.val) / count(*) < 80 THEN 'medium' ELSE 'high' END AS band
FROM long l LEFT JOIN variable_dictionary d ON d.variable = l.var
GROUP BY l.var, d.vtype, d.category""")

PANEL_SIZE_OVERVIEW = with_profile_chain("""
SELECT CAST(count(*) AS BIGINT) AS n_rows, 19 AS n_columns,
  CAST(count(DISTINCT country_code) AS BIGINT) AS n_countries,
  CAST(count(DISTINCT function) AS BIGINT) AS n_functions,
  CAST(count(DISTINCT year) AS BIGINT) AS n_years,
  min(year) AS year_min, max(year) AS year_max,
  CAST(""" + " + ".join(f"count({c})" for c in [
      "country_code", "function", "year", *AMOUNTS, *[i.lower() for i in INDICATORS],
      "election_year"]) + """ AS BIGINT) AS filled_cells,
  CAST(19 * count(*) - (""" + " + ".join(f"count({c})" for c in [
      "country_code", "function", "year", *AMOUNTS, *[i.lower() for i in INDICATORS],
      "election_year"]) + """) AS BIGINT) AS missing_cells
FROM enriched""")

RATE_BOX_STATS_BY_FUNCTION = with_profile_chain("""
, vals AS (SELECT function, 100.0 * rate_recurrent AS v FROM rated WHERE rate_recurrent IS NOT NULL),
quart AS (
  SELECT function, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY function
),
whisk AS (
  SELECT q.*, q.q3 - q.q1 AS iqr,
    min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
    max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
  FROM quart q JOIN vals v USING (function) GROUP BY ALL
)
SELECT w.function, w.n, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi,
  CAST(count_if(v.v < w.whisker_lo OR v.v > w.whisker_hi) AS BIGINT) AS n_outliers,
  CAST(row_number() OVER (ORDER BY w.median, w.function) AS INTEGER) AS "order"
FROM whisk w JOIN vals v USING (function)
GROUP BY w.function, w.n, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi""")

INDICATOR_DISTRIBUTION_BY_ERA = with_profile_chain("""
, yearly AS (
  UNPIVOT (
    SELECT country_code, year, """ + ", ".join(
        f"avg({i.lower()}) AS {i.lower()}" for i in INDICATORS) + """
    FROM enriched GROUP BY country_code, year
  ) ON """ + ", ".join(i.lower() for i in INDICATORS) + """ INTO NAME indicator VALUE v
)
SELECT CASE WHEN year <= 2005 THEN '1996-2005' WHEN year <= 2015 THEN '2006-2015'
            ELSE '2016-2023' END AS era, indicator,
  CAST(count(v) AS BIGINT) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM yearly GROUP BY ALL HAVING count(v) > 0""")

COUNTRY_RATE_MATRIX = with_profile_chain("""
SELECT function, """ + ",\n  ".join(
    f'100.0 * avg(rate_recurrent) FILTER (WHERE year = {y}) AS "{y}"' for y in range(1996, 2024)) + """
FROM rated WHERE country_code = 'KVR'
GROUP BY function HAVING count(rate_recurrent) > 0""")

MODEL_TABLE_CTE = """
, codes AS (
  SELECT function, CAST(row_number() OVER (ORDER BY function COLLATE "C") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT function FROM panel)
),
model AS (
  SELECT e.country_code, e.function, e.year,
    CASE WHEN r.rate_recurrent IS NOT NULL THEN least(100.0 * r.rate_recurrent, 300) END
      AS rate_recurrent_pct,
    CASE WHEN r.rate_capital IS NOT NULL THEN least(100.0 * r.rate_capital, 300) END
      AS rate_capital_pct,
    ln(1 + CASE WHEN e.budget_recurrent > 0 THEN e.budget_recurrent
                WHEN e.budget_recurrent IS NOT NULL THEN 0 END) AS log_budget,
    c.code AS function_code, e.election_year, """ + ", ".join(
        f"e.{i.lower()}" for i in INDICATORS) + """
  FROM enriched e JOIN rated r USING (country_code, function, year)
  JOIN codes c USING (function)
  WHERE r.rate_recurrent IS NOT NULL AND e.election_year IS NOT NULL
    AND """ + " AND ".join(f"e.{i.lower()} IS NOT NULL" for i in INDICATORS) + """
)"""

MODEL_TABLE = with_profile_chain(MODEL_TABLE_CTE + """
SELECT country_code, function, year, rate_recurrent_pct, rate_capital_pct, log_budget,
  function_code, election_year FROM model""")

TRAIN_TEST_YEARS = with_profile_chain(MODEL_TABLE_CTE + """
SELECT country_code, function, year, CASE WHEN year <= 2015 THEN 'train' ELSE 'test' END AS split
FROM model WHERE year <= 2023""")

STANDARDIZED_INDICATORS = with_profile_chain(MODEL_TABLE_CTE + """,
long AS (
  SELECT * FROM model UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(
      i.lower() for i in INDICATORS) + """))
)
SELECT country_code, function, year, variable,
  CASE WHEN stddev_pop(x) OVER w = 0 THEN 0.0
       ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END AS z
FROM long WINDOW w AS (PARTITION BY variable)""")

MEDIAN_IMPUTED_INDICATORS = with_profile_chain("""
, long AS (
  SELECT country_code, function, year, variable, x FROM enriched
  UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(i.lower() for i in INDICATORS) + """))
),
med AS (SELECT variable, quantile_cont(x, 0.5) AS m FROM long GROUP BY variable)
SELECT country_code, function, year, variable, coalesce(x, m) AS value,
  x IS NULL AND m IS NOT NULL AS imputed
FROM long JOIN med USING (variable)""")

SQL_BY_JOB = {
    "replace_faulty_series": REPAIRED_MACRO_SERIES,
    "attach_macro_indicators": PANEL_WITH_INDICATORS,
    "lag_features": LAGGED_RATES_AND_INDICATORS,
    "flag_quantile_anomalies": CRISIS_QUANTILE_FLAGS,
    "filter_panel": DEFAULT_PANEL_SLICE,
    "assign_function_groups": PANEL_WITH_FUNCTION_GROUPS,
    "encode_function_ordinal": FUNCTION_ORDINAL_CODES,
    "status_bands": RATE_STATUS_BANDS,
    "mean_by_year": YEARLY_MEANS_WITH_INDICATORS,
    "regime_value_counts": REGIME_COUNTS,
    "rate_histogram": RECURRENT_RATE_HISTOGRAM,
    "top_functions_by_budget": TOP_FUNCTIONS_BY_MEAN_BUDGET,
    "rank_functions_by_rate": FUNCTIONS_BY_MEDIAN_RATE,
    "era_summary": ERA_MEAN_RATES,
    "election_timeline": ELECTION_TIMELINE,
    "compare_two_functions": TWO_FUNCTION_COMPARISON,
    "list_anomalies": FLAGGED_ANOMALY_LIST,
    "kpi_alerts": SLICE_KPI_ALERTS,
    "correlation_matrix": PAIRWISE_PEARSON,
    "top_correlations": STRONGEST_RATE_CORRELATIONS,
    "describe_panel_columns": NUMERIC_COLUMN_SUMMARY,
    "completeness_by_variable": VARIABLE_COMPLETENESS,
    "panel_overview": PANEL_SIZE_OVERVIEW,
    "box_stats_by_function": RATE_BOX_STATS_BY_FUNCTION,
    "era_distribution": INDICATOR_DISTRIBUTION_BY_ERA,
    "pivot_rate_matrix": COUNTRY_RATE_MATRIX,
    "model_features": MODEL_TABLE,
    "temporal_split": TRAIN_TEST_YEARS,
}
