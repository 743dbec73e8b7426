"""The panel chain stated in plain SQL (DuckDB dialect), as an independent check.

Each constant is a complete query over the source tables registered as
views under their own names. The statements spell out the same semantics
as the Spark jobs in a different way (window ranking instead of struct
maxima, joins instead of broadcasts) so that a disagreement points at a
bug in one of them. The tests run them with DuckDB beside the Spark jobs.
"""

from __future__ import annotations

# Distinct lines, parsed amounts, normalised labels and the ministry flag.
LINES_CTE = r"""
lines AS (
  SELECT DISTINCT ON (line_id) * FROM execution_lines ORDER BY line_id
),
parsed AS (
  SELECT *,
    upper(trim(regexp_replace(
      replace(replace(strip_accents(trim(regexp_replace(coalesce(ministry_label, ''),
        '[\s\x{00A0}\x{0B}]+', ' ', 'g'))), '–', '-'), '—', '-'),
      '\.+$', ''))) AS label_norm,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amt AS DOUBLE) END AS amount
  FROM (
    SELECT *, replace(replace(replace(replace(
      regexp_replace(amount_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'),
      '''', ''), ' ', ''), chr(160), ''), ',', '.') AS amt
    FROM lines
  )
),
kept AS (
  SELECT * FROM parsed
  WHERE NOT (label_norm IN ('', 'NAN', 'NONE', '-')
    OR starts_with(label_norm, 'TOTAL') OR starts_with(label_norm, 'SOUS-TOTAL')
    OR starts_with(label_norm, 'SOURCE') OR contains(label_norm, 'TABLEAU')
    OR regexp_matches(label_norm, '^(?:[A-Z]|[IVX]+)\.\s'))
),
rules AS (SELECT DISTINCT ON (rule_set, priority) * FROM label_rules ORDER BY rule_set, priority),
canon AS (
  SELECT l.label_norm,
    coalesce(arg_min(r.label, r.priority), l.label_norm) AS canonical_label,
    min(r.priority) AS matched_priority
  FROM (SELECT DISTINCT label_norm FROM kept) l
  LEFT JOIN (SELECT * FROM rules WHERE rule_set = 'alias') r
    ON regexp_matches(l.label_norm, r.pattern)
  GROUP BY l.label_norm
)"""


def classified_cte(rule_set: str = "function_v2", default: str = "NON_CLASSIFIE") -> str:
    """Function of each canonical label: rule, else override, else default."""
    return rf"""
by_rule AS (
  SELECT c.canonical_label, arg_min(r.label, r.priority) AS fn
  FROM (SELECT DISTINCT canonical_label FROM canon) c
  LEFT JOIN (SELECT * FROM rules WHERE rule_set = '{rule_set}') r
    ON regexp_matches(c.canonical_label, r.pattern)
  GROUP BY c.canonical_label
),
by_override AS (
  SELECT c.canonical_label, arg_min(r.label, r.priority) AS fn
  FROM canon c
  LEFT JOIN (SELECT * FROM rules WHERE rule_set = 'override') r
    ON regexp_matches(c.label_norm, r.pattern)
  GROUP BY c.canonical_label
),
classified AS (
  SELECT '{rule_set}' AS rule_set, b.canonical_label,
    coalesce(b.fn, o.fn, '{default}') AS function,
    CASE WHEN b.fn IS NOT NULL THEN 'rule' WHEN o.fn IS NOT NULL THEN 'override'
         ELSE 'default' END AS source
  FROM by_rule b JOIN by_override o USING (canonical_label)
)"""


CONSOLIDATED_CTE = r"""
report_sums AS (
  SELECT k.report_id, k.admin_code, k.country_code, c.canonical_label, k.year, k.measure,
    sum(k.amount) AS amount
  FROM kept k JOIN canon c USING (label_norm)
  GROUP BY ALL
),
ranked AS (
  SELECT s.*,
    row_number() OVER (PARTITION BY admin_code, country_code, canonical_label, year, measure
      ORDER BY (s.amount IS NOT NULL) DESC, rf.vintage DESC NULLS LAST, rf.release DESC NULLS LAST,
               rf.received_at DESC NULLS LAST, s.report_id DESC) AS rn,
    count(*) OVER (PARTITION BY admin_code, country_code, canonical_label, year, measure) AS n_reports
  FROM report_sums s
  LEFT JOIN (SELECT report_id, vintage, release, received_at FROM report_files) rf USING (report_id)
),
consolidated AS (
  SELECT admin_code, country_code, canonical_label, CAST(year AS INTEGER) AS year, measure,
    amount, report_id AS source_report_id, CAST(n_reports AS BIGINT) AS n_reports
  FROM ranked WHERE rn = 1
)"""

PANEL_CTE = r"""
measure_sums AS (
  SELECT c.country_code, f.function, c.year,
    sum(amount) FILTER (WHERE measure = 'budget_recurrent') AS budget_recurrent,
    sum(amount) FILTER (WHERE measure = 'exec_recurrent') AS exec_recurrent,
    sum(amount) FILTER (WHERE measure = 'budget_capital') AS budget_capital,
    sum(amount) FILTER (WHERE measure = 'exec_capital') AS exec_capital
  FROM consolidated c JOIN classified f USING (canonical_label)
  GROUP BY ALL
),
panel AS (
  SELECT p.country_code, p.function, CAST(y.range AS INTEGER) AS year,
    s.budget_recurrent, s.exec_recurrent, s.budget_capital, s.exec_capital
  FROM (SELECT DISTINCT country_code, function FROM measure_sums) p
  CROSS JOIN range(1996, 2024) y
  LEFT JOIN measure_sums s
    ON s.country_code = p.country_code AND s.function = p.function AND s.year = y.range
),
rated AS (
  SELECT *,
    CASE WHEN budget_recurrent <> 0 THEN exec_recurrent / budget_recurrent END AS rate_recurrent,
    CASE WHEN budget_capital <> 0 THEN exec_capital / budget_capital END AS rate_capital
  FROM panel
)"""

CHAIN = ",".join([LINES_CTE, classified_cte(), CONSOLIDATED_CTE, PANEL_CTE])


def with_chain(select: str) -> str:
    return "WITH " + CHAIN + "\n" + select


PARSE_AMOUNT_TEXT = "WITH" + LINES_CTE + "\nSELECT line_id, amount_text, amount FROM parsed"

NORMALIZE_MINISTRY_LABELS = "WITH" + LINES_CTE + """
SELECT ministry_label, any_value(label_norm) AS label_norm, CAST(count(*) AS BIGINT) AS n_lines
FROM parsed GROUP BY ministry_label"""

DROP_NON_MINISTRY_ROWS = "WITH" + LINES_CTE + """
SELECT line_id, report_id, admin_code, ministry_label, label_norm, year, measure, amount_text
FROM kept"""

CANONICALIZE_LABELS = "WITH" + LINES_CTE + """
SELECT label_norm, canonical_label, CAST(matched_priority AS INTEGER) AS matched_priority FROM canon"""

CLASSIFY_FUNCTIONS = "WITH" + LINES_CTE + "," + classified_cte() + """
SELECT rule_set, canonical_label, function, source FROM classified"""

CONSOLIDATE_VINTAGES = "WITH" + LINES_CTE + "," + CONSOLIDATED_CTE + """
SELECT * FROM consolidated"""

BUILD_BUDGET_PANEL = with_chain("SELECT * FROM panel")

EXECUTION_RATES = with_chain(
    "SELECT country_code, function, year, rate_recurrent, rate_capital FROM rated")

ANNUAL_EXECUTION_TOTALS = with_chain("""
SELECT country_code, year, budget_recurrent, exec_recurrent, budget_capital, exec_capital,
  CASE WHEN budget_recurrent <> 0 THEN 100.0 * exec_recurrent / budget_recurrent END AS rate_recurrent_pct,
  CASE WHEN budget_capital <> 0 THEN 100.0 * exec_capital / budget_capital END AS rate_capital_pct
FROM (
  SELECT country_code, year, sum(budget_recurrent) AS budget_recurrent,
    sum(exec_recurrent) AS exec_recurrent, sum(budget_capital) AS budget_capital,
    sum(exec_capital) AS exec_capital
  FROM panel GROUP BY country_code, year
)""")

MEAN_RATE_BY_FUNCTION = with_chain("""
SELECT country_code, function, 100.0 * avg(rate_recurrent) AS mean_recurrent_pct,
  100.0 * avg(rate_capital) AS mean_capital_pct, CAST(count(*) AS BIGINT) AS n_rows
FROM rated GROUP BY country_code, function""")

CLASSIFY_REGIME = with_chain("""
SELECT country_code, function, year, 100.0 * rate_recurrent AS rate_recurrent_pct,
  CASE WHEN 100.0 * rate_recurrent < 80 THEN 'under' WHEN 100.0 * rate_recurrent <= 110 THEN 'normal'
       WHEN 100.0 * rate_recurrent > 110 THEN 'over' END AS regime,
  CASE WHEN 100.0 * rate_capital < 80 THEN 'under' WHEN 100.0 * rate_capital <= 110 THEN 'normal'
       WHEN 100.0 * rate_capital > 110 THEN 'over' END AS regime_capital
FROM rated""")

MISSING_BY_YEAR = with_chain("""
SELECT year, cells, missing, 100.0 * missing / cells AS missing_pct, 100.0 * missing / cells >= 50 AS warn
FROM (
  SELECT year, CAST(4 * count(*) AS BIGINT) AS cells,
    CAST(count_if(budget_recurrent IS NULL) + count_if(exec_recurrent IS NULL)
       + count_if(budget_capital IS NULL) + count_if(exec_capital IS NULL) AS BIGINT) AS missing
  FROM panel GROUP BY year
)""")

REPORT_INVENTORY = """
SELECT f.report_id, f.admin_code, f.country_code, f.vintage, f.release, f.file_name, f.byte_size,
  f.pages, f.received_at IS NOT NULL AS arrived, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines,
  CASE WHEN f.received_at IS NULL THEN 'missing' WHEN coalesce(l.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM report_files f
LEFT JOIN (SELECT report_id, count(DISTINCT line_id) AS n FROM execution_lines GROUP BY report_id) l
  USING (report_id)"""

FLAG_ELECTION_YEARS = """
SELECT c.country_code, CAST(y.range AS INTEGER) AS year,
  CASE WHEN EXISTS (SELECT 1 FROM event_years e WHERE e.country_code = c.country_code
    AND e.year = y.range AND e.event = 'election') THEN 1 ELSE 0 END AS election_year
FROM (SELECT DISTINCT country_code FROM countries) c CROSS JOIN range(1996, 2024) y"""

UNPIVOT_MACRO_SERIES = """
WITH series AS (SELECT DISTINCT ON (series_code) * FROM macro_series ORDER BY series_code)
SELECT dataset, series_code, country_code, indicator, unit_scale,
  CAST(cell.year AS INTEGER) AS year, cell.value AS value
FROM (SELECT *, unnest([""" + ", ".join(
    f"{{'year': {y}, 'value': y{y}}}" for y in range(1972, 2026)) + """]) AS cell FROM series)"""

PERIOD_BUCKET = with_chain("""
SELECT DISTINCT year, CASE WHEN year <= 2005 THEN '1996-2005' WHEN year <= 2015 THEN '2006-2015'
  ELSE '2016-2023' END AS era FROM panel""")

REGIME_SUMMARY = with_chain("""
SELECT rate, CAST(count(*) AS BIGINT) AS n, avg(pct) AS mean, quantile_cont(pct, 0.5) AS median,
  stddev_samp(pct) AS std,
  100.0 * count_if(pct < 80) / count(*) AS under_pct,
  100.0 * count_if(pct >= 80 AND pct <= 110) / count(*) AS normal_pct,
  100.0 * count_if(pct > 110) / count(*) AS over_pct
FROM (
  SELECT 'recurrent' AS rate, 100.0 * rate_recurrent AS pct FROM rated
  UNION ALL SELECT 'capital', 100.0 * rate_capital FROM rated
) WHERE pct IS NOT NULL GROUP BY rate""")

FUNCTION_LABEL_COVERAGE = "WITH" + LINES_CTE + "," + classified_cte() + """
SELECT function, n_labels, 100.0 * n_labels / sum(n_labels) OVER () AS share_pct,
  100.0 * coalesce(sum(n_labels) FILTER (WHERE function = 'NON_CLASSIFIE') OVER (), 0)
    / sum(n_labels) OVER () AS unclassified_pct,
  CASE WHEN 100.0 * coalesce(sum(n_labels) FILTER (WHERE function = 'NON_CLASSIFIE') OVER (), 0)
         / sum(n_labels) OVER () > 5 THEN 'fail'
       WHEN 100.0 * coalesce(sum(n_labels) FILTER (WHERE function = 'NON_CLASSIFIE') OVER (), 0)
         / sum(n_labels) OVER () > 2 THEN 'warn' ELSE 'pass' END AS verdict
FROM (SELECT function, CAST(count(DISTINCT canonical_label) AS BIGINT) AS n_labels
      FROM classified GROUP BY function)"""

OLD_AND_NEW_TAXONOMY_GAPS = "WITH" + LINES_CTE + """,
labels AS (SELECT DISTINCT canonical_label FROM canon),
matched AS (
  SELECT l.canonical_label,
    EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'function_v1'
            AND regexp_matches(l.canonical_label, r.pattern)) AS m_old,
    EXISTS (SELECT 1 FROM rules r WHERE r.rule_set = 'function_v2'
            AND regexp_matches(l.canonical_label, r.pattern)) AS m_new
  FROM labels l
)
SELECT CAST(count(*) AS BIGINT) AS n_labels,
  CAST(count_if(NOT m_old) AS BIGINT) AS unclassified_old,
  CAST(count_if(NOT m_new) AS BIGINT) AS unclassified_new,
  100.0 * count_if(NOT m_old) / count(*) AS pct_old,
  100.0 * count_if(NOT m_new) / count(*) AS pct_new,
  100.0 * count_if(NOT m_new) / count(*) - 100.0 * count_if(NOT m_old) / count(*) AS difference_pct
FROM matched"""

FUNCTION_MEMBERS = "WITH" + LINES_CTE + "," + classified_cte() + """
SELECT function, list_sort(list(DISTINCT canonical_label)) AS members,
  CAST(count(DISTINCT canonical_label) AS BIGINT) AS n_members
FROM classified GROUP BY function"""

TWO_VINTAGE_MERGE = "WITH" + LINES_CTE + "," + CONSOLIDATED_CTE + """,
vintage_sums AS (
  SELECT s.admin_code, s.canonical_label, CAST(s.year AS INTEGER) AS year, rf.vintage, s.amount,
    row_number() OVER (PARTITION BY s.admin_code, s.canonical_label, s.year, rf.vintage
      ORDER BY (s.amount IS NOT NULL) DESC, rf.release DESC NULLS LAST,
               rf.received_at DESC NULLS LAST, s.report_id DESC) AS rn
  FROM report_sums s JOIN report_files rf USING (report_id)
  WHERE s.measure = 'budget_recurrent' AND rf.vintage IN (2005, 2014)
)
SELECT admin_code, canonical_label, year,
  coalesce(max(amount) FILTER (WHERE vintage = 2014), max(amount) FILTER (WHERE vintage = 2005)) AS amount,
  bool_or(vintage = 2005) AS in_old, bool_or(vintage = 2014) AS in_new
FROM vintage_sums WHERE rn = 1 GROUP BY admin_code, canonical_label, year"""

SQL_BY_JOB = {
    "parse_amount_text": PARSE_AMOUNT_TEXT,
    "normalize_ministry_labels": NORMALIZE_MINISTRY_LABELS,
    "drop_non_ministry_rows": DROP_NON_MINISTRY_ROWS,
    "canonicalize_labels": CANONICALIZE_LABELS,
    "classify_functions": CLASSIFY_FUNCTIONS,
    "consolidate_vintages": CONSOLIDATE_VINTAGES,
    "build_budget_panel": BUILD_BUDGET_PANEL,
    "execution_rates": EXECUTION_RATES,
    "annual_execution_totals": ANNUAL_EXECUTION_TOTALS,
    "mean_rate_by_function": MEAN_RATE_BY_FUNCTION,
    "classify_regime": CLASSIFY_REGIME,
    "missing_by_year": MISSING_BY_YEAR,
    "report_inventory": REPORT_INVENTORY,
    "flag_election_years": FLAG_ELECTION_YEARS,
    "unpivot_macro_series": UNPIVOT_MACRO_SERIES,
    "period_bucket": PERIOD_BUCKET,
    "regime_summary": REGIME_SUMMARY,
    "taxonomy_coverage": FUNCTION_LABEL_COVERAGE,
    "compare_taxonomies": OLD_AND_NEW_TAXONOMY_GAPS,
    "category_members": FUNCTION_MEMBERS,
    "merge_two_vintages": TWO_VINTAGE_MERGE,
}
