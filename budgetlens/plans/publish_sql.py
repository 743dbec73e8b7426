"""Published tables, audits and placebo effects in plain SQL (DuckDB dialect)."""

from __future__ import annotations

from budgetlens.plans.panel_sql import CONSOLIDATED_CTE, LINES_CTE, classified_cte, with_chain
from budgetlens.plans.profile_sql import MODEL_TABLE

READABLE_PANEL = with_chain("""
, scaled AS (
  SELECT r.*, coalesce(c.country_name, r.country_code) AS country_name,
    CASE c.amount_scale WHEN 'Thousands' THEN 0.001 WHEN 'Millions' THEN 1.0 WHEN 'Billions' THEN 1000.0 END AS f
  FROM rated r LEFT JOIN countries c USING (country_code)
), rounded AS (
  SELECT *, round(budget_recurrent * f, 4) AS a, round(exec_recurrent * f, 4) AS b, round(budget_capital * f, 4) AS c,
    round(exec_capital * f, 4) AS d, round(100 * rate_recurrent, 4) AS e, round(100 * rate_capital, 4) AS g
  FROM scaled
)
SELECT row_number() OVER (ORDER BY function, year, country_code) AS position, country_name,
  country_code, function, year,
  coalesce(a, 0) AS budget_recurrent_m, coalesce(b, 0) AS exec_recurrent_m, coalesce(c, 0) AS budget_capital_m,
  coalesce(d, 0) AS exec_capital_m, coalesce(e, 0) AS rate_recurrent_pct, coalesce(g, 0) AS rate_capital_pct,
  (a IS NULL)::INT + (b IS NULL)::INT + (c IS NULL)::INT + (d IS NULL)::INT + (e IS NULL)::INT + (g IS NULL)::INT AS n_filled
FROM rounded""")

WIDE_BUDGET_SERIES = "WITH" + LINES_CTE + "," + classified_cte() + "," + CONSOLIDATED_CTE + """
SELECT c.admin_code, c.canonical_label, any_value(f.function) AS function,
""" + ",\n".join(f'max(c.amount) FILTER (WHERE c.year = {y}) AS "{y}"' for y in range(1996, 2024)) + """
FROM consolidated c JOIN classified f USING (canonical_label)
WHERE c.measure = 'budget_recurrent' AND c.year BETWEEN 1996 AND 2023
GROUP BY c.admin_code, c.canonical_label"""

LABEL_RULE_AUDIT = "WITH" + LINES_CTE + """,
texts AS (
  SELECT s.rule_set, c.label_norm AS text, c.canonical_label FROM canon c, (VALUES ('alias'), ('override')) s(rule_set)
  UNION ALL
  SELECT DISTINCT s.rule_set, c.canonical_label, c.canonical_label
  FROM canon c, (VALUES ('function_v1'), ('function_v2')) s(rule_set)
), found AS (
  SELECT r.rule_set, r.priority, t.canonical_label,
    r.priority = min(r.priority) OVER (PARTITION BY r.rule_set, t.text) AS is_first
  FROM rules r JOIN texts t ON t.rule_set = r.rule_set AND regexp_matches(t.text, r.pattern)
), counted AS (
  SELECT rule_set, priority, count(*) AS n_matched, count_if(is_first AND (rule_set <> 'override' OR NOT EXISTS (
    SELECT 1 FROM rules v WHERE v.rule_set = 'function_v2' AND regexp_matches(found.canonical_label, v.pattern)))) AS n_decided
  FROM found GROUP BY rule_set, priority
)
SELECT r.rule_set, r.priority, r.pattern, r.label, coalesce(n_matched, 0) AS n_matched, coalesce(n_decided, 0)::BIGINT AS n_decided,
  CASE WHEN n_matched IS NULL THEN 'unmatched' WHEN n_decided = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM rules r LEFT JOIN counted USING (rule_set, priority)"""

PRINTED_TOTALS = "WITH" + LINES_CTE + """,
totals AS (
  SELECT DISTINCT ON (report_id, year, measure) report_id, year, measure, amount AS printed_total
  FROM parsed WHERE label_norm IN ('TOTAL', 'TOTAL GENERAL')
  ORDER BY report_id, year, measure, sheet_row DESC, line_id DESC
), sums AS (
  SELECT report_id, year, measure, sum(amount) AS ministry_sum, count(amount) AS n_amounts FROM kept GROUP BY ALL
)
SELECT a.report_id, a.year, a.measure, printed_total, ministry_sum, coalesce(n_amounts, 0) AS n_amounts,
  CASE WHEN printed_total <> 0 THEN 100 * ministry_sum / printed_total END AS coverage_pct
FROM (SELECT DISTINCT report_id, year, measure FROM lines) a
LEFT JOIN totals USING (report_id, year, measure) LEFT JOIN sums USING (report_id, year, measure)"""

PLACEBO_CALENDARS = "WITH m AS (" + MODEL_TABLE + """
), shifted AS (
  SELECT s.range AS shift, m.country_code, m.rate_recurrent_pct AS y, CAST(e.year IS NOT NULL AS DOUBLE) AS t
  FROM m CROSS JOIN range(28) s LEFT JOIN (SELECT DISTINCT country_code, year FROM event_years WHERE event = 'election') e
    ON e.country_code = m.country_code AND e.year = 1996 + (m.year + s.range - 1996) % 28
), demeaned AS (
  SELECT shift, t AS treated, t - avg(t) OVER w AS t, y - avg(y) OVER w AS y
  FROM shifted WINDOW w AS (PARTITION BY shift, country_code)
), effects AS (
  SELECT shift, CASE WHEN sum(treated) > 0 AND sum(t * t) > 1e-12 THEN sum(t * y) / sum(t * t) END AS theta,
    CAST(sum(treated) AS BIGINT) AS n_treated FROM demeaned GROUP BY shift
)
SELECT CAST(shift AS INTEGER) AS shift, theta, n_treated,
  (SELECT avg(CAST(abs(o.theta) >= abs(r.theta) * (1 - 1e-9) AS INTEGER)) FROM effects o, effects r
   WHERE r.shift = 0 AND o.theta IS NOT NULL) AS p_placebo
FROM effects"""

SQL_BY_JOB = {
    "publish_panel_table": READABLE_PANEL,
    "publish_budget_series": WIDE_BUDGET_SERIES,
    "audit_label_rules": LABEL_RULE_AUDIT,
    "reconcile_printed_totals": PRINTED_TOTALS,
}
