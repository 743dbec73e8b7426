"""Report-grid jobs stated in plain SQL (DuckDB), as an independent check.

The statements read the candidate grids, page texts and report files as
views under their own names. The tests run them beside the Spark jobs.
"""

from __future__ import annotations

# One row per grid row: re-delivered copies of a row are identical.
GRID_ROWS_CTE = """
grid AS (
  SELECT DISTINCT ON (report_id, strategy_rank, page, table_idx, row_idx) *
  FROM report_grids ORDER BY report_id, strategy_rank, page, table_idx, row_idx
)"""

# Cleaned tables: positions null in every row and then all-null rows dropped.
CLEAN_CTE = GRID_ROWS_CTE + """,
cells AS (
  SELECT report_id, strategy_rank, page, table_idx, row_idx,
    generate_subscripts(cells, 1) AS pos, unnest(cells) AS v
  FROM grid
),
kept_pos AS (
  SELECT report_id, strategy_rank, page, table_idx, pos
  FROM cells GROUP BY ALL HAVING count(v) > 0
),
row_cells AS (
  SELECT g.report_id, g.strategy_rank, g.page, g.table_idx, g.row_idx, k.pos, c.v
  FROM grid g
  JOIN kept_pos k USING (report_id, strategy_rank, page, table_idx)
  LEFT JOIN cells c USING (report_id, strategy_rank, page, table_idx, row_idx, pos)
),
cleaned AS (
  SELECT report_id, strategy_rank, page, table_idx, row_idx,
    list(trim(replace(coalesce(v, ''), chr(10), ' ')) ORDER BY pos) AS cells
  FROM row_cells GROUP BY ALL HAVING count(v) > 0
)"""

CLEANED_GRID_CELLS = "WITH" + CLEAN_CTE + "\nSELECT * FROM cleaned"

WIDEST_TABLE_PER_PAGE = "WITH" + GRID_ROWS_CTE + """,
tables AS (
  SELECT report_id, strategy_rank, page, table_idx,
    CAST(max(len(cells)) AS INTEGER) AS width, CAST(count(*) AS BIGINT) AS n_rows
  FROM grid GROUP BY ALL
)
SELECT report_id, strategy_rank, page, table_idx, width, n_rows,
  width >= 10 AND n_rows > 5 AS qualifies
FROM (SELECT *, row_number() OVER (PARTITION BY report_id, strategy_rank, page
        ORDER BY width DESC, table_idx) AS rn FROM tables)
WHERE rn = 1"""

BEST_SCORED_TABLE_PER_PAGE = "WITH" + CLEAN_CTE + """,
head_rows AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, strategy_rank, page, table_idx
    ORDER BY row_idx) AS rn
  FROM cleaned
),
years_found AS (
  SELECT t.report_id, t.strategy_rank, t.page, t.table_idx,
    CAST(len(list_filter(range(f.first_year, f.last_year + 1),
      lambda y: list_bool_or(list_transform(t.head, lambda c: contains(c, CAST(y AS VARCHAR)))))) AS INTEGER)
      AS years_found
  FROM (SELECT report_id, strategy_rank, page, table_idx, flatten(list(cells)) AS head
        FROM head_rows WHERE rn <= 5 GROUP BY ALL) t
  JOIN report_files f USING (report_id)
),
scored AS (
  SELECT c.report_id, c.strategy_rank, c.page, c.table_idx,
    CAST(max(len(c.cells)) AS INTEGER) AS columns,
    CAST(coalesce(any_value(y.years_found), 0) AS INTEGER) AS years_found
  FROM cleaned c LEFT JOIN years_found y USING (report_id, strategy_rank, page, table_idx)
  GROUP BY ALL
)
SELECT report_id, strategy_rank, page, table_idx, columns, years_found,
  CAST(2 * columns + 5 * years_found AS INTEGER) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY report_id, strategy_rank, page
        ORDER BY 2 * columns + 5 * years_found DESC, table_idx) AS rn FROM scored)
WHERE rn = 1"""

HEADER_ROW_YEARS = "WITH" + GRID_ROWS_CTE + """,
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id, strategy_rank, page, table_idx
    ORDER BY row_idx) AS rn FROM grid) WHERE rn = 1
),
header_cells AS (
  SELECT r.report_id, r.strategy_rank, r.page, r.table_idx,
    generate_subscripts(r.cells, 1) AS pos, trim(unnest(r.cells)) AS cell
  FROM first_rows r
)
SELECT r.report_id, r.strategy_rank, r.page, r.table_idx,
  coalesce(list(TRY_CAST(h.cell AS INTEGER) ORDER BY h.pos) FILTER (
    WHERE regexp_full_match(h.cell, '[0-9]+')
      AND TRY_CAST(h.cell AS DECIMAL(38, 0)) BETWEEN f.first_year AND f.last_year), []) AS years
FROM first_rows r
LEFT JOIN header_cells h USING (report_id, strategy_rank, page, table_idx)
LEFT JOIN report_files f USING (report_id)
GROUP BY r.report_id, r.strategy_rank, r.page, r.table_idx"""

PAGE_TEXT_YEARS = """
WITH pages AS (
  SELECT DISTINCT ON (report_id, page) * FROM page_texts ORDER BY report_id, page
),
page_lines AS (
  SELECT p.report_id, p.page, generate_subscripts(string_split(p.text, chr(10)), 1) AS line_no,
    unnest(string_split(p.text, chr(10))) AS line
  FROM pages p
),
hits AS (
  SELECT l.report_id, l.page, l.line_no,
    list_filter(range(f.first_year, f.last_year + 1), lambda y: contains(l.line, CAST(y AS VARCHAR)))
      AS years
  FROM page_lines l JOIN report_files f USING (report_id)
  WHERE l.line_no <= 30
),
chosen AS (
  SELECT report_id, page, min(line_no) AS line_no FROM hits WHERE len(years) >= 5 GROUP BY ALL
)
SELECT p.report_id, p.page, CAST(c.line_no AS INTEGER) AS line_no,
  CASE WHEN c.line_no IS NOT NULL THEN list_transform(h.years, lambda y: CAST(y AS INTEGER))
       ELSE list_transform(range(f.first_year, f.last_year + 1), lambda y: CAST(y AS INTEGER)) END
    AS years
FROM pages p
LEFT JOIN chosen c USING (report_id, page)
LEFT JOIN hits h ON h.report_id = p.report_id AND h.page = p.page AND h.line_no = c.line_no
LEFT JOIN report_files f ON f.report_id = p.report_id"""

# Tables whose row 1 packs labels and the ten years' values into
# newline-separated cells, with the non-blank lines of each cell.
MERGED_CTE = GRID_ROWS_CTE + """,
merged AS (
  SELECT g.report_id, g.strategy_rank, g.page, g.table_idx, f.first_year, g.cells,
    list_filter(string_split(g.cells[1], chr(10)), lambda x: trim(x) <> '') AS labels
  FROM grid g LEFT JOIN report_files f USING (report_id)
  WHERE g.row_idx = 1 AND contains(g.cells[1], chr(10))
),
per_year AS (
  SELECT m.report_id, m.strategy_rank, m.page, m.table_idx, m.labels,
    CAST(m.first_year + i.range AS INTEGER) AS year,
    coalesce(list_filter(string_split(m.cells[i.range + 2], chr(10)), lambda x: trim(x) <> ''),
             []) AS vals
  FROM merged m CROSS JOIN range(0, 10) i
)"""

MERGED_CELL_PAIRS = "WITH" + MERGED_CTE + """
SELECT report_id, strategy_rank, page, table_idx, CAST(k AS INTEGER) AS pos,
  labels[k + 1] AS label, year, vals[k + 1] AS amount_text
FROM (SELECT *, unnest(generate_series(0, len(labels) - 1)) AS k FROM per_year)"""

MISALIGNED_MERGED_YEARS = "WITH" + MERGED_CTE + """
SELECT report_id, strategy_rank, page, table_idx, year,
  CAST(len(labels) AS INTEGER) AS n_labels, CAST(len(vals) AS INTEGER) AS n_values
FROM per_year WHERE len(labels) <> len(vals)"""

CONTINUED_MAIN_TABLES = "WITH" + GRID_ROWS_CTE + """
SELECT report_id, strategy_rank,
  CAST(row_number() OVER (PARTITION BY report_id, strategy_rank ORDER BY page, row_idx) - 1 AS INTEGER)
    AS seq, page, row_idx, cells
FROM grid WHERE table_idx = 1 AND page IN (1, 2)"""

SQL_BY_JOB = {
}
