"""DuckDB statements stating what the page jobs return, over the input tables as views."""

STATEMENT_URLS_SQL = """
WITH p AS (SELECT DISTINCT source_key, resolved_url FROM symbols WHERE resolved_url LIKE '%stocks%'),
s AS (SELECT unnest(['financial-statements', 'balance-sheet', 'cash-flow-statement', 'financial-ratios']) AS statement)
SELECT p.source_key, s.statement,
       string_split(p.resolved_url, '/')[6] AS symbol,
       string_split(p.resolved_url, '/')[7] AS slug,
       split_part(p.resolved_url, '/stocks/', 1) || '/stocks/charts/' || string_split(p.resolved_url, '/')[6]
         || '/' || string_split(p.resolved_url, '/')[7] || '/' || s.statement || '?freq=Q' AS url
FROM p CROSS JOIN s
"""

PAGE_STATUS_SQL = """
WITH keys AS (
  SELECT trim(source_key) AS source_key, bool_or(coalesce(resolved_url LIKE '%stocks%', false)) AS valid
  FROM symbols GROUP BY 1
),
pg AS (SELECT *, contains(html, 'var originalData = ') AS grid FROM statement_pages),
latest AS (
  SELECT source_key, statement, grid FROM (
    SELECT *, row_number() OVER (PARTITION BY source_key, statement ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM pg) WHERE rn = 1
),
agg AS (SELECT source_key, count(*) AS n_fetches, count(*) FILTER (WHERE grid) AS n_grid FROM pg GROUP BY 1),
st AS (
  SELECT source_key, CAST(count(*) FILTER (WHERE grid) AS INTEGER) AS n_statements,
         bool_or(CASE WHEN statement = 'financial-statements' THEN grid END) AS fs_grid
  FROM latest GROUP BY 1
)
SELECT k.source_key,
       CASE WHEN NOT k.valid THEN 'invalid' WHEN coalesce(st.fs_grid, false) THEN 'success' ELSE 'empty' END AS status,
       coalesce(a.n_fetches, 0) AS n_fetches, coalesce(a.n_grid, 0) AS n_grid,
       coalesce(st.n_statements, 0) AS n_statements
FROM keys k LEFT JOIN agg a USING (source_key) LEFT JOIN st USING (source_key)
"""
