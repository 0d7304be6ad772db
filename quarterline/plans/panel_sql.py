"""DuckDB statements stating what the panel jobs return, over the input tables as views."""

from quarterline.plans.prices_sql import DAILY_CLOSES_CTE

# The quarterly panel: statement keys, quarter-end prices, one-year forward returns.
QUARTERLY_PANEL_CTE = DAILY_CLOSES_CTE + """,
qclose AS (SELECT f.ticker, c.quarter, f.close FROM filled f JOIN qcal c ON f.date = c.qend),
fund AS (
  SELECT DISTINCT substr(rtrim(date_ticker), 1, length(rtrim(date_ticker)) - 11) AS source_key, date
  FROM fundamentals
),
tmap AS (SELECT trim(source_key) AS source_key, min(upper(trim(ticker))) AS ticker FROM symbols GROUP BY 1),
base AS (
  SELECT f.source_key, m.ticker, f.date, year(f.date) AS year,
         CAST(year(f.date) AS VARCHAR) || 'Q' || CAST(quarter(f.date) AS VARCHAR) AS quarter,
         c.close, CASE WHEN m.ticker IS NOT NULL THEN i.sp500_adj END AS sp500
  FROM fund f
  LEFT JOIN tmap m ON m.source_key = f.source_key
  LEFT JOIN qcal q ON q.quarter = CAST(year(f.date) AS VARCHAR) || 'Q' || CAST(quarter(f.date) AS VARCHAR)
  LEFT JOIN qclose c ON c.ticker = m.ticker AND c.quarter = q.quarter
  LEFT JOIN idx i ON i.bar_date = q.qend
),
ffp AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER w AS cf, last_value(sp500 IGNORE NULLS) OVER w AS sf
  FROM base WHERE ticker IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY date, source_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fw AS (
  SELECT *, lead(cf, 4) OVER w AS c4, lead(sf, 4) OVER w AS s4 FROM ffp
  WINDOW w AS (PARTITION BY ticker ORDER BY date, source_key)
),
ret AS (
  SELECT source_key, ticker, date, year, quarter, close, sp500,
    CASE WHEN c4 IS NULL OR c4 = 0 OR cf IS NULL THEN NULL
         WHEN cf = 0 THEN CASE WHEN c4 > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
         ELSE c4 / cf - 1 END AS close_yoypc,
    CASE WHEN s4 IS NULL OR s4 = 0 OR sf IS NULL THEN NULL
         WHEN sf = 0 THEN CASE WHEN s4 > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
         ELSE s4 / sf - 1 END AS sp500_yoypc
  FROM fw
  UNION ALL
  SELECT source_key, ticker, date, year, quarter, close, sp500, NULL, NULL FROM base WHERE ticker IS NULL
),
panel AS (
  SELECT *, coalesce(CASE WHEN isnan(close_yoypc - sp500_yoypc) THEN NULL
                          ELSE close_yoypc - sp500_yoypc END > 0.1, false) AS outperforms
  FROM ret
)
"""

QUARTERLY_PANEL_SQL = "WITH " + QUARTERLY_PANEL_CTE + "SELECT * FROM panel"

TRAINING_LABELS_SQL = "WITH " + QUARTERLY_PANEL_CTE + """,
lab AS (
  SELECT source_key, date, ticker,
         CASE WHEN isnan(100 * close_yoypc - 100 * sp500_yoypc) THEN NULL
              ELSE 100 * close_yoypc - 100 * sp500_yoypc END AS excess_pts
  FROM panel WHERE ticker IS NOT NULL
)
SELECT source_key, date, ticker, excess_pts, coalesce(excess_pts >= 10.0, false) AS label FROM lab
"""

CUTOFF_SPLIT_SQL = "WITH " + QUARTERLY_PANEL_CTE + """
SELECT source_key, date, date <= DATE '2023-09-30' AS in_sample FROM panel WHERE ticker IS NOT NULL
"""
