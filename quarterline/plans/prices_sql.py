"""DuckDB statements stating what the price jobs return, over the input tables as views.

Dates of timestamps are taken in UTC from epoch microseconds.
"""

# Daily close per ticker and UTC day: the latest print with an adjusted close.
DAILY_CLOSES_CTE = """
q AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(epoch_us(quoted_at) / 86400000000) AS INTEGER) AS date,
         quoted_at, loaded_at, quote_id, adj_close
  FROM quotes WHERE adj_close IS NOT NULL
),
daily AS (
  SELECT ticker, date, adj_close AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY quoted_at DESC, loaded_at DESC, quote_id DESC) AS rn FROM q)
  WHERE rn = 1
),
calendar AS (SELECT DISTINCT date FROM daily),
grid AS (
  SELECT t.ticker, c.date, d.close
  FROM (SELECT DISTINCT ticker FROM daily) t CROSS JOIN calendar c
  LEFT JOIN daily d ON d.ticker = t.ticker AND d.date = c.date
),
filled AS (
  SELECT ticker, date, close AS raw,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM grid
),
qcal AS (
  SELECT CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, max(date) AS qend
  FROM calendar GROUP BY 1
),
idx AS (SELECT bar_date, max(adj_close) AS sp500_adj, max(close) AS sp500_close FROM index_bars GROUP BY bar_date)
"""

PRICE_GRID_SQL = "WITH " + DAILY_CLOSES_CTE + "SELECT ticker, date, close FROM grid"

FORWARD_FILL_PRICES_SQL = (
    "WITH " + DAILY_CLOSES_CTE
    + "SELECT ticker, date, close, (raw IS NULL AND close IS NOT NULL) AS filled FROM filled"
)

QUARTER_END_PRICES_SQL = (
    "WITH " + DAILY_CLOSES_CTE
    + """SELECT f.ticker, c.quarter, c.qend, f.close, i.sp500_adj, i.sp500_close
FROM filled f JOIN qcal c ON f.date = c.qend LEFT JOIN idx i ON i.bar_date = c.qend"""
)

MISSING_ENTITIES_SQL = """
WITH req AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM symbols),
st AS (SELECT upper(ticker) AS ticker, count(*) AS n_quotes, count(adj_close) AS n_priced FROM quotes GROUP BY 1)
SELECT r.ticker, coalesce(s.n_quotes, 0) AS n_quotes
FROM req r LEFT JOIN st s USING (ticker) WHERE coalesce(s.n_priced, 0) = 0
"""

QUOTE_QUALITY_AUDIT_SQL = """
WITH q AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(quoted_at) / 86400000000) AS INTEGER) AS day FROM quotes),
per_print AS (
  SELECT ticker, quoted_at, count(DISTINCT quote_id) AS ids FROM q GROUP BY ticker, quoted_at
)
SELECT q.ticker,
       count(*) AS n_rows,
       count(*) - count(DISTINCT quote_id) AS n_redelivered,
       (SELECT count(*) FROM per_print p WHERE p.ticker = q.ticker AND p.ids > 1) AS n_corrected,
       count(*) FILTER (WHERE close IS NULL OR adj_close IS NULL) AS n_null_close,
       count(*) FILTER (WHERE close = 0 OR adj_close = 0) AS n_zero,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(quoted_at) > 86400000000) AS n_late,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days
FROM q GROUP BY q.ticker
"""

INDEX_BAR_VALIDATION_SQL = """
SELECT bar_date, count(*) AS n_rows, count(*) > 1 AS repeated,
       bool_or(adj_close IS NULL) AS null_adj,
       bool_or(coalesce(high < low OR open < low OR open > high OR close < low OR close > high, false)) AS bad_range,
       bool_or(coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0, false)) AS non_positive
FROM index_bars GROUP BY bar_date
HAVING count(*) > 1 OR bool_or(adj_close IS NULL)
    OR bool_or(coalesce(high < low OR open < low OR open > high OR close < low OR close > high, false))
    OR bool_or(coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0, false))
"""

# Exact distinct tickers per quarter; the job's sketch is exact below 1000 tickers per quarter.
DISTINCT_TICKERS_SQL = """
WITH q AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(epoch_us(quoted_at) / 86400000000) AS INTEGER) AS day FROM quotes
)
SELECT CAST(year(day) AS VARCHAR) || 'Q' || CAST(quarter(day) AS VARCHAR) AS quarter,
       count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows
FROM q GROUP BY 1
"""

SYMBOL_MAP_CONFLICTS_SQL = """
WITH s AS (SELECT upper(trim(ticker)) AS t, trim(source_key) AS k, ticker AS raw FROM symbols),
n AS (SELECT DISTINCT t, k FROM s)
SELECT 'ticker' AS side, t AS value, list_sort(list(DISTINCT k)) AS counterparts FROM n GROUP BY t
HAVING count(DISTINCT k) > 1
UNION ALL
SELECT 'source_key', k, list_sort(list(DISTINCT t)) FROM n GROUP BY k HAVING count(DISTINCT t) > 1
UNION ALL
SELECT 'unnormalised', t, list_sort(list(DISTINCT raw)) FROM s GROUP BY t HAVING bool_or(raw <> t)
"""
