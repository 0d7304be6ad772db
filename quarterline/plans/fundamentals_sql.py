"""DuckDB statements stating what the statements-table jobs return, over the input tables as views."""

from quarterline.sources.schemas import MEASURES

SOURCE_KEY = "substr(rtrim(date_ticker), 1, length(rtrim(date_ticker)) - 11)"

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count(*) AS n_rows,
       count(*) FILTER (WHERE {m} IS NULL OR isnan({m})) AS n_missing,
       count(*) FILTER (WHERE {m} = 0) AS n_zero,
       (count(*) FILTER (WHERE {m} IS NULL OR isnan({m})))::DOUBLE / count(*) AS share,
       (count(*) FILTER (WHERE {m} IS NULL OR isnan({m})))::DOUBLE / count(*) <= 0.1 AS keep
FROM fundamentals"""
    for m in MEASURES
)

DISTINCT_PERIODS_SQL = """
WITH q AS (
  SELECT CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, count(*) AS n_rows
  FROM fundamentals GROUP BY 1
)
SELECT quarter, CAST(row_number() OVER (ORDER BY quarter) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS n_quarters, n_rows
FROM q
"""

UNMAPPED_SOURCE_KEYS_SQL = f"""
SELECT {SOURCE_KEY} AS source_key, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM fundamentals
WHERE {SOURCE_KEY} NOT IN (SELECT trim(source_key) FROM symbols)
GROUP BY 1
"""

PARSE_DATE_TICKER_SQL = f"""
WITH k AS (
  SELECT rtrim(date_ticker) AS date_ticker, {SOURCE_KEY} AS source_key,
         CAST(right(rtrim(date_ticker), 10) AS DATE) AS key_date, date
  FROM fundamentals
)
SELECT date_ticker, any_value(source_key) AS source_key, any_value(key_date) AS key_date,
       year(any_value(key_date)) AS year,
       CAST(year(any_value(key_date)) AS VARCHAR) || 'Q' || CAST(quarter(any_value(key_date)) AS VARCHAR) AS quarter,
       CAST(year(any_value(key_date)) AS VARCHAR) || 'Q' || CAST(quarter(any_value(key_date)) AS VARCHAR)
         || '_' || any_value(source_key) AS label,
       bool_and(coalesce(date = key_date, false)) AS date_matches
FROM k GROUP BY date_ticker
"""
