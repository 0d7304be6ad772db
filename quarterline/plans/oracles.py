"""DuckDB statements that state what some jobs return, over the input tables as views."""

from quarterline.plans import fundamentals_sql, panel_sql, prices_sql, statements_sql

ORACLE_SQL: dict[str, str] = {
    "price_grid": prices_sql.PRICE_GRID_SQL,
    "forward_fill_prices": prices_sql.FORWARD_FILL_PRICES_SQL,
    "quarter_end_prices": prices_sql.QUARTER_END_PRICES_SQL,
    "missing_entities": prices_sql.MISSING_ENTITIES_SQL,
    "quote_quality_audit": prices_sql.QUOTE_QUALITY_AUDIT_SQL,
    "index_bar_validation": prices_sql.INDEX_BAR_VALIDATION_SQL,
    "approx_distinct_tickers": prices_sql.DISTINCT_TICKERS_SQL,
    "build_quarterly_panel": panel_sql.QUARTERLY_PANEL_SQL,
    "training_labels": panel_sql.TRAINING_LABELS_SQL,
    "cutoff_split": panel_sql.CUTOFF_SPLIT_SQL,
    "null_profile": fundamentals_sql.NULL_PROFILE_SQL,
    "distinct_periods": fundamentals_sql.DISTINCT_PERIODS_SQL,
    "unmapped_source_keys": fundamentals_sql.UNMAPPED_SOURCE_KEYS_SQL,
    "parse_date_ticker": fundamentals_sql.PARSE_DATE_TICKER_SQL,
    "statement_urls": statements_sql.STATEMENT_URLS_SQL,
    "page_status": statements_sql.PAGE_STATUS_SQL,
    "symbol_map_conflicts": prices_sql.SYMBOL_MAP_CONFLICTS_SQL,
}
