"""Column expressions shared by all operators."""

from quarterline.functions.core import (
    INF,
    NEG_INF,
    div,
    is_finite,
    nan_to_null,
    quarter_index,
    quarter_label,
    quarter_label_from_index,
    quarter_number,
    quarter_year,
    shift_quarter_label,
    source_key_from_date_ticker,
    key_date_from_date_ticker,
    utc_date,
)
