"""Scalar column expressions.

Division follows the float semantics the feature formulas were written for:
a non-zero numerator over zero gives +-infinity (the row survives and the
infinity is later zeroed), while 0/0 gives NULL (the row is later dropped).
Spark's ``/`` raises under ANSI mode and ``try_divide`` would turn both cases
into NULL, so neither can be used directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NEG_INF = float("-inf")

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def div(num, den) -> Column:
    """num / den with x/0 = +-inf for x != 0, 0/0 = NULL, NULL in -> NULL out.

    inf/inf (NaN in IEEE arithmetic) is returned as NULL as well.
    """
    num, den = _col(num), _col(den)
    ratio = F.when(den == 0, F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(NEG_INF))).otherwise(
        num.cast("double") / den.cast("double")
    )
    return nan_to_null(ratio)


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite value."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(INF)) & (c != F.lit(NEG_INF))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def quarter_label(d) -> Column:
    """'YYYYQn' with n = ceil(month / 3)."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_index(d) -> Column:
    """Integer period year * 4 + quarter - 1, so consecutive quarters differ by one."""
    d = _col(d)
    return F.year(d) * 4 + F.quarter(d) - 1


def quarter_year(label) -> Column:
    return F.substring(_col(label), 1, 4).cast("int")


def quarter_number(label) -> Column:
    return F.substring(_col(label), 6, 1).cast("int")


def quarter_label_from_index(idx) -> Column:
    idx = _col(idx)
    return F.concat(F.floor(idx / 4).cast("string"), F.lit("Q"), (idx % 4 + 1).cast("string"))


def shift_quarter_label(label, n: int = 4) -> Column:
    """The quarter label n quarters later ('2019Q4' with n=4 gives '2020Q4')."""
    label = _col(label)
    idx = quarter_year(label) * 4 + quarter_number(label) - 1 + F.lit(n)
    return quarter_label_from_index(idx)


def source_key_from_date_ticker(c) -> Column:
    """Company key of 'KEY-YYYY-MM-DD' padded with trailing spaces.

    The key is everything before the final 11 characters, so keys that contain
    '-' (or '.', or a space) survive.
    """
    t = F.rtrim(_col(c))
    return F.substring(t, F.lit(1), F.length(t) - 11)


def key_date_from_date_ticker(c) -> Column:
    """Date part (last 10 characters) of a trimmed date_ticker."""
    t = F.rtrim(_col(c))
    return F.try_to_date(F.substring(t, -10, 10), "yyyy-MM-dd")
