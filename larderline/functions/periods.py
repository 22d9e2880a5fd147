"""Convert months and quarters between feed period strings, dates and integer ordinals."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_like, when

MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
QUARTER_PATTERN = r"\A[0-9]{4}-Q[1-4]\z"


def is_month(period: str) -> Column:
    """Check whether a string column exactly matches ``yyyy-MM``."""
    return regexp_like(period, lit(MONTH_PATTERN))


def is_quarter(period: str) -> Column:
    """Check whether a string column exactly matches ``yyyy-Qn``."""
    return regexp_like(period, lit(QUARTER_PATTERN))


def parse_month(period: str) -> Column:
    """Return the first day of a ``yyyy-MM`` period, or null for any other string."""
    return when(is_month(period), col(period).try_cast("date"))


def month_ordinal(date_col: str) -> Column:
    """Return a sequential month index, so range frames and differences count calendar months."""
    return expr(f"year(`{date_col}`) * 12 + month(`{date_col}`) - 1")


def quarter_ordinal(period: str) -> Column:
    """Return a sequential quarter index for a ``yyyy-Qn`` period."""
    return expr(
        f"try_cast(left(`{period}`, 4) AS INT) * 4 + try_cast(right(`{period}`, 1) AS INT) - 1"
    )


def quarter_of(date_col: str) -> Column:
    """Return the ``yyyy-Qn`` period that contains a date."""
    return expr(
        f"concat(lpad(year(`{date_col}`), 4, '0'), '-Q', quarter(`{date_col}`))"
    )


def utc_year(timestamp_col: str) -> Column:
    """Return the UTC year of a timestamp, regardless of the session time zone."""
    return expr(
        f"year(date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / 86400))))"
    )
