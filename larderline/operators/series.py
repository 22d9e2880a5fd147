"""Window helpers for cleaned time series, which have at most one row per period.

The number of periods bounds each series regardless of raw data skew, so standard windows are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import first


def calendar_window(keys: Sequence[str], period_number: Column | str) -> WindowSpec:
    """Return a window ordered by period number, so that range frames count calendar periods."""
    return Window.partitionBy(*keys).orderBy(period_number)


def lag_periods(value: Column | str, window: WindowSpec, periods: int) -> Column:
    """Return the value exactly ``periods`` calendar periods earlier, or null if there is no row."""
    return first(value).over(window.rangeBetween(-periods, -periods))


def trailing_window(window: WindowSpec, periods: int) -> WindowSpec:
    """Return a frame covering the current calendar period and the ``periods - 1`` before it."""
    return window.rangeBetween(1 - periods, 0)
