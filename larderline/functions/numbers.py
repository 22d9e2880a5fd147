"""Numeric parsing and comparison. Invalid input yields null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_like, try_divide, when

DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_number(column: str) -> Column:
    """Parse a string column as a finite decimal number, returning null for invalid values.

    A plain cast would also accept ``NaN``, ``inf`` and ``12d``, which then pass not-null checks.
    """
    number = col(column).try_cast("double")
    is_finite = F.abs(number) < float("inf")
    return when(regexp_like(column, lit(DECIMAL_NUMBER)) & is_finite, number)


def round_half_up(column: str, decimals: int) -> Column:
    """Round a double column with the same result as ``F.round``, but faster.

    ``F.round`` converts through a decimal string, which is slow and only matters near a tie.
    """
    scaled = f"`{column}` * 1e{decimals}"
    use_fast_path = f"abs({scaled}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.499D"
    rounded = f"bigint(rint({scaled})) / 1e{decimals}"
    return expr(f"IF({use_fast_path}, {rounded}, round(`{column}`, {decimals}))")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null if either is null or base is 0."""
    return try_divide(value - base, base) * 100
