"""Helpers for order-insensitive row comparison."""

import math


def rows_of(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual, expected, comparators=None):
    """Assert that two lists of dicts match, ignoring row order but counting duplicates.

    Floats are compared with a 1e-9 tolerance. ``comparators`` overrides the comparison per column.
    """
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in actual_row.items():
            assert (comparators or {}).get(column, _values_equal)(
                value, expected_row[column]
            ), (column, actual_row, expected_row)


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)
