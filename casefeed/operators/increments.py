"""Running totals to per-day increments, computed inside each series array.

A wide feed row holds its location's whole series, so the difference to the
previous day is an element-wise expression over the row's array: no shuffle,
no window, no sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_key_present(country: Column, lat: Column, lon: Column) -> Column:
    """True when a row belongs to a difference group.

    Rows whose country, latitude or longitude is null belong to no group, so
    their difference is undefined (null) and they keep their running totals.
    """
    return country.isNotNull() & lat.isNotNull() & lon.isNotNull()


def series_diff(counts: Column, in_group: Column | None = None) -> Column:
    """Array of cell minus previous cell; null at position 0, beside a null cell or outside a group."""

    def step(value: Column, pos: Column) -> Column:
        ok = pos > 0 if in_group is None else in_group & (pos > 0)
        return F.when(ok, value - F.get(counts, pos - 1))

    return F.transform(counts, step)


def series_increments(counts: Column, in_group: Column | None = None) -> Column:
    """Per-day increments with the fallback to the running total wherever the difference is null.

    The fallback fires on every null difference, not only the first day: the
    totals 1, null, 4 give 1, null, 4.
    """
    diffs = series_diff(counts, in_group)
    return F.transform(diffs, lambda d, pos: F.coalesce(d, F.get(counts, pos)))
