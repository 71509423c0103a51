"""Cleaning of location identifiers, as applied before feeds are joined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a feed uses for a missing value; each becomes null when read.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A")

# Placeholder written for a missing province or state.
UNDEFINED_PROVINCE = "Not defined"

# Exact-match corrections of country names (a known padded spelling); other
# padded names are left as they are on purpose.
COUNTRY_FIXES: Mapping[str, str] = {" Azerbaijan": "Azerbaijan"}


def null_tokens(value: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Null where the text is exactly one of the missing-value tokens."""
    return F.when(~value.isin(*tokens) | value.isNull(), value)


def fill_constant(value: Column, constant: str) -> Column:
    """Replace null by a constant."""
    return F.coalesce(value, F.lit(constant))


def replace_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match replacement of whole values; no trimming or case folding."""
    out = value
    for old, new in mapping.items():
        out = F.when(value == F.lit(old), F.lit(new)).otherwise(out)
    return out


def fill_from_column(value: Column, fallback: Column) -> Column:
    """Fall back to another column wherever the value is null."""
    return F.coalesce(value, fallback)


def clean_province(value: Column) -> Column:
    """Province/State as published: missing tokens and null become 'Not defined'."""
    return fill_constant(null_tokens(value), UNDEFINED_PROVINCE)


def clean_country(value: Column) -> Column:
    """Country as published: missing tokens become null, known padded names are fixed."""
    return replace_values(null_tokens(value), COUNTRY_FIXES)
