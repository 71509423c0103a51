"""Constant arrays built as one SQL expression.

Feeds have hundreds of day columns, so per-day constants (headers, parsed
dates, slot tables) are arrays of hundreds of elements. Building them as one
SQL text keeps plan construction to a single call instead of one call per
element; the optimizer folds them to constants either way.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A Spark SQL identifier for any column name."""
    return "`" + name.replace("`", "``") + "`"


def _constant(values: Sequence, element: str) -> Column:
    """An array of constants, parsed from one text, so that planning handles one expression however long it is."""
    return F.from_json(F.lit(json.dumps(values, default=dt.date.isoformat)), f"array<{element}>")


def bigint_array(values: Sequence[int]) -> Column:
    return _constant(values, "bigint")


def double_array(values: Sequence[float]) -> Column:
    return _constant(values, "double")


def string_array(values: Sequence[str]) -> Column:
    return _constant(values, "string")


def date_array(values: Sequence[dt.date | None]) -> Column:
    return _constant(values, "date")


def struct_array(rows: Sequence[Mapping[str, object]], sql_types: Mapping[str, str]) -> Column:
    """Array of structs with the given field types (field order as in `sql_types`)."""
    return _constant(rows, "struct<" + ", ".join(f"{k}: {t}" for k, t in sql_types.items()) + ">")
