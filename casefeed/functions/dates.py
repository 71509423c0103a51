"""Lenient date parsing for day headers and report texts.

All parsing is done with built-in expressions (regular expressions and a strict
`try_to_date`), so it stays inside whole-stage code generation and never throws
on bad text: anything that is not a real calendar day becomes null.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report-date layouts: month/day/two-digit year (read as 20yy),
# month/day/four-digit year and ISO year-month-day; month and day may have a
# leading zero or not, and the whole text must match.
_MDY2 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
_MDY4 = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
# Day-column headers of the stored feeds: d_yyyy_MM_dd.
_HEADER = r"^d_(\d{4})_(\d{2})_(\d{2})$"


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _layout(text: Column, pattern: str, y: int, m: int, d: int, century: str = "") -> Column:
    year = F.regexp_extract(text, pattern, y)
    if century:
        year = F.concat(F.lit(century), year)
    parsed = _ymd(year, F.regexp_extract(text, pattern, m), F.regexp_extract(text, pattern, d))
    return F.when(text.rlike(pattern), parsed)


def parse_report_date(text: Column) -> Column:
    """Day named by a report text in M/d/yy, M/d/yyyy or yyyy-MM-dd form, else null.

    Each layout is guarded by an exact pattern (so '1/22/202' or '2020-1-2x'
    never half-match) and then parsed strictly; two-digit years are 20yy.
    """
    return F.coalesce(
        F.when(text.rlike(_MDY2), F.try_to_date(text, "M/d/yy")),
        F.when(text.rlike(_MDY4), F.try_to_date(text, "M/d/yyyy")),
        F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-M-d")),
    )


def parse_header_day(text: Column) -> Column:
    """Day named by a d_yyyy_MM_dd column header, else null."""
    return _layout(text, _HEADER, 1, 2, 3)


def parse_panel_date(text: Column) -> Column:
    """Date of a day column as the daily panel reads it: header form or any report layout."""
    return F.coalesce(parse_header_day(text), parse_report_date(text))


def epoch_millis(day: Column) -> Column:
    """Milliseconds from 1970-01-01T00:00Z to the UTC midnight of a date (null stays null)."""
    return F.unix_date(day).cast("bigint") * F.lit(86_400_000)


def _text_day(text: str | None, pattern: str, y: int, m: int, d: int, century: str = "") -> dt.date | None:
    if text is None:
        return None
    found = re.fullmatch(pattern.strip("^$"), text, flags=re.ASCII)
    if not found:
        return None
    try:
        return dt.date(int(century + found.group(y)), int(found.group(m)), int(found.group(d)))
    except ValueError:
        return None


def header_day_text(text: str | None) -> dt.date | None:
    """Driver-side twin of `parse_header_day` for schema metadata (day headers)."""
    return _text_day(text, _HEADER, 1, 2, 3)


def panel_date_text(text: str | None) -> dt.date | None:
    """Driver-side twin of `parse_panel_date` for schema metadata (day headers)."""
    for found in (
        header_day_text(text),
        _text_day(text, _MDY2, 3, 1, 2, century="20"),
        _text_day(text, _MDY4, 3, 1, 2),
        _text_day(text, _ISO, 1, 2, 3),
    ):
        if found is not None:
            return found
    return None
