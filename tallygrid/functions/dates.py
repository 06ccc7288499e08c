"""Strict date parsing and week and month boundaries."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    last_day,
    regexp_replace,
    trim,
    trunc,
    try_to_date,
    when,
)

from tallygrid.functions.columns import ColumnOrName, column, require_parsed

ISO_FORMAT = "yyyy-MM-dd"

# Regex for each supported date format field.
FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(
    text: ColumnOrName, formats: str | Sequence[str] = ISO_FORMAT, strict: bool = True
) -> Column:
    """Parse a date using the first of `formats` that matches exactly. Two-digit years are read as 20xx.

    Malformed input and invalid dates such as 30 February fail the job if `strict`, and return null otherwise.
    """
    formats = [formats] if isinstance(formats, str) else formats
    date_str = column(text).cast("string")
    date = coalesce(
        *[_parse_date_with_format(date_str, date_format) for date_format in formats]
    )
    return (
        require_parsed(date, date_str, f"a date like {' or '.join(formats)}")
        if strict
        else date
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    """Validate with a regex before parsing, because Spark's parsers are lenient and are slow on invalid input."""
    fields = re.findall("y+|M+|d+|.", date_format)
    unsupported_fields = [
        field for field in fields if field.isalpha() and field not in FIELD_PATTERNS
    ]
    if unsupported_fields:
        raise ValueError(
            f"The date format {date_format} has unsupported fields: {', '.join(unsupported_fields)}"
        )
    format_regex = "".join(
        FIELD_PATTERNS.get(field, re.escape(field)) for field in fields
    )
    date = (
        text.try_cast("date")
        if date_format == ISO_FORMAT
        else try_to_date(text, date_format)
    )
    return when(text.rlike(rf"\A{format_regex}\z"), date)


def parse_period(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a period such as `Apr-20`, or `Apr-20(p)` for preliminary data, to the first day of the month."""
    return parse_date(regexp_replace(trim(text), r"\(p\)\z", ""), "MMM-yy", strict)


def month_end(date: ColumnOrName) -> Column:
    """Return the last day of the date's month."""
    return last_day(date)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def week_end(date: ColumnOrName) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(week_start(date), 6)
