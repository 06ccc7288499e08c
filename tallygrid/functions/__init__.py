"""Column expressions for parsing dirty text, normalizing region codes, date handling and null-safe arithmetic."""

from tallygrid.functions.arithmetic import (
    correlation,
    floor_at,
    per_capita,
    positive,
    ratio,
    row_mean,
    total,
)
from tallygrid.functions.codes import compose_code, pad_code, place_key, strip_token
from tallygrid.functions.dates import (
    month_end,
    parse_date,
    parse_period,
    week_end,
    week_start,
)
from tallygrid.functions.history import History
from tallygrid.functions.numbers import is_blank, parse_count, parse_rate, whole_number

__all__ = [
    "History",
    "compose_code",
    "correlation",
    "floor_at",
    "is_blank",
    "month_end",
    "pad_code",
    "parse_count",
    "parse_date",
    "parse_period",
    "parse_rate",
    "per_capita",
    "place_key",
    "positive",
    "ratio",
    "row_mean",
    "strip_token",
    "total",
    "week_end",
    "week_start",
    "whole_number",
]
