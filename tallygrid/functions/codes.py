"""Build join keys from region codes and place names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    replace,
    trim,
)

from tallygrid.functions.columns import ColumnOrName, column


def pad_code(code: ColumnOrName, width: int = 5) -> Column:
    """Zero-pad an integer or string code to at least `width` characters. Longer codes are not truncated."""
    code_str = column(code).cast("string")
    return lpad(code_str, greatest(length(code_str), lit(width)), "0")


def compose_code(
    parts: Sequence[ColumnOrName], widths: Sequence[int] | None = (2, 3)
) -> Column:
    """Concatenate state and county parts into one code. With `widths=None`, parts are trimmed but not padded."""
    normalized_parts = [trim(column(part).cast("string")) for part in parts]
    if widths is not None:
        normalized_parts = [
            pad_code(part, width)
            for part, width in zip(normalized_parts, widths, strict=True)
        ]
    return concat(*normalized_parts)


def strip_token(name: ColumnOrName, token: str = " County") -> Column:
    """Remove all occurrences of `token` from the name."""
    return replace(column(name), lit(token), lit(""))


def place_key(*names: ColumnOrName) -> Column:
    """Build a non-null composite string key from a hierarchy of nullable place names.

    Each name is suffixed with its length to prevent key collisions. Aggregations, windows and joins
    can all use this key and share a single shuffle, which null-safe joins on the name columns cannot.
    """
    parts = [concat(name, lit("#"), length(name).cast("string")) for name in names]
    return concat_ws("/", *[coalesce(part, lit("-")) for part in parts])
