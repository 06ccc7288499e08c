"""Parsers for formatted numbers in reports and spreadsheets."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, trim, when

from tallygrid.functions.columns import ColumnOrName, column, require_parsed

# Placeholders that reports use for missing values.
NULL_MARKERS = ("", "-")


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty, only spaces or a single dash."""
    return coalesce(trim(text), lit("")).isin(*NULL_MARKERS)


def whole_number(text: ColumnOrName) -> Column:
    """Parse the trimmed text as an integer. Return null for anything else, such as `NA` or `1.5`."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A-?[0-9]+\z"), trimmed.try_cast("bigint"))


def parse_count(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a count such as `1,200`; blanks are 0. Invalid input fails the job if `strict`, else returns null."""
    count = when(is_blank(text), 0).otherwise(
        whole_number(replace(text, lit(","), lit("")))
    )
    return require_parsed(count, column(text), "a count") if strict else count


def parse_rate(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a decimal such as `10.8`; blanks are null. Invalid input fails the job if `strict`, else returns null."""
    trimmed = trim(text)
    rate = when(trimmed.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double"))
    return (
        require_parsed(rate, when(~is_blank(text), trimmed), "a decimal number")
        if strict
        else rate
    )
