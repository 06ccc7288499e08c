"""Small helpers for building column expressions."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces in file headers literally."""
    return "`" + name.replace("`", "``") + "`"


def plain_name(header: str) -> str:
    """Normalize a source header to a snake_case column name: `Smokers Pct` becomes `smokers_pct`."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_not_null(values: Iterable[ColumnOrName]) -> Column:
    """Return true if at least one value is non-null. All values must have the same type."""
    return coalesce(*values).isNotNull()


def require_parsed(parsed: Column, raw_text: Column, expected: str) -> Column:
    """Return `parsed`, failing the job if it is null for a non-null `raw_text`."""
    message = concat(lit(f"Expected {expected}, found '"), raw_text, lit("'"))
    return coalesce(parsed, when(raw_text.isNotNull(), raise_error(message)))
