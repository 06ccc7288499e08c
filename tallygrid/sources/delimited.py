"""File readers for CSV feeds with headers and for delimited text reports."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    trim,
    when,
)

from tallygrid.functions import parse_date
from tallygrid.functions.columns import require_parsed, quoted
from tallygrid.operators.checks import require_columns
from tallygrid.operators.ranking import add_running_totals
from tallygrid.operators.reshape import filter_prefix
from tallygrid.operators.wide import is_period_header
from tallygrid.sources.records import bind_by_header, join_records
from tallygrid.workspace import ZSTD_WRITE_OPTIONS, stage

# Strings that publishers use for a missing value in a numeric or date column.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A")

# Date formats that publishers use in cells and in the headers of daily columns.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yy")


def read_feed(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    row_no_col: str | None = None,
    multi_line: bool = False,
    optional_cols: Collection[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files.

    The columns in `schema` are selected by name and cast. A value that cannot be cast fails the job, as does a
    missing column that is not in `optional_cols`. Without a schema, types are inferred. `row_no_col` and `source`
    name extra columns that hold each row's position across the files and its source file path.

    `multi_line` allows line breaks inside quotes. With a schema, such files are split across tasks, may be in
    subdirectories, and are each parsed using their own header. In all other cases the files must have the same header.
    """
    if schema is not None and multi_line:
        raw_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
        lines = _select_with_row_numbers(
            raw_df, [_file_path("file"), col("value").alias("line")], "line_no"
        )
        records = bind_by_header(join_records(lines), list(schema), optional_cols)
        columns = [
            _cast_or_fail(col("fields")[header], header, data_type)
            for header, data_type in schema.items()
        ]
        metadata_aliases = {"file": source, "line_no": row_no_col}
        return records.select(
            *columns,
            *[
                col(column).alias(alias)
                for column, alias in metadata_aliases.items()
                if alias
            ],
        )
    raw_df = _read_csv(spark, path, multiLine=multi_line, inferSchema=schema is None)
    columns = (
        ["*"]
        if schema is None
        else _cast_columns(raw_df, schema, str(path), optional_cols)
    )
    return _select_with_row_numbers(
        raw_df, [*columns, *([_file_path(source)] if source else [])], row_no_col
    )


def read_wide_feed(
    spark: SparkSession,
    path: str,
    id_cols: Mapping[str, str],
    value_type: str,
    row_no_col: str | None = None,
) -> DataFrame:
    """Read a wide CSV feed with typed ID columns and one column per day or month, discovered from the header."""
    raw_df = _read_csv(spark, path)
    period_schema = dict.fromkeys(filter(is_period_header, raw_df.columns), value_type)
    return _select_with_row_numbers(
        raw_df,
        _cast_columns(raw_df, {**id_cols, **period_schema}, str(path)),
        row_no_col,
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a CSV feed's header."""
    return _read_csv(spark, path).columns


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files into `line` and `line_no` columns, numbered in file order."""
    return _select_with_row_numbers(
        spark.read.text(str(path), lineSep=line_sep),
        [col("value").alias("line")],
        "line_no",
    )


def read_report(
    spark: SparkSession,
    path: str,
    sep: str,
    field_names: Sequence[str],
    record_prefix: str,
) -> DataFrame:
    """Parse a delimited report's numbered lines with `split_fields`, skipping headers and footers, which lack the prefix."""
    return split_fields(
        filter_prefix(read_lines(spark, path), "line", record_prefix),
        "line",
        sep,
        field_names,
    )


def split_fields(
    df: DataFrame, line_col: str, sep: str, field_names: Sequence[str]
) -> DataFrame:
    """Split `line_col` into trimmed columns named by `field_names` and add `field_count`. Missing fields are null."""
    fields = {
        name: trim(get("_fields", index)) for index, name in enumerate(field_names)
    }
    split_df = df.withColumn("_fields", split(line_col, re.escape(sep)))
    return split_df.withColumns({**fields, "field_count": size("_fields")}).drop(
        "_fields"
    )


def _read_csv(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read CSV with `enforceSchema` off, so that a file with a mismatched header fails instead of shifting columns."""
    return spark.read.options(
        header=True, escape='"', enforceSchema=False, **options
    ).csv(str(path))


def _file_path(alias: str) -> Column:
    return col("_metadata.file_path").alias(alias)


def _cast_columns(
    raw_df: DataFrame,
    schema: Mapping[str, str],
    source_name: str,
    optional_cols: Collection[str] = (),
) -> list[Column]:
    require_columns(
        raw_df,
        (header for header in schema if header not in optional_cols),
        source_name,
    )
    raw_columns = {header: col(quoted(header)) for header in raw_df.columns}
    return [
        _cast_or_fail(
            raw_columns.get(header, lit(None).cast("string")), header, data_type
        )
        for header, data_type in schema.items()
    ]


def _cast_or_fail(raw_value: Column, header: str, data_type: str) -> Column:
    if data_type == "string":
        return raw_value.alias(header)
    value = when(~trim(raw_value).isin(*NULL_MARKERS), trim(raw_value))
    if data_type == "date":
        return parse_date(value, DATE_FORMATS).alias(header)
    return require_parsed(
        value.try_cast(data_type), value, f"{data_type} in {header}"
    ).alias(header)


def _select_with_row_numbers(
    raw_df: DataFrame, columns: Sequence[Column | str], row_no_col: str | None
) -> DataFrame:
    """Select from a file scan, and number its rows by file name and position in the file without shuffling them.

    Tasks do not read file splits in order, but row IDs are consecutive within a split. It is therefore
    enough to order the splits and add a per-split offset to the IDs.
    """
    if row_no_col is None:
        return raw_df.select(*columns)
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    with_ids = raw_df.select(
        *columns, split_key.alias("_piece"), monotonically_increasing_id().alias("_id")
    )
    staged_rows = stage(with_ids, options=ZSTD_WRITE_OPTIONS)
    split_stats = stage(
        staged_rows.groupBy("_piece").agg(
            count("*").alias("rows"), F.max("_id").alias("last_id")
        )
    )
    offset = col("rows_so_far") - col("last_id")
    split_offsets = add_running_totals(split_stats, [], ["_piece"], ["rows"]).select(
        "_piece", offset.alias("_shift")
    )
    return (
        staged_rows.join(split_offsets, "_piece")
        .withColumn(row_no_col, col("_id") + col("_shift"))
        .drop("_piece", "_id", "_shift")
    )
