"""Read the input tables at `<data_dir>/<name>.parquet` and validate them against their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import AtomicType

from tallygrid.functions.columns import quoted
from tallygrid.operators.checks import FeedError, require_columns
from tallygrid.operators.wide import day_columns, month_columns
from tallygrid.sources.files import read_with_bounded_splits
from tallygrid.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS

# For each wide table, the function that finds its period columns and their data type.
PERIOD_COLUMNS = {
    "county_counts": (day_columns, "bigint"),
    "housing_indexes": (month_columns, "double"),
}

# Feeds at county-day grain. They supply the rows of the county table and are much larger in memory than on disk.
DAILY_FEEDS = ("county_counts", "mobility_reports")

# For each declared type, the other stored types that can be cast to it losslessly. Numeric types are
# never accepted for string columns, because leading zeros have already been lost.
COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint", "bigint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "string": ("date",),
    "timestamp_ntz": ("timestamp",),
}

# Struct column that holds a table's undeclared columns, so their names cannot collide with a job's own columns.
ADDED_COLUMNS_FIELD = "added_columns"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Raises `FeedError` if one is missing or has an incompatible type."""
    return as_declared(_scan_table(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_with_schema_evolution(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like `read_table`, but merge file schemas and keep undeclared columns in `ADDED_COLUMNS_FIELD` (null where absent)."""
    return as_declared(
        _scan_table(spark, data_dir, name, mergeSchema=True), name, keep_added=True
    )


def _scan_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    path = table_path(data_dir, name)
    return (
        read_with_bounded_splits(spark, path, **options)
        if name in DAILY_FEEDS
        else spark.read.parquet(path, **options)
    )


def get_added_columns_field(df: DataFrame) -> list[str]:
    """Return `[ADDED_COLUMNS_FIELD]` if `df` has that column, otherwise an empty list, for use in a select list."""
    return [ADDED_COLUMNS_FIELD] if ADDED_COLUMNS_FIELD in df.columns else []


def unpack_added_columns(df: DataFrame) -> DataFrame:
    """Flatten `ADDED_COLUMNS_FIELD` into trailing columns. Colliding names get a `_` suffix and nested values become JSON."""
    columns = {name: col(quoted(name)) for name in df.drop(ADDED_COLUMNS_FIELD).columns}
    for field in (
        df.schema[ADDED_COLUMNS_FIELD].dataType if get_added_columns_field(df) else ()
    ):
        name, value = field.name, col(ADDED_COLUMNS_FIELD)[field.name]
        while name.lower() in map(str.lower, columns):
            name += "_"
        columns[name] = (
            value if isinstance(field.dataType, AtomicType) else to_json(value)
        )
    return df.select(*[value.alias(name) for name, value in columns.items()])


def as_declared(df: DataFrame, name: str, keep_added: bool = False) -> DataFrame:
    """Enforce a table's schema on a batch or streaming DataFrame. Undeclared columns are dropped or packed into a struct."""
    expected_types = dict(TABLE_SCHEMAS[name])
    if name in PERIOD_COLUMNS:
        find_period_columns, dtype = PERIOD_COLUMNS[name]
        expected_types |= dict.fromkeys(find_period_columns(df.columns).values(), dtype)
    require_columns(
        df,
        (
            column
            for column in expected_types
            if column not in OPTIONAL_COLUMNS.get(name, ())
        ),
        name,
    )

    actual_types = dict(df.dtypes)
    casts = {}
    for column, dtype in expected_types.items():
        if column not in actual_types:
            casts[column] = lit(None).cast(dtype)
        elif actual_types[column] in COMPATIBLE_TYPES.get(dtype, ()):
            casts[column] = col(quoted(column)).cast(dtype)
        elif actual_types[column] != dtype:
            raise FeedError(
                f"{name}.{column} must be {dtype}, not {actual_types[column]}"
            )
    added_cols = [column for column in actual_types if column not in expected_types]
    result_df = df.drop(*added_cols)
    if keep_added and added_cols:
        result_df = df.select(
            *map(quoted, result_df.columns),
            struct(*map(quoted, sorted(added_cols))).alias(ADDED_COLUMNS_FIELD),
        )
    return result_df.withColumns(casts) if casts else result_df
