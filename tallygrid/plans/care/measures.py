"""Extract all measures from the hospital, nursing home and health feeds, regardless of source column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    get,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import NumericType

from tallygrid.functions import pad_code, parse_rate
from tallygrid.functions.columns import quoted
from tallygrid.operators.checks import require_columns, warn_on_missing_columns
from tallygrid.operators.reshape import (
    with_columns_no_pushdown,
    drop_description_rows,
    union_panels,
)
from tallygrid.plans.care.hospitals import (
    DATE_FORMAT,
    HOSPITAL_LABELS,
    parse_hospital_csv,
)
from tallygrid.plans.health.workbooks import (
    HEALTH_LABELS,
    VERSION_OVERRIDES,
    read_selected_sheet_rows,
)
from tallygrid.session import run_concurrently
from tallygrid.sources.delimited import NULL_MARKERS
from tallygrid.sources.landed import field
from tallygrid.sources.sinks import quarantine_rows, write_table
from tallygrid.sources.tables import read_tables, table_path
from tallygrid.sources.workbooks import cell, number_as_text
from tallygrid.workspace import resolve_output_folder, stage

RECORD_KEY = ["source", "record_no", "entity", "date"]
FACILITY_LABELS = ("report_no", "week_ending", "received_at")

# Maximum number of measure columns in a wide table. Additional measures overflow into a map column.
MAX_MEASURE_COLUMNS = 1_000
OTHER_MEASURES = "other_measures"


def care_feed_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    schemas: Mapping[str, Mapping[str, str]] | None = None,
    versions: Mapping[str, int] = VERSION_OVERRIDES,
    out_dir: str | None = None,
) -> DataFrame:
    """Return all non-empty measure cells of the hospital, nursing home and health feeds as one long table.

    Measures are discovered from each source's header, where duplicate names become `name.1`, `name.2` and so on.
    Numbers go to `number_value` and all other values to `text_value`. `schemas` optionally maps `hospital`, `facility`
    or `health` to the columns to select and their types; a source missing one of them triggers a warning.

    Each feed is also written to `<feed>_measures`, with a column for each of its 1,000 most common measures
    and a map column for the rest. Missing and unreadable workbooks are listed in `unusable_workbooks`.
    """
    schemas = schemas or {}
    out_dir = resolve_output_folder(spark, out_dir, "care_feed_measures")
    files, state_codes = read_tables(spark, data_dir, "landed_files", "state_codes")
    reports = spark.read.parquet(
        table_path(data_dir, "facility_reports"), mergeSchema=True
    )
    readers = {
        "hospital": lambda: _extract_hospital_cells(files),
        "facility": lambda: _extract_facility_cells(reports),
        "health": lambda: _extract_health_cells(files, state_codes, versions, out_dir),
    }
    if unknown_feeds := sorted(schemas.keys() - readers.keys()):
        raise ValueError(f"There is no feed called {', '.join(unknown_feeds)}")

    def process_feed(feed: str) -> DataFrame:
        records = stage(readers[feed]())
        feed_schema = schemas.get(feed)
        long_df = to_long_measures(records, feed_schema)
        if feed_schema is None:
            wide_df = to_wide_measures(
                records, *_infer_measure_schema(records, long_df)
            )
        else:
            warn_on_missing_columns(records, "source", feed_schema)
            wide_df = to_wide_measures(records, feed_schema)
        write_table(wide_df, f"{out_dir}/{feed}_measures")
        return long_df.select(lit(feed).alias("feed"), "*")

    return union_panels(run_concurrently(spark, process_feed, readers))


def to_long_measures(
    records: DataFrame, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode records into one row per non-empty cell.

    Each record has a `header` of measure names and an array of `cells`, each with a text value, a number or both.
    """
    cells = records.select(*RECORD_KEY, inline("cells")).filter(
        col("number").isNotNull() | (col("text") != "")
    )
    if schema is not None:
        cells = cells.filter(col("measure").isin(list(schema)))
    is_string_measure = col("measure").isin(
        [name for name, data_type in (schema or {}).items() if data_type == "string"]
    )
    is_number = col("number").isNotNull() & ~is_string_measure
    return cells.select(
        "source",
        "record_no",
        "measure",
        "entity",
        "date",
        when(is_number, col("number")).alias("number_value"),
        when(~is_number, coalesce("text", number_as_text(col("number")))).alias(
            "text_value"
        ),
    )


def to_wide_measures(
    records: DataFrame, schema: Mapping[str, str], keep_others: bool = False
) -> DataFrame:
    """Return one row per record with a typed column per measure.

    Case-insensitive name collisions are resolved by appending underscores. With `keep_others`, non-empty cells
    of measures outside `schema` are added as a map of strings.
    """

    def cell_to_string(entry: Column) -> Column:
        return coalesce(nullif(entry["text"], lit("")), number_as_text(entry["number"]))

    columns = {name: col(name) for name in RECORD_KEY}
    used_names = {*RECORD_KEY, *([OTHER_MEASURES] if keep_others else [])}
    for measure, data_type in schema.items():
        name = measure or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[name] = col("texts")[measure].try_cast(data_type)
    if keep_others:
        columns[OTHER_MEASURES] = map_filter(
            "texts", lambda name, text: text.isNotNull() & ~name.isin(list(schema))
        )
    with_texts = with_columns_no_pushdown(
        records,
        {"texts": map_from_arrays("cells.measure", transform("cells", cell_to_string))},
    )
    return with_texts.select(*[value.alias(name) for name, value in columns.items()])


def _infer_measure_schema(
    records: DataFrame, cells: DataFrame
) -> tuple[dict[str, str], bool]:
    """Return the inferred schema of the measures found in the most sources, and whether it was truncated.

    A measure is a string if any cell is neither a number nor a null marker, and a double otherwise.
    """
    headers = records.select("source", "header").distinct()
    header_measures = headers.select(
        explode("header").alias("measure"), lit(False).alias("is_text")
    )
    text_measures = cells.filter(~trim("text_value").isin(*NULL_MARKERS)).select(
        "measure", lit(True)
    )
    stats = (
        header_measures.union(text_measures)
        .groupBy("measure")
        .agg(F.max("is_text"), count_if(~col("is_text")).alias("sources"))
    )
    top_measures = (
        stats.orderBy(desc("sources"), "measure")
        .limit(MAX_MEASURE_COLUMNS + 1)
        .collect()
    )
    schema = {
        measure: "string" if is_text else "double"
        for measure, is_text, _ in sorted(top_measures[:MAX_MEASURE_COLUMNS])
    }
    return schema, len(top_measures) > MAX_MEASURE_COLUMNS


def _cell_struct(measure: Column, text: Column, number: Column) -> Column:
    return struct(
        measure.alias("measure"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )


def _select_measure_cells(
    records: DataFrame, indexed_cells: Column, label_columns: tuple[str, ...]
) -> DataFrame:
    """Map each cell's 1-based column index to its header name, and drop the label columns."""

    def get_header_name(entry: Column) -> Column:
        return get("titles", entry["column"] - 1)

    cells = indexed_cells.cast(
        "array<struct<column: int, text: string, number: double>>"
    )
    measure_cells = F.filter(
        cells, lambda entry: ~get_header_name(entry).isin(*label_columns)
    )
    return with_columns_no_pushdown(
        records, {"titles": _deduplicate_header(col("header"))}
    ).select(
        *RECORD_KEY,
        transform(
            measure_cells,
            lambda entry: _cell_struct(
                get_header_name(entry), entry["text"], entry["number"]
            ),
        ).alias("cells"),
        F.filter("titles", lambda name: ~name.isin(*label_columns)).alias("header"),
    )


def _deduplicate_header(header: Column) -> Column:
    """Make header names unique by giving each duplicate the lowest unused numeric suffix."""

    def suffix_duplicate(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(header, 1, index), lambda other: other == name)
        )
        candidates = transform(
            sequence(lit(1), size(header)), lambda n: concat(name, lit("."), n)
        )
        return when(
            prior_count > 0, element_at(array_except(candidates, header), prior_count)
        ).otherwise(name)

    non_null_names = array_compact(header)
    return when(
        size(array_distinct(non_null_names)) < size(non_null_names),
        transform(header, suffix_duplicate),
    ).otherwise(header)


def _extract_hospital_cells(files: DataFrame) -> DataFrame:
    key_columns = {
        "source": col("path"),
        "entity": field("state"),
        "date": field("collection_date"),
    }
    records = drop_description_rows(
        parse_hospital_csv(files).withColumns(key_columns), "date", DATE_FORMAT
    )
    indexed_cells = transform(
        "fields",
        lambda text, index: struct(index + 1, text, parse_rate(text, strict=False)),
    )
    return _select_measure_cells(records, indexed_cells, HOSPITAL_LABELS)


def _extract_health_cells(
    files: DataFrame, state_codes: DataFrame, versions: Mapping[str, int], out_dir: str
) -> DataFrame:
    rows, unusable_workbooks = read_selected_sheet_rows(files, state_codes, versions)
    quarantine_rows(unusable_workbooks, out_dir, "unusable_workbooks")
    key_columns = {
        "source": col("path"),
        "record_no": col("sheet_row").cast("bigint"),
        "entity": pad_code(cell("FIPS", "string")),
        "date": lit(None).cast("date"),
    }
    return _select_measure_cells(
        rows.withColumns(key_columns), col("cells"), HEALTH_LABELS
    )


def _extract_facility_cells(reports: DataFrame) -> DataFrame:
    require_columns(
        reports, ["report_no", "provider_number", "week_ending"], "facility_reports"
    )
    measures = [
        name
        for name in reports.columns
        if name not in FACILITY_LABELS and not name.startswith("provider_")
    ]
    cells = []
    for name in measures:
        value, null = col(quoted(name)), lit(None)
        is_numeric = isinstance(reports.schema[name].dataType, NumericType)
        cells.append(
            _cell_struct(lit(name), null, value)
            if is_numeric
            else _cell_struct(lit(name), value, null)
        )
    # Rows that share a report number are exact duplicates, so distinct() leaves one row per report.
    return reports.distinct().select(
        lit("facility_reports").alias("source"),
        col("report_no").cast("bigint").alias("record_no"),
        col("provider_number").alias("entity"),
        col("week_ending").alias("date"),
        lit(measures).cast("array<string>").alias("header"),
        array(*cells)
        .cast("array<struct<measure: string, text: string, number: double>>")
        .alias("cells"),
    )
