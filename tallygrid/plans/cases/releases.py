"""Ingest archived releases of the wide cases feed. Later releases can revise values for earlier dates."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    row_number,
    struct,
    transform,
    trim,
    trunc,
    when,
    xxhash64,
)

from tallygrid.functions import parse_date, whole_number
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import (
    with_columns_no_pushdown,
    repartition_by_size,
    require_values,
    union_panels,
)
from tallygrid.operators.windows import entity_window
from tallygrid.plans.geography.counties import filter_valid_counties
from tallygrid.sources.delimited import DATE_FORMATS
from tallygrid.sources.landed import csv_records, field
from tallygrid.sources.sinks import quarantine_rows, write_table
from tallygrid.sources.stored import StoredTable
from tallygrid.sources.tables import read_table
from tallygrid.workspace import resolve_output_folder, stage

RELEASE_FOLDER = "cases/"

# Per stored byte, a release explodes into about this many times as many rows as a daily feed.
CELL_EXPANSION_FACTOR = 4

CELL_KEY = ["county_fips", "date"]
ARCHIVE_SCHEMA = (
    "release_date date, county_fips bigint, date date, state string, cases bigint"
)
CURRENT_SCHEMA = "county_fips bigint, date date, state string, cases bigint, first_release date, last_release date"


def case_release_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest all archived releases into one long-format table, partitioned by release date.

    Non-integer county codes and cell values are quarantined with their source file path.
    """
    out_dir = resolve_output_folder(spark, out_dir, "case_release_ingest")
    records = stage(parse_release_records(read_table(spark, data_dir, "landed_files")))
    quarantine_rows(find_invalid_values(records), out_dir, "unreadable_case_values")
    return write_table(
        release_cells(get_latest_records(records)),
        f"{out_dir}/case_releases",
        partition_by="release_date",
    )


def case_release_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert releases, in arrival order, into a stored table of the latest value per county and date.

    An older release never overwrites a newer one, so the result is independent of arrival order. Rerun with
    the same `out_dir` to resume. An applied release is skipped unless it has new or redelivered files, in
    which case its counties are rebuilt from the archive to match a full refresh.
    """
    out_dir = resolve_output_folder(spark, out_dir, "case_release_upsert")
    files = filter_release_files(read_table(spark, data_dir, "landed_files"))
    table = current_cases(spark, out_dir)
    archive = StoredTable(
        spark, f"{out_dir}/release_cells", ARCHIVE_SCHEMA, part=col("release_date")
    )
    applied_digests = dict(label.split(" ", 1) for label in table.applied)
    for release in _list_landed_releases(files):
        day = release.release_date.isoformat()
        if applied_digests.get(day) == release.digest:
            continue
        release_files = files.filter(col("path").startswith(f"{RELEASE_FOLDER}{day}/"))
        latest_files = (
            keep_last(release_files, ["path"], "landed_at")
            if release.landed_twice
            else release_files
        )
        archive.replace(
            require_values(
                release_cells(get_latest_records(parse_release_records(latest_files))),
                ["cases"],
            ),
            [day],
        )
        update_fn = rebuild_counties if day in applied_digests else apply_release
        update_fn(table, archive, day, label=f"{day} {release.digest}")
    return table.read()


def _list_landed_releases(files: DataFrame) -> list[Row]:
    """Return one row per release, ordered by completion time, with a `digest` of its paths and arrival times."""
    releases = files.groupBy("release_date").agg(
        F.max("landed_at").alias("complete_at"),
        F.sum(xxhash64("path", "landed_at").cast("decimal(28, 0)"))
        .cast("string")
        .alias("digest"),
        (count_distinct("path") < count("*")).alias("landed_twice"),
    )
    return sorted(
        releases.collect(),
        key=lambda release: (release.complete_at, release.release_date),
    )


def case_revision_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each county's daily total, using release dates as validity bounds.

    An unchanged or missing value does not create a version. The current version has a null `valid_to`.
    """
    records = get_latest_records(
        parse_release_records(read_table(spark, data_dir, "landed_files"))
    )
    cells = require_values(release_cells(records), ["cases"])
    release_window = entity_window(CELL_KEY, "release_date")
    with_revisions = cells.withColumn(
        "revision", col("cases") - lag("cases").over(release_window)
    )
    versions = with_revisions.filter(~col("revision").eqNullSafe(0)).select(
        *CELL_KEY,
        row_number().over(release_window).alias("version"),
        "cases",
        "revision",
        col("release_date").alias("valid_from"),
        lead("release_date").over(release_window).alias("valid_to"),
    )
    return write_table(
        versions,
        f"{resolve_output_folder(spark, out_dir, 'case_revision_history')}/case_history",
    )


def filter_release_files(files: DataFrame) -> DataFrame:
    """Filter to paths matching `cases/<release date>/...` and add the parsed `release_date`."""
    folder = regexp_extract("path", f"^{RELEASE_FOLDER}([^/]*)/", 1)
    case_files = files.filter(col("path").startswith(RELEASE_FOLDER))
    return require_values(
        case_files.withColumn("release_date", parse_date(folder, strict=False)),
        ["release_date"],
    )


def parse_release_records(files: DataFrame) -> DataFrame:
    """Parse release files into records. `dates` is index-aligned with `fields` and null for non-date columns."""
    dates = transform(
        "header", lambda name: parse_date(name, DATE_FORMATS, strict=False)
    )
    return filter_release_files(
        csv_records(filter_release_files(files), dates=dates)
    ).select(
        "release_date",
        "path",
        "record_no",
        field("countyFIPS").alias("code"),
        field("State").alias("state"),
        "dates",
        "fields",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate to the last record per release and valid county, ordered by file path and record number.

    Records are repartitioned by county, with partitions sized so each task can sort its cells in memory.
    """
    keyed = records.withColumns(
        {"county_fips": whole_number("code"), "order": struct("path", "record_no")}
    )
    by_county = repartition_by_size(
        filter_valid_counties(keyed), "county_fips", growth=CELL_EXPANSION_FACTOR
    )
    latest = keep_last(by_county, ["county_fips", "release_date"], "order")
    return latest.select("release_date", "county_fips", "state", "dates", "fields")


def release_cells(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and day column. `cases` is null for non-integer values."""
    cells = with_columns_no_pushdown(
        _explode_day_cells(records), {"cases": whole_number("text")}
    )
    return cells.select("release_date", *CELL_KEY, "state", "cases")


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Return county codes and non-empty cells that are not valid integers, with their source location."""
    invalid_codes = records.filter(whole_number("code").isNull())
    invalid_cells = _explode_day_cells(records).filter(
        whole_number("text").isNull() & (trim("text") != "")
    )
    return union_panels(
        [
            invalid_codes.select(
                "path",
                "record_no",
                lit("code").alias("kind"),
                col("code").alias("text"),
            ),
            invalid_cells.select(
                "path", "record_no", lit("cell").alias("kind"), "text", "date"
            ),
        ]
    )


def _explode_day_cells(records: DataFrame) -> DataFrame:
    exploded = records.select("*", posexplode_outer("dates").alias("index", "date"))
    return (
        require_values(exploded, ["date"])
        .withColumn("text", get("fields", "index"))
        .drop("dates", "fields")
    )


def current_cases(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the stored table of current values, partitioned by month."""
    return StoredTable(
        spark, f"{out_dir}/current_cases", CURRENT_SCHEMA, part=trunc("date", "month")
    )


def apply_release(
    table: StoredTable, archive: StoredTable, day: str, label: str
) -> None:
    """Upsert an archived release into `table`, inserting new cells and updating revised ones."""
    release_date = col("release_date")
    release_bounds = [
        release_date.alias("first_release"),
        release_date.alias("last_release"),
    ]
    table.merge(
        archive.read([day]).select(*CELL_KEY, "state", "cases", *release_bounds),
        _merge_latest_values,
        label,
    )


def rebuild_counties(
    table: StoredTable, archive: StoredTable, day: str, label: str
) -> None:
    """Recompute the counties that appear in a changed release or whose stored rows still reference it."""
    stored = table.read()
    stale_rows = stored.filter(
        lit(day).cast("date").isin(col("first_release"), col("last_release"))
    )
    affected_counties = stage(
        stale_rows.select("county_fips")
        .union(archive.read([day]).select("county_fips"))
        .distinct()
    )
    rebuilt = (
        archive.read()
        .join(affected_counties, "county_fips", "semi")
        .groupBy(*CELL_KEY)
        .agg(
            *[max_by(name, "release_date").alias(name) for name in ("state", "cases")],
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
    table.replace(
        stored.join(affected_counties, "county_fips", "anti").unionByName(rebuilt),
        label=label,
    )


def _merge_latest_values(stored: DataFrame, new: DataFrame) -> DataFrame:
    value_columns = ["state", "cases", "last_release"]
    keep_stored = col("new.last_release").isNull() | (
        col("stored.last_release") > col("new.last_release")
    )
    merged_columns = {
        name: when(keep_stored, col(f"stored.{name}")).otherwise(col(f"new.{name}"))
        for name in value_columns
    }
    merged_columns["first_release"] = least("stored.first_release", "new.first_release")
    joined = stored.alias("stored").join(new.alias("new"), CELL_KEY, "full")
    return joined.select(
        *CELL_KEY, *[value.alias(name) for name, value in merged_columns.items()]
    )
