"""Read archived nursing home downloads, whose column layout changes from month to month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, try_to_date

from tallygrid.sources.delimited import read_feed
from tallygrid.sources.schemas import FACILITY_COUNTERS

# Required columns of each downloaded file, mapped to their Spark SQL types.
DOWNLOAD_SCHEMA = {
    "report_no": "bigint",
    "provider_number": "string",
    "provider_name": "string",
    "provider_state": "string",
    "provider_zip": "bigint",
    "week_ending": "date",
    "submitted_data": "string",
    "all_beds": "bigint",
    "occupied_beds": "bigint",
    "staff_shortage": "string",
    **dict.fromkeys(FACILITY_COUNTERS, "bigint"),
    "remarks": "string",
}


def read_facility_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all CSV files under `archive_dir` into one typed DataFrame, keeping duplicates.

    Columns are matched by each file's header, and a missing column fails the job. Names and remarks are preserved
    verbatim, including stray quotes and line breaks. `download_month` is the last `yyyy-MM` in the file path.
    """
    records = read_feed(
        spark, archive_dir, DOWNLOAD_SCHEMA, multi_line=True, source="file"
    )
    month = try_to_date(
        regexp_extract("file", r".*(?<!\d)(\d{4}-\d\d)(?=[/.])", 1), "yyyy-MM"
    )
    return records.select(month.alias("download_month"), *DOWNLOAD_SCHEMA)
