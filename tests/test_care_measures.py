"""Tests for loading measures without a predefined schema. All input files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrid.plans.care.hospitals import hospital_panels
from tallygrid.plans.care.measures import care_feed_measures
from tallygrid.plans.health.workbooks import read_health_table
from tests.examples.feeds import make_lookup_tables
from tests.support import day, rows, workbook, write_part, write_rows

SHEET = [
    ["FIPS", "County", "Drinkers Pct", None, "Note"],
    [1001, "Elm", 7.5, 1, "12"],
    ["1003", "Oak", "<10", None, ""],
]
FILES = {
    "hospital/1.csv": b"state,collection_date,Vents,Date,Vents\nArea,Day,a,b\nUS,01APR2020, 07 ,,9\n,02APR2020,NA,x,9",
    "hospital/2.csv": b"collection_date,state,share\n03APR2020,AAA,-0.5\n",
    "health/2020 Wellness Survey Aland Data - v1_0.xlsx": workbook(SHEET),
    "surveys/Bland-0.xlsx": workbook(SHEET[:2]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("care")
    write_rows(
        input_dir,
        "landed_files",
        [{"path": path, "content": content} for path, content in FILES.items()],
    )
    write_rows(input_dir, "state_codes", make_lookup_tables()["state_codes"])
    keys = {
        "report_no": [4, 4, 5],
        "provider_number": ["01", "01", None],
        "week_ending": [day(6, 7)] * 2 + [None],
    }
    measures = {
        "provider_city": ["x"] * 3,
        "masks": [3, 3, None],
        "code": ["", "", "12"],
    }
    write_part(input_dir, "facility_reports", pa.table(keys | measures))
    return input_dir


def test_discovers_measures_in_each_source(spark, data_dir, tmp_path):
    long_df = care_feed_measures(spark, data_dir, out_dir=tmp_path).drop("source")
    assert rows(long_df) == [
        ("facility", 4, "masks", "01", day(6, 7), 3, None),
        ("facility", 5, "code", None, None, None, "12"),
        ("health", 2, "Drinkers Pct", "01001", None, 7.5, None),
        ("health", 2, "Note", "01001", None, None, "12"),
        ("health", 3, "Drinkers Pct", "01003", None, None, "<10"),
        ("hospital", 1, "share", "AAA", day(4, 3), -0.5, None),
        ("hospital", 2, "Vents", "US", day(4, 1), 7, None),
        ("hospital", 2, "Vents.1", "US", day(4, 1), 9, None),
        ("hospital", 3, "Date", None, day(4, 2), None, "x"),
        ("hospital", 3, "Vents", None, day(4, 2), None, "NA"),
        ("hospital", 3, "Vents.1", None, day(4, 2), 9, None),
    ]
    wide_df = spark.read.parquet(f"{tmp_path}/hospital_measures")
    assert wide_df.dtypes[4:] == [
        ("Date_", "string"),
        ("Vents", "double"),
        ("Vents.1", "double"),
        ("share", "double"),
    ]
    assert [row[4:] for row in rows(wide_df)] == [
        (None, 7, 9, None),
        ("x", None, 9, None),
        (None, None, None, -0.5),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/unusable_workbooks"), "state_name", "error"
    ) == [("Bland", "missing")]


def run_care_feed_measures(spark, input_dir, contents: list[str]):
    files = [
        {"path": f"hospital/{n}.csv", "content": content.encode()}
        for n, content in enumerate(contents)
    ]
    write_rows(input_dir, "landed_files", files)
    write_rows(input_dir, "state_codes", [])
    write_rows(input_dir, "facility_reports", [])
    return care_feed_measures(spark, input_dir, out_dir=input_dir / "out")


def test_duplicate_headers_get_lowest_unused_suffix(spark, tmp_path):
    long_df = run_care_feed_measures(
        spark,
        tmp_path,
        ["state,a,collection_date,a,state,a.1,a,a.1\nUS,1,01APR2020,2,3,4,5,6"],
    )
    assert rows(long_df, "number_value", "measure") == list(
        enumerate(["a", "a.2", "state.1", "a.1", "a.3", "a.1.1"], 1)
    )


def test_excess_measures_overflow_into_map_column(spark, tmp_path):
    headers = [
        [f"m{file_index}_{n}" for n in range(100)] + ["shared"]
        for file_index in range(51)
    ]
    contents = [
        f"state,collection_date,{','.join(header)}\nUS,01APR2020{',1' * len(header)}"
        for header in headers
    ]
    expected = sorted(name for header in headers for name in header)
    assert [
        name
        for (name,) in rows(
            run_care_feed_measures(spark, tmp_path, contents), "measure"
        )
    ] == expected
    wide_table = pq.read_table(tmp_path / "out/hospital_measures").drop_columns(
        ["source", "record_no", "entity", "date"]
    )
    map_measures = [
        name
        for entries in wide_table["other_measures"].to_pylist()
        for name, _ in entries
    ]
    column_measures = [
        name
        for name in wide_table.column_names[:-1]
        for _ in wide_table[name].drop_null()
    ]
    assert (
        "shared" in wide_table.column_names
        and sorted(column_measures + map_measures) == expected
    )


def test_schema_selects_and_casts_measures_and_warns_on_missing_columns(
    spark, data_dir, tmp_path, caplog
):
    schemas = {
        "hospital": {"Vents": "string"},
        "facility": {"code": "int", "gowns": "int"},
        "health": {},
    }
    long_df = care_feed_measures(spark, data_dir, schemas=schemas, out_dir=tmp_path)
    assert rows(long_df, "measure", "text_value") == [
        ("Vents", " 07 "),
        ("Vents", "NA"),
        ("code", "12"),
    ]
    wide_df = spark.read.parquet(f"{tmp_path}/facility_measures")
    assert rows(wide_df, "record_no", "code", "gowns") == [
        (4, None, None),
        (5, 12, None),
    ]
    assert sorted(
        record.message for record in caplog.records if record.levelname == "WARNING"
    ) == [
        "1 source(s), such as facility_reports, lack the column gowns",
        "1 source(s), such as hospital/2.csv, lack the column Vents",
    ]
    with pytest.raises(ValueError, match="no feed called hospitals"):
        care_feed_measures(spark, data_dir, schemas={"hospitals": {}})


def test_hospital_and_health_tables_accept_custom_schema(spark, data_dir, caplog):
    panels_df = hospital_panels(
        spark, data_dir, schema={"Vents": "bigint", "share": "double"}
    )
    assert rows(panels_df, "date", "vents", "share") == [
        (day(4, 1), 7, None),
        (day(4, 2), None, None),
        (day(4, 3), None, -0.5),
    ]
    assert "hospital/1.csv, lack the column share" in caplog.text
    health_df = read_health_table(
        spark,
        data_dir,
        schema={"Drinkers Pct": "double"},
        path_pattern=r"surveys/(.*)-(\d+)\.xlsx",
    )
    assert rows(health_df, "state", "fips", "drinkers_pct") == [("BBB", "01001", 7.5)]
