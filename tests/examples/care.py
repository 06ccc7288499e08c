"""Test cases for the nursing home and hospital jobs."""

from tallygrid.sources.schemas import FACILITY_COUNTERS
from tests.examples.feeds import (
    Example,
    counts,
    make_crosswalk_table,
    make_hospital_file,
    make_lookup_tables,
    add_row_numbers,
    residents,
    make_count_row,
)
from tests.support import day, workbook


def home(provider_number, week_ending, confirmed, deaths, **extra_fields):
    return {
        "provider_number": provider_number,
        "week_ending": week_ending,
        **dict(zip(FACILITY_COUNTERS, (confirmed, deaths))),
        **extra_fields,
    }


# Facility "01" revises week 2 downward, skips week 3, and maps to two counties. Facility "1" is a distinct provider.
FACILITY_TABLES = make_crosswalk_table((1, 1001), (1, 1001), (1, 1003)) | {
    "facility_reports": add_row_numbers(
        "report_no",
        [
            home(
                "01",
                day(5, 24),
                5,
                1,
                provider_zip=99,
                provider_state="BBB",
                occupied_beds=50,
            ),
            home("01", day(5, 31), 9, 4, provider_zip=1, provider_state="AAA"),
            home("01", day(5, 31), 3, 2),
            home("01", day(6, 14), 8, None, occupied_beds=0),
            home("1", day(5, 24), 0, None, provider_zip=99, provider_state="AAA"),
            home(None, day(5, 24), 100, 100, provider_zip=1, provider_state="AAA"),
        ],
    )
}

HEALTH_WORKBOOK = {
    "path": "health/2020 Wellness Survey Aland Data - v1_0.xlsx",
    "content": workbook(
        [["FIPS", "Smokers Pct", "Obese Pct"], [1001, 12.5, None], [1001, 99, 99]]
    ),
}
TESTING_RECORD = {
    "feed": "states",
    "report_date": 20200524,
    "positive_increase": 1,
    "total_test_results_increase": 4,
}

EXAMPLES = {
    "facility_summary": Example(
        FACILITY_TABLES,
        "facilities_with_cases facilities_with_deaths resident_deaths staff_deaths",
        [(1, 1, 4, 0)],
    ),
    "facility_peaks": Example(
        FACILITY_TABLES,
        "provider_number reports peak_confirmed peak_resident_deaths latest_confirmed below_peak",
        [("01", 4, 9, 4, 8, True), ("1", 1, 0, None, 0, False)],
    ),
    "facility_weekly_increments": Example(
        FACILITY_TABLES,
        "week_ending running_peak new_confirmed days_since_previous per_1000_residents",
        [
            (day(5, 24), 5, 5, None, 100),
            (day(5, 31), 5, 0, 7, None),
            (day(6, 14), 8, 3, 14, None),
        ],
        where="provider_number = '01'",
    ),
    "facility_county_allocation": Example(
        FACILITY_TABLES,
        "fips facilities resident_cases resident_deaths",
        [(0, 1, 0, 0), (1001, 0.5, 4.5, 2), (1003, 0.5, 4.5, 2)],
    ),
    # The superseded value of 4 still counts and is carried forward. No facility reports a week ending June 7.
    "facility_death_share": Example(
        FACILITY_TABLES
        | counts(
            *[
                make_count_row(1001, [0] * 7 + [2] * 15, feed, first=day(5, 24))
                for feed in ("cases", "deaths")
            ]
        )
        | residents((1001, 1_000)),
        "week_ending facilities resident_deaths state_deaths resident_share",
        [
            (day(5, 24), 1, 1, 0, None),
            (day(5, 31), 1, 4, 2, 2),
            (day(6, 14), 1, 4, 2, 2),
        ],
    ),
    "hospital_occupancy_daily": Example(
        {
            "landed_files": [
                make_hospital_file(
                    "AAA,01APR2020,100,10",
                    "AAA,01APR2020,100,30",
                    "AAA,07APR2020,NA,80",
                )
            ]
        },
        "date reported occupancy weekly_occupancy",
        [
            (day(4, 1), True, 0.2, None),
            (day(4, 2), False, 0.3, None),
            (day(4, 7), True, 0.8, 0.5),
        ],
        where="day(date) IN (1, 2, 7)",
    ),
    # For county 1003, bed data joins on the case feed's state, and testing data on the population table's state.
    "county_care_daily": Example(
        FACILITY_TABLES
        | counts(
            make_count_row(1001, [7] * 9, first=day(5, 23)),
            make_count_row(1003, [0] * 9, state="aaa", first=day(5, 23)),
        )
        | residents((1001, 1_000), (1003, 1_000))
        | make_lookup_tables()
        | {"testing_daily": [{"row_no": 1, "state": "AAA", **TESTING_RECORD}]}
        | {
            "landed_files": [
                make_hospital_file(
                    *["AAA,24MAY2020,100,50"] * 2, "AAA,24MAY2020,100,80"
                ),
                HEALTH_WORKBOOK,
            ]
        },
        "fips date daily_frac_positive bed_occupancy smokers_pct obese_pct resident_cases resident_deaths",
        [
            ("01001", day(5, 23), None, None, 12.5, None, None, None),
            ("01001", day(5, 24), 0.25, 0.6, 12.5, None, 2.5, 0.5),
            ("01001", day(5, 31), None, None, 12.5, None, 4.5, 2),
            ("01003", day(5, 23), None, None, None, None, None, None),
            ("01003", day(5, 24), 0.25, None, None, None, 2.5, 0.5),
            ("01003", day(5, 31), None, None, None, None, 4.5, 2),
        ],
        where="day(date) IN (23, 24, 31)",
    ),
}
