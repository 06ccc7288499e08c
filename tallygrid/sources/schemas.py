"""Schemas of the input tables."""

# The six mobility measures, each a percentage change against a pre-epidemic baseline.
MOBILITY_MEASURES = (
    "retail_and_recreation_percent_change_from_baseline",
    "grocery_and_pharmacy_percent_change_from_baseline",
    "parks_percent_change_from_baseline",
    "transit_stations_percent_change_from_baseline",
    "workplaces_percent_change_from_baseline",
    "residential_percent_change_from_baseline",
)
WORKPLACES_COLUMN = "workplaces_percent_change_from_baseline"

# The nine census attributes included in the published tables.
CENSUS_ATTRIBUTES = (
    "area_sqmi",
    "white",
    "income_per_cap",
    "poverty",
    "child_poverty",
    "service",
    "production",
    "dem_gop_diff_16",
    "fb_filter_bubble",
)

TEST_COUNTS = (
    "positive",
    "positive_increase",
    "total_test_results",
    "total_test_results_increase",
)

FACILITY_COUNTERS = (
    "residents_total_confirmed",
    "residents_total_deaths",
    "staff_total_deaths",
)

TABLE_SCHEMAS = {
    "state_codes": {"abbreviation": "string", "state_name": "string"},
    "county_codes": {"fips": "bigint", "county_name": "string", "state": "string"},
    "county_population": {
        "row_no": "bigint",
        "county_fips": "bigint",
        "state": "string",
        "population": "bigint",
    },
    "county_demographics": {
        "id": "bigint",
        "state": "string",
        "total_pop": "bigint",
        **dict.fromkeys(CENSUS_ATTRIBUTES, "double"),
    },
    "zip_counties": {"zip": "bigint", "fips": "bigint"},
    # Wide table: these columns are followed by one bigint column per day.
    "county_counts": {
        "row_no": "bigint",
        "feed": "string",
        "county_fips": "bigint",
        "county_name": "string",
        "state": "string",
        "state_fips": "bigint",
    },
    "mobility_reports": {
        "report_no": "bigint",
        "country_region_code": "string",
        "country_region": "string",
        "sub_region_1": "string",
        "sub_region_2": "string",
        "report_date": "string",
        **dict.fromkeys(MOBILITY_MEASURES, "double"),
        "received_at": "timestamp_ntz",
    },
    "employment_lines": {"line_no": "bigint", "line": "string"},
    # Wide table: these columns are followed by one double column per month.
    "housing_indexes": {
        "row_no": "bigint",
        "feed": "string",
        "zip": "bigint",
        "state_code_fips": "bigint",
        "municipal_code_fips": "bigint",
    },
    "testing_daily": {
        "row_no": "bigint",
        "feed": "string",
        "report_date": "int",
        "state": "string",
        **dict.fromkeys(TEST_COUNTS, "bigint"),
    },
    "facility_reports": {
        "report_no": "bigint",
        "provider_number": "string",
        "provider_state": "string",
        "provider_zip": "bigint",
        "week_ending": "date",
        "all_beds": "bigint",
        "occupied_beds": "bigint",
        "staff_shortage": "string",
        **dict.fromkeys(FACILITY_COUNTERS, "bigint"),
    },
    "landed_files": {
        "path": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
}

# Declared columns that are filled with nulls if missing. The national testing feed has no state column.
OPTIONAL_COLUMNS = {"testing_daily": ("state",)}
