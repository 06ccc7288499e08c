"""Helpers for building input rows and tables for the example test cases."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from tallygrid.sources.schemas import WORKPLACES_COLUMN
from tests.support import day, make_day_columns


@dataclass(frozen=True)
class Example:
    """A job's input `tables` and its sorted `expected` rows after filtering by `where` and selecting `columns`."""

    tables: Mapping[str, Sequence[Mapping]]
    columns: str
    expected: Sequence[tuple]
    where: str = "true"
    options: Mapping[str, object] = field(default_factory=dict)


def march(number: int) -> dt.date:
    """Return the given day of March 2020. March 1 was a Sunday."""
    return day(3, number)


def add_row_numbers(column: str, records: Iterable[Mapping]) -> list[dict]:
    return [{column: number, **record} for number, record in enumerate(records)]


def make_count_row(fips, totals, feed="cases", state="AAA", first=march(1)) -> dict:
    return {
        "feed": feed,
        "county_fips": fips,
        "state": state,
        "state_fips": 1,
    } | make_day_columns(first, totals)


def totals_from_weekly_changes(*weekly_changes: int) -> list[int]:
    """Build daily cumulative totals: seven zeros, then one total for each given week-over-week change."""
    totals = [0] * 7
    for change in weekly_changes:
        totals.append(totals[-7] + change)
    return totals


def counts(*rows: Mapping) -> dict:
    return {"county_counts": add_row_numbers("row_no", rows)}


def residents(*records: tuple) -> dict:
    """Build the county population table from (fips, population[, state]) tuples. State defaults to AAA."""
    rows = (
        dict(zip(("county_fips", "population", "state"), (*record, "AAA")))
        for record in records
    )
    return {"county_population": add_row_numbers("row_no", rows)}


def make_crosswalk_table(*pairs: tuple[int, int]) -> dict:
    return {
        "zip_counties": [{"zip": zip_code, "fips": fips} for zip_code, fips in pairs]
    }


def make_lookup_tables(*counties: tuple[int, str, str]) -> dict:
    return {
        "state_codes": [
            {"abbreviation": "AAA", "state_name": "Aland"},
            {"abbreviation": "BBB", "state_name": "Bland"},
        ],
        "county_codes": [
            dict(zip(("fips", "county_name", "state"), county)) for county in counties
        ],
    }


def report(county, date, workplaces, received_at=None, state="Aland") -> dict:
    location = {
        "country_region_code": "US",
        "sub_region_1": state,
        "sub_region_2": county and f"{county} County",
    }
    return location | {
        "report_date": str(date),
        WORKPLACES_COLUMN: workplaces,
        "received_at": received_at,
    }


def mobility(*reports: Mapping) -> dict:
    return {"mobility_reports": add_row_numbers("report_no", reports)}


def make_employment_table(*records: tuple[int, str, int, float]) -> dict:
    """Build raw employment lines from (fips, period, employed, rate) tuples, using a labor force of 1,000."""
    lines = (
        f" CN | {fips // 1000:02} | {fips % 1000:03} | Elm | {period} | 1,000 | {employed} | {1000 - employed} | {rate}"
        for fips, period, employed, rate in records
    )
    return {
        "employment_lines": add_row_numbers(
            "line_no", ({"line": line} for line in lines)
        )
    }


def rent(zip_code: int, **monthly_values: float) -> dict:
    return {"feed": "rent", "zip": zip_code, **monthly_values}


def home_value(fips: int, **monthly_values: float) -> dict:
    return {
        "feed": "home_value",
        "state_code_fips": fips // 1000,
        "municipal_code_fips": fips % 1000,
        **monthly_values,
    }


def housing(*rows: Mapping) -> dict:
    return {"housing_indexes": add_row_numbers("row_no", rows)}


def make_hospital_file(*records: str) -> dict:
    content = "\n".join(
        ["state,collection_date,beds_total,beds_occupied", *records]
    ).encode()
    return {"path": "hospital/1.csv", "content": content}
