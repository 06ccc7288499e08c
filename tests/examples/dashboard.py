"""Test data for the published tables and their views: a national dataset of two counties over eight days."""

from tests.examples import feeds
from tests.examples.feeds import march, report, make_count_row


def make_testing_record(date, positive, positive_increase, tests_increase):
    metrics = {
        "positive": positive,
        "positive_increase": positive_increase,
        "total_test_results_increase": tests_increase,
    }
    return {"feed": "states", "state": "AAA", "report_date": date, **metrics}


# Elm adds seven cases and deaths per day and has rows in every feed. Oak has zero population and no other feed data.
# Neither county has a home value, so there is no national rent either.
NATIONAL_TABLES = (
    feeds.counts(
        *[make_count_row(1001, range(7, 57, 7), feed) for feed in ("cases", "deaths")],
        *[make_count_row(2001, [0] * 8, feed, "BBB") for feed in ("cases", "deaths")],
    )
    | feeds.residents((1001, 100_000), (2001, 0, "BBB"))
    | feeds.make_lookup_tables((1001, "Elm", "AAA"), (2001, "Oak", "BBB"))
    | feeds.mobility(
        report("Elm", march(1), -10),
        report(None, march(1), -20, state=None),
        report(None, march(8), -30),
    )
    | feeds.make_employment_table((1001, "Mar-20", 950, 5))
    | feeds.housing(feeds.rent(1, m2020_02=900, m2020_03=931))
    | feeds.make_crosswalk_table((1, 1001))
    | {
        "county_demographics": [
            {"id": 1001, "state": "AAA", "total_pop": 100, "poverty": 10}
        ],
        "landed_files": [
            feeds.make_hospital_file(
                *["AAA,02MAR2020,100,50"] * 2, "AAA,03MAR2020,100,80"
            )
        ],
        "testing_daily": feeds.add_row_numbers(
            "row_no",
            [
                make_testing_record(20200302, 14, 5, 100),
                make_testing_record(20200303, None, None, 7),
                make_testing_record(20200308, 70, 1, -40),
                make_testing_record(20200309, 1, 1, 1),
            ],
        ),
    }
)
FIRST_AND_LAST_DAY_FILTER = "day(date) IN (1, 8)"
