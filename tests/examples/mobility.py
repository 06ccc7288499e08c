"""Test cases for jobs that read the mobility feed."""

import datetime as dt

from tallygrid.sources.schemas import WORKPLACES_COLUMN
from tests.examples.feeds import (
    Example,
    counts,
    make_lookup_tables,
    march,
    mobility,
    report,
    residents,
    make_count_row,
)
from tests.support import day


def make_daily_reports(county, values, start_date=march(1)):
    return [
        report(county, start_date + dt.timedelta(offset), value)
        for offset, value in enumerate(values)
    ]


def make_reports_on_days(county, values_by_day):
    return [
        report(county, march(day_of_month), value)
        for day_of_month, value in values_by_day.items()
    ]


EXAMPLES = {
    "mobility_calendar_mean": Example(
        mobility(
            report("Elm", march(1), 99),
            *make_reports_on_days("Elm", {1: -10, 7: -20, 8: None, 20: None}),
        ),
        "date days_used weekly_mean week_change",
        [
            (march(1), 1, -10, None),
            (march(7), 2, -15, None),
            (march(8), 1, -20, -10),
            (march(20), 0, None, None),
        ],
    ),
    # The value -5 fits both segments equally well, so the earlier split is chosen. Oak has only 13 non-null values.
    "mobility_change_point": Example(
        mobility(
            *make_daily_reports("Elm", [0] * 7 + [-5] + [-10] * 7),
            *make_daily_reports("Oak", [None] + [0] * 6 + [-50] * 7),
        ),
        "sub_region_2 reports change_date mean_before mean_after",
        [("Elm County", 15, march(8), 0, -75 / 8)],
    ),
    "mobility_gap_interpolation": Example(
        mobility(*make_reports_on_days("Elm", {1: None, 2: -10, 5: -40, 6: None})),
        f"date reported {WORKPLACES_COLUMN}",
        list(
            zip(
                map(march, range(1, 7)),
                [True, True, False, False, True, True],
                [None, -10, -20, -30, -40, -40],
            )
        ),
    ),
    # The feed ends on March 7 because Oak's later report has only null values.
    "mobility_gap_runs": Example(
        mobility(
            *make_reports_on_days("Elm", {1: None, 2: 0, 3: None, 5: 0}),
            *make_reports_on_days("Oak", {7: 0, 9: None}),
        ),
        "sub_region_2 gap_start gap_end gap_days ongoing",
        [
            ("Elm County", march(3), march(4), 2, False),
            ("Elm County", march(6), march(7), 2, True),
        ],
    ),
    # Cutoffs are exclusive: the correction arrives at exactly 00:00 on the first cutoff date and misses that snapshot.
    "mobility_point_in_time": Example(
        mobility(
            report("Elm", march(20), -10, dt.datetime(2020, 3, 25)),
            report("Elm", march(21), -20, dt.datetime(2020, 3, 31, 23, 59)),
            report("Elm", march(21), -25, dt.datetime(2020, 4, 1)),
            report("Oak", march(21), None, dt.datetime(2020, 4, 9)),
        ),
        "cutoff sub_region_2 known_days latest_date overall_index days_revised_later",
        [
            (day(4, 1), "Elm County", 2, march(21), -20, 1),
            (day(5, 1), "Elm County", 2, march(21), -25, 0),
            (day(5, 1), "Oak County", 1, march(21), None, 0),
        ],
        options={"cutoffs": [day(4, 1), day(5, 1)]},
    ),
    "mobility_reporting_delay": Example(
        mobility(
            *[
                report(county, march(1), 0, dt.datetime(2020, 3, received_day, 23))
                for county, received_day in [
                    ("Elm", 4),
                    ("Oak", 4),
                    ("Ash", 10),
                    ("Elm", 20),
                ]
            ]
        ),
        "delay_days places share_known",
        [(3, 2, 2 / 3), (9, 1, 1)],
    ),
    # The raw values are chosen so that the smoothed index falls by one per day while new cases rise by two.
    "mobility_case_lag_correlation": Example(
        mobility(
            *make_daily_reports(
                "Elm",
                [-[1, 2, 3, 4, 5, 6, 28][n % 7] - n // 7 * 7 for n in range(30)],
                march(7),
            )
        )
        | counts(make_count_row(1001, [n * n for n in range(1, 38)]))
        | residents((1001, 1_000))
        | make_lookup_tables((1001, "Elm", "AAA")),
        "lag_days pairs correlation",
        [(0, 30, -1), (7, 24, None), (14, 17, None), (21, 10, None), (28, 3, None)],
    ),
    "mobility_level_reconciliation": Example(
        mobility(
            *make_daily_reports(None, [-30, -5]),
            *make_daily_reports("Elm", [-10, None]),
            *make_daily_reports("Oak", [-50]),
            *make_daily_reports("Ash", [99]),
        )
        | residents((1001, 300), (1003, 100), (1005, 0))
        | make_lookup_tables(
            (1001, "Elm", "AAA"), (1003, "Oak", "AAA"), (1005, "Ash", "AAA")
        ),
        "date published counties covered_population county_mean gap",
        [(march(1), -30, 2, 400, -20, -10), (march(2), -5, 0, 0, None, None)],
    ),
    "unmatched_mobility_places": Example(
        mobility(
            *make_daily_reports("Elm", [0]),
            *make_daily_reports("elm", [0, 0]),
            *make_daily_reports("Oak", [0]),
            report("Elm", "n/a", 0, state="Zland"),
        )
        | make_lookup_tables(
            (1001, "Elm", "AAA"), (1003, "Oak", "AAA"), (1510, "Oak", "AAA")
        ),
        "sub_region_1 sub_region_2 reason matches reports",
        [
            ("Aland", "Oak County", "ambiguous", 2, 1),
            ("Aland", "elm County", "unknown_county", 0, 2),
            ("Zland", "Elm County", "unknown_state", 0, 1),
        ],
    ),
}
