"""Test cases for the employment, housing and feed coverage jobs."""

from tests.examples.feeds import (
    Example,
    counts,
    make_crosswalk_table,
    home_value,
    housing,
    make_employment_table,
    march,
    rent,
    make_count_row,
)
from tests.support import day

OBSERVED_COUNTS = (
    counts(
        make_count_row(1001, [1, None, 3]),
        make_count_row(1001, [None, None, 4]),
        make_count_row(1003, [5, 6, None]),
        make_count_row(0, [9] * 3),
    )
    | housing(home_value(1001, m2020_02=7), rent(1, m2020_02=900))
    | make_employment_table((1001, "Mar-20", 900, 8))
)

EXAMPLES = {
    # Monthly data becomes available to the as-of join on the day after month end.
    "case_unemployment_asof": Example(
        counts(
            make_count_row(1001, [5, None], first=day(4, 30)),
            make_count_row(1003, [1, 1], first=day(4, 30)),
        )
        | make_employment_table(
            (1001, "Mar-20", 960, 4),
            (1001, "Apr-20", 860, 14),
            (1003, "Apr-20", 900, 10),
        ),
        "county_fips date cases month unemp_rate age_days",
        [
            (1001, day(4, 30), 5, day(3, 1), 4, 30),
            (1001, day(5, 1), None, day(4, 1), 14, 1),
            (1003, day(4, 30), 1, None, None, None),
            (1003, day(5, 1), 1, day(4, 1), 10, 1),
        ],
    ),
    # The rate for 1001 peaks twice and ends below baseline. 1003 never increases, and 1005 has no February baseline.
    "unemployment_shock_recovery": Example(
        make_employment_table(
            *[
                (1001, "Feb-20", 960, 4),
                (1001, "Apr-20", 860, 14),
                (1001, "May-20", 850, 14),
            ],
            *[
                (1001, "Jul-20(p)", 970, 3),
                (1003, "Feb-20", 0, 5),
                (1003, "Mar-20", 950, 5),
                (1005, "Apr-20", 1, 9),
            ],
        ),
        "fips baseline_rate peak_month peak_rate latest_rate jobs_lost recovered_share",
        [
            ("01001", 4, day(4, 1), 14, 3, 100, 1.1),
            ("01003", 5, day(3, 1), 5, 5, None, None),
        ],
    ),
    # ZIP code 1 has a duplicate crosswalk row, so it counts twice in the mean.
    "county_rent_monthly": Example(
        housing(
            rent(1, m2020_02=900),
            rent(2, m2020_02=1_200),
            rent(3, m2020_02=None),
            rent(4, m2020_02=5),
        )
        | make_crosswalk_table((1, 1001), (1, 1001), (2, 1001), (3, 1001), (1, 1003)),
        "fips month_end rent_index lowest_rent highest_rent zips",
        [
            (1001, day(2, 29), 1_000, 900, 1_200, 2),
            (1003, day(2, 29), 900, 900, 900, 1),
        ],
    ),
    "housing_affordability_trend": Example(
        housing(
            rent(1, m2019_06=800, m2020_06=1_000),
            home_value(1001, m2019_06=0, m2020_06=240_000),
        )
        | make_crosswalk_table((1, 1001))
        | {"county_demographics": [{"id": 1001, "income_per_cap": 24_000}]},
        "month_end price_to_rent rent_to_income rent_change value_change",
        [(day(6, 30), 20, 0.5, 0.25, None)],
    ),
    "county_observations_union": Example(
        OBSERVED_COUNTS,
        "value measure source_no date county_fips",
        [
            (1, "cases", 0, march(1), 1001),
            (3, "cases", 0, march(3), 1001),
            (4, "cases", 1, march(3), 1001),
            (5, "cases", 2, march(1), 1003),
            (6, "cases", 2, march(2), 1003),
            (7, "home_value", 0, day(2, 29), 1001),
            (8, "unemp_rate", 0, march(1), 1001),
        ],
    ),
    "feed_coverage_spans": Example(
        OBSERVED_COUNTS,
        "county_fips measure first_date last_date dates repeated_dates missing_dates lag_days",
        [
            (1001, "cases", march(1), march(3), 2, 1, 1, 0),
            (1001, "home_value", day(2, 29), day(2, 29), 1, 0, 0, 0),
            (1001, "unemp_rate", march(1), march(1), 1, 0, 0, 0),
            (1003, "cases", march(1), march(2), 2, 0, 0, 1),
        ],
    ),
}
