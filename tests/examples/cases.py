"""Test cases for jobs that read the wide-format case and death feeds."""

import math

from tests.examples.feeds import (
    Example,
    counts,
    make_crosswalk_table,
    make_lookup_tables,
    march,
    residents,
    make_count_row,
    totals_from_weekly_changes,
)
from tests.support import day

TOTALS_WITH_SPIKES = [10, 11, 12, 13, 21, 22, 23, 30, 24]

EXAMPLES = {
    # Deduplication keeps the latest row, and placeholder FIPS codes are excluded.
    "county_daily_increments": Example(
        counts(
            make_count_row(1001, [9] * 4),
            make_count_row(1001, [5, 3, None, 7]),
            make_count_row(6000, [1] * 4),
            make_count_row(0, [1] * 4),
        ),
        "date total increment floored_increment",
        [
            (march(1), 5, 5, 5),
            (march(2), 3, -2, 0),
            (march(3), None, None, None),
            (march(4), 7, None, None),
        ],
    ),
    "counter_monotone_repair": Example(
        counts(make_count_row(1001, [5, 9, None, 7, 12])),
        "date total repaired_total removed repaired_increment",
        [
            (march(1), 5, 5, 0, 5),
            (march(2), 9, 7, 2, 2),
            (march(4), 7, 7, 0, 0),
            (march(5), 12, 12, 0, 5),
        ],
    ),
    # Totals change on March 2, 5 and 7. A county with a single update has no backlog to distribute.
    "backlog_dump_spreading": Example(
        counts(
            make_count_row(1001, [0, 4, 4, None, 13, 13, 12, 12]),
            make_count_row(1003, [0, 0, 5, 5, 5, 5, 5, 5]),
        ),
        "date update_date span_days spread_cases",
        [
            *[(march(n), march(5), 3, 3) for n in (3, 4, 5)],
            *[(march(n), march(7), 2, -0.5) for n in (6, 7)],
        ],
    ),
    # An increment of 7 is exactly 6 from the median and is not flagged. County 1003 has only seven increments.
    "case_spike_outliers": Example(
        counts(
            make_count_row(1001, TOTALS_WITH_SPIKES),
            make_count_row(1003, [None, *TOTALS_WITH_SPIKES[1:]]),
        ),
        "county_fips date increment local_median local_mad",
        [(1001, march(5), 8, 1, 0), (1001, march(9), -6, 1, 0)],
    ),
    # The value 99 precedes the start date and is replaced with 0.
    "county_excess_over_trailing": Example(
        counts(make_count_row(1001, [99, 7, 7, 7, 7, 7, 7, 14, 1], first=day(2, 14))),
        "date trailing_mean excess",
        [(day(2, 20), 0, 7), (day(2, 21), 6, 8), (day(2, 22), 8, -7)],
        where="day(date) >= 20",
    ),
    # County 1001 doubles daily, 1003 grows linearly, and 1005 has only nine of the ten required data points.
    "county_growth_fit": Example(
        counts(
            make_count_row(1001, [2**n for n in range(1, 18)]),
            make_count_row(1003, range(0, 51, 3)),
            make_count_row(1005, [*range(0, 48, 3), None]),
        ),
        "county_fips points daily_growth intercept r_squared",
        [
            (1001, 10, math.log(2), math.log(127 / 128), 1),
            (1003, 10, 0, math.log(21), None),
        ],
    ),
    "county_peak_timing": Example(
        counts(
            make_count_row(1001, totals_from_weekly_changes(3, 5, 5)),
            make_count_row(1001, totals_from_weekly_changes(2, 1, 1), "deaths"),
            make_count_row(1003, [4] * 10),
        ),
        "county_fips peak_case_date peak_cases peak_death_date peak_deaths lag_days",
        [(1001, march(9), 5, march(8), 2, -1), (1003, None, None, None, None, None)],
    ),
    # In county 1005, all infection pressure from the 16 cases on March 8 falls in the following week.
    "county_reproduction_number": Example(
        counts(
            make_count_row(1001, range(0, 30, 2)),
            make_count_row(1003, [0] * 14 + [5]),
            make_count_row(1005, [0] * 7 + [16] * 7 + [24]),
        ),
        "county_fips date week_cases week_pressure reproduction_number",
        [
            (1001, march(15), 14, 14, 1),
            (1003, march(15), 5, 0, None),
            (1005, march(15), 8, 16, 0.5),
        ],
    ),
    "county_weekly_growth": Example(
        counts(make_count_row(1001, [10] * 7 + [20] * 7 + [80] * 7 + [70])),
        "week_ending weekly_cases growth doubling_days",
        [
            (march(1), None, None, None),
            (march(8), 10, None, 7),
            (march(15), 60, 5, 3.5),
            (march(22), -10, -7 / 6, None),
        ],
    ),
    "lagged_fatality_ratio": Example(
        counts(
            *[
                make_count_row(1001, [10] * 15),
                make_count_row(1001, [30] * 15, "deaths", state="ignored"),
            ],
            *[
                make_count_row(1003, [None] + [5] * 14),
                make_count_row(1003, [1] * 15, "deaths"),
            ],
            *[
                make_count_row(2001, [0] * 15, state="BBB"),
                make_count_row(2001, [1] * 15, "deaths"),
            ],
        ),
        "state date counties deaths earlier_cases fatality_ratio",
        [("AAA", march(15), 1, 30, 10, 3), ("BBB", march(15), 1, 1, 0, None)],
    ),
    # One weekly case per 1,000 residents just meets the high-incidence threshold. The middle six-day run is too short.
    "outbreak_episodes": Example(
        counts(
            make_count_row(
                1001,
                totals_from_weekly_changes(
                    1, 3, 3, 1, 1, 1, 1, 0, *[2] * 6, 0, *[1] * 7
                ),
            )
        )
        | residents((1001, 1_000)),
        "start_date end_date high_days peak_date peak_per_100k ongoing",
        [
            (march(8), march(14), 7, march(9), 300, False),
            (march(23), march(29), 7, march(23), 100, True),
        ],
    ),
    # Counties 1001 and 1003 tie, 1011 ranks sixth, and 1013 has zero population.
    "hotspot_top_counties": Example(
        counts(
            *[
                make_count_row(1001 + 2 * n, totals_from_weekly_changes(cases))
                for n, cases in enumerate([10, 20, 30, 5, 4, 3, 99])
            ]
        )
        | residents(
            (1003, 2_000), (1013, 0), *[(fips, 1_000) for fips in range(1001, 1014, 2)]
        ),
        "position county_fips weekly_per_100k",
        [
            (1, 1005, 3_000),
            (2, 1001, 1_000),
            (3, 1003, 1_000),
            (4, 1007, 500),
            (5, 1009, 400),
        ],
    ),
    # County 1001 has the lower rate and exactly half the state's population. 2001 (null state) only counts nationally.
    "weighted_median_incidence": Example(
        counts(
            make_count_row(1001, totals_from_weekly_changes(-1)),
            make_count_row(1003, totals_from_weekly_changes(2)),
            make_count_row(2001, totals_from_weekly_changes(1), state=None),
        )
        | residents((1001, 1_000), (1003, 1_000), (2001, 200)),
        "region population median_per_100k p90_per_100k",
        [("AAA", 2_000, -100, 200), ("US", 2_200, 200, 200)],
    ),
    # Counties 1001 and 1003 share two ZIP codes. The only neighbor of 1007 has no data.
    "neighbor_incidence": Example(
        counts(
            *[
                make_count_row(1001 + 2 * n, totals_from_weekly_changes(cases))
                for n, cases in enumerate([1, 2, 10, 4])
            ]
        )
        | residents((1001, 1_000), (1003, 1_000), (1005, 3_000), (1007, 1_000))
        | make_crosswalk_table(
            (1, 1001),
            (1, 1003),
            (2, 1001),
            (2, 1003),
            (3, 1001),
            (3, 1005),
            (4, 1007),
            (4, 1009),
        ),
        "county_fips own_per_100k neighbors neighbor_per_100k",
        [
            (1001, 100, 2, 300),
            (1003, 200, 1, 100),
            (1005, 1_000 / 3, 1, 100),
            (1007, 400, 0, None),
        ],
    ),
    "onset_aligned_curves": Example(
        counts(
            make_count_row(1001, [100, 90, None]),
            make_count_row(1003, [99, 300, 600]),
            make_count_row(1005, [99] * 3),
        )
        | residents((1001, 100_000), (1003, 150_000), (1005, 1)),
        "days_since_onset counties pooled_per_100k median_per_100k",
        [(0, 2, 160, 150), (1, 2, 276, 245)],
    ),
    # In state AAA, the rate has mean 0.1 and variance 0.01, of which 0.001 is sampling variance.
    "county_death_rate_shrinkage": Example(
        counts(
            make_count_row(1001, [0], "deaths"),
            make_count_row(1003, [20], "deaths"),
            make_count_row(2001, [5], "deaths", "BBB"),
        )
        | residents((1001, 100), (1003, 100), (2001, 100)),
        "county_fips raw_per_100k weight shrunk_per_100k",
        [(1001, 0, 0.9, 1_000), (1003, 20_000, 0.9, 19_000), (2001, 5_000, 0, 5_000)],
    ),
    # Quotas of 2.5, 2.5 and 5 produce a tie for the last case; a single case is allocated by largest remainder.
    "unallocated_case_apportionment": Example(
        counts(
            make_count_row(0, [10, -3, 1]),
            make_count_row(1001, [1] * 3),
            make_count_row(1003, [None, 2, 2]),
            make_count_row(1005, [0] * 3),
        )
        | residents((1001, 100), (1003, 100), (1005, 200)),
        "date county_fips allocated adjusted_cases",
        [
            *[
                (march(1), 1001, 3, 4),
                (march(1), 1003, 2, None),
                (march(1), 1005, 5, 5),
            ],
            *[(march(2), 1001, 0, 1), (march(2), 1003, 0, 2), (march(2), 1005, 0, 0)],
            *[(march(3), 1001, 0, 1), (march(3), 1003, 0, 2), (march(3), 1005, 1, 1)],
        ],
    ),
    # The three counties fall into quintiles 1, 2 and 4. Ties in poverty rate are broken by FIPS code.
    "poverty_quintile_burden": Example(
        counts(
            *[
                make_count_row(fips, [fips - 1000], feed)
                for fips in (1001, 1003, 1005)
                for feed in ("cases", "deaths")
            ]
        )
        | residents((1001, 1_000), (1003, 1_000), (1005, 1_000))
        | {
            "county_demographics": [
                {"id": fips, "poverty": poverty}
                for fips, poverty in [(1005, 2), (1003, 9), (1001, 9), (7, None)]
            ]
        },
        "quintile counties cases_per_100k",
        [(1, 1, 500), (2, 1, 100), (4, 1, 300)],
    ),
    # Poverty ranks (1.5, 1.5, 3) are correlated with incidence ranks (1, 2, 3).
    "demographic_rank_correlation": Example(
        counts(*[make_count_row(1000 + n, [n], first=march(31)) for n in (1, 2, 3)])
        | residents((1001, 100), (1002, 100), (1003, 100))
        | {
            "county_demographics": [
                {"id": fips, "poverty": poverty, "service": service, "white": 70}
                for fips, poverty, service in [
                    (1001, 5, None),
                    (1002, 5, 8),
                    (1003, 9, 7),
                ]
            ]
        },
        "attribute counties spearman",
        [("poverty", 3, math.sqrt(3) / 2), ("service", 2, -1), ("white", 3, None)],
    ),
    "population_shares": Example(
        residents(
            (1001, 30),
            (1001, 999),
            (1003, 10),
            (1005, None),
            (2001, 0, "BBB"),
            (3001, 20, None),
        ),
        "county_fips listings state_population country_population state_share country_share",
        [
            (1001, 2, 40, 40, 0.75, 0.75),
            (1003, 1, 40, 40, 0.25, 0.25),
            (1005, 1, 40, 40, None, None),
            (2001, 1, 0, 40, None, 0),
            (3001, 1, None, 40, None, 0.5),
        ],
    ),
    "county_key_reconciliation": Example(
        counts(
            make_count_row(1001, [1]),
            make_count_row(1001, [1], "deaths"),
            make_count_row(1003, [1]),
            make_count_row(6000, [1]),
        )
        | residents((1001, 1), (1003, 1), (1003, 1, "aaa"), (0, 1))
        | make_crosswalk_table((1, 1001), (2, 1001))
        | make_lookup_tables((1001, "Elm", "AAA"))
        | {"county_demographics": [{"id": 1001}]},
        "county_fips code_rows population_rows demographic_rows zip_rows case_rows death_rows states consistent",
        [(1001, 1, 1, 1, 2, 1, 1, 1, True), (1003, 0, 2, 0, 0, 1, 0, 2, False)],
    ),
}
