"""Tests that compare approximate aggregations with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from crewledger import layout
from crewledger.plans.reports import estimates
from tests.support.results import run_sql


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, samples):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def assert_close(estimated_df, exact_rows, num_keys, tolerance):
    expected = {
        tuple(row[:num_keys]): pytest.approx(row[num_keys:], rel=tolerance, abs=2)
        for row in exact_rows
    }
    assert {
        row[:num_keys]: row[num_keys:] for row in estimated_df.collect()
    } == expected


def test_monthly_employee_and_position_counts_are_within_10_percent(spark, data_dir):
    exact_sql = """
        -- uses: allocations, report_months
        SELECT month, department_id, count(DISTINCT employee_id), count(DISTINCT position_id)
        FROM allocations JOIN report_months ON first_day <= month_end AND last_day >= month
        WHERE first_day <= last_day AND employee_id IS NOT NULL AND position_id IS NOT NULL
        GROUP BY ALL"""
    assert_close(
        estimates.approx_monthly_headcount(spark, data_dir),
        run_sql(exact_sql, data_dir)[1],
        2,
        0.1,
    )


def test_rolling_headcount_and_stored_sketch_estimates_are_within_5_percent(
    spark, data_dir, warehouse
):
    exact_sql = """
        -- uses: allocations, report_months
        SELECT month, division, count(DISTINCT employee_id)
        FROM allocations LEFT JOIN departments USING (department_id)
        JOIN report_months ON first_day <= month_end AND last_day >= month - INTERVAL 11 MONTH
        WHERE first_day <= last_day AND employee_id IS NOT NULL AND month >= '2020-12-01'
        GROUP BY ALL"""
    exact_rows = run_sql(exact_sql, data_dir)[1]
    assert_close(
        estimates.approx_rolling_headcount(spark, data_dir, warehouse=warehouse),
        exact_rows,
        2,
        0.05,
    )

    estimated_2024_df = estimates.estimate_employees_between(
        warehouse.read(layout.DIVISION_SKETCHES), date(2024, 1, 1), date(2024, 12, 1)
    )
    assert_close(
        estimated_2024_df,
        [row[1:] for row in exact_rows if row[0] == date(2024, 12, 1)],
        1,
        0.05,
    )


def test_assignment_length_quantiles_are_observed_values_within_1_percent_rank_error(
    spark, data_dir
):
    exact_sql = """
        -- uses: allocations
        SELECT department_id, year(first_day), list_sort(list(last_day - first_day + 1))
        FROM allocations WHERE first_day <= last_day AND last_day < '9999-12-31' GROUP BY ALL"""
    lengths_by_group = {row[:2]: row[2] for row in run_sql(exact_sql, data_dir)[1]}
    estimated = estimates.approx_assignment_lengths(spark, data_dir).collect()
    assert {row[:2]: row.allocations for row in estimated} == {
        group: len(days) for group, days in lengths_by_group.items()
    }
    for row in estimated:
        lengths = lengths_by_group[row[:2]]
        for quantile, days in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(lengths, days) + 1
            max_rank = bisect_right(lengths, days)
            tolerance = 0.01 * len(lengths) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(lengths)
                <= max_rank + tolerance
            )
