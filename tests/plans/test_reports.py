"""Tests for the reports, using two small company datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from crewledger.plans.reports import changes, headcount, seats
from crewledger.plans.requests import staffing_reports
from tests.support.results import run_sql


def booking(employee_id, position_id, start_date, end_date, factor="1.00"):
    period = {"start_dt": date.fromisoformat(start_date), "end_dt": end_date}
    return {
        "emp_id": employee_id,
        "pos_id": position_id,
        "dept_code": f"D{position_id[1]}",
        "alloc_factor": Decimal(factor),
    } | period


def employee(employee_id, position_id, hire_date, termination_date=None):
    period = {
        "hire_date": date.fromisoformat(hire_date),
        "termination_date": termination_date,
    }
    return {
        "employee_id": employee_id,
        "position_id": position_id,
        "department_id": "D1",
        "employee_type": "FULL-TIME",
    } | period


def hire_request(request_id, request_date, effective_date, inserted_at, approver=None):
    dates = {
        "request_date": request_date,
        "effective_date": effective_date,
        "inserted_at": datetime.fromisoformat(inserted_at),
    }
    return {
        "request_id": request_id,
        "change_type": "NEW_HIRE",
        "position_id": "P1",
        "approved_by": approver,
    } | dates


# A holds position P1 for three years, overlapping with B for one month. C succeeds A, who later moves to B's former position.
FIRM_TABLES = {
    "hr_allocations": [
        booking("A", "P1", "2020-01-01", "2022-12-31"),
        booking("B", "P1", "2021-01-01", "2021-01-31", "0.50"),
        booking("C", "P1", "2023-01-01", None),
        booking("B", "P2", "2020-01-01", "2022-12-31"),
        booking("A", "P2", "2023-01-11", None),
    ],
    "erp_roster": [
        employee("A", "P2", "2009-11-30"),
        employee("B", "P3", "2020-01-01", "2022-12-31"),
        employee("C", "P1", "2023-01-01"),
    ],
    "positions": [
        {"position_id": "P1", "department_id": "D1", "manager_employee_id": "A"},
        {"position_id": "P2", "department_id": "D2"},
    ],
    "contractor_tracking": [
        {
            "contractor_id": "K",
            "position_id": "P2",
            "start_date": date(2022, 12, 30),
            "end_date": "2023-01-05",
        },
        {
            "contractor_id": "K",
            "position_id": "P2",
            "start_date": date(2023, 1, 6),
            "end_date": "2023-01-13",
        },
    ],
}

# B shares A's position into 2025 and leaves after four months. One hire request is approved after four days; the other is overdue.
NEW_FIRM_TABLES = {
    "departments": [{"department_id": "D1"}],
    "positions": [{"position_id": "P1", "department_id": "D1"}],
    "erp_roster": [
        employee("A", "P1", "2025-01-01"),
        employee("B", "P1", "2025-02-01", "2025-05-31"),
    ],
    "hr_allocations": [
        booking("A", "P1", "2024-12-01", None),
        booking("B", "P1", "2024-12-20", "2025-01-10"),
    ],
    "change_requests": [
        hire_request("R1", "2026-06-01", "2026-08-15", "2026-06-01"),
        hire_request("R1", "2026-06-01", "2026-08-15", "2026-06-05", "A"),
        hire_request("R2", "2026-06-10", "2026-06-08", "2026-06-10"),
    ],
}
NEW_FIRM_EXPECTED = {
    seats.most_contested_positions: ("true", ["D1 1 P1 10"]),
    headcount.hire_cohort_retention: (
        "horizon_days <> 365",
        ["2025-01-01 FULL-TIME 180 2 1 0.5", "2025-01-01 FULL-TIME 90 2 2 1.0"],
    ),
    headcount.planned_headcount: (
        "month_end < '2026-09-01'",
        ["D1 2026-07-31 1 0 0 1", "D1 2026-08-31 1 1 0 2"],
    ),
    staffing_reports.pending_request_backlog: ("true", ["D1 NEW_HIRE 1 1 20 20.0"]),
    staffing_reports.request_lead_times: ("true", ["2026-06-01 NEW_HIRE 2 1 -2 4.0"]),
}


def test_handover_gaps_do_not_overlap_bookings(spark, samples):
    gaps = (
        changes.seat_handovers(spark, str(samples / "sf0.001"))
        .filter("days_between > 0")
        .collect()
    )
    _, bookings = run_sql(
        "-- uses: bookings\nSELECT position_id, first_day, last_day FROM bookings",
        samples / "sf0.001",
    )
    assert gaps
    for gap in gaps:
        end_dates = [
            end
            for position_id, start, end in bookings
            if position_id == gap.position_id and end >= start < gap.handover_date
        ]
        assert (gap.handover_date - max(end_dates)).days - 1 == gap.days_between
