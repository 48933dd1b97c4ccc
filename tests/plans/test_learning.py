"""Tests that compare the ML models with simple baselines on holdout data and check for data leakage."""

import random
from datetime import date, timedelta

import pandas as pd
import pytest

from crewledger import layout
from crewledger.plans.inputs import SourceTables
from crewledger.plans.learning import exit_risk
from crewledger.plans.learning.forecast import headcount_forecast
from crewledger.plans.learning.person_matching import match_contractors_to_staff
from crewledger.plans.learning.title_departments import (
    department_from_title,
    predict_departments,
)
from tests.support.results import as_multiset, run_sql


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_model_metrics(warehouse):
    return dict(warehouse.read(layout.MODEL_RUNS).select("metric", "value").collect())


def test_exit_risk_beats_employee_type_baseline_and_saved_model_reproduces_scores(
    spark, samples, warehouse
):
    data_dir = str(samples / "sf0.1")
    baseline_sql = """
        -- uses: employees
        SELECT employee_id, last_day - hire_date < 365 AS outcome,
            avg(outcome::INT) FILTER (hire_date <= '2024-06-30') OVER (PARTITION BY employee_type) AS rate
        FROM employees WHERE hire_date <= last_day AND hire_date BETWEEN '2020-01-01' AND '2025-06-30'
        QUALIFY hire_date > '2024-06-30'"""
    columns, rows = run_sql(baseline_sql, data_dir)
    scored_df = exit_risk.early_exit_risk(spark, data_dir, warehouse=warehouse)
    hires = scored_df.toPandas().merge(
        pd.DataFrame(rows, columns=columns), how="outer", validate="one_to_one"
    )

    assert hires.left_early.equals(hires.outcome) and hires.risk.between(0, 1).all()
    assert (
        area_under_roc(hires.risk, hires.outcome)
        > area_under_roc(hires.rate, hires.outcome) + 0.03
    )
    assert hires.risk.mean() == pytest.approx(hires.outcome.mean(), abs=0.05)
    assert read_model_metrics(warehouse)["area_under_roc"] == pytest.approx(
        area_under_roc(hires.risk, hires.outcome), abs=0.002
    )

    inputs = SourceTables(spark, data_dir)
    rescored_df = exit_risk.score(
        exit_risk.load_latest_model(warehouse),
        exit_risk.label_hires(inputs.employees, inputs.seats),
    )
    assert as_multiset(scored_df) <= as_multiset(rescored_df.select(*scored_df.columns))


def test_exit_risk_does_not_leak_holdout_labels(spark, tables):
    def make_hire(i, year, terminated):
        termination = (
            {"termination_date": f"{year}-09-01", "employment_status": "TERMINATED"}
            if terminated
            else {}
        )
        return {
            "employee_id": f"E{i}",
            "hire_date": date(year, 1, 1),
            "department_id": str(year),
        } | termination

    roster = [make_hire(i, 2022, terminated=i < 5) for i in range(20)]
    roster += [
        make_hire(20, 2025, terminated=True),
        make_hire(21, 2025, terminated=False),
    ]
    exited, retained = (
        exit_risk.early_exit_risk(spark, tables(erp_roster=roster))
        .orderBy("employee_id")
        .collect()
    )
    assert (exited.left_early, retained.left_early) == (True, False)
    assert exited.risk == retained.risk == pytest.approx(0.25, abs=0.05)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_forecast_error_is_comparable_to_naive_baseline(spark, samples, size):
    actuals_sql = """
        -- uses: employees, report_months
        SELECT department_id, month_end, count(*) FROM employees
        JOIN report_months ON month_end BETWEEN hire_date AND last_day GROUP BY ALL"""
    actuals = {row[:2]: row[2] for row in run_sql(actuals_sql, samples / size)[1]}
    rows = headcount_forecast(spark, str(samples / size)).collect()

    assert len(rows) == 6 * len(run_sql("FROM departments", samples / size)[1])
    assert all(
        row.actual == actuals.get(row[:2], 0) and row.forecast >= 0 for row in rows
    )
    baseline_error = sum(
        abs(row.actual - actuals.get((row.department_id, date(2025, 12, 31)), 0))
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 1.25 * baseline_error


def test_forecast_extrapolates_linear_trend_without_leaking_future_data(spark, tables):
    def make_monthly_hires(department_id, **extra_fields):
        hire_dates = [
            date(2020 + month // 12, month % 12 + 1, 1) for month in range(72)
        ]
        common_fields = {"department_id": department_id} | extra_fields
        return [
            {"employee_id": f"{department_id}{day}", "hire_date": day} | common_fields
            for day in hire_dates
        ]

    roster = make_monthly_hires("STEADY") + make_monthly_hires(
        "CLOSED", termination_date="2026-01-15"
    )
    departments = [{"department_id": key} for key in ("STEADY", "CLOSED", "EMPTY")]
    forecast_df = headcount_forecast(
        spark, tables(erp_roster=roster, departments=departments)
    )
    closed, empty, steady = (
        forecast_df.where("month_end = '2026-06-30'").orderBy("department_id").collect()
    )
    assert closed.forecast == steady.forecast == pytest.approx(77.5, abs=1)
    assert (closed.actual, steady.actual, empty.forecast) == (0, 72, 0)


def test_department_classifier_matches_mode_baseline_and_handles_unseen_titles(
    spark, samples, warehouse
):
    baseline_sql = """
        -- uses: allocations
        WITH labelled AS (FROM allocations SEMI JOIN departments USING (department_id) WHERE position_title <> ''),
        known AS (FROM labelled WHERE first_day < '2026-01-01')
        SELECT avg((department_id = coalesce(usual, (SELECT mode(department_id) FROM known)))::INT), count(*)
        FROM labelled ANTI JOIN known USING (row_id)
        LEFT JOIN (SELECT position_title, mode(department_id) AS usual FROM known GROUP BY 1) USING (position_title)"""
    ((baseline_accuracy, labelled_count),) = run_sql(baseline_sql, samples / "sf0.01")[
        1
    ]
    predictions = department_from_title(
        spark, str(samples / "sf0.01"), warehouse=warehouse
    ).toPandas()
    assert (
        predictions.row_id.is_unique and predictions.predicted_department.notna().all()
    )
    accuracy = (
        predictions.actual_department == predictions.predicted_department
    ).sum() / labelled_count
    assert accuracy >= baseline_accuracy - 0.01
    assert read_model_metrics(warehouse) == pytest.approx(
        {"accuracy": accuracy, "labelled_rows": labelled_count}
    )

    titles_df = spark.createDataFrame([("Chief PAYROLL Wizard",)], "title string")
    assert (
        predict_departments(warehouse.read(layout.TITLE_MODEL), titles_df)
        .first()
        .predicted_department
        == "DEPT-PAYRO"
    )


def test_links_hired_contractors_but_not_name_only_matches(spark, tables):
    rng = random.Random(8)
    employees = [
        {
            "employee_id": f"E{i}",
            "employee_name": f"José{rng.randrange(40)} Family{i}",
            "position_id": f"P{i % 200}",
            "hire_date": date(2020, 1, 1) + timedelta(rng.randrange(2000)),
        }
        for i in range(600)
    ]
    duplicates = [employees[99] | {"employee_id": "TWIN"}]
    typos = {
        40: ("Ingrid Lindqvist", "Ingrid Lindquist"),
        41: ("Matthias Okoro", "Mathias Okoro"),
    }
    typos |= {42: ("Priya Raman", "Priya Ramna"), 43: ("Wen Zhao", "Wen Zhaoo")}
    typos |= {
        44: ("John Lindqvist", "Jon Lindqvist"),
        45: ("Ирина Соколова", "Ирина Сокалова"),
    }
    typos |= {46: (f"Al {'Long' * 15}name", f"Al {'Long' * 15}nane")}
    for i, (name, _) in typos.items():
        employees[i]["employee_name"] = name

    def make_contractor(contractor_id, employee, **overrides):
        first_name, last_name = (
            employee["employee_name"].replace("é", "e").upper().split()
        )
        defaults = {
            "position_id": employee["position_id"],
            "end_date": str(employee["hire_date"] - timedelta(10)),
        }
        return (
            {
                "contractor_id": contractor_id,
                "contractor_name": f"{last_name}, {first_name}",
            }
            | defaults
            | overrides
        )

    hired = [make_contractor(f"C{i}", employees[i]) for i in range(20)]
    hired += [
        make_contractor(f"C{i}", employees[i], position_id="ELSEWHERE")
        for i in range(20, 40)
    ]
    hired += [
        make_contractor(f"C{i}", employees[i], contractor_name=misspelled)
        for i, (_, misspelled) in typos.items()
    ]
    unlinked_by_status = {
        "possible": make_contractor(
            "NAMESAKE", employees[50], position_id="ELSEWHERE", end_date="2010-01-01"
        ),
        "ambiguous": make_contractor("EITHER", employees[99]),
        "unmatched": make_contractor(
            "STRANGER",
            employees[60],
            contractor_name="Ingrid Lindkvist",
            end_date="2010-01-01",
        ),
        "same_id": make_contractor("E70", employees[71]),
    }
    data_dir = tables(
        erp_roster=employees + duplicates,
        contractor_tracking=hired + hired[:5] + list(unlinked_by_status.values()),
    )
    matches_df = match_contractors_to_staff(spark, data_dir).select(
        "contractor_id", "status", "person_id"
    )

    expected_unlinked = [
        (row["contractor_id"], status, row["contractor_id"])
        for status, row in unlinked_by_status.items()
    ]
    assert as_multiset(matches_df) == as_multiset(
        [(f"C{i}", "matched", f"E{i}") for i in range(47)] + expected_unlinked
    )
