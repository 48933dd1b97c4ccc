"""Scalability tests: larger inputs must increase task count, not task size, and steps must shuffle only what they need."""

import re
import uuid
from contextlib import redirect_stdout
from datetime import date, timedelta
from io import StringIO

import pytest
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.jobs import get_all_jobs
from crewledger.operators.quality import find_duplicate_combinations
from crewledger.operators.skew import MIN_ROWS_SETTING, TASK_ROWS_SETTING, HotKeys
from crewledger.plans.audits.model_keys import (
    find_duplicate_bridge_keys,
    build_pre_dedup_model_tests,
)
from crewledger.plans.inputs import SourceTables
from tests.support.results import as_multiset, expected_rows
from tests.support.tables import write_tables

ROWS, TASK_ROWS = 600, 20


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    session.conf.set(MIN_ROWS_SETTING, str(TASK_ROWS))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic HR data with a pooled position, a placeholder employee, corrections and IDs not in the roster."""
    roster, allocations, requests = [], [], []
    for i in range(ROWS):
        employee_id = "E0" if i % 10 == 0 else f"E{i % 97}"
        position_id = "P0" if i % 5 == 0 else f"P{i % 61}"
        start_date = date(2024, 1, 1) + timedelta(i * 7 % 400)
        allocation = {"emp_id": employee_id, "pos_id": position_id, "alloc_factor": 1}
        allocations.append(
            allocation
            | {"start_dt": start_date, "end_dt": str(start_date + timedelta(i % 50))}
        )
        employee = {
            "employee_id": employee_id,
            "position_id": position_id,
            "employee_type": "FULL-TIME",
        }
        requests.append(
            employee
            | {
                "request_id": f"R{i % 550}",
                "effective_date": str(start_date),
                "change_type": "EXIT",
            }
        )
        if i < 70:
            roster.append(
                employee | {"hire_date": start_date, "department_id": f"D{i % 3}"}
            )
    return write_tables(
        tmp_path_factory.mktemp("growth"),
        erp_roster=roster,
        hr_allocations=allocations,
        change_requests=requests,
        change_types=[{"change_type_sk": "EXIT"}],
        positions=[{"position_id": f"P{i}", "department_id": "D1"} for i in range(50)],
    )


@pytest.fixture(scope="module")
def pool_dir(tmp_path_factory):
    """Write skewed allocations with corrections: half for a pooled position, another quarter for a placeholder employee."""
    allocations = []
    for i in range(ROWS):
        employee_id = "E0" if i % 4 == 1 else f"E{1 + i // 8}"
        position_id = "P0" if i % 2 == 0 else f"P{1 + i // 12}"
        start_date = date(2025, 1, 1) + timedelta(i // 3 * 7 % 300)
        allocation = {"emp_id": employee_id, "pos_id": position_id, "alloc_factor": 1}
        allocations.append(
            allocation
            | {
                "start_dt": start_date,
                "end_dt": str(start_date + timedelta(i % 50 - 2)),
            }
        )
    roster = [
        {
            "employee_id": f"E{i // 2 * 3}",
            "position_id": f"P{i // 3 * 2}",
            "employee_type": "FULL-TIME",
        }
        | {
            "employee_name": f"N{i // 5}",
            "position_title": f"T{i // 7}",
            "hire_date": date(2020, 1, 1),
        }
        for i in range(ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("pool"),
        erp_roster=roster,
        hr_allocations=allocations,
        positions=[{"position_id": f"P{i}", "department_id": "D1"} for i in range(50)],
    )


def assert_correct_with_small_tasks(session, data_dir, job_name):
    job = get_all_jobs()[job_name]
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = as_multiset(job(session, data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows and rows == expected_rows(job, data_dir)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= ROWS / TASK_ROWS
    )


def uses_broadcast(spark, data_dir, job_name, rows_per_task):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(rows_per_task))
    session.conf.set(MIN_ROWS_SETTING, str(TASK_ROWS))
    with redirect_stdout(StringIO()) as plan:
        get_all_jobs()[job_name](session, data_dir).explain()
    return "BroadcastExchange" in plan.getvalue()


def shuffled_columns(df):
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert shuffles
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


def shuffle_task_counts(df, *columns):
    """Return the partition count of each shuffle whose partitioning keys include the given columns."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan.getvalue()
    )
    return [
        int(num_tasks)
        for keys, num_tasks in shuffles
        if set(columns) <= set(re.findall(r"(\w+)#", keys))
    ]


def test_key_exceeding_task_size_is_split_regardless_of_row_fraction(small_tasks):
    df = small_tasks.range(30 * 2 * TASK_ROWS).selectExpr("id % 30 AS seat")
    assert len(HotKeys.of(df, ["seat"]).pieces) == 30


def test_stored_surrogate_keys_are_compressed(spark, warehouse):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS position_sk"
    )
    (path,) = warehouse.replace(layout.OCCUPANCY_BRIDGE, keys_df).inputFiles()
    assert spark.read.format("binaryFile").load(path).first().length < 20_000 * 24


def test_employee_overallocation_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "employee_overallocation")


def test_double_fill_periods_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "double_fill_periods")


@pytest.mark.parametrize(
    ("name", "share"),
    [("double_fill_periods", 1 / 2), ("employee_overallocation", 1 / 4)],
)
def test_hot_key_task_count_scales_with_row_count(small_tasks, pool_dir, name, share):
    job = get_all_jobs()[name]
    result_df = job(small_tasks, pool_dir)
    assert (
        min(shuffle_task_counts(result_df, "position_id", "employee_id"))
        >= share * ROWS / TASK_ROWS
    )
    assert as_multiset(result_df) == expected_rows(job, pool_dir)


def test_bridge_duplicate_keys_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "bridge_duplicate_keys")


def test_overlap_partner_counts_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "overlap_partner_counts")


def test_overlap_partner_counts_scales_dedup_and_endpoint_sweep_task_counts(
    small_tasks, pool_dir
):
    job = get_all_jobs()["overlap_partner_counts"]
    counts_df = job(small_tasks, pool_dir)
    assert (
        min(shuffle_task_counts(counts_df, "position_id", "employee_id"))
        >= ROWS / TASK_ROWS
    )
    assert (
        min(shuffle_task_counts(counts_df, "position_id", "_piece"))
        >= 2 * ROWS / TASK_ROWS
    )
    assert as_multiset(counts_df) == expected_rows(job, pool_dir)


def test_orphan_references_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "orphan_references")


def test_assignment_history_audit_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "assignment_history_audit")


def test_gold_schema_tests_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "gold_schema_tests")


def test_model_test_shuffles_scale_with_row_count(small_tasks, pool_dir):
    inputs = SourceTables(small_tasks, pool_dir)
    uniform_keys = {
        "position_id": F.expr("concat('P', row_id % 100)"),
        "employee_id": F.expr("concat('E', row_id % 150)"),
    }
    for name, violations_df in build_pre_dedup_model_tests(
        inputs.roster, inputs.allocations.withColumns(uniform_keys)
    ).items():
        assert all(
            num_tasks >= ROWS / TASK_ROWS
            for num_tasks in shuffle_task_counts(violations_df)
        ), name
    skewed_duplicates_df = find_duplicate_bridge_keys(inputs.allocations, inputs.roster)
    assert (
        min(shuffle_task_counts(skewed_duplicates_df, "assignment_start"))
        >= ROWS / TASK_ROWS
    )


@pytest.mark.parametrize("name", ["gold_schema_tests", "bridge_duplicate_keys"])
def test_detects_duplicate_bridge_keys_across_unknown_employees_and_hot_key_splits(
    small_tasks, pool_dir, name
):
    assert_correct_with_small_tasks(small_tasks, pool_dir, name)


def test_time_to_refill_scales_task_count(small_tasks, data_dir):
    assert_correct_with_small_tasks(small_tasks, data_dir, "time_to_refill")


def test_time_to_refill_broadcasts_positions_only_for_small_allocation_tables(
    spark, data_dir
):
    assert uses_broadcast(spark, data_dir, "time_to_refill", ROWS)
    assert not uses_broadcast(spark, data_dir, "time_to_refill", TASK_ROWS)
