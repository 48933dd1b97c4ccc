"""Tests that jobs sharing a warehouse do not overwrite each other's changes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from crewledger import layout
from crewledger.operators.quality import DataQualityError
from crewledger.plans.audits.model_keys import dimension_history_tests
from crewledger.plans.requests import entity_history, master_data
from crewledger.sources.tables import ROSTER_COLUMNS
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.entity_inbox import entity_inbox_stream
from crewledger.streaming.position_history import position_history_stream
from tests.support.tables import csv_text, delivery, entity_file, entity_line

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
MAY = date(2025, 5, 1)
ROSTER = [
    {
        "employee_id": f"E{i}",
        "position_id": f"P{i}",
        "position_title": "Clerk",
        "cost_center": "A",
    }
    | {"employee_type": "FULL-TIME", "hire_date": JANUARY}
    for i in (1, 2)
]
TITLE_CHANGE_REQUEST = entity_line(
    "POSITION", "P1", "2025-03-01", field="position_title", value="Head"
)


def roster_export(day, *rows):
    return delivery(f"erp_roster_202607{day:02d}.csv", csv_text(ROSTER_COLUMNS, rows))


def positions(warehouse):
    versions_df = warehouse.read(layout.DIM_POSITION).orderBy(
        "position_id", "effective_start_date"
    )
    return versions_df.select(
        "position_id", "effective_start_date", "position_title", "cost_center"
    ).collect()


def test_table_and_file_sources_produce_same_dimensions_in_either_order(
    spark, tables, tmp_path
):
    data_dir = tables(
        erp_roster=ROSTER[:1],
        departments=[
            {"department_id": "D1", "department_name": "Old", "division": "North"}
        ],
        entity_requests=[
            TITLE_CHANGE_REQUEST,
            entity_line(
                "DEPARTMENT", "D1", "2025-03-01", "UPDATE", "department_name", "New"
            ),
        ],
        inbox_files=[
            entity_file(
                "a.csv",
                entity_line(
                    "POSITION", "P1", "2025-05-01", field="cost_center", value="B"
                ),
            ),
            entity_file(
                "b.csv",
                entity_line(
                    "DEPARTMENT", "D1", "2025-05-01", field="division", value="South"
                ),
            ),
        ],
    )

    def run_jobs(order):
        warehouse = Warehouse(spark, str(tmp_path / f"order{order}"))
        for job in (
            position_history_stream,
            master_data.apply_department_requests,
            entity_inbox_stream,
        )[::order]:
            job(spark, data_dir, warehouse=warehouse)
        master_data.apply_position_requests(spark, data_dir, warehouse=warehouse)
        return (
            positions(warehouse),
            warehouse.read(layout.DIM_DEPARTMENT)
            .select("department_name", "division")
            .first(),
        )

    expected_versions = [
        ("P1", JANUARY, "Clerk", "A"),
        ("P1", MARCH, "Head", "A"),
        ("P1", MAY, "Head", "B"),
    ]
    with ThreadPoolExecutor() as executor:
        assert (
            list(executor.map(run_jobs, [1, -1]))
            == [(expected_versions, ("New", "South"))] * 2
        )


def test_stream_fails_before_writing_duplicate_current_versions(
    spark, tables, warehouse, monkeypatch
):
    original_fn = entity_history.resulting_versions
    monkeypatch.setattr(
        entity_history,
        "resulting_versions",
        lambda *args: original_fn(*args).union(original_fn(*args)),
    )
    with pytest.raises(StreamingQueryException, match="one_current_version"):
        position_history_stream(spark, tables(erp_roster=ROSTER), warehouse=warehouse)
    assert not warehouse.exists(layout.DIM_POSITION) and not warehouse.exists(
        layout.ENTITY_REQUEST_HISTORY
    )
