from datetime import date

import pytest

from crewledger import layout
from crewledger.operators.quality import DataQualityError
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import POSITION, build_initial_positions
from crewledger.plans.models.events import fact_event_append, fact_occupancy_event
from tests.support.results import as_multiset, values

HIRE = {
    "employee_id": "E1",
    "position_id": "P1",
    "employee_type": "FULL-TIME",
    "hire_date": date(2024, 1, 1),
}


def test_dimension_with_duplicate_key_is_not_published(spark, tables, warehouse):
    versions_df = build_initial_positions(
        SourceTables(spark, tables(erp_roster=[HIRE])).roster
    )
    with pytest.raises(DataQualityError, match="position_sk_unique"):
        POSITION.publish(warehouse, versions_df.union(versions_df))
    assert not warehouse.exists(POSITION.table)


def test_each_export_appends_only_new_events_in_one_batch(spark, tables, warehouse):
    first_date = date(2025, 3, 31)
    second_date = date(2025, 6, 30)
    snapshot_rows = [
        ("E1", second_date),
        ("E2", second_date),
        ("E3", second_date),
        ("E1", first_date),
    ]
    data_dir = tables(
        erp_roster_archive=[
            HIRE | {"employee_id": key, "snapshot_date": day}
            for key, day in snapshot_rows
        ]
    )

    fact_event_append(spark, data_dir, warehouse=warehouse)
    events_df = warehouse.read(layout.OCCUPANCY_EVENTS)
    assert as_multiset(
        events_df.groupBy("export_date", "batch_id").count().drop("batch_id")
    ) == as_multiset([(first_date, 1), (second_date, 2)])
    fact_event_append(spark, data_dir, warehouse=warehouse, since=second_date)
    assert as_multiset(warehouse.read(layout.OCCUPANCY_EVENTS)) == as_multiset(
        events_df
    )
