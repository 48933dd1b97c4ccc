import pytest

from crewledger import layout
from crewledger.plans.ingestion.master_lists import load_master_lists
from crewledger.plans.reports.workers import unified_workforce
from crewledger.sources.tables import CONTRACTOR_COLUMNS
from tests.support.results import values
from tests.support.tables import csv_text, delivery


def contractor_file(day, site, *contractor_ids):
    content = csv_text(
        CONTRACTOR_COLUMNS,
        [{"contractor_id": contractor_id} for contractor_id in contractor_ids],
    )
    return delivery(f"sharepoint_tracking_202607{day:02d}_{site}.csv", content)


def test_load_master_lists_maps_columns_by_name_casts_types_and_overwrites(
    spark, tmp_path, warehouse
):
    path = tmp_path / "reasons.csv"
    header = "is_active,description,change_reason_name,change_reason_sk\n"
    for line in ("false,x,y,OLD\n", 'true,"", é ,HIRING\n'):
        path.write_text(header + line, encoding="utf-8")
        load_master_lists(spark, {"change_reasons": str(path)}, warehouse=warehouse)
    assert warehouse.read(layout.CHANGE_REASONS).collect() == [
        ("HIRING", " é ", "", True)
    ]
    with pytest.raises(ValueError, match="salaries"):
        load_master_lists(spark, {"salaries": str(path)})
