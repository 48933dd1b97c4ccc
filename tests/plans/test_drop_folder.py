"""Tests for streaming ingestion of real files from a drop folder. Some files are intentionally malformed."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger import layout
from crewledger.sources.tables import (
    CHANGE_REQUEST_COLUMNS,
    CROSSREF_COLUMNS,
    ENTITY_REQUEST_COLUMNS,
)
from crewledger.streaming.change_inbox import change_inbox_stream
from crewledger.streaming.entity_inbox import entity_inbox_stream
from crewledger.streaming.export_inbox import inbox_watch_stream
from tests.support.results import values
from tests.support.tables import csv_text, entity_line

DAY = date(2026, 7, 1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "drops" / "inbox").mkdir(parents=True)
    return tmp_path / "drops" / "inbox"


def crossref_csv(*position_ids, line_end="\n"):
    return csv_text(
        CROSSREF_COLUMNS,
        [{"position_id": key, "notes": 'é, "x"'} for key in position_ids],
        line_end,
    )


def redeliver_file(path, text):
    mtime = path.stat().st_mtime
    path.write_text(text, encoding="utf-8")
    os.utime(path, (0, mtime + 5))


def test_stream_loads_corrected_file_and_skips_processed_files(spark, inbox, warehouse):
    north, south = (
        inbox / f"excel_crossref_20260701_{site}.csv" for site in ("north", "south")
    )
    north.write_text(crossref_csv("P1"), encoding="utf-8")
    south.write_text("cut,off\n1")

    def run_stream():
        status_df = inbox_watch_stream(
            spark, "unused", warehouse=warehouse, drop_dir=str(inbox.parent)
        )
        return status_df.select("accepted_files", "failed_files").collect()

    assert run_stream() == [(1, 1)]
    # Keep the size and mtime unchanged, so the new content is only picked up if the file is re-read.
    original_stat = north.stat()
    north.write_text(crossref_csv("XX"), encoding="utf-8")
    os.utime(north, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    redeliver_file(south, crossref_csv("P2"))
    assert run_stream() == [(2, 0)]
    assert values(warehouse.read(layout.POSITION_CROSSREF), "position_id") == [
        "P1",
        "P2",
    ]


@pytest.mark.parametrize(
    ("stream", "folder", "line"),
    [
        (
            change_inbox_stream,
            "change_requests",
            dict.fromkeys(CHANGE_REQUEST_COLUMNS, "EXIT"),
        ),
        (
            entity_inbox_stream,
            "entity_requests",
            entity_line("POSITION", "P1", "2025-05-01", "CREATE"),
        ),
    ],
)
def test_rejected_request_file_can_be_redelivered_with_same_name(
    spark, tables, inbox, warehouse, stream, folder, line
):
    data_dir = tables(change_types=[{"change_type_sk": "EXIT"}])
    path = inbox.parent / folder / "a.csv"
    path.parent.mkdir()
    path.write_text("cut,off\n1")
    assert (
        stream(spark, data_dir, warehouse=warehouse, drop_dir=str(inbox.parent)).count()
        == 0
    )
    redeliver_file(path, csv_text({**ENTITY_REQUEST_COLUMNS, **line}, [line]))
    assert (
        stream(spark, data_dir, warehouse=warehouse, drop_dir=str(inbox.parent)).count()
        == 1
    )
