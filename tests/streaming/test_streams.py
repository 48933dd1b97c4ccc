"""A stream's tables must not depend on batch boundaries, arrival order, redelivery or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from crewledger import layout
from crewledger.sources.tables import CONTRACTOR_COLUMNS
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.change_inbox import change_inbox_stream
from crewledger.streaming.entity_inbox import entity_inbox_stream
from crewledger.streaming.export_inbox import inbox_watch_stream
from crewledger.streaming.position_history import position_history_stream
from crewledger.streaming.seat_overlaps import allocation_overlap_stream
from crewledger.streaming.staffing_requests import (
    change_request_stream,
    request_volume_stream,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    FaultInjectingWarehouse,
    as_multiset,
    expected_rows,
    prefetch_results,
    stored_tables,
    values,
)
from tests.support.tables import add_rows, csv_text, write_tables

SOURCES = {
    entity_inbox_stream: "inbox_files",
    change_inbox_stream: "inbox_files",
    inbox_watch_stream: "inbox_files",
    position_history_stream: "entity_requests",
    allocation_overlap_stream: "hr_allocations",
    change_request_stream: "change_requests",
    request_volume_stream: "change_requests",
}
# These hold whatever passed through, also what a later arrival has displaced.
LOGS = [layout.CHANGE_FILE_LINES, layout.ENTITY_FILE_LINES, layout.SEAT_CHANGE_LOG]
LOGS += [layout.ENTITY_REQUEST_HISTORY, layout.ENTITY_MENTIONS]


@pytest.fixture(scope="module")
def stream_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(stream):
        folder = root / stream.__name__
        source = SOURCES[stream]
        others = generate_edge_case_tables(seed=2)
        rows = others.pop(source)
        random.Random(9).shuffle(rows)
        data_dir = write_tables(folder / "tables", **others, **{source: rows[0::3]})

        piecemeal = FaultInjectingWarehouse(spark, str(folder / "piecemeal"))
        stream(spark, data_dir, warehouse=Warehouse(spark, piecemeal.root))
        add_rows(data_dir, source, rows[1::3])
        add_rows(data_dir, source, rows[2::3])
        result = as_multiset(
            piecemeal.run_to_the_end(stream, data_dir, files_per_batch=1)
        )

        at_once = Warehouse(spark, str(folder / "at-once"))
        stream(spark, data_dir, warehouse=at_once)
        return data_dir, result, stored_tables(piecemeal), stored_tables(at_once)

    yield from prefetch_results(request, run)


@pytest.mark.parametrize("stream", SOURCES)
def test_shuffled_batches_with_breakdowns_end_like_one_batch(stream_runs, stream):
    data_dir, result, piecemeal, at_once = stream_runs(stream=stream)
    assert result == expected_rows(stream, data_dir)
    assert piecemeal.keys() == at_once.keys()
    for table in at_once.keys() - set(map(str, LOGS)):
        assert piecemeal[table] == at_once[table], table


def test_a_correction_clears_the_double_filled_flag(spark, tables, warehouse):
    first = {"emp_id": "E1", "pos_id": "P1", "start_dt": date(2025, 1, 1)}
    data_dir = tables(
        hr_allocations=[first, first | {"emp_id": "E2", "start_dt": date(2025, 3, 1)}]
    )

    def seats():
        return allocation_overlap_stream(spark, data_dir, warehouse=warehouse).collect()

    assert seats() == [("P1", 2, 2, True, date(2025, 3, 1))]
    add_rows(data_dir, "hr_allocations", [first | {"end_dt": "2025-02-28"}])
    assert seats() == seats() == [("P1", 2, 2, False, None)]


def test_a_watcher_loads_a_drop_folder_and_runs_until_it_is_stopped(
    spark, tmp_path, warehouse
):
    inbox = tmp_path / "drops" / "inbox"
    inbox.mkdir(parents=True)
    (inbox / "sharepoint_tracking_20260701.csv").write_text(
        csv_text(CONTRACTOR_COLUMNS, [{"contractor_id": "C1"}])
    )

    with ThreadPoolExecutor() as threads:
        options = {"warehouse": warehouse, "drop_dir": str(inbox.parent), "watch": True}
        watcher = threads.submit(inbox_watch_stream, spark, str(tmp_path), **options)
        while not (
            watcher.done() or any(query.lastProgress for query in spark.streams.active)
        ):
            time.sleep(0.2)
        assert not watcher.done(), watcher.result()
        spark.streams.active[0].stop()

    assert values(watcher.result(), "is_loaded") == [True]
    assert values(warehouse.read(layout.CONTRACTOR_TRACKING), "contractor_id") == ["C1"]


def test_a_stream_to_which_nothing_has_come_still_has_its_table(
    spark, tmp_path, warehouse
):
    (tmp_path / "change_requests.parquet").mkdir()
    assert (
        request_volume_stream(spark, str(tmp_path), warehouse=warehouse).collect() == []
    )
    add_rows(tmp_path, "change_requests", [{"change_type": "exit"}])
    assert values(
        request_volume_stream(spark, str(tmp_path), warehouse=warehouse), "change_type"
    ) == ["EXIT"]
