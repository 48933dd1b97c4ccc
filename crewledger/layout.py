"""Registry of all warehouse tables.

In addition to the bronze, silver and gold layers, ``quarantine`` stores rejected rows with their rejection reasons,
``archive`` stores processed files, and ``control`` stores the state jobs need to resume. Tables with a key are
bucketed by the first key column by default.
"""

from crewledger.sources.tables import SCHEMAS
from crewledger.sources.warehouse import LAYERS, Table

ALL_TABLES: list[Table] = []


def _register_table(
    layer: str,
    name: str,
    *key_cols: str,
    partitioned_by: tuple[str, ...] = (),
    bucketed: bool = True
) -> Table:
    ALL_TABLES.append(
        Table(layer, name, key_cols, partitioned_by, bucketed and bool(key_cols))
    )
    return ALL_TABLES[-1]


# Bronze: raw rows as received from the source.
ERP_ROSTER = _register_table("bronze", "erp_roster")
HR_ALLOCATIONS = _register_table("bronze", "hr_allocations")
CONTRACTOR_TRACKING = _register_table("bronze", "contractor_tracking")
POSITION_CROSSREF = _register_table("bronze", "position_crossref")
DEPARTMENTS = _register_table("bronze", "departments")
POSITIONS = _register_table("bronze", "positions")
CHANGE_FILE_LINES = _register_table(
    "bronze", "change_file_lines", "file_name", "file_id"
)
ENTITY_FILE_LINES = _register_table(
    "bronze", "entity_file_lines", "file_name", "file_id"
)

# Silver: cleaned rows.
STG_ERP_ROSTER = _register_table("silver", "stg_erp_roster")
STG_HR_ALLOCATIONS = _register_table("silver", "stg_hr_allocations")
STG_CONTRACTOR_TRACKING = _register_table("silver", "stg_contractor_tracking")
BOOKINGS = _register_table("silver", "bookings")
BOOKING_LOG = _register_table("silver", "booking_log", "employee_id")
SEAT_CHANGE_LOG = _register_table("silver", "seat_change_log", "position_id")
STG_CHANGE_REQUESTS = _register_table("silver", "stg_change_requests", "request_id")
ACCEPTED_CHANGE_REQUESTS = _register_table("silver", "accepted_change_requests")
CHANGE_REQUEST_STATES = _register_table("silver", "change_request_states", "request_id")
EXPORTED_POSITION_CHANGES = _register_table(
    "silver", "exported_position_changes", "position_id"
)
EXPORTED_EMPLOYEE_CHANGES = _register_table(
    "silver", "exported_employee_changes", "employee_id"
)

# Line-level history of processed requests from all ingestion paths, and an index of master-data requests by entity.
CHANGE_REQUEST_HISTORY = _register_table(
    "silver", "change_request_history", "request_id", "row_id"
)
ENTITY_REQUEST_HISTORY = _register_table(
    "silver", "entity_request_history", "request_id", "subject", "file_id", "row_id"
)
ENTITY_MENTIONS = _register_table(
    "silver", "entity_mentions", "entity_id", "subject", "request_id"
)

# Gold: the star schema and dashboard tables.
DIM_DATE = _register_table("gold", "dim_date")
DIM_POSITION = _register_table("gold", "dim_position", "position_id")
DIM_EMPLOYEE = _register_table("gold", "dim_employee", "employee_id")
DIM_EMPLOYEE_HISTORY = _register_table("gold", "dim_employee_history")
DIM_DEPARTMENT = _register_table(
    "gold", "dim_department", "department_id", bucketed=False
)
CHANGE_TYPES = _register_table("gold", "change_types")
CHANGE_REASONS = _register_table("gold", "change_reasons")
OCCUPANCY_BRIDGE = _register_table("gold", "bridge_position_occupancy")
OCCUPANCY_EVENTS = _register_table("gold", "fact_position_occupancy_event", "event_id")
TRACKER_VIEW = _register_table("gold", "tracker_source_view")
TRACKER_CUBE = _register_table("gold", "tracker_cube")
REQUEST_VOLUME = _register_table("gold", "request_volume", "request_day", "change_type")
SEAT_OVERLAPS = _register_table("gold", "seat_overlaps", "position_id")
DIVISION_SKETCHES = _register_table("gold", "division_month_sketches")
TITLE_MODEL = _register_table("gold", "title_department_model")
MODEL_RUNS = _register_table("gold", "model_runs")

# Quarantine: rejected rows with their rejection reasons.
REJECTED_CHANGE_REQUESTS = _register_table("quarantine", "change_requests")
HELD_CHANGE_REQUESTS = _register_table(
    "quarantine", "held_change_requests", "request_id"
)
REQUESTS_WITH_UNKNOWN_IDS = _register_table("quarantine", "requests_with_unknown_ids")
REJECTED_ENTITY_CHANGES = _register_table("quarantine", "entity_changes")
REJECTED_POSITION_CHANGES = _register_table(
    "quarantine", "position_changes", "entity_id"
)
REJECTED_EMPLOYEE_CHANGES = _register_table(
    "quarantine", "employee_changes", "entity_id"
)
UNAPPLIED_DEPARTMENT_UPDATES = _register_table(
    "quarantine", "department_updates", "department_id", bucketed=False
)
REPEATED_OCCUPANCIES = _register_table("quarantine", "repeated_occupancies")
HIRES_WITHOUT_EVENT = _register_table("quarantine", "hires_without_event")

# Archive: processed files with their archive timestamp, partitioned by "shelf": the target or "failed" for exports,
# "approved" or "rejected" for request files. The *_copies tables store the contents of files from a drop folder.
EXPORT_FILES = _register_table(
    "archive", "export_files", "file_id", partitioned_by=("shelf",), bucketed=False
)
CHANGE_FILES = _register_table(
    "archive", "change_request_files", "file_name", "file_id", partitioned_by=("shelf",)
)
ENTITY_FILES = _register_table(
    "archive", "entity_request_files", "file_name", "file_id", partitioned_by=("shelf",)
)
EXPORT_COPIES = _register_table("archive", "export_copies", "file_id", bucketed=False)
CHANGE_COPIES = _register_table(
    "archive", "change_request_copies", "file_id", bucketed=False
)
ENTITY_COPIES = _register_table(
    "archive", "entity_request_copies", "file_id", bucketed=False
)

# Control: load progress and test results.
LAST_REQUEST_LOAD = _register_table("control", "last_request_load")
TEST_RESULTS = _register_table("control", "test_results")

# Tables that store a source as loaded, keyed by source name.
LOADED_SOURCES = {
    table.name: table
    for table in ALL_TABLES
    if table.layer in LAYERS and table.name in SCHEMAS
}
