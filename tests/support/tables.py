"""Helpers for building small source tables. All people, IDs and files in these tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crewledger.sources.tables import ENTITY_REQUEST_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
}
_NON_NULL_DEFAULTS = {
    **dict.fromkeys(["loaded_at", "inserted_at", "arrived_at"], datetime(2026, 1, 1)),
    "load_date": date(2026, 1, 1),
    "source_file": "requests.csv",
}


def add_rows(folder: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table. Omitted columns are null or take a default, and IDs auto-increment."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_files = list(table_dir.iterdir())
    next_id = sum(pq.read_metadata(part_file).num_rows for part_file in part_files) + 1
    records = [
        {"row_id": row_id, "file_id": row_id, **_NON_NULL_DEFAULTS, **row}
        for row_id, row in enumerate(rows, next_id)
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(part_files):03d}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table, creating empty tables for those not provided."""
    for table_name in SCHEMAS:
        add_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def csv_text(
    columns: Iterable[str], rows: Iterable[Mapping], line_terminator: str = "\n"
) -> str:
    """Serialise the rows as CSV with a header row and RFC 4180 quoting."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    lines = [list(columns), *([row.get(column) for column in columns] for row in rows)]
    return "".join(
        ",".join(map(format_field, line)) + line_terminator for line in lines
    )


def delivery(
    file_name: str, content: str | None, folder: str = "inbox", **extra_columns
) -> dict:
    """Build an ``inbox_files`` row."""
    return {
        "folder": folder,
        "file_name": file_name,
        "content": content,
        **extra_columns,
    }


def entity_line(
    entity_type, entity_id, effective_date, operation="UPDATE", field=None, value=None
) -> dict:
    """Build a single-line master-data request."""
    header = {
        "entity_type": entity_type,
        "entity_id": entity_id,
        "operation": operation,
        "effective_date": effective_date,
    }
    return header | {
        "request_id": f"{entity_id}-{effective_date}",
        "field_name": field,
        "new_value": value,
    }


def entity_file(file_name: str, *lines: Mapping) -> dict:
    """Build an ``inbox_files`` row for a master-data request file."""
    return delivery(
        file_name, csv_text(ENTITY_REQUEST_COLUMNS, lines), "entity_requests"
    )
