"""Schemas and readers for the source tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# Columns of the delivered files, in source order.
ROSTER_COLUMNS = {
    **_string_columns(
        "employee_id employee_name employee_type position_id position_title"
    ),
    **_string_columns("department_id department_name cost_center"),
    "hire_date": "date",
    **_string_columns("termination_date employment_status source_system"),
}
CONTRACTOR_COLUMNS = {
    **_string_columns("contractor_id contractor_name position_id"),
    "start_date": "date",
    **_string_columns("end_date rate_type"),
}
CROSSREF_COLUMNS = _string_columns(
    "position_id position_title department_id cost_center notes"
)
CHANGE_REQUEST_COLUMNS = _string_columns(
    "request_id request_date requested_by approved_by effective_date change_type change_reason position_id "
    "employee_id employee_name employee_type position_title department_id cost_center allocation_factor notes"
)
ENTITY_REQUEST_COLUMNS = _string_columns(
    "request_id request_date requested_by approved_by effective_date entity_type operation entity_id "
    "field_name old_value new_value notes"
)

SCHEMAS = {
    "erp_roster": {"row_id": "bigint", **ROSTER_COLUMNS},
    "erp_roster_archive": {
        "row_id": "bigint",
        "snapshot_date": "date",
        **ROSTER_COLUMNS,
    },
    "hr_allocations": {
        "row_id": "bigint",
        **_string_columns("emp_id empname pos_id postitle dept_code"),
        "alloc_factor": "decimal(3,2)",
        "start_dt": "date",
        "end_dt": "string",
        "loaded_at": "timestamp_ntz",
    },
    "contractor_tracking": {"row_id": "bigint", **CONTRACTOR_COLUMNS},
    "position_crossref": {"row_id": "bigint", **CROSSREF_COLUMNS},
    "change_requests": {
        "row_id": "bigint",
        "load_date": "date",
        "inserted_at": "timestamp_ntz",
        "source_file": "string",
        **CHANGE_REQUEST_COLUMNS,
    },
    "entity_requests": {
        "row_id": "bigint",
        "inserted_at": "timestamp_ntz",
        **ENTITY_REQUEST_COLUMNS,
    },
    "inbox_files": {
        "file_id": "bigint",
        **_string_columns("folder file_name"),
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
    "positions": {
        **_string_columns(
            "position_id position_title department_id cost_center budgeted_salary_band"
        ),
        "is_manager_position": "boolean",
        "manager_employee_id": "string",
    },
    "departments": {
        **_string_columns(
            "department_id department_name cost_center division cost_center_lead"
        ),
        "is_active": "boolean",
    },
    "change_types": {
        **_string_columns(
            "change_type_sk change_type_name change_type_category description"
        ),
        "is_active": "boolean",
    },
    "change_reasons": {
        **_string_columns("change_reason_sk change_reason_name description"),
        "is_active": "boolean",
    },
}


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table with at most ``files_per_batch`` files per micro-batch, regardless of file age."""
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
