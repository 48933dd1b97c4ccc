"""What "clean" means for each source: uniform codes, trimmed text, proper-cased names and real dates.

These are plain projections, so a job pays only for the columns it uses.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.domain import CONTRACTOR
from crewledger.functions.dates import valid_date, valid_date_sql
from crewledger.functions.text import (
    blank_to_null,
    code,
    code_sql,
    plain_decimal,
    proper_case_sql,
)
from crewledger.operators.rows import alias_columns

# The cleaned columns of the three exports. They are SQL text, because catalog views are defined by them too.
CLEAN_ROSTER = {
    "row_id": "row_id",
    "employee_id": code_sql("employee_id"),
    "employee_name": proper_case_sql("employee_name"),
    "employee_type": code_sql("employee_type"),
    "position_id": code_sql("position_id"),
    "position_title": "trim(position_title)",
    "department_id": code_sql("department_id"),
    "department_name": "trim(department_name)",
    "cost_center": "trim(cost_center)",
    "hire_date": "hire_date",
    "termination_date": valid_date_sql("termination_date"),
    "source_system": "source_system",
}
CLEAN_ALLOCATIONS = {
    "row_id": "row_id",
    "employee_id": code_sql("emp_id"),
    "employee_name": proper_case_sql("empname"),
    "position_id": code_sql("pos_id"),
    "position_title": proper_case_sql("postitle"),
    "department_id": code_sql("dept_code"),
    "allocation_factor": "alloc_factor",
    "assignment_start": "start_dt",
    "assignment_end": valid_date_sql("end_dt"),
}
CLEAN_CONTRACTORS = {
    "row_id": "row_id",
    "employee_id": code_sql("contractor_id"),
    "employee_name": proper_case_sql("contractor_name"),
    "position_id": code_sql("position_id"),
    "assignment_start": "start_date",
    "assignment_end": valid_date_sql("end_date"),
    "employee_type": f"'{CONTRACTOR}'",
    "rate_type": "rate_type",
}


def _clean_columns(clean: Callable[[str], Column], *columns: str) -> dict[str, Column]:
    return {column: clean(column) for column in columns}


def _parse_expressions(columns: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(value) for name, value in columns.items()}


def clean_roster(roster: DataFrame) -> DataFrame:
    """Clean a roster export. The status is dropped: it may contradict the dates, and the dates decide."""
    return roster.drop("employment_status").withColumns(
        _parse_expressions(CLEAN_ROSTER)
    )


def clean_allocations(allocations: DataFrame) -> DataFrame:
    """Clean the allocation feed and give its columns the names that the other sources use."""
    return allocations.select(*alias_columns(_parse_expressions(CLEAN_ALLOCATIONS)))


def clean_contractors(contractors: DataFrame) -> DataFrame:
    """Clean the contractor list into the shape of employee assignments."""
    return contractors.select(*alias_columns(_parse_expressions(CLEAN_CONTRACTORS)))


def clean_position_list(positions: DataFrame) -> DataFrame:
    """Clean the codes in the master list of positions. Its own ids are matched as stored."""
    return positions.withColumns(
        _clean_columns(code, "department_id", "manager_employee_id")
    )


def clean_overrides(crossref: DataFrame) -> DataFrame:
    """Clean the sheet of position overrides, in which a blank cell overrides nothing."""
    return crossref.withColumns(
        {
            **_clean_columns(code, "position_id", "department_id"),
            **_clean_columns(blank_to_null, "position_title", "cost_center"),
            "notes": F.trim("notes"),
        }
    )


def clean_change_requests(requests: DataFrame) -> DataFrame:
    """Clean staffing requests. Dates and factors that cannot be read become null."""
    return requests.withColumns(
        {
            **_clean_columns(
                code,
                "request_id",
                "change_type",
                "change_reason",
                "position_id",
                "employee_id",
            ),
            **_clean_columns(code, "employee_type", "department_id"),
            **_clean_columns(
                F.trim,
                "employee_name",
                "requested_by",
                "approved_by",
                "position_title",
                "cost_center",
                "notes",
            ),
            **_clean_columns(valid_date, "request_date", "effective_date"),
            "allocation_factor": plain_decimal("allocation_factor"),
        }
    )


def clean_entity_lines(lines: DataFrame) -> DataFrame:
    """Clean the one-row-per-field lines of master-data requests. Values are only trimmed."""
    return lines.withColumns(
        {
            **_clean_columns(
                code, "request_id", "entity_type", "operation", "entity_id"
            ),
            **_clean_columns(F.trim, "old_value", "new_value"),
            "effective_date": valid_date("effective_date"),
            "field_name": F.lower(blank_to_null("field_name")),
        }
    )
