"""SCD Type 2 position and employee dimensions: attributes, initial versions and data quality checks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import SOURCE_ERP, FULL_TIME, OPEN_END_DATE, POSITION_START
from crewledger.functions.dates import valid_date
from crewledger.functions.keys import surrogate_key
from crewledger.functions.text import is_true
from crewledger.operators import quality
from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import latest_per_key
from crewledger.sources.warehouse import Table, Warehouse, with_write_timestamp

AUDIT_COLUMNS = ("inserted_at", "_loaded_at")
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


@dataclass(frozen=True)
class Attribute:
    """Rules for setting an attribute from a request: its SQL ``default`` on creation and its string parser."""

    default: str
    parse: Callable[[str], Column] = F.trim
    set_by_create: bool = True
    set_by_update: bool = True


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension.

    ``exported`` lists the attributes sourced from the roster, and ``first_start`` is the SQL expression for their
    initial effective date. ``referred_by`` lists the tables that reference the dimension's surrogate keys.
    """

    entity_type: str
    table: Table
    refusals: Table
    exported_changes: Table
    key: str
    surrogate: str
    attributes: Mapping[str, Attribute]
    exported: tuple[str, ...]
    first_start: str
    referred_by: tuple[Table, ...]

    @property
    def carried(self) -> list[str]:
        """The payload columns of a version: its attributes, source system and insert timestamp."""
        return [*self.attributes, "source_system", "inserted_at"]

    def finish(self, versions: DataFrame) -> DataFrame:
        """Add the surrogate key and load timestamp, and order the columns to match the table schema."""
        surrogate = surrogate_key(self.key, "effective_start_date").alias(
            self.surrogate
        )
        columns = [
            self.key,
            *self.attributes,
            *VALIDITY_COLUMNS,
            "source_system",
            "inserted_at",
        ]
        return with_write_timestamp(versions.select(surrogate, *columns))

    def first_versions(self, roster: DataFrame, start: date | None = None) -> DataFrame:
        """Build one open-ended version per entity, taking all attributes from its last row in the cleaned roster."""
        defaults = {
            name: F.expr(spec.default)
            for name, spec in self.attributes.items()
            if name not in self.exported
        }
        version_metadata = {
            "effective_start_date": F.lit(start) if start else F.expr(self.first_start),
            "effective_end_date": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
            "source_system": F.lit(SOURCE_ERP),
            "inserted_at": F.current_timestamp(),
        }
        latest = latest_per_key(
            roster.select("row_id", self.key, *self.exported), [self.key]
        )
        return self.finish(latest.withColumns({**defaults, **version_metadata}))

    def stored_or_first(
        self, warehouse: Warehouse | None, roster: DataFrame
    ) -> DataFrame:
        """Read the gold table if it exists; otherwise build the initial versions from the roster."""
        return (
            warehouse.read(self.table)
            if warehouse and warehouse.exists(self.table)
            else self.first_versions(roster)
        )

    def current_keys(self, versions: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the natural key, surrogate key and any extra columns from the current versions."""
        return versions.filter("is_current").select(self.key, self.surrogate, *columns)

    def with_current(
        self, df: DataFrame, versions: DataFrame, *columns: Column | str
    ) -> DataFrame:
        """Look up the surrogate key and any extra columns from each row's current version; null if unmatched."""
        return lookup_join(df, self.current_keys(versions, *columns), [self.key])

    def key_tests(self, versions: DataFrame) -> dict[str, DataFrame]:
        """Return checks that keys are not null, surrogate keys are unique and effective dates are in order."""
        dates_in_order = F.col("effective_start_date") <= F.col("effective_end_date")
        return {
            f"{self.table.name}.{self.surrogate}_unique": quality.find_duplicate_values(
                versions, self.surrogate
            ),
            f"{self.table.name}.{self.surrogate}_not_null": quality.find_null_rows(
                versions, self.surrogate
            ),
            f"{self.table.name}.{self.key}_not_null": quality.find_null_rows(
                versions, self.key
            ),
            f"{self.table.name}.date_order": quality.find_rule_violations(
                versions, dates_in_order
            ),
        }

    def history_tests(self, versions: DataFrame) -> dict[str, DataFrame]:
        """Return the key and SCD2 integrity checks. Requires the full history of each entity in ``versions``."""
        return {
            **self.key_tests(versions),
            f"{self.table.name}.one_current_version": quality.find_duplicate_values(
                versions.filter("is_current"), self.key
            ),
            f"{self.table.name}.no_overlapping_versions": quality.find_overlapping_versions(
                versions, self.key
            ),
        }

    def audit_history(self, versions: DataFrame) -> None:
        """Raise an error if any history check fails."""
        quality.assert_tests_pass(self.history_tests(versions))

    def publish(self, warehouse: Warehouse, initial_versions: DataFrame) -> DataFrame:
        """Overwrite the gold table if the versions pass the key checks."""
        return warehouse.replace(
            self.table,
            initial_versions,
            lambda stored: quality.assert_tests_pass(self.key_tests(stored)),
        )


POSITION = Dimension(
    "POSITION",
    layout.DIM_POSITION,
    layout.REJECTED_POSITION_CHANGES,
    layout.EXPORTED_POSITION_CHANGES,
    "position_id",
    "position_sk",
    {
        "position_title": Attribute("''"),
        "department_id": Attribute("''"),
        "cost_center": Attribute("''"),
        "budgeted_salary_band": Attribute("CAST(NULL AS string)"),
        "is_manager_position": Attribute("false", is_true),
        "manager_sk": Attribute(
            "CAST(NULL AS string)", set_by_create=False, set_by_update=False
        ),
    },
    exported=("position_title", "department_id", "cost_center"),
    first_start=f"DATE '{POSITION_START}'",
    referred_by=(layout.OCCUPANCY_BRIDGE,),
)
EMPLOYEE = Dimension(
    "EMPLOYEE",
    layout.DIM_EMPLOYEE,
    layout.REJECTED_EMPLOYEE_CHANGES,
    layout.EXPORTED_EMPLOYEE_CHANGES,
    "employee_id",
    "employee_sk",
    {
        "employee_name": Attribute("''"),
        "employee_type": Attribute(f"'{FULL_TIME}'"),
        "hire_date": Attribute("effective_date", valid_date),
        "termination_date": Attribute(
            "CAST(NULL AS date)", valid_date, set_by_create=False
        ),
    },
    exported=("employee_name", "employee_type", "hire_date"),
    first_start="hire_date",
    referred_by=(layout.OCCUPANCY_BRIDGE, layout.OCCUPANCY_EVENTS),
)
SCD2_DIMENSIONS = (POSITION, EMPLOYEE)


def build_initial_positions(
    roster: DataFrame, start: date = POSITION_START
) -> DataFrame:
    """Build each position's initial version, effective from ``start`` because the roster has no creation date."""
    return POSITION.first_versions(roster, start)


def build_initial_employees(roster: DataFrame) -> DataFrame:
    """Build each employee's initial version, effective from the hire date.

    Only change requests close versions, even for terminated employees.
    """
    return EMPLOYEE.first_versions(roster)
