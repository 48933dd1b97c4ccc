"""Business domain constants and default job dates."""

from datetime import date

# Sentinel end date for an open-ended period or a current version.
OPEN_END_DATE = date(9999, 12, 31)

# Job parameter defaults: the reporting window and the effective date of a position's first version.
HISTORY_START = date(2020, 1, 1)
REPORT_DATE = date(2026, 6, 30)
POSITION_START = date(2025, 1, 1)

# Allowed values for code columns that have no master list.
FULL_TIME, CONTRACTOR, INTERN = EMPLOYEE_TYPES = ("FULL-TIME", "CONTRACTOR", "INTERN")
DEPARTMENT = "DEPARTMENT"
ENTITY_TYPES = ("POSITION", "EMPLOYEE", DEPARTMENT)
CREATE, UPDATE, DEACTIVATE, REACTIVATE = OPERATIONS = (
    "CREATE",
    "UPDATE",
    "DEACTIVATE",
    "REACTIVATE",
)

# Source system of a dimension version: the ERP export or a master-data request.
SOURCE_ERP = "ERP"
SOURCE_ENTITY_MGMT = "ENTITY_MGMT"
