"""Synthetic edge-case test data for a small company, including deliberately malformed files.

Values are sampled from low-cardinality pools to produce key collisions, adjacent date ranges and same-day changes.
Sampling is skewed towards the first value of each pool to create a hot key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from crewledger.sources.tables import (
    CHANGE_REQUEST_COLUMNS,
    CONTRACTOR_COLUMNS,
    CROSSREF_COLUMNS,
    ENTITY_REQUEST_COLUMNS,
    ROSTER_COLUMNS,
    SCHEMAS,
)
from tests.support.tables import csv_text, delivery

EMPLOYEES = [f"E{number}" for number in range(105, 165)] + ["P12", 'E"\\1']
POSITIONS = [f"P{number}" for number in range(1, 31)]
DEPARTMENTS = ["CARE", "D2", "D3", "D4", "D5"]
CHANGE_TYPES = ["NEW_HIRE", "EXIT", "VACANCY", "TRANSITION"]
NAMES = [
    "ann lee",
    " o'VEL-ka",
    "JOSÉA ÉBERG",
    "岚 栖",
    "Ann Lee",
    "a.b!c?",
    "---",
    "Lindberg, Jr.",
    "\tbo ",
]
TITLES = [
    "Senior Planner",
    "SENIOR PLANNER ",
    "senior  planner",
    "Sen_or%Plan",
    "qa/qc Lead II",
    'Carer, "2nd" shift',
]
DAYS = [
    date(2025, 1, 1),
    date(2020, 1, 1),
    date(2019, 12, 31),
    date(1999, 5, 5),
    date(2024, 2, 29),
    date(2031, 1, 1),
]
DAYS += [
    day + timedelta(n)
    for day in (date(2025, 3, 30), date(2025, 12, 30), date(2026, 6, 29))
    for n in range(4)
]
BAD_DATES = [
    "",
    " ",
    "TBD",
    "2024-02-30",
    "31.12.2025",
    "2025-1-5",
    "2025-01-05 10:00",
    "\t2025-01-05",
    "20250105",
]
FACTORS = [
    "1",
    ".25",
    "0.555",
    "12.5",
    "50%",
    " -0.005 ",
    "9.994",
    "9.995",
    "+3.",
    "1e0",
    ".",
    "00.1",
]
OTHER_TEXTS = ["x", " x ", "X", "é, É"]
FIELDS = {
    "POSITION": [
        "position_title",
        "position_id",
        "department_id",
        "budgeted_salary_band",
        "is_manager_position",
    ],
    "EMPLOYEE": [
        "employee_name",
        "employee_id",
        "employee_type",
        "hire_date",
        "termination_date",
    ],
    "DEPARTMENT": [
        "department_name",
        "department_id",
        "division",
        "cost_center_lead",
        "cost_center",
    ],
}

_CODES = {
    ("employee_id", "emp_id", "manager_employee_id"): EMPLOYEES,
    ("contractor_id",): ["C1", "C2", "C3", "C4", "C5", "C6", *EMPLOYEES[:3]],
    ("position_id", "pos_id"): POSITIONS,
    ("department_id", "dept_code"): DEPARTMENTS,
    ("employee_type",): ["FULL-TIME", "FULL-TIME", "CONTRACTOR", "INTERN", "TEMP"],
    ("request_id",): [f"R{number}" for number in range(60)],
    ("change_type",): [*CHANGE_TYPES, "PROMOTE"],
    ("change_reason",): ["HIRING", "WHIM"],
    ("entity_type",): [*FIELDS, *FIELDS, "TEAM"],
    ("operation",): [
        "UPDATE",
        "CREATE",
        "CREATE",
        "DEACTIVATE",
        "REACTIVATE",
        "DELETE",
    ],
}
_TEXTS = {
    (
        "employee_name",
        "empname",
        "contractor_name",
        "requested_by",
        "approved_by",
    ): NAMES,
    ("position_title", "postitle"): TITLES,
    ("allocation_factor",): FACTORS,
    ("is_manager_position",): ["true", " TRUE ", "false", "yes"],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, pool: list):
        return pool[0] if self.chance(0.3) else self.random.choice(pool)

    def day(self) -> date:
        random_date = date(2023, 1, 1) + timedelta(self.random.randrange(1500))
        return self.random.choice(DAYS) if self.chance(0.6) else random_date

    def value(self, column: str, dtype: str = "string", blanks: float = 0.08):
        if self.chance(blanks):
            return self.random.choice([None, "", "  "]) if dtype == "string" else None
        if dtype == "date":
            return self.day() - timedelta(
                self.random.choice([0, 365, 730]) if column == "hire_date" else 0
            )
        if dtype == "boolean":
            return self.chance(0.5)
        if dtype != "string":
            return Decimal(self.pick(["1.00", "0.50", "0.51", "0.00", "-0.25", "9.99"]))
        if column.endswith(("_date", "_dt")):
            return self.pick(
                [*BAD_DATES, "9999-12-31"] if self.chance(0.2) else ["{}", " {} "]
            ).format(self.day())
        for columns, pool in _CODES.items():
            if column in columns:
                return self.pick([str, str, str.lower, " {} ".format])(self.pick(pool))
        return self.pick(
            next(
                (pool for columns, pool in _TEXTS.items() if column in columns),
                OTHER_TEXTS,
            )
        )

    def row(self, schema: dict[str, str], blanks: float = 0.08) -> dict:
        return {
            column: self.value(column, dtype, blanks)
            for column, dtype in schema.items()
        }

    def table(self, table_name: str, num_rows: int) -> list[dict]:
        return self.loaded([self.row(SCHEMAS[table_name]) for _ in range(num_rows)])

    def loaded(self, rows: list[dict]) -> list[dict]:
        """Return the rows with ingestion metadata columns added. IDs are assigned in random order."""

        def random_timestamp() -> datetime:
            return datetime(2025, 12, 28) + timedelta(
                hours=12 * self.random.randrange(20)
            )

        return [
            row
            | dict.fromkeys(["row_id", "file_id"], row_id)
            | dict.fromkeys(
                ["loaded_at", "inserted_at", "arrived_at"], random_timestamp()
            )
            | {
                "load_date": random_timestamp().date(),
                "snapshot_date": self.random.choice(DAYS[6:11]),
            }
            | {"source_file": f"{self.pick(list(range(90)))}.csv"}
            for row_id, row in zip(
                self.random.sample(range(-5, 3 * len(rows)), len(rows)), rows
            )
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20

    def master_list(self, name: str, ids: list[str]) -> list[dict]:
        return [
            self.row(SCHEMAS[name]) | {next(iter(SCHEMAS[name])): key} for key in ids
        ]

    def entity_request(self, blanks: float = 0.05) -> list[dict]:
        """Generate the lines of one request, occasionally with inconsistent header fields."""
        header = self.row(ENTITY_REQUEST_COLUMNS, blanks)
        if self.chance(0.85):
            header["request_id"] = f"Q{self.random.randrange(10**6)}"
        fields = FIELDS.get(
            (header["entity_type"] or "").strip().upper(), FIELDS["POSITION"]
        )
        header["entity_id"] = self.value(fields[1], blanks=0.25)
        return [
            header
            | {"field_name": self.pick([name, name, f" {name.upper()}", None])}
            | {"old_value": self.value(name), "new_value": self.value(name)}
            | (
                {column: self.value(column) for column in ("operation", "entity_type")}
                if self.chance(blanks)
                else {}
            )
            for name in (self.pick(fields) for _ in range(self.random.randint(1, 4)))
        ]

    def file(self, schema: dict[str, str], rows: list[dict]) -> str | None:
        header = self.random.sample(
            [*schema, "extra"], len(schema) + (0 if self.chance(0.15) else 1)
        )
        text = csv_text(header, rows, self.random.choice(["\n", "\r\n", "\n\n"]))
        if self.chance(0.75):
            return self.random.choice(
                [text, "\N{BYTE ORDER MARK}" + text, text.rstrip("\r\n"), "\n" + text]
            )
        malformed = [
            None,
            "",
            text[:-7],
            text + "stray\n",
            text.replace(",", ";"),
            text.replace("x", 'x"', 1),
        ]
        return self.random.choice(
            [*malformed, csv_text([*header, header[0]], rows), text.upper()]
        )

    def deliveries(self) -> list[dict]:
        feed_schemas = {
            "erp_roster_": ROSTER_COLUMNS,
            "sharepoint_tracking_": CONTRACTOR_COLUMNS,
        }
        feed_schemas |= {
            "excel_crossref_": CROSSREF_COLUMNS,
            "ERP_ROSTER_": ROSTER_COLUMNS,
        }
        files = []
        for _ in range(120):
            prefix, schema = self.pick(list(feed_schemas.items()))
            file_date = self.pick(
                ["20260702", "20260701", "20260630", "20260231", "2026071"]
            )
            suffix = f"_{self.random.randrange(30)}" + (
                ".csv" if self.chance(0.9) else self.pick([".CSV", ".txt"])
            )
            indices = range(self.random.randrange(4))
            change_csv = self.file(
                CHANGE_REQUEST_COLUMNS,
                [self.row(CHANGE_REQUEST_COLUMNS, 0.02) for _ in indices],
            )
            entity_csv = self.file(
                ENTITY_REQUEST_COLUMNS,
                self.entity_request(0.01)[: len(indices) + self.chance(0.8)],
            )
            files += [
                delivery(
                    prefix + file_date + suffix,
                    self.file(schema, [self.row(schema) for _ in indices]),
                ),
                delivery(self.pick("abc") + suffix, change_csv, "change_requests"),
                delivery(self.pick("abc") + suffix, entity_csv, "entity_requests"),
            ]
        return self.loaded(files)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    entity_lines = [line for _ in range(500) for line in generator.entity_request()]
    return {
        "erp_roster": generator.table("erp_roster", 90),
        "erp_roster_archive": generator.table("erp_roster_archive", 250),
        "hr_allocations": generator.redelivered(generator.table("hr_allocations", 250)),
        "contractor_tracking": generator.table("contractor_tracking", 70),
        "position_crossref": generator.table("position_crossref", 30),
        "change_requests": generator.redelivered(
            generator.table("change_requests", 250)
        ),
        "entity_requests": generator.redelivered(generator.loaded(entity_lines)),
        "inbox_files": generator.deliveries(),
        "positions": generator.master_list(
            "positions", [*POSITIONS[:26], "p27", "P99"]
        ),
        "departments": generator.master_list("departments", [*DEPARTMENTS[:3], "d4"]),
        "change_types": generator.master_list("change_types", CHANGE_TYPES),
        "change_reasons": generator.master_list("change_reasons", ["HIRING"]),
    }
