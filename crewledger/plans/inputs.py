"""Cleaned and derived views of the source tables in a data directory, used as job inputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.functions.dates import coalesce_end_date
from crewledger.operators.rows import latest_per_key, stack
from crewledger.operators.skew import HotKeys, repartition_by_size
from crewledger.plans import cleaning
from crewledger.sources.tables import SCHEMAS, read_table
from crewledger.sources.warehouse import Warehouse

BOOKING_KEY = ("employee_id", "position_id", "assignment_start")

# A request is sent again when it is approved or corrected; these columns order its versions.
REQUEST_ORDER = ("inserted_at", "row_id")


def as_periods(
    df: DataFrame, start_col: str = "assignment_start", end_col: str = "assignment_end"
) -> DataFrame:
    """Add the ``start`` and ``end`` columns used by the period operators. A null end date means open-ended."""
    return df.withColumns(
        {"start": F.col(start_col), "end": coalesce_end_date(end_col)}
    )


def deduplicate_bookings(allocations: DataFrame) -> DataFrame:
    """Return one period per employee, position and start date, keeping the latest correction."""
    return as_periods(latest_per_key(allocations, BOOKING_KEY))


def get_latest_requests(request_rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each staffing request."""
    return latest_per_key(request_rows, ["request_id"], REQUEST_ORDER, **aggregates)


@dataclass
class SourceTables:
    """Lazy views of the tables in ``data_dir``; nothing is read until a job uses it."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a source table as stored. If ``data_dir`` is a warehouse, its loaded tables take precedence."""
        warehouse_table = layout.LOADED_SOURCES.get(name)
        if warehouse_table and self._warehouse.exists(warehouse_table):
            return self._warehouse.read(warehouse_table).select(*SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)

    @cached_property
    def roster(self) -> DataFrame:
        """All rows of the current roster export."""
        return cleaning.clean_roster(self.raw("erp_roster"))

    @cached_property
    def roster_archive(self) -> DataFrame:
        """All rows of the historical roster exports, with their ``snapshot_date``."""
        return cleaning.clean_roster(self.raw("erp_roster_archive"))

    @cached_property
    def employees(self) -> DataFrame:
        """One row per employee with their employment period, including terminated employees."""
        return as_periods(
            latest_per_key(self.roster, ["employee_id"]),
            "hire_date",
            "termination_date",
        )

    @cached_property
    def allocations(self) -> DataFrame:
        """All rows of the allocation feed, including redelivered duplicates and corrections."""
        return cleaning.clean_allocations(self.raw("hr_allocations"))

    @cached_property
    def busy_seats(self) -> HotKeys:
        """Hot position keys, which have too many allocations for one task, such as a pool position."""
        return HotKeys.of(self.allocations, ["position_id"])

    @cached_property
    def busy_people(self) -> HotKeys:
        """Hot employee keys, which have too many allocations for one task, such as a placeholder id."""
        return HotKeys.of(self.allocations, ["employee_id"])

    @cached_property
    def busy_pairs(self) -> HotKeys:
        """Hot (position, employee) keys in the allocations, such as a placeholder id in a pool position."""
        return HotKeys.of(self.allocations, ["position_id", "employee_id"])

    @cached_property
    def _booking_candidates(self) -> DataFrame:
        """Allocations with each hot (position, employee) key deduplicated to its latest row per start date."""
        return self.busy_pairs.shrink(
            self.allocations, lambda hot_rows: latest_per_key(hot_rows, BOOKING_KEY)
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """Allocations deduplicated to the latest correction, with the partition count sized to the data."""
        return deduplicate_bookings(
            repartition_by_size(
                self._booking_candidates, self.busy_pairs.keys, self.busy_pairs.size
            )
        )

    @cached_property
    def allocations_by_person(self) -> DataFrame:
        """Allocations co-located for jobs in which every step groups by employee."""
        return self.busy_people.colocate(self.allocations)

    def per_person(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the allocations per employee, avoiding stragglers caused by placeholder ids."""
        secondary_key = (
            "position_id"
            if self.busy_people.pieces and not self.busy_pairs.pieces
            else None
        )
        return self.busy_people.per_key(self.allocations, transform, secondary_key)

    def per_seat(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the bookings, for jobs in which every step groups by position."""
        candidates = (
            self._booking_candidates if self.busy_seats.pieces else self.allocations
        )
        return self.busy_seats.per_key(
            candidates, lambda df: transform(deduplicate_bookings(df)), "employee_id"
        )

    @cached_property
    def engagements(self) -> DataFrame:
        """All rows of the contractor list, as periods."""
        return as_periods(cleaning.clean_contractors(self.raw("contractor_tracking")))

    @cached_property
    def seats(self) -> DataFrame:
        """The position master list, including vacant positions."""
        return cleaning.clean_position_list(self.raw("positions"))

    @cached_property
    def request_rows(self) -> DataFrame:
        """All versions of each staffing request, including redelivered duplicates."""
        return cleaning.clean_change_requests(self.raw("change_requests"))

    def known_request_rows(self, warehouse: Warehouse | None) -> DataFrame:
        """Return the union of ``request_rows`` and any rows ingested into the warehouse from request files."""
        if not (
            warehouse
            and all(
                map(
                    warehouse.exists,
                    (layout.CHANGE_FILES, layout.CHANGE_REQUEST_HISTORY),
                )
            )
        ):
            return self.request_rows
        ingested_rows = warehouse.read(layout.CHANGE_REQUEST_HISTORY).filter(
            F.isnotnull("file_id")
        )
        return stack([self.request_rows, ingested_rows.drop("file_id")])

    @cached_property
    def entity_lines(self) -> DataFrame:
        """All master-data request lines, including redelivered duplicates."""
        return cleaning.clean_entity_lines(self.raw("entity_requests"))
