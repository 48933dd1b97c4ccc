"""Audit source data for key and date conflicts before the gold models resolve them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import FULL_TIME, OPEN_END_DATE
from crewledger.functions.conditions import all_not_null
from crewledger.operators import quality
from crewledger.operators.joins import flag_matching, lookup_join
from crewledger.operators.rows import delivered_once
from crewledger.operators.skew import HotKeys, repartition_by_size
from crewledger.operators.timelines import with_earlier_end
from crewledger.plans.inputs import SourceTables, as_periods
from crewledger.plans.models.dimensions import EMPLOYEE, POSITION
from crewledger.plans.models.events import HIRE_KEY
from crewledger.plans.requests.entity_history import read_or_derive_dimension
from crewledger.session import run_concurrently
from crewledger.sources.scratch import checkpointed, materialise_as_parquet
from crewledger.sources.warehouse import Warehouse

_BRIDGE_KEY = ("position_id", "employee_id", "assignment_start")


def find_duplicate_bridge_keys(allocations: DataFrame, roster: DataFrame) -> DataFrame:
    """Return duplicate (position, employee, start date) keys after setting IDs missing from the roster to null."""

    def nullify_orphan_keys(salted: DataFrame, hot_keys: HotKeys) -> DataFrame:
        flagged = flag_matching(
            salted, roster, hot_keys.keys, "known", dealt_by=hot_keys
        )
        return flagged.withColumns(
            {key: F.when(F.col("known"), F.col(key)) for key in hot_keys.keys}
        ).drop("known")

    position_skew, employee_skew = (
        HotKeys.of(allocations, [key]) for key in ("position_id", "employee_id")
    )
    bridge_keys = nullify_orphan_keys(
        delivered_once(
            position_skew.deal(allocations.select("row_id", *_BRIDGE_KEY), "row_id")
        ),
        position_skew,
    )
    partial_counts = (
        employee_skew.deal(bridge_keys, "row_id")
        .groupBy(*employee_skew.piece_keys, "position_id", "assignment_start")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    # Counts are already final for known, unsalted employees, so their single-row keys cannot become duplicates.
    candidates = nullify_orphan_keys(partial_counts, employee_skew).filter(
        (F.col("rows") > 1) | F.isnull("employee_id") | employee_skew.is_hot
    )
    return (
        repartition_by_size(candidates, _BRIDGE_KEY, employee_skew.size)
        .groupBy(*_BRIDGE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
        )
        .filter("row_count > 1")
    )


def build_pre_dedup_model_tests(
    roster: DataFrame, allocations: DataFrame
) -> dict[str, DataFrame]:
    """Build the gold models' key and date tests as if the models retained every distinct source row."""

    def deduplicate(df: DataFrame, estimated_rows: float) -> DataFrame:
        return repartition_by_size(df, df.columns, estimated_rows).distinct()

    def find_duplicates(df: DataFrame, hot_keys: HotKeys, *columns: str) -> DataFrame:
        return hot_keys.per_key(
            df, lambda subset: quality.find_duplicate_combinations(subset, *columns)
        )

    def find_conflicts(df: DataFrame, hot_keys: HotKeys, *columns: str) -> DataFrame:
        return hot_keys.per_key(
            df,
            lambda subset: quality.find_duplicate_combinations(
                subset.distinct(), *columns
            ),
        )

    position_skew, employee_skew = (
        HotKeys.of(roster, [key]) for key in (POSITION.key, EMPLOYEE.key)
    )
    positions = roster.select(POSITION.key, *POSITION.exported)
    employees = roster.select(EMPLOYEE.key, *EMPLOYEE.exported)
    hires = roster.filter(F.col("employee_type") == FULL_TIME)
    dates_in_order = F.col("assignment_start") <= F.col("assignment_end")
    reversed_allocations = quality.find_rule_violations(
        allocations, dates_in_order
    ).select("row_id")
    return {
        "position_sk_unique": find_conflicts(positions, position_skew, "position_id"),
        "employee_sk_unique": find_conflicts(
            employees, employee_skew, "employee_id", "hire_date"
        ),
        "position_id_not_null": deduplicate(
            quality.find_null_rows(positions, "position_id"), position_skew.size
        ),
        "employee_id_not_null": deduplicate(
            quality.find_null_rows(employees, "employee_id"), employee_skew.size
        ),
        "event_id_not_null": quality.find_rule_violations(
            hires, all_not_null(*HIRE_KEY)
        ),
        "event_id_unique": find_duplicates(
            hires.filter(all_not_null(*HIRE_KEY)), employee_skew, *HIRE_KEY
        ),
        "bridge_combination_unique": find_duplicate_bridge_keys(allocations, roster),
        "assignment_date_order": deduplicate(reversed_allocations, allocations.count()),
    }


def unsound_histories(allocations: DataFrame) -> DataFrame:
    """Return employee-position pairs with multiple open rows, null start dates, reversed dates or overlaps.

    Among valid rows with the same start date, all but the first count as overlapping. The first also counts if an
    earlier period extends to that date. Rows can therefore be aggregated by start date before sorting.
    """
    keys = ["employee_id", "position_id"]
    periods = delivered_once(
        as_periods(allocations).filter(all_not_null(*keys)), *keys, "start", "end"
    )
    is_valid = F.col("start") <= F.col("end")
    counts_by_start = with_earlier_end(
        periods.withColumns(
            {
                "is_open": F.col("end") == F.lit(OPEN_END_DATE),
                "end": F.when(is_valid, F.col("end")),
            }
        ),
        keys,
        all_rows=F.count("*"),
        open_rows=F.count_if("is_open"),
        sound_rows=F.count("end"),
    )
    is_undated = F.isnull("start")
    overlap_count = F.when(
        F.col("earlier_end") >= F.col("start"), F.col("sound_rows")
    ).otherwise(F.greatest(F.col("sound_rows") - 1, F.lit(0)))
    return (
        counts_by_start.groupBy(*keys)
        .agg(
            F.sum("all_rows").alias("versions"),
            F.sum("open_rows").alias("open_rows"),
            F.sum(F.when(is_undated, F.col("all_rows")).otherwise(0)).alias(
                "undated_rows"
            ),
            F.sum(
                F.when(is_undated, 0).otherwise(F.col("all_rows") - F.col("sound_rows"))
            ).alias("reversed_rows"),
            F.sum(overlap_count).alias("overlapping_rows"),
        )
        .filter("open_rows > 1 OR undated_rows + reversed_rows + overlapping_rows > 0")
    )


def _run_quality_tests(tests: Mapping[str, DataFrame], strict: bool) -> DataFrame:
    return quality.log_or_raise_failures(
        checkpointed(quality.build_report(tests)), strict
    )


def gold_schema_tests(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the gold models' uniqueness, not-null and date-order tests directly on the source data.

    All tests run. Failures are reported in ``passed`` and logged; with ``strict`` they raise ``DataQualityError``.
    """
    sources = SourceTables(spark, data_dir)
    return _run_quality_tests(
        build_pre_dedup_model_tests(sources.roster, sources.allocations), strict
    )


def dimension_history_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the history of the stored dimensions, deriving them from requests if they are not stored.

    Checks keys, dates and overlaps, and that every current position's department exists in the master list.
    """
    sources = SourceTables(spark, data_dir)
    positions, employees = run_concurrently(
        spark,
        lambda: materialise_as_parquet(
            read_or_derive_dimension(POSITION, sources, warehouse)
        ),
        lambda: materialise_as_parquet(
            read_or_derive_dimension(EMPLOYEE, sources, warehouse)
        ),
    )
    orphan_departments = quality.find_orphan_keys(
        positions.filter("is_current"), "department_id", sources.raw("departments")
    )
    tests = {**POSITION.history_tests(positions), **EMPLOYEE.history_tests(employees)}
    return _run_quality_tests(
        {**tests, f"{POSITION.table.name}.department_id_listed": orphan_departments},
        strict,
    )


def roster_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate employee IDs in the roster. More than one variant means the rows have conflicting values."""
    return (
        SourceTables(spark, data_dir)
        .roster.filter(F.isnotnull("employee_id"))
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("position_id", *EMPLOYEE.exported)).alias(
                "variants"
            ),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def position_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants of positions with conflicting roster rows, flagging the one the dimension retains."""
    variants = (
        SourceTables(spark, data_dir)
        .roster.groupBy("position_id", *POSITION.exported)
        .agg(F.count("*").alias("roster_rows"), F.max("row_id").alias("last_row_id"))
    )
    collisions = (
        variants.groupBy("position_id")
        .agg(
            F.count("*").alias("variants"), F.max("last_row_id").alias("winning_row_id")
        )
        .filter(F.col("variants") > 1)
    )
    return (
        lookup_join(variants, collisions, ["position_id"], "inner")
        .withColumn("is_winner", F.col("last_row_id") == F.col("winning_row_id"))
        .drop("last_row_id", "winning_row_id")
    )


def bridge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (position, employee, start date) keys in the occupancy bridge table."""
    sources = SourceTables(spark, data_dir)
    return find_duplicate_bridge_keys(sources.allocations, sources.roster)


def assignment_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each employee-position history has at most one open row, valid date ranges and no overlaps."""
    return SourceTables(spark, data_dir).per_person(unsound_histories)
