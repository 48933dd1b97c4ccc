"""Data quality audits of the source tables: orphaned references, unknown codes, mismatches and spelling variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import EMPLOYEE_TYPES, ENTITY_TYPES, OPERATIONS
from crewledger.functions.text import (
    ascii_lower,
    blank_to_null,
    code,
    is_not_blank,
    proper_case,
)
from crewledger.operators.joins import anti_join, flag_matching, lookup_join
from crewledger.operators.profile import profile_columns
from crewledger.operators.rows import delivered_once, stack
from crewledger.operators.skew import HotKeys, min_hot_rows
from crewledger.plans.inputs import SourceTables

# Columns to validate, as table -> column -> name of the set of allowed values.
_ID_COLUMNS = {
    "hr_allocations": {
        "emp_id": "employee",
        "pos_id": "position",
        "dept_code": "department",
    },
    "erp_roster": {"position_id": "position", "department_id": "department"},
    "contractor_tracking": {"position_id": "position"},
    "position_crossref": {"position_id": "position"},
    "positions": {"manager_employee_id": "employee"},
}
_CODE_COLUMNS = {
    "erp_roster": {"employee_type": "employee_type"},
    "change_requests": {
        "employee_type": "employee_type",
        "change_type": "change_type",
        "change_reason": "change_reason",
    },
    "entity_requests": {"entity_type": "entity_type", "operation": "operation"},
}
_BRONZE_TABLES = (
    "erp_roster",
    "hr_allocations",
    "contractor_tracking",
    "position_crossref",
)


def find_invalid_values(
    inputs: SourceTables,
    columns: Mapping[str, Mapping[str, str]],
    allowed_values: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each cleaned ``value`` outside its allowed set, with its row count, per ``source`` (table.column).

    ``allowed_values`` maps set names to single-column DataFrames. Each set is checked separately, so a small one
    can be broadcast regardless of the size of the others. Only rows with invalid values are deduplicated.
    """

    def select_values(table: str, column: str) -> DataFrame:
        df = inputs.raw(table)
        # The first column of each table is its row identifier.
        row_id = F.col(df.columns[0]).cast("string").alias("row")
        return df.select(
            row_id,
            F.lit(f"{table}.{column}").alias("source"),
            code(column).alias("value"),
        )

    def find_unmatched(set_name: str) -> DataFrame:
        sources = (
            (table, name)
            for table, sets in columns.items()
            for name in sets
            if sets[name] == set_name
        )
        values_df = stack(select_values(*source) for source in sources).filter(
            F.isnotnull("value")
        )
        allowed_df = allowed_values[set_name].toDF("value")
        if allowed_df.count() <= min_hot_rows(inputs.spark):
            return anti_join(values_df, allowed_df, ["value"])
        hot_keys = HotKeys.of(values_df, ["value"])
        flagged = flag_matching(
            hot_keys.deal(values_df, "row"),
            allowed_df,
            ["value"],
            "is_known",
            dealt_by=hot_keys,
        )
        return flagged.filter("NOT is_known").drop("is_known")

    set_names = dict.fromkeys(
        set_name for sets in columns.values() for set_name in sets.values()
    )
    return (
        stack(map(find_unmatched, set_names))
        .groupBy("source", "value")
        .agg(
            F.count_distinct("row").alias("row_count"),
            F.min(F.col("row").try_cast("bigint")).alias("first_row_id"),
        )
    )


def find_master_list_mismatches(
    employees: DataFrame, positions: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return one row per employee and ``issue`` where the roster does not match the master lists."""
    department_lookup = departments.select(
        "department_id", "department_name", F.lit(True).alias("has_department")
    )
    master = lookup_join(positions, department_lookup, ["department_id"]).select(
        "position_id",
        F.struct(
            "position_title",
            "department_id",
            "cost_center",
            "department_name",
            "has_department",
        ).alias("master"),
    )
    has_position = F.isnotnull("master")
    has_department = F.isnotnull("master.has_department")

    def build_issue(
        name: str, condition: Column, roster_value: Column, master_value: Column
    ) -> Column:
        values = [
            roster_value.cast("string").alias("roster_value"),
            master_value.cast("string").alias("master_value"),
        ]
        return F.struct(F.when(condition, name).alias("issue"), "position_id", *values)

    def compare_column(name: str, is_comparable: Column) -> Column:
        actual = blank_to_null(name)
        expected = blank_to_null(f"master.{name}")
        is_mismatch = ~actual.eqNullSafe(expected) & ~ascii_lower(actual).eqNullSafe(
            ascii_lower(expected)
        )
        return build_issue(name, is_comparable & is_mismatch, actual, expected)

    issues = F.array(
        build_issue("unknown_position", ~has_position, F.lit(None), F.lit(None)),
        build_issue(
            "unknown_department",
            has_position & ~has_department,
            F.lit(None),
            F.lit(None),
        ),
        *(
            compare_column(name, has_position)
            for name in ("position_title", "department_id", "cost_center")
        ),
        compare_column("department_name", has_department),
    )
    joined = lookup_join(employees, master, ["position_id"])
    return joined.select("employee_id", F.inline(issues)).filter(F.isnotnull("issue"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every employee, position and department id in the sources that is missing from the referenced table."""
    inputs = SourceTables(spark, data_dir)
    valid_ids = {
        "employee": inputs.roster.select("employee_id"),
        "position": inputs.seats.select("position_id"),
        "department": inputs.raw("departments").select("department_id"),
    }
    orphans = find_invalid_values(inputs, _ID_COLUMNS, valid_ids)
    return orphans.select(
        F.col("source").alias("relation"),
        F.col("value").alias("missing_id"),
        "row_count",
    )


def unknown_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of the coded columns that are outside their allowed sets, and how often each occurs."""
    inputs = SourceTables(spark, data_dir)
    static_codes = {
        "employee_type": EMPLOYEE_TYPES,
        "entity_type": ENTITY_TYPES,
        "operation": OPERATIONS,
    }
    single_row = spark.range(1, numPartitions=1)
    allowed_values = {
        **{
            set_name: single_row.select(F.explode(F.lit(list(values))))
            for set_name, values in static_codes.items()
        },
        "change_type": inputs.raw("change_types").select("change_type_sk"),
        "change_reason": inputs.raw("change_reasons").select("change_reason_sk"),
    }
    return find_invalid_values(inputs, _CODE_COLUMNS, allowed_values)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the bronze tables for nulls, blanks, padding and cardinality before the models run."""
    inputs = SourceTables(spark, data_dir)
    return profile_columns({name: inputs.raw(name) for name in _BRONZE_TABLES})


def roster_master_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's roster row with the position and department master lists, ignoring case and padding."""
    inputs = SourceTables(spark, data_dir)
    return find_master_list_mismatches(
        inputs.employees, inputs.seats, inputs.raw("departments")
    )


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spelling variants of each job title in the allocation feed and report the most frequent one."""
    titled_allocations = (
        SourceTables(spark, data_dir)
        .raw("hr_allocations")
        .filter(is_not_blank("postitle"))
    )
    spelling_counts = (
        delivered_once(titled_allocations, "postitle").groupBy("postitle").count()
    )
    return spelling_counts.groupBy(proper_case("postitle").alias("title")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spellings"),
        F.min_by("postitle", F.struct(-F.col("count"), "postitle")).alias(
            "usual_spelling"
        ),
        F.max("count").alias("usual_rows"),
    )
