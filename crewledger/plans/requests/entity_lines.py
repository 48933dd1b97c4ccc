"""Aggregate master-data request lines, which arrive one per field, into requests and daily changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import CREATE, ENTITY_TYPES, SOURCE_ENTITY_MGMT, UPDATE
from crewledger.functions.conditions import all_not_null
from crewledger.functions.text import code
from crewledger.operators.history import assignment
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.rows import delivered_once, stack
from crewledger.operators.skew import HotKeys
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import Attribute, Dimension

HEADER_COLUMNS = ("entity_type", "operation", "entity_id", "effective_date")
LINE_COLUMNS = (*HEADER_COLUMNS, "field_name", "new_value")


def get_field_entry(name: Column | str) -> Column:
    """Return the named entry from an aggregated request's ``fields``, or null if the request omits the field."""
    return F.get(F.filter("fields", lambda entry: entry["name"] == name), 0)


def fold_requests(lines: DataFrame, keys: Sequence[str] = ("request_id",)) -> DataFrame:
    """Return one row per request, with the header of its first line and the latest value of each field in ``fields``.

    A CREATE may leave the entity id blank and supply it as a field instead.
    """
    entry = F.when(
        F.isnotnull("field_name"), F.struct(F.col("field_name").alias("name"), "value")
    )
    id_field = F.when(
        F.col("entity_type").isin(*ENTITY_TYPES),
        F.concat(F.lower("entity_type"), F.lit("_id")),
    )
    lines = lines.filter(all_not_null(*keys))
    return (
        delivered_once(HotKeys.of(lines, keys).colocate(lines), *keys, *LINE_COLUMNS)
        .groupBy(*keys, "field_name")
        .agg(
            F.min(
                F.struct(F.col("row_id").alias("first_row_id"), *HEADER_COLUMNS)
            ).alias("heading"),
            F.max_by("new_value", "row_id").alias("value"),
            F.count("*").alias("line_count"),
        )
        .groupBy(*keys)
        .agg(
            F.min("heading").alias("heading"),
            F.sort_array(F.collect_list(entry)).alias("fields"),
            F.sum("line_count").alias("line_count"),
        )
        .select(*keys, "heading.*", "fields", "line_count")
        .withColumn(
            "entity_id",
            F.coalesce("entity_id", code(get_field_entry(id_field)["value"])),
        )
    )


def filter_dimension_lines(dimension: Dimension, lines: DataFrame) -> DataFrame:
    """Return the dimension's lines that have an effective date, adding the entity id as the dimension's key column.

    A line with no entity id falls back to the latest value of the id field in its request.
    """
    dimension_lines = lines.filter(
        (F.col("entity_type") == dimension.entity_type) & F.isnotnull("effective_date")
    )
    fallback_ids = (
        lines.filter(F.col("field_name") == dimension.key)
        .groupBy("request_id")
        .agg(code(F.max_by("new_value", "row_id")).alias(dimension.key))
    )
    resolved_lines = lookup_join(
        dimension_lines.filter(F.isnull("entity_id")),
        fallback_ids,
        ["request_id"],
        "inner",
    )
    return stack(
        [dimension_lines.withColumn(dimension.key, F.col("entity_id")), resolved_lines]
    ).filter(F.isnotnull(dimension.key))


def daily_entity_changes(dimension: Dimension, lines: DataFrame) -> DataFrame:
    """Aggregate lines into one change per entity and day, since two versions of an entity cannot share a start date.

    The operation comes from the first line and each field takes its latest value. A CREATE assigns every attribute,
    an UPDATE assigns only those it specifies, and other operations assign none.
    """
    is_create = F.col("operation") == CREATE
    is_update = F.col("operation") == UPDATE

    def get_latest_raw_value(name: str) -> Column:
        return F.expr(
            f"max_by(struct(new_value AS value), if(field_name = '{name}', row_id, NULL)) AS {name}"
        )

    def build_assignment(name: str, attribute: Attribute) -> Column:
        requested = F.when(
            F.isnotnull(name), assignment(attribute.parse(f"{name}.value"))
        )
        default = assignment(F.expr(attribute.default))
        on_create = F.when(
            is_create,
            F.coalesce(requested, default) if attribute.set_by_create else default,
        )
        return (
            on_create.when(is_update, requested)
            if attribute.set_by_update
            else on_create
        )

    return (
        delivered_once(
            lines,
            dimension.key,
            "effective_date",
            "operation",
            "field_name",
            "new_value",
        )
        .groupBy(dimension.key, "effective_date")
        .agg(
            F.min_by("operation", "row_id").alias("operation"),
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("line_count"),
            *map(get_latest_raw_value, dimension.attributes),
        )
        .withColumns(
            {
                **{
                    name: build_assignment(name, attribute)
                    for name, attribute in dimension.attributes.items()
                },
                "source_system": assignment(F.lit(SOURCE_ENTITY_MGMT)),
                "inserted_at": assignment(F.current_timestamp()),
            }
        )
    )


def find_stale_updates(lines: DataFrame) -> DataFrame:
    """Return the UPDATE lines whose ``old_value`` differs from the previous ``new_value`` for the same field."""
    field_keys = ["entity_type", "entity_id", "field_name"]
    field_changes = lines.filter(
        F.col("operation").isin(CREATE, UPDATE)
        & all_not_null(*field_keys, "effective_date")
    )
    hot_keys = HotKeys.of(field_changes, field_keys)
    deduplicated = delivered_once(
        hot_keys.colocate(field_changes),
        *field_keys,
        "effective_date",
        "operation",
        "old_value",
        "new_value",
    )
    return (
        OrderedGroups.of(
            deduplicated, field_keys, ["effective_date", "row_id"], hot_keys
        )
        .previous("before", "row_id", "new_value")
        .rows.filter(
            (F.col("operation") == UPDATE)
            & F.isnotnull("before")
            & (F.col("old_value") != "")
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("before.new_value")))
        .select(
            "row_id",
            *field_keys,
            "effective_date",
            "old_value",
            F.col("before.new_value").alias("expected_value"),
            F.col("before.row_id").alias("previous_row_id"),
        )
    )


def entity_request_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-field lines into one record per request, distinguishing explicit nulls from omitted fields."""
    return fold_requests(SourceTables(spark, data_dir).entity_lines).drop(
        "first_row_id"
    )


def stale_old_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that were based on a stale value and may overwrite another change."""
    return find_stale_updates(SourceTables(spark, data_dir).entity_lines)
