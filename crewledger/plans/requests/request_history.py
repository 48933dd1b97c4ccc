"""Maintain a single history of master-data requests, fed by both the request table and delivered files.

Each line is tagged with the ``subject`` whose dimension needs it. A file counts as one request, named after the file.
The history is bucketed by request, and an index table, bucketed by entity, maps each entity to the requests that
reference it. This lets a batch find all lines relevant to its entities without a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import DEPARTMENT
from crewledger.functions.text import code
from crewledger.operators.joins import semi_join, lookup_join
from crewledger.operators.rows import stack
from crewledger.plans.cleaning import clean_entity_lines
from crewledger.plans.ingestion.request_files import (
    ENTITY_INBOX,
    entity_file_findings,
    receive_files,
    run_starters,
)
from crewledger.plans.requests.entity_lines import LINE_COLUMNS, fold_requests
from crewledger.sources.deliveries import align_lineage_columns
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Warehouse, with_write_timestamp

_COLUMNS = ("request_id", "subject", "file_id", "row_id", *LINE_COLUMNS)


def history_lines_from_table(lines: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Select the cleaned request table lines relevant to the subjects and convert them to the history schema."""

    def filter_by_subject(subject: str) -> DataFrame:
        matches_subject = F.col("entity_type") == subject
        if subject == DEPARTMENT:
            return semi_join(lines, lines.filter(matches_subject), ["request_id"])
        return lines.filter(
            matches_subject | (F.col("field_name") == f"{subject.lower()}_id")
        )

    tagged_lines = stack(
        filter_by_subject(subject).withColumn("subject", F.lit(subject))
        for subject in subjects
    )
    # Source request ids are upper-case, so the ids generated here and for files cannot collide with them.
    lines_with_ids = tagged_lines.withColumn(
        "request_id", F.coalesce("request_id", F.concat(F.lit("row "), "row_id"))
    )
    return align_lineage_columns(lines_with_ids).select(*_COLUMNS)


def ingest_request_files(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Validate and ingest delivered files, and return the accepted request for each file name in the history schema.

    A file with no data lines keeps one placeholder line, since it still takes precedence over later same-name files.
    """
    accepted_files = checkpointed(
        run_starters(
            receive_files(warehouse, ENTITY_INBOX, deliveries, entity_file_findings())
        )
    )
    lines = clean_entity_lines(
        warehouse.rows_of(ENTITY_INBOX.lines, accepted_files, ["file_name", "file_id"])
    )
    requests = accepted_files.join(
        fold_requests(lines, keys=["file_id"]), "file_id", "left"
    ).select(
        "*",
        F.concat(F.lit("file "), "file_name").alias("request_id"),
        F.col("entity_type").alias("subject"),
        F.col("first_row_id").alias("row_id"),
        F.inline_outer("fields").alias("field_name", "new_value"),
    )
    return align_lineage_columns(requests).select(*_COLUMNS)


def get_new_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the distinct lines that are not yet in the history."""
    if warehouse.exists(layout.ENTITY_REQUEST_HISTORY):
        lines = warehouse.not_stored(layout.ENTITY_REQUEST_HISTORY, checkpointed(lines))
    return checkpointed(lines.distinct())


def get_all_lines(warehouse: Warehouse, *new_lines: DataFrame) -> DataFrame:
    """Union the stored history with the new lines, keeping only the first file for each file name."""
    stored_lines = (
        [warehouse.read(layout.ENTITY_REQUEST_HISTORY)]
        if warehouse.exists(layout.ENTITY_REQUEST_HISTORY)
        else []
    )
    return _keep_first_file_per_name(stack([*stored_lines, *new_lines]))


def find_affected_entities_and_lines(
    warehouse: Warehouse, new_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entities (``subject``, ``entity_id``) that new lines may affect, and all lines related to them.

    This includes every entity that the lines' requests have ever referenced: a late-arriving line can reassign its
    request to another entity, and a late-arriving file can supersede one with the same name.
    """
    if not warehouse.exists(layout.ENTITY_REQUEST_HISTORY):
        return _get_referenced_entities(new_lines), new_lines
    request_lines = stack(
        [warehouse.rows_of(layout.ENTITY_REQUEST_HISTORY, new_lines), new_lines]
    )
    affected_entities = checkpointed(_get_referenced_entities(request_lines))
    related_requests = checkpointed(
        warehouse.rows_of(
            layout.ENTITY_MENTIONS, affected_entities, ["entity_id", "subject"]
        )
    )
    stored_lines = warehouse.rows_of(
        layout.ENTITY_REQUEST_HISTORY, stack([related_requests, affected_entities])
    )
    return affected_entities, checkpointed(
        _keep_first_file_per_name(stack([stored_lines, new_lines]))
    )


def append_to_history(warehouse: Warehouse, new_lines: DataFrame) -> None:
    """Append new lines to the history. Call this after applying them, so that they are reprocessed if a run fails."""
    warehouse.append_new(layout.ENTITY_MENTIONS, _get_referenced_entities(new_lines))
    warehouse.append(
        layout.ENTITY_REQUEST_HISTORY, with_write_timestamp(new_lines, "archived_at")
    )


def _get_referenced_entities(lines: DataFrame) -> DataFrame:
    id_from_field = F.when(
        F.col("field_name") == F.concat(F.lower("subject"), F.lit("_id")),
        code("new_value"),
    )
    ids = lines.select(
        F.explode(F.array("entity_id", id_from_field)).alias("entity_id"),
        "subject",
        "request_id",
    )
    return ids.filter(F.isnotnull("entity_id")).distinct()


def _keep_first_file_per_name(lines: DataFrame) -> DataFrame:
    """Deduplicate files by name, keeping the lowest ``file_id``. Lines from the request table pass through."""
    file_lines = lines.filter(F.isnotnull("file_id"))
    first_file_ids = (
        file_lines.groupBy("request_id")
        .agg(F.min("file_id").alias("file_id"))
        .select("file_id")
    )
    return stack(
        [
            lines.filter(F.isnull("file_id")),
            lookup_join(file_lines, first_file_ids, ["file_id"], "left_semi"),
        ]
    )
