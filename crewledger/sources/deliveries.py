"""Load, validate and parse delivered files, resolving columns by header name.

Each delivery is one row: ``file_id`` (higher for a later delivery of the same name), ``folder``, ``file_name``,
``arrived_at``, and either inline ``content`` or the ``path`` of a file in a drop folder. Small inline files are
validated in place without a shuffle; large ones and drop-folder files are split into chunks and parsed in parallel.
Spark's CSV reader is unsuitable: it maps all files to a single header by position and accepts malformed quoting.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.joins import flag_matching, lookup_join
from crewledger.operators.quality import find_duplicate_combinations
from crewledger.operators.rows import stack
from crewledger.operators.skew import min_hot_rows
from crewledger.sources.drop_folder import (
    as_deliveries,
    list_files,
    part_size,
    read_parts,
)
from crewledger.sources.tables import read_table
from crewledger.sources.warehouse import Table, Warehouse

EXPORT_FOLDER = "inbox"
CHANGE_FOLDER = "change_requests"
ENTITY_FOLDER = "entity_requests"

# Matches one RFC 4180 field. Possessive quantifiers avoid a backtracking stack on very long values.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r]*+'
_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_WELL_FORMED = """(
    (header_line IS NULL OR array_size(header) > 0)
    AND array_distinct(header) = header
    AND forall(records, record -> array_size(record) = array_size(header))
) IS TRUE"""

# Typical line length, used to convert the hot-key row threshold into a size threshold for large files.
_BYTES_PER_LINE = 100

_CHUNK_COLUMNS = ("first_line", "header_line", "lines", "header", "records")


def read_deliveries(
    spark: SparkSession, data_dir: str, folder: str, drop_dir: str | None = None
) -> DataFrame:
    """Read a folder's deliveries from the ``inbox_files`` table, or list them under ``drop_dir`` if it is given."""
    if drop_dir is None:
        return read_table(spark, data_dir, "inbox_files").filter(
            F.col("folder") == folder
        )
    return as_deliveries(spark, folder, list_files(spark, f"{drop_dir}/{folder}"))


def load_file_contents(
    warehouse: Warehouse,
    raw_table: Table,
    deliveries: DataFrame,
    columns: Collection[str] = (),
) -> DataFrame:
    """Return the deliveries with their contents, as expected by ``validate_files`` and ``explode_records``.

    Each drop-folder file is ingested once into ``raw_table`` and read back as one row per chunk. For Parquet
    files, only the given columns are read.
    """
    if "content" in deliveries.columns:
        return deliveries
    new_files = warehouse.not_stored(raw_table, deliveries)
    if not (warehouse.exists(raw_table) and new_files.isEmpty()):
        warehouse.append(raw_table, read_parts(new_files, columns))
    # File IDs increase over time, so a range filter lets the scan skip older data.
    min_id, max_id = deliveries.agg(F.min("file_id"), F.max("file_id")).first()
    return lookup_join(
        warehouse.read(raw_table).filter(F.col("file_id").between(min_id, max_id)),
        deliveries,
        ["file_id"],
        "inner",
    )


def validate_files(
    deliveries: DataFrame, checks: Mapping[str, Column], keys: Column | None = None
) -> DataFrame:
    """Return one row per loaded file, with its ``header``, ``record_count`` and ``well_formed`` flag.

    In a well-formed file, header names are unique and every non-empty line is an RFC 4180 record of the header's width.

    Also adds a flag for each of the ``checks``, and ``repeats_key`` to flag duplicate ``keys``. Build both arguments
    from ``column_values``. Chunk results are ORed, so a check that is true for any chunk must be true for the file.
    """
    keys = F.array_compact(F.array() if keys is None else keys)
    metrics = {"record_count": F.array_size("records"), **checks}

    def validate_chunks(files: DataFrame, chunks: DataFrame) -> DataFrame:
        chunks = _parse_csv(chunks).withColumns(metrics)
        file_metrics = chunks.groupBy("file_id", "header").agg(
            F.sum("record_count").alias("record_count"),
            F.bool_and("well_formed").alias("well_formed"),
            *(F.bool_or(name).alias(name) for name in checks),
        )
        duplicates = find_duplicate_combinations(
            chunks.select("file_id", F.explode(keys).alias("key")), "file_id", "key"
        )
        return files.join(
            flag_matching(file_metrics, duplicates, ["file_id"], "repeats_key"),
            "file_id",
        )

    if "content" not in deliveries.columns:
        return validate_chunks(deliveries.drop(*_CHUNK_COLUMNS).distinct(), deliveries)

    is_large = F.zeroifnull(F.octet_length("content")) > _BYTES_PER_LINE * min_hot_rows(
        deliveries.sparkSession
    )
    small_results = (
        _parse_csv(_with_lines(_repartition_deliveries(deliveries.filter(~is_large))))
        .withColumns({"keys": keys, **metrics})
        .withColumn(
            "repeats_key", F.expr("array_size(array_distinct(keys)) < array_size(keys)")
        )
        .select(*deliveries.columns, "header", "well_formed", *metrics, "repeats_key")
    )
    large_df = deliveries.filter(is_large)
    return (
        small_results
        if large_df.isEmpty()
        else stack(
            [small_results, validate_chunks(large_df, _split_into_chunks(large_df))]
        )
    )


def column_values(name: Column | str) -> Column:
    """Return an array of the named column's values, one per record, or nulls if the file has no such column."""
    index = F.array_position("header", F.lit(name)).cast("int") - 1
    return F.transform("records", lambda record: F.get(record, index))


def missing_columns(required: Column) -> Column:
    """Return the required columns missing from a validated file's header, preserving their order."""
    return F.array_except(required, "header")


def explode_records(
    deliveries: DataFrame,
    passthrough_columns: Sequence[str],
    field_names: Collection[str],
) -> DataFrame:
    """Explode loaded files into one row per record, with the raw values of ``field_names`` (null if empty or missing).

    ``row_id`` orders rows by ``file_id``, then by position in the file, and is greater than any ``row_id`` in
    a source table.
    """
    field_exprs = (
        f"nullif(get(record, place_of_{name}), '') AS {name}" for name in field_names
    )
    row_id = f"{10**37}BD + CAST(file_id AS decimal(24)) * {10**12}BD + (first_line + offset) AS row_id"
    return (
        _parse_csv(
            _split_into_chunks(deliveries)
            if "content" in deliveries.columns
            else deliveries
        )
        .selectExpr(
            "*",
            *(
                f"int(array_position(header, '{name}')) - 1 AS place_of_{name}"
                for name in field_names
            ),
        )
        # An inner explode would make Spark parse every chunk twice, first to filter out the empty ones.
        .selectExpr("*", "posexplode_outer(records) AS (offset, record)")
        .filter(F.isnotnull("offset"))
        .selectExpr(row_id, *passthrough_columns, *field_exprs)
    )


def align_lineage_columns(df: DataFrame) -> DataFrame:
    """Cast ``row_id`` and ``file_id`` to common types so that source table rows and file records can share a table."""
    file_id = F.col("file_id") if "file_id" in df.columns else F.lit(None)
    return df.withColumns(
        {
            "row_id": F.col("row_id").cast("decimal(38)"),
            "file_id": file_id.cast("decimal(24)"),
        }
    )


def _repartition_deliveries(deliveries: DataFrame) -> DataFrame:
    """Repartition by ``file_id`` when there are fewer input files than cores, so that parsing uses every core."""
    needs_repartition = (
        len(deliveries.inputFiles())
        < deliveries.sparkSession.sparkContext.defaultParallelism
    )
    return deliveries.repartition("file_id") if needs_repartition else deliveries


def _with_lines(deliveries: DataFrame) -> DataFrame:
    """Add the first non-empty line as ``header_line`` and the rest as ``lines`` (null if ``content`` is null)."""
    text = F.concat(
        F.regexp_replace("content", f"^{_BYTE_ORDER_MARK}", ""), F.lit("\n")
    )
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    return deliveries.withColumn("lines", lines).withColumns(
        {
            "header_line": F.get("lines", 0),
            "lines": F.slice("lines", 2, F.array_size("lines")),
        }
    )


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Like ``_with_lines``, but emit one row per chunk of ``lines``, starting at ``first_line``, and repartition."""
    chunk_size = part_size(deliveries.sparkSession)
    starts = f"sequence(1, greatest(array_size(lines), 1), {chunk_size})"
    chunks = f"inline(transform({starts}, start -> struct(start AS first_line, slice(lines, start, {chunk_size}) AS lines)))"
    files = _with_lines(deliveries).drop("content")
    return files.selectExpr("* EXCEPT (lines)", chunks).repartition(
        "file_id", "first_line"
    )


def _parse_csv(df: DataFrame) -> DataFrame:
    """Add ``header`` and ``records`` as arrays of parsed fields, and the ``well_formed`` flag."""
    parsed_columns = {
        "header": F.coalesce(_split_record(F.col("header_line")), F.array()),
        "records": F.transform("lines", _split_record),
    }
    if "records" in df.columns:
        parsed_columns = {
            name: F.coalesce(name, parsed) for name, parsed in parsed_columns.items()
        }
    return df.withColumns(parsed_columns).withColumn(
        "well_formed", F.expr(_WELL_FORMED)
    )


def _split_record(line: Column) -> Column:
    """Split a CSV line into fields, or return null if malformed. Most lines have no quotes and use a plain split."""
    quote = F.lit('"')

    def unquote(value: Column) -> Column:
        unescaped = F.replace(
            F.substring(value, 2, F.length(value) - 2), F.lit('""'), quote
        )
        return F.when(F.startswith(value, quote), unescaped).otherwise(value)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~(F.contains(line, quote) | F.contains(line, F.lit("\r")))
    return F.when(is_plain, F.split(line, ",")).when(
        F.rlike(line, F.lit(_RECORD_PATTERN)), F.transform(raw_fields, unquote)
    )
