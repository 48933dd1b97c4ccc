"""File exchange with external systems: CSV with headers, Parquet and JSON."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "parquet": {},
    "json": {"ignoreNullFields": False},
}
FORMATS = tuple(_WRITE_OPTIONS)


def read_csv_with_header(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read the columns in ``schema`` by header name from CSV files that share the same header.

    Values are preserved as written: an empty field is null and ``""`` is an empty string. A missing column,
    mismatched header or failed cast raises an error instead of producing nulls.
    """
    # With the default nullValue (the empty string), Spark would also read quoted empty strings as null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    raw_df = spark.read.options(**options).csv(path)
    if missing := [column for column in schema if column not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    return raw_df.select(
        *(_strict_cast(column, dtype) for column, dtype in schema.items())
    )


def export(df: DataFrame, output_dir: str, formats: Sequence[str]) -> None:
    """Write ``df`` to ``<output_dir>/<format>`` in each requested format (csv, parquet or json). Never overwrites."""
    if unknown := set(formats) - set(FORMATS):
        raise ValueError(f"Unknown export formats: {', '.join(sorted(unknown))}.")
    for file_format in formats:
        df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
            f"{output_dir}/{file_format}"
        )


def _strict_cast(column: str, dtype: str) -> Column:
    value = F.col(column).try_cast(dtype)
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"Column {column} holds a value that is no {dtype}: "), F.col(column)
        )
    )
    return (
        F.when(F.isnotnull(column) & value.isNull(), cast_error)
        .otherwise(value)
        .alias(column)
    )
