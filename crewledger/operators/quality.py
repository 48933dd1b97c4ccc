"""Data quality tests. Each test is a DataFrame of violations; ``build_report`` counts them all in one query."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import anti_join
from crewledger.operators.rows import alias_columns
from crewledger.operators.timelines import with_earlier_end

log = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when data quality tests fail. ``failures`` maps test names to violation counts."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        super().__init__(
            "Failed data tests: "
            + ", ".join(f"{name} ({n})" for name, n in sorted(failures.items()))
        )


def find_duplicate_combinations(
    df: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"), *alias_columns(aggregates))
        .filter("row_count > 1")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return non-null values that occur more than once."""
    return find_duplicate_combinations(df.filter(F.isnotnull(column)), column)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def find_rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return rows where ``rule`` is false. Rows where it evaluates to null are not violations."""
    return df.filter(~rule)


def find_orphan_keys(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Return non-null keys missing from the same column of ``reference_df``, with their ``row_count``."""
    key_counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return anti_join(key_counts, reference_df, [column])


def find_overlapping_versions(dimension: DataFrame, key: str) -> DataFrame:
    """Return start dates on which multiple versions of a key begin, or an earlier version is still effective."""
    periods = dimension.select(
        key,
        F.col("effective_start_date").alias("start"),
        F.col("effective_end_date").alias("end"),
    )
    versions_by_start = with_earlier_end(periods, [key], versions=F.count("*"))
    return versions_by_start.filter(
        (F.col("versions") > 1) | (F.col("earlier_end") >= F.col("start"))
    )


def check_not_empty(df: DataFrame) -> DataFrame:
    """Return a single violation if the DataFrame is empty."""
    return (
        df.limit(1).agg(F.count("*").alias("row_count")).filter(F.col("row_count") == 0)
    )


def build_report(tests: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``test_name``, ``failures`` and ``passed`` for every test. A failing test does not stop the others."""
    spark = next(iter(tests.values())).sparkSession
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tests))), F.lit(0)
    )
    violations = (df.select(F.lit(name), F.lit(1)) for name, df in tests.items())
    return (
        reduce(
            lambda acc, df: acc.union(df),
            violations,
            zero_counts.toDF("test_name", "failures"),
        )
        .groupBy("test_name")
        .agg(F.expr("sum(failures) AS failures"), F.expr("sum(failures) = 0 AS passed"))
    )


def get_failures(report: DataFrame) -> dict[str, int]:
    """Collect the violation count of each failed test. The report has only one row per test."""
    return {
        row.test_name: row.failures for row in report.filter("NOT passed").collect()
    }


def log_or_raise_failures(report: DataFrame, strict: bool) -> DataFrame:
    """Log any failed tests and return the report. If ``strict``, failures raise ``DataQualityError`` instead."""
    if failures := get_failures(report):
        if strict:
            raise DataQualityError(failures)
        log.warning("%s", DataQualityError(failures))
    return report


def assert_tests_pass(tests: Mapping[str, DataFrame]) -> None:
    """Run all tests, then raise ``DataQualityError`` if any failed."""
    log_or_raise_failures(build_report(tests), strict=True)
