from datetime import date

import pytest
from pyspark.sql import functions as F

from crewledger.domain import OPEN_END_DATE
from crewledger.operators import history, quality
from tests.support.results import as_multiset

VERSIONS_SCHEMA = "id string, title string, effective_start_date date, effective_end_date date, is_current boolean"


def march(day):
    return date(2025, 3, day)


def test_each_change_is_validated_against_state_after_prior_applied_changes(spark):
    existing_df = spark.createDataFrame(
        [("a", "Clerk", march(2), OPEN_END_DATE, True)], VERSIONS_SCHEMA
    )
    cases = [
        ("a", 2, "UPDATE", ("Early",), "too_early"),
        ("a", 3, "CREATE", ("Twice",), "already_open"),
        ("a", 4, "UPDATE", None, "applied"),
        ("a", 6, "UPDATE", (None,), "applied"),
        ("a", 7, "REACTIVATE", None, "already_open"),
        ("a", 8, "DEACTIVATE", None, "applied"),
        ("a", 9, "UPDATE", ("Closed",), "not_open"),
        ("a", 10, "DELETE", None, "unknown_operation"),
        ("a", 11, "REACTIVATE", None, "applied"),
        ("b", 1, "REACTIVATE", None, "no_history"),
        ("b", 2, "UPDATE", ("Unborn",), "no_history"),
        ("b", 3, "CREATE", ("New",), "applied"),
        ("b", 4, "DEACTIVATE", None, "applied"),
        ("b", 5, "DEACTIVATE", None, "not_open"),
    ]
    changes_df = spark.createDataFrame(
        [
            (key, march(day), operation, title)
            for key, day, operation, title, _ in cases
        ],
        "id string, effective_date date, operation string, title struct<value: string>",
    )

    ledger_df = history.validate_changes(existing_df, changes_df, ["id"], ["title"])
    outcomes_df = ledger_df.filter("is_change").select(
        "id", F.day("effective_date"), "outcome"
    )
    assert as_multiset(outcomes_df) == as_multiset(
        (key, day, outcome) for key, day, _, _, outcome in cases
    )
    assert sorted(
        history.build_scd2_versions(ledger_df, ["id"], ["title"]).collect(),
        key=lambda row: (row[0], row[2]),
    ) == [
        ("a", "Clerk", march(2), march(3), False),
        ("a", "Clerk", march(4), march(5), False),
        ("a", None, march(6), march(8), False),
        ("a", None, march(11), OPEN_END_DATE, True),
        ("b", "New", march(3), march(4), False),
    ]


def test_all_data_quality_checks_run_and_report_violation_counts(spark):
    versions_df = spark.createDataFrame(
        [
            ("touching", "x", march(1), march(5), False),
            ("touching", "x", march(5), OPEN_END_DATE, True),
            ("sound", None, march(1), march(4), False),
            ("sound", None, march(5), OPEN_END_DATE, True),
            ("reversed", "y", march(9), march(1), False),
            ("undated", "z", None, OPEN_END_DATE, True),
        ],
        VERSIONS_SCHEMA,
    )
    checks = {
        "unique": quality.find_duplicate_values(versions_df, "title"),
        "pair": quality.find_duplicate_combinations(versions_df, "id", "title"),
        "not_null": quality.find_null_rows(versions_df, "title"),
        "order": quality.find_rule_violations(
            versions_df, F.col("effective_start_date") <= F.col("effective_end_date")
        ),
        "listed": quality.find_orphan_keys(
            versions_df,
            "title",
            spark.createDataFrame([("x",), (None,)], "title string"),
        ),
        "overlap": quality.find_overlapping_versions(versions_df, "id"),
        "filled": quality.check_not_empty(versions_df),
    }
    with pytest.raises(quality.DataQualityError) as exc_info:
        quality.assert_tests_pass(checks)
    assert exc_info.value.failures == {
        "unique": 1,
        "pair": 2,
        "not_null": 2,
        "order": 1,
        "listed": 2,
        "overlap": 1,
    }
