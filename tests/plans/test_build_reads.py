"""Tests that a build scans a table only for steps that need its rows."""

from contextlib import redirect_stdout
from datetime import date
from io import StringIO

from crewledger.operators.quality import check_not_empty
from crewledger.operators.rows import stack
from crewledger.sources.warehouse import Table


def explain_plan(df):
    with redirect_stdout(StringIO()) as plan:
        df.select("*").explain("formatted")
    return plan.getvalue()


def test_check_not_empty_short_circuits_on_first_row(spark):
    df = spark.range(100_000, numPartitions=1)
    assert check_not_empty(df.filter("assert_true(id < 50000) IS NULL")).collect() == []
    assert check_not_empty(df.selectExpr("NULL AS id")).collect() == []
    assert check_not_empty(df.filter("id < 0")).collect() == [(0,)]
