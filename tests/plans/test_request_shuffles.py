"""Tests that staffing request processing avoids unnecessary shuffles and shuffles only the data it needs."""

import re

from pyspark.sql import functions as F
from crewledger.operators.rows import delivered_once
from crewledger.operators.skew import TASK_ROWS_SETTING, HotKeys
from crewledger.sources.warehouse import Table, Warehouse
from tests.support.results import as_multiset, values


def test_task_count_scales_with_rows_and_each_task_writes_one_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "60")
    warehouse = Warehouse(session, str(tmp_path))
    table = Table("silver", "notes", ("key",), bucketed=True)
    df = session.range(600).selectExpr("string(nullif(id % 400, 0)) AS key")
    deduplicated_df = warehouse.per_key(
        table, df, HotKeys(["key"], size=600), delivered_once
    )
    stored_df = warehouse.append(table, deduplicated_df, colocated=True)
    assert as_multiset(stored_df) == as_multiset(df.distinct())
    assert (
        len(stored_df.inputFiles())
        == deduplicated_df.select(F.spark_partition_id()).distinct().count()
        >= 600 / 60
    )
