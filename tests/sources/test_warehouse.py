from pathlib import Path
from unittest.mock import Mock

import pytest

from crewledger.sources import scratch
from crewledger.sources.warehouse import Table, Warehouse
from tests.support.results import as_multiset

NOTES = Table("silver", "notes", ("key",), bucketed=True)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, note int"
    ).coalesce(1)


def test_read_raises_on_missing_table(warehouse):
    assert not warehouse.exists(NOTES)
    with pytest.raises(LookupError, match="silver.notes"):
        warehouse.read(NOTES)


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse, notes):
    warehouse.replace(NOTES, notes(("a", 1)))
    snapshot_df = warehouse.read(NOTES)
    warehouse.replace(NOTES, snapshot_df.selectExpr("key", "note + 1 AS note"))
    assert (snapshot_df.collect(), warehouse.read(NOTES).collect()) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_or_audit_leaves_table_unchanged(warehouse, notes):
    warehouse.replace(NOTES, notes(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            NOTES, notes(("b", 1), ("c", 0)).selectExpr("key", "int(1 / note) AS note")
        )
    with pytest.raises(ValueError):
        warehouse.upsert(NOTES, notes(("a", 2)), audit=Mock(side_effect=ValueError))
    assert warehouse.read(NOTES).collect() == [("a", 1)]


def test_appends_are_idempotent(warehouse, notes):
    for note in (1, 2):
        assert warehouse.append(
            NOTES, notes(("a", note)), once="batch-1"
        ).collect() == [("a", 1)]
        warehouse.append_new(NOTES, notes(("a", 9), (None, note)))
    assert as_multiset(warehouse.read(NOTES)) == as_multiset([("a", 1), (None, 1)])


def test_upsert_replaces_all_rows_for_matching_keys_and_can_delete_keys(
    warehouse, notes
):
    warehouse.upsert(NOTES, notes(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    warehouse.upsert(
        NOTES, notes(("a", 3), (None, 2), ("d", 1)), replacing=notes(("a", 0), ("b", 0))
    )
    assert as_multiset(warehouse.read(NOTES)) == as_multiset(
        [("a", 3), ("c", 1), ("d", 1), (None, 2)]
    )
    assert warehouse.append_new(NOTES, notes(("b", 4), ("c", 4))).collect() == [
        ("b", 4)
    ]
    assert ("b", 4) in as_multiset(warehouse.read(NOTES))


def test_single_key_lookup_and_upsert_touch_only_one_bucket(warehouse, notes):
    warehouse.replace(NOTES, notes(*((str(key), 1) for key in range(30))))
    original_files = set(warehouse.read(NOTES).inputFiles())
    (bucket_file,) = warehouse.rows_of(NOTES, notes(("7", 0))).inputFiles()
    warehouse.upsert(NOTES, notes(("7", 2)))

    updated_df = warehouse.read(NOTES)
    assert len(original_files) == 3 and original_files - set(
        updated_df.inputFiles()
    ) == {bucket_file}
    assert as_multiset(updated_df) == as_multiset(
        (str(key), 1 + (key == 7)) for key in range(30)
    )


def test_empty_partitioned_table_preserves_schema(spark, warehouse, notes):
    partitioned_table = Table("archive", "notes", partitioned_by=("note",))
    warehouse.append(partitioned_table, notes())
    assert Warehouse(spark, warehouse.root).read(partitioned_table).dtypes == [
        ("key", "string"),
        ("note", "int"),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialise_as_parquet(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Warehouse.scratch(spark).root


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_dir(cluster_session)
