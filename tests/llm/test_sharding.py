import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewledger.llm import sharding
from crewledger.llm.queries import document_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert as_multiset((row.shard, row.slot) for row in rows) == as_multiset(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(5)
    shard_counts = [1, 2, 8, 9, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    actual_df = spark.createDataFrame([(key,) for key in keys], "key bigint").select(
        "key",
        *(sharding.jump_hash(F.col("key"), num_shards) for num_shards in shard_counts),
    )
    assert as_multiset(actual_df) == as_multiset(
        (key, *(reference_jump_hash(key, num_shards) for num_shards in shard_counts))
        for key in keys
    )
    with pytest.raises(ValueError, match="shards"):
        sharding.jump_hash(F.col("key"), 0)


def test_adding_shards_moves_a_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = sharding.find_moved_rows(
        spark.range(20_000).toDF("doc_id"), 16, 20
    ).collect()
    assert {row.grown_shard for row in moved_rows} == {16, 17, 18, 19}
    assert len(moved_rows) == pytest.approx(20_000 * 4 / 20, rel=0.05)


def test_edge_case_and_duplicate_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000), *"x" * 200]),
        (3, "one"),
        (None, "a"),
        (None, None),
    ]
    sharded_df = sharding.assign_shards(
        with_clashing_columns(make_docs_df(spark, rows), "row", "order", "slot"), 4
    )
    assert as_multiset(
        sharded_df.select("doc_id", "text", "row", "order")
    ) == as_multiset((*row, "theirs", "theirs") for row in rows)
    assert_contiguous_slots(sharded_df.collect())

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "29")
    rerun_df = sharding.assign_shards(make_docs_df(other_session, rows[::-1], 5), 4)
    assert as_multiset(rerun_df.select("doc_id", "shard", "slot")) == as_multiset(
        sharded_df.select("doc_id", "shard", "slot")
    )
    assert sharding.assign_shards(make_docs_df(spark, []), 4).collect() == []


def test_hot_key_is_split_across_tasks_without_changing_slots(spark, splitting_spark):
    rows = [
        *((doc_id, "text") for doc_id in range(300)),
        *[(None, "no id")] * 900,
        *[(7, "text")] * 300,
    ]
    split_rows = (
        sharding.assign_shards(make_docs_df(splitting_spark, rows), 4)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    unsplit_df = sharding.assign_shards(make_docs_df(spark, rows), 4)
    assert as_multiset(row[:-1] for row in split_rows) == as_multiset(unsplit_df)
    assert_contiguous_slots(split_rows)
    assert (
        max(Counter(row.task for row in split_rows if row.doc_id is None).values())
        < 600
    )


def test_rows_with_same_key_are_written_to_same_shard(spark, tmp_path):
    sharding.write_shards(
        make_docs_df(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(60)]),
        50,
        f"{tmp_path}/s",
        key="text",
    )
    written_df = spark.read.parquet(f"{tmp_path}/s")
    assert sorted(
        row["count"] for row in written_df.groupBy("shard", "text").count().collect()
    ) == [30, 30]
    assert_contiguous_slots(written_df.collect())


def test_job_lists_every_sample_document_with_size_and_checksum(spark, samples):
    assignments = document_shards(spark, str(samples / "sf0.01")).collect()
    encoded_texts = {
        doc_id: text.encode()
        for doc_id, text in sample_texts(samples, "sf0.01").items()
    }
    assert as_multiset(row[:4] for row in assignments) == as_multiset(
        (doc_id, len(t) + 1, zlib.crc32(t), "key")
        for doc_id, t in encoded_texts.items()
    )
    assert {row.shard for row in assignments} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in assignments)
    assert_contiguous_slots(assignments)
