import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm.neighbours import LSHForestConfig, find_nearest_neighbours, recall
from crewledger.llm.queries import nearest_embeddings
from tests.llm.corpus import with_clashing_columns
from tests.support.results import as_multiset

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def brute_force_knn(vectors, query_ids, k):
    """Return the exact top-k ``(query_id, rank, neighbour_id, score)`` tuples, using array indices as vector ids."""
    hits = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return hits


def compute_recall(approx_hits, exact_hits):
    return len(
        {(hit[0], hit[2]) for hit in approx_hits}
        & {(hit[0], hit[2]) for hit in exact_hits}
    ) / len(exact_hits)


@pytest.mark.parametrize(
    ("shape", "shards"),
    [("even", 1), ("even", 20), ("clustered", 6), ("uneven lengths", 2)],
)
def test_search_reaches_90_percent_recall_with_exact_scores(spark, shape, shards):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((6000, 24))
    if shape == "clustered":
        vectors += 5 * rng.standard_normal((30, 24))[np.arange(6000) % 30]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (6000, 1))

    df = table(spark, enumerate(vectors))
    hits = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 20, LSHForestConfig(shard_rows=6000 // shards)
    ).collect()
    assert compute_recall(hits, brute_force_knn(vectors, range(0, 6000, 50), 20)) >= 0.9
    assert [hit.score for hit in hits] == pytest.approx(
        [vectors[hit.query_id] @ vectors[hit.vec_id] for hit in hits]
    )


def test_zero_miss_chance_gives_exact_results_with_ties_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(1).choice([-2.0, -1, 1, 3], (300, 4))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors))
    exact_df = find_nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        7,
        LSHForestConfig(miss_chance=0, shard_rows=100, block_rows=8),
    )
    assert as_multiset(exact_df) == as_multiset(
        brute_force_knn(vectors, range(0, 300, 10), 7)
    )
    assert recall(exact_df.filter("rank <= 5"), exact_df) == pytest.approx(5 / 7)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (1, [1.0, 0]),
        (2, [-1.0, 0]),
        (3, [2.0, 5]),
        (3, [2.0, 5]),
        (3, [1.0, 9]),
        (4, [1.0, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    df = table(spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1])])
    df = with_clashing_columns(df, "score", "shard", "rank")
    assert as_multiset(find_nearest_neighbours(df, df, 20)) == as_multiset(
        [
            (1, 1, 3, 2.0),
            (1, 2, 2, -1.0),
            (2, 1, 1, -1.0),
            (2, 2, 3, -2.0),
            (3, 1, 1, 2.0),
            (3, 2, 2, -2.0),
        ]
    )
    assert (
        find_nearest_neighbours(table(spark, []), df, 20).collect()
        == find_nearest_neighbours(df, table(spark, []), 20).collect()
        == []
    )


def test_job_meets_recall_target_on_sample_data(spark, samples):
    embeddings = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    approx_hits = nearest_embeddings(spark, str(samples / "sf0.1")).collect()
    exact_hits = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert as_multiset(hit[:2] for hit in approx_hits) == as_multiset(
        hit[:2] for hit in exact_hits
    )
    assert compute_recall(approx_hits, exact_hits) >= 0.9
