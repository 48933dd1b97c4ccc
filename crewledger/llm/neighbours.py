"""Approximate nearest neighbour search by inner product, using LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to bit strings using random hyperplanes and stores the hashes in a sorted array. A query
descends to the longest prefix it shares with any vector, then ascends all trees in lockstep, scoring each candidate
exactly. It stops once any vector as good as its k-th best would have been visited with high probability
(Aumüller et al., 2019), so the clustering of the data affects the search cost but not recall.

Vectors are partitioned into shards of bounded size, each with its own forest, and queries run against them in blocks.
With more shards, each is expected to hold fewer of a query's neighbours, so its search can stop earlier.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from crewledger.llm.batches import counts_to_offsets, add_package_to_worker_path
from crewledger.operators.ordered import top_n_per_group

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HASH_BITS = 32


@dataclass(frozen=True)
class LSHForestConfig:
    """Index settings. ``miss_chance`` bounds the probability of missing a true neighbour; 0 gives an exact search."""

    trees: int = 128
    miss_chance: float = 0.08
    shard_rows: int = 32_768
    block_rows: int = 32_768
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the top ``k`` vectors found per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact inner product in
    double precision, with ties broken by the smaller id. A query never matches its own id, and matches all other
    vectors of the same dimension if there are at most ``k``. Null ids are skipped, as are vectors that are null, empty,
    all zero or have non-finite values. For duplicate ids, the greatest vector is used. Empty input returns no rows.
    """
    num_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(math.ceil(queries.count() / config.block_rows), cores_per_shard, 1)
    # Split the miss probability between its two causes: a shard with more neighbours than expected, and an LSH miss.
    max_rank = _max_rank_per_shard(k, num_shards, config.miss_chance / 8)
    shard_config = replace(config, miss_chance=config.miss_chance * 7 / 8)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _HITS_SCHEMA.empty_table()
        return _ShardIndex(*_to_sorted_arrays(shard), shard_config).search(
            *_to_sorted_arrays(block), k, max_rank
        )

    add_package_to_worker_path(vectors.sparkSession)
    hits = (
        _partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(
            _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    ranked = top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], k, place="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if the ground truth is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    hit_rate = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _max_rank_per_shard(k: int, num_shards: int, miss_prob: float) -> int:
    """Return the within-shard rank that a top-``k`` neighbour exceeds with probability at most ``miss_prob``."""
    if num_shards == 1 or not miss_prob:
        return k
    tail_prob = 1.0
    for num_better in range(k):
        log_comb = math.log(math.comb(k - 1, num_better))
        tail_prob -= math.exp(
            log_comb
            - num_better * math.log(num_shards)
            + (k - 1 - num_better) * math.log1p(-1 / num_shards)
        )
        if tail_prob <= miss_prob:
            return num_better + 1
    return k


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition the valid rows and replicate them for every partition on the other side of the cogroup."""
    typed_df = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & _is_valid_vector(F.col("embedding"))
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .select(
            "*",
            F.size("embedding").alias("length"),
            F.pmod(F.xxhash64("vec_id"), num_partitions)
            .cast("int")
            .alias(partition_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )
        .groupBy("length", "shard", "block")
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so this comparison also rejects NaN.
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and their vectors as NumPy arrays, sorted by ascending id."""
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


class _ShardIndex:
    """LSH forest for one shard. Each key is a hash prefixed with its tree index, so one array holds all trees."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LSHForestConfig):
        self._ids, self._vectors = ids, vectors
        self._longest = np.linalg.norm(vectors, axis=1).max()
        self._planes = np.random.default_rng(config.seed).standard_normal(
            (config.trees, vectors.shape[1], _HASH_BITS)
        )
        # Per-tree collision probability required to keep the probability of missing in all trees within miss_chance.
        self._needed = 1 - config.miss_chance ** (1 / config.trees)
        keys = self._keys(vectors)
        self._rows = np.argsort(keys, axis=1).astype(np.int32).ravel()
        keys.sort(axis=1)
        self._sorted = keys.ravel()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, max_rank: int
    ) -> pa.Table:
        """Return the top ``k`` candidates per query. The recall guarantee covers only the top ``max_rank``."""
        results = [
            self._best(*query, k, max_rank)
            for query in zip(query_ids, queries, self._keys(queries).T)
        ]
        rows, scores = map(np.concatenate, zip(*results))
        return pa.table(
            [
                np.repeat(query_ids, [len(hit_rows) for hit_rows, _ in results]),
                self._ids[rows],
                scores,
            ],
            schema=_HITS_SCHEMA,
        )

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        keys = np.empty((len(self._planes), len(vectors)), np.int64)
        for tree, planes in enumerate(self._planes):
            keys[tree] = np.packbits(vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            keys[tree] += tree << _HASH_BITS
        return keys

    def _best(
        self, query_id: int, query: np.ndarray, keys: np.ndarray, k: int, max_rank: int
    ) -> tuple[np.ndarray, ...]:
        low = high = np.searchsorted(self._sorted, keys)
        adjacent_keys = self._sorted.take([low - 1, low], mode="clip")
        depth = max(_HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length(), 0)

        unvisited = self._ids != query_id
        rows, scores = np.empty(0, np.int64), np.empty(0)
        while True:
            step = 1 << _HASH_BITS - depth
            next_low, next_high = np.searchsorted(
                self._sorted, [keys & -step, (keys & -step) + step]
            )
            candidates = np.flatnonzero(
                self._within(
                    np.append(next_low, high), np.append(low, next_high), depth
                )
                & unvisited
            )
            unvisited[candidates] = False
            low, high = next_low, next_high

            # Unlike a matrix product, einsum sums every row the same way, so equal vectors get identical scores.
            rows = np.append(rows, candidates)
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self._vectors.take(candidates, axis=0), query),
            )
            rows, scores = _top_k(rows, scores, k)
            stop_depth = (
                self._safe_depth(scores[max_rank - 1] / np.linalg.norm(query))
                if len(rows) == k
                else 0
            )
            if depth <= stop_depth:
                return rows, scores
            depth -= max((depth - stop_depth) // 3, 1)

    def _within(self, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the vectors in the given ranges of sorted keys. Depth 0 selects all vectors."""
        mask = np.full(len(self._ids), depth == 0)
        if depth:
            offsets = counts_to_offsets(ends - starts)
            mask[
                self._rows[
                    np.repeat(starts - offsets[:-1], ends - starts)
                    + np.arange(offsets[-1])
                ]
            ] = True
        return mask

    def _safe_depth(self, projection: float) -> int:
        """Return the maximum depth at which vectors with at least this query projection meet the recall target."""
        cosine = projection / self._longest
        if not 0 < cosine < math.inf or self._needed == 1:
            return 0
        bit_collision_prob = 1 - math.acos(min(cosine, 1 - 1e-12)) / math.pi
        return int(math.log(self._needed) / math.log(bit_collision_prob))


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    top_indices = np.lexsort((rows, -scores))[:k]
    return rows[top_indices], scores[top_indices]
