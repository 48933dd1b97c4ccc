"""Cluster near-duplicate documents using DartMinHash signatures, LSH banding and exact verification.

Each text is represented as a set of shingles (lowercase word n-grams) weighted by frequency. Two texts are connected
by an edge if their weighted Jaccard similarity meets the threshold, and clusters are the connected components. Similar
texts are always clustered together if their signatures share a band. Buckets are neither capped nor expanded pairwise:

1. Texts with identical shingles are deduplicated to one *content* hash, regardless of the number of copies.
2. Each bucket member is compared with one pivot: the member with the most collisions across all its bands.
3. Members of buckets that still span multiple clusters go through a prefix filter (Xiao et al., 2008): similar
   texts must share one of their rarest shingles. This prunes pages that only share a footer, and outliers of large
   near-duplicate groups. The few remaining cross-cluster pairs are then verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import map_text_batches
from crewledger.llm.columns import (
    broadcast_if_small,
    min_row_key,
    filter_by_keys,
    row_key,
)
from crewledger.llm.shingles import Shingles
from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialise_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, 6 in 100,000 pairs at the threshold share no band."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def reached(self, overlap: Column, weight: Column, other_weight: Column) -> Column:
        return overlap / (weight + other_weight - overlap) >= self.threshold


def cluster_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the lowest id in its cluster), ``class_size`` and ``kept``.

    ``kept`` marks the cluster representative. A text shorter than a shingle counts as one shingle, and all texts with
    no words, including nulls, form one cluster. Long texts are not truncated. Duplicate input rows produce identical
    output rows. A null id represents a cluster only if it has no other id. Empty input returns no rows, and other
    columns are ignored. Shingles and texts are compared by 64-bit hashes.
    """
    return _build_clusters(docs, config).select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_duplicates`` cluster, with all its columns. Texts are shuffled once."""
    representative_keys = (
        _build_clusters(docs, config).filter("row = first").select("row").distinct()
    )
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("doc"))
    return (
        keyed_docs.dropDuplicates(["row"])
        .join(representative_keys, "row", "left_semi")
        .select("doc.*")
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``row`` key, its cluster representative's key (``first``) and the ``class_size``."""
    sketches = materialise_as_parquet(_compute_sketches(docs, config))
    members = _get_bucket_members(sketches)
    candidate_rows = lookup_join(
        sketches.select("content", "row"),
        members.select("content").distinct(),
        ["content"],
        "left_semi",
    )
    deduplicated_keys = (
        candidate_rows.groupBy("content").agg(F.min("row").alias("row")).select("row")
    )
    texts = filter_by_keys(
        docs.select("doc_id", "text", row_key().alias("row")), deduplicated_keys
    )
    shingles = materialise_as_parquet(
        _compute_shingle_lists(texts, config).dropDuplicates(["content"])
    )

    non_pivots = members.filter("content <> pivot")
    edges = _verify_candidate_pairs(
        non_pivots.selectExpr("content AS a", "pivot AS b"), shingles, config
    )
    clusters = materialise_as_parquet(connected_components(edges))
    cross_cluster_pairs = _find_cross_cluster_candidates(
        non_pivots, clusters, shingles, config
    )
    extra_edges = materialise_as_parquet(
        _verify_candidate_pairs(cross_cluster_pairs, shingles, config)
    )

    clustered = _with_component(
        sketches.select("row", "content"), "content", clusters, "class"
    )
    if not extra_edges.isEmpty():
        cluster_edges = _with_component(
            _with_component(extra_edges, "a", clusters, "a"), "b", clusters, "b"
        )
        clustered = _with_component(
            clustered, "class", connected_components(cluster_edges), "class"
        )
    representatives = clustered.groupBy("class").agg(
        min_row_key(F.col("row")).alias("first"), F.count("*").alias("class_size")
    )
    return lookup_join(clustered, representatives, ["class"], match_nulls=True)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``content``, ``weight`` and the bucket's ``pivot`` for buckets with multiple contents."""
    banded = sketches.select(F.explode("buckets").alias("bucket"), "content", "weight")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg((F.min("content") < F.max("content")).alias("shared"))
        .filter("shared")
    )
    members = materialise_as_parquet(
        filter_by_keys(banded, shared_buckets.select("bucket")).distinct()
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    collision_counts = (
        lookup_join(members, bucket_sizes, ["bucket"])
        .groupBy("content")
        .agg(F.sum(F.col("size") - 1).alias("mates"))
    )
    pivot = F.max_by("content", F.struct("mates", "content"))
    pivots = (
        lookup_join(members, collision_counts, ["content"])
        .groupBy("bucket")
        .agg(pivot.alias("pivot"))
    )
    return materialise_as_parquet(lookup_join(members, pivots, ["bucket"]))


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the similarity threshold. Shingles for ``b``, often a hot key, are shuffled only once."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            shingles.selectExpr(f"content AS {side}", f"shingles AS of_{side}"),
            [side],
            "inner",
        )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.filter(config.reached(overlap, F.size("of_a"), F.size("of_b"))).select(
        "a", "b"
    )


def _find_cross_cluster_candidates(
    non_pivots: DataFrame,
    clusters: DataFrame,
    shingles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find cross-cluster pairs that could still meet the threshold among the members of multi-cluster buckets."""
    mixed_members = _filter_multi_cluster_buckets(
        _with_component(non_pivots, "content", clusters, "class")
    )
    unresolved = lookup_join(
        shingles,
        broadcast_if_small(mixed_members.select("content", "class").distinct()),
        ["content"],
        "inner",
    )
    prefixes = _filter_multi_cluster_buckets(
        materialise_as_parquet(_bucket_by_rarest_shingles(unresolved, config))
    )
    best_case_weight = F.greatest("lightest", "shared")
    candidates = materialise_as_parquet(
        prefixes.filter(
            config.reached(F.col("shared"), F.col("weight"), best_case_weight)
        )
    )

    cluster_sizes = candidates.groupBy("bucket", "class").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max_by("class", F.struct("count", "class")).alias("class")
    )
    # Every cross-cluster pair has at least one member outside the bucket's largest cluster.
    minority_members = lookup_join(
        candidates, largest_clusters, ["bucket", "class"], "left_anti"
    )
    can_meet_threshold = config.reached(
        F.least("x.shared", "y.shared"), F.col("x.weight"), F.col("y.weight")
    )
    return (
        minority_members.alias("x")
        .join(
            candidates.alias("y"),
            F.expr("x.bucket = y.bucket AND x.class <> y.class") & can_meet_threshold,
        )
        .selectExpr(
            "least(x.content, y.content) AS a", "greatest(x.content, y.content) AS b"
        )
    )


def _bucket_by_rarest_shingles(
    contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each content to one ``bucket`` per shingle that could be the rarest it shares with a cross-cluster match.

    ``shared`` is an upper bound on the overlap with such a match: that shingle plus all the more frequent ones.
    """
    exploded = contents.selectExpr(
        "content", "class", "size(shingles) AS weight", "shingles"
    ).selectExpr("content", "class", "weight", "explode(shingles) AS bucket")
    shingle_stats = exploded.groupBy("bucket").agg(
        F.count("*").alias("holders"), (F.min("class") < F.max("class")).alias("mixed")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "bucket")))["bucket"]
    return (
        lookup_join(
            exploded,
            broadcast_if_small(shingle_stats.filter("mixed").drop("mixed")),
            ["bucket"],
            "inner",
        )
        .groupBy("content", "class", "weight")
        .agg(F.count("*").alias("common"), rarest_first.alias("buckets"))
        .selectExpr(
            "content",
            "class",
            "weight",
            "common",
            "posexplode(buckets) AS (place, bucket)",
        )
        .selectExpr("bucket", "content", "class", "weight", "common - place AS shared")
        .filter(config.reached(F.col("shared"), F.col("weight"), F.col("shared")))
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple clusters, adding the bucket's minimum weight as ``lightest``."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("class") < F.max("class")).alias("mixed"),
        F.min("weight").alias("lightest"),
    )
    return lookup_join(
        members, bucket_stats.filter("mixed").drop("mixed"), ["bucket"], "inner"
    )


def _with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the connected component of each row's node. An isolated node is its own component."""
    joined = lookup_join(df, components.withColumnRenamed("node", node_col), [node_col])
    return joined.withColumn(output_col, F.coalesce("component", node_col)).drop(
        "component"
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``row`` key, ``content`` hash, total ``weight`` and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingles = Shingles.of(batch["text"], config.shingle_words)
            yield {
                "row": batch["row"],
                "content": shingles.fingerprints(),
                "weight": shingles.weights(),
                "buckets": shingles.buckets(config.bands, config.band_size),
            }

    schema = "row struct<doc_id: bigint, text_key: bigint>, content bigint, weight bigint, buckets array<bigint>"
    return map_text_batches(docs, sketch_batches, schema, row_key().alias("row"))


def _compute_shingle_lists(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingles = Shingles.of(batch["text"], config.shingle_words)
            yield {
                "content": shingles.fingerprints(),
                "shingles": shingles.occurrences(),
            }

    return map_text_batches(
        docs, shingle_batches, "content bigint, shingles array<bigint>"
    )
