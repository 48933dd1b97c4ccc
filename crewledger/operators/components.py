"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialise_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    Each iteration ranks the nodes randomly. Every node is relabelled with the lower-ranked of its minimum neighbour
    and that neighbour's minimum neighbour. A star contracts immediately and a path loses about half of its nodes, so
    the number of iterations is logarithmic and each runs on a smaller graph. High-degree nodes are only aggregated
    or looked up, so their edges are never collected in a single task.
    """
    mappings: list[DataFrame] = []
    remaining = materialise_as_parquet(_simplify_edges(edges))
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialise_as_parquet(_new_names(remaining, seed=len(mappings)))
        )
        remaining = materialise_as_parquet(
            _simplify_edges(
                _relabel(_relabel(remaining, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _new_names(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
        )

    min_neighbours = (
        edges.selectExpr(
            "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
        )
        .groupBy("node")
        .agg(F.min(rank_key("neighbour"))["id"].alias("neighbour"))
    )
    two_hops = lookup_join(
        min_neighbours,
        min_neighbours.toDF("neighbour", "beyond"),
        ["neighbour"],
        match_nulls=True,
    )
    return two_hops.select(
        "node",
        F.least(rank_key("neighbour"), rank_key("beyond"))["id"].alias("component"),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
