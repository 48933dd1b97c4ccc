"""Traversal of parent-child hierarchies that can be arbitrarily deep and may contain cycles.

``links`` has one row per ``node``, whose ``parent`` is another node or null. Traversal uses pointer doubling, so a
chain of length n takes about log2(n) iterations, and the (ancestor, descendant) pairs are never materialised.
Only non-leaf nodes take part in the iterations, and an organisation has relatively few of those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.skew import HotKeys
from crewledger.sources.scratch import materialise_as_parquet


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's ``status`` (rooted, in_loop or below_loop) and, if rooted, its root ``top`` and ``depth``."""
    links = materialise_as_parquet(links)
    parents = _traverse_by_doubling(links)
    rooted = parents.filter(F.isnull("beyond")).select(
        F.col("node").alias("parent"), "top", "depth"
    )
    joined = lookup_join(
        lookup_join(links, rooted, ["parent"]),
        parents.filter("in_loop").select("node", "in_loop"),
        ["node"],
    )
    is_root = F.isnull("parent")
    return joined.select(
        "node",
        "parent",
        F.when(is_root | F.isnotnull("top"), "rooted")
        .when(F.col("in_loop"), "in_loop")
        .otherwise("below_loop")
        .alias("status"),
        F.when(is_root, F.col("node")).otherwise(F.col("top")).alias("top"),
        F.when(is_root, 0).otherwise(F.col("depth") + 1).alias("depth"),
    )


def measure_subtrees(links: DataFrame) -> DataFrame:
    """Return each non-leaf node with its ``children`` and ``descendants`` counts and subtree height (``levels``).

    A node is never its own descendant, and each node in a cycle is counted once.
    """
    parents = _traverse_by_doubling(materialise_as_parquet(links))
    output_cols = ["node", "children", "descendants", "levels"]
    return (
        parents.filter(~F.col("in_loop"))
        .select(*output_cols)
        .unionByName(_measure_loops(parents).select(*output_cols))
        .filter(F.col("descendants") > 0)
    )


def _traverse_by_doubling(links: DataFrame) -> DataFrame:
    """Run pointer doubling over the non-leaf nodes, both upwards and downwards, until convergence.

    Upwards, each node tracks the furthest ancestor visited (``top``, ``depth`` hops away), the next one (``beyond``),
    and the minimum id visited (``lowest``), which identifies a cycle. Downwards, it tracks ``descendants`` and
    ``levels``. The set of nodes referenced by ``beyond`` shrinks until only the cycles remain.
    """
    child_counts = links.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    zero = F.lit(0).cast("bigint")
    state = links.join(child_counts, "node").withColumns(
        {
            "beyond": F.col("parent"),
            "top": F.col("node"),
            "depth": zero,
            "lowest": F.col("node"),
            "to_lowest": zero,
            "descendants": F.col("children"),
            "levels": zero + 1,
            "in_loop": F.lit(True),
        }
    )
    stride = 1
    while True:
        state = materialise_as_parquet(_doubling_step(state, stride))
        if state.filter("has_news").isEmpty():
            return state
        stride *= 2


def _doubling_step(state: DataFrame, stride: int) -> DataFrame:
    """Merge each node's state with that of its ancestor and descendants ``stride`` hops away."""
    ancestor_state = state.selectExpr(
        "node AS beyond", "struct(beyond, top, depth, lowest, to_lowest) AS above"
    )
    descendant_state = state.groupBy(F.col("beyond").alias("node")).agg(
        F.expr(
            "struct(sum(descendants) AS descendants, max(levels) AS levels) AS below"
        )
    )
    may_be_in_cycle = "below IS NOT NULL AND above.beyond IS NOT NULL"
    reaches_root = "beyond IS NOT NULL AND above.beyond IS NULL"
    return lookup_join(
        lookup_join(state, ancestor_state, ["beyond"]), descendant_state, ["node"]
    ).selectExpr(
        "node",
        "parent",
        "children",
        "above.beyond",
        "coalesce(above.top, top) AS top",
        f"coalesce(above.depth + {stride}, depth) AS depth",
        "least(above.lowest, lowest) AS lowest",
        f"if(above.lowest < lowest, above.to_lowest + {stride}, to_lowest) AS to_lowest",
        "descendants + coalesce(below.descendants, 0) AS descendants",
        f"greatest(levels, below.levels + {stride}) AS levels",
        f"{may_be_in_cycle} AS in_loop",
        f"{reaches_root} OR if({may_be_in_cycle}, above.lowest < lowest, in_loop) AS has_news",
    )


def _measure_loops(parents: DataFrame) -> DataFrame:
    """Compute subtree metrics for cycle nodes, whose descendants are the rest of the cycle and all its branches.

    The furthest descendant is found with a running maximum along the cycle. Members closer than the current node to
    the cycle's minimum id wrap around to reach it, so the cycle length is added to their distance.
    """
    branches = (
        parents.filter(~F.col("in_loop"))
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum("descendants").alias("in_branches"),
            F.max("levels").alias("branch_levels"),
        )
    )
    branch_height = F.coalesce(
        F.col("branch_levels") + 1, (F.col("children") > 1).cast("bigint")
    )
    members = lookup_join(parents.filter("in_loop"), branches, ["node"]).select(
        "node",
        "lowest",
        "to_lowest",
        (F.col("children") - (F.col("parent") == F.col("node")).cast("bigint")).alias(
            "children"
        ),
        (F.col("children") + F.coalesce("in_branches", F.lit(0))).alias("weight"),
        (branch_height + F.col("to_lowest")).alias("reach"),
    )
    ordered = OrderedGroups.of(
        members,
        ["lowest"],
        ["to_lowest"],
        HotKeys.of(parents.filter("in_loop"), ["lowest"]),
    )
    cycle_stats = ordered.rows.groupBy("lowest").agg(
        F.count("*").alias("lap"),
        (F.sum("weight") - 1).alias("descendants"),
        F.max("reach").alias("longest_reach"),
    )
    max_distance = F.greatest("longest_reach", F.col("nearer_reach") + F.col("lap"))
    return lookup_join(
        ordered.earlier_max("nearer_reach", "reach").rows, cycle_stats, ["lowest"]
    ).withColumn("levels", max_distance - F.col("to_lowest"))
