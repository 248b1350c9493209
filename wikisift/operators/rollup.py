"""Hierarchical rollup that aggregates each node's descendants, counting each item once per node.

The transitive closure is computed only for the hierarchy, never for the items: items with the same
parents have the same ancestors, so they are pre-aggregated into one row. If the closure grows too
fast, the partial closure is used to collapse cycles into blocks. Long chains are collapsed too, and
block ancestors are stored as bitmaps instead of pairs. Each item then maps to a position in a
block and contributes to every node at or after that position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.operators.chains import resolve_chains
from wikisift.operators.hierarchy import (
    ancestor_bitmaps,
    ancestors,
    depths_from_root,
    explode_bitmap,
)
from wikisift.operators.skew import find_hot_keys, skew_join
from wikisift.sources.scratch import materialize

# Average number of links between chain splits. Splitting breaks cycles and bounds the size of each
# block's running-sum window.
_CHAIN_LINKS = 1024
_MIN_POSITION = -(2**62)


def rollup_totals(
    graph: DataFrame,
    items: DataFrame,
    measures: Sequence[str],
    pairs_per_edge: int = 24,
) -> DataFrame:
    """Sum ``measures`` over the items under each ``node`` and add an ``in_cycle`` flag.

    ``graph`` is a materialized table of distinct ``(child, parent)`` names; a root node has one row
    with a null parent. ``items`` has a ``parents`` array and the measure columns. The hierarchy is
    collapsed into blocks if it has more than ``pairs_per_edge`` (node, ancestor) pairs per edge.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    groups = items.groupBy(F.sort_array("parents").alias("parents")).agg(*sum_exprs)
    groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()))
    memberships = groups.select("group", F.explode("parents").alias("node"), *measures)
    nodes = graph.selectExpr("child AS node").distinct()
    edges = graph.dropna()

    closure, is_complete = ancestors(edges, pairs_per_edge)
    if not is_complete:
        return _rollup_by_block(
            edges, memberships, _assign_blocks(nodes, edges, closure), measures
        )
    reflexive_closure = closure.select("node", "ancestor").union(
        nodes.select("node", "node")
    )
    totals = (
        skew_join(memberships, reflexive_closure, "node", "inner")
        .select("group", "ancestor", *measures)
        .distinct()
        .groupBy(F.col("ancestor").alias("node"))
        .agg(*sum_exprs)
    )
    cyclic_nodes = closure.filter("node = ancestor").selectExpr(
        "node", "true AS in_cycle"
    )
    return totals.join(cyclic_nodes, "node", "left").fillna(False, "in_cycle")


def _assign_blocks(
    nodes: DataFrame, edges: DataFrame, partial_closure: DataFrame
) -> DataFrame:
    """Return ``(node, block, position)`` rows, identifying each block by one of its nodes."""
    # Assume the node on the most short paths is in the largest strongly connected component (SCC).
    hub = (
        partial_closure.selectExpr(
            "stack(2, node, 1D, 0D, ancestor, 0D, 1D) AS (node, up, down)"
        )
        .groupBy("node")
        .agg(F.expr("sum(up) * sum(down) AS paths"))
        .orderBy(F.desc("paths"), "node")
        .first()["node"]
    )
    reversed_edges = edges.selectExpr("parent AS child", "child AS parent")
    hub_scc = depths_from_root(edges, hub).join(
        depths_from_root(reversed_edges, hub), "node", "left_semi"
    )

    # Mutually reachable nodes have the same totals, so they can share a block.
    reversed_pairs = partial_closure.selectExpr("ancestor AS node", "node AS ancestor")
    mutual_pairs = partial_closure.join(
        reversed_pairs, ["node", "ancestor"], "left_semi"
    )
    cycles = materialize(
        mutual_pairs.groupBy("node").agg(F.expr("least(node, min(ancestor)) AS cycle"))
    )

    def find_degree_one_edges(endpoint: str, other_endpoint: str) -> DataFrame:
        degrees = edges.groupBy(endpoint).agg(
            F.min(other_endpoint).alias(other_endpoint), F.count("*").alias("edges")
        )
        return degrees.filter("edges = 1").select("child", "parent")

    chain_edges = find_degree_one_edges("child", "parent").intersect(
        find_degree_one_edges("parent", "child")
    )
    # The hub forms a block even if it is not in a cycle, so chains must not pass through it.
    excludes_hub = (F.col("child") != hub) & (F.col("parent") != hub)
    chain_edges = chain_edges.filter(
        excludes_hub & (F.xxhash64("child") % _CHAIN_LINKS != 0)
    )
    for endpoint in ("child", "parent"):
        chain_edges = chain_edges.join(
            cycles.toDF(endpoint, "cycle"), endpoint, "left_anti"
        ).select("child", "parent")
    return materialize(
        nodes.join(hub_scc.select("node", F.lit(hub).alias("hub")), "node", "left")
        .join(cycles, "node", "left")
        .join(
            resolve_chains(materialize(chain_edges.toDF("node", "target"))),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "coalesce(hub, cycle, end, node) AS block",
            "IF(hub IS NULL, -coalesce(hops, 0), 0) AS position",
        )
    )


def _rollup_by_block(
    edges: DataFrame, memberships: DataFrame, blocks: DataFrame, measures: Sequence[str]
) -> DataFrame:
    block_ids = materialize(
        blocks.select("block")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    blocks = materialize(
        skew_join(blocks, block_ids, "block").selectExpr(
            "node", "number AS block", "position"
        )
    )
    block_edges = edges
    for endpoint in ("child", "parent"):
        endpoint_blocks = blocks.toDF(
            endpoint, f"{endpoint}_block", f"{endpoint}_position"
        )
        block_edges = skew_join(
            block_edges,
            endpoint_blocks,
            endpoint,
            "inner",
            find_hot_keys(edges, endpoint),
        )
    # Edges leave a chain only from its top node (position 0) and enter only at its bottom node.
    block_edges = (
        block_edges.filter("child_position = 0")
        .select("child_block", "parent_block")
        .distinct()
    )
    block_ancestors = ancestor_bitmaps(
        block_edges.toDF("child", "parent")
    ).withColumnRenamed("node", "block")
    cyclic_blocks = block_ancestors.filter(
        "word = block DIV 64 AND getbit(bits, block % 64) = 1"
    )

    sum_exprs = [F.sum(name).alias(name) for name in measures]
    block_memberships = materialize(skew_join(memberships, blocks, "node", "inner"))
    group_ancestors = skew_join(
        block_memberships, block_ancestors, "block", "inner"
    ).groupBy("group", "word", *measures)
    group_ancestors = materialize(group_ancestors.agg(F.bit_or("bits").alias("bits")))
    indirect_contributions = (
        group_ancestors.groupBy("word", "bits")
        .agg(*sum_exprs)
        .select(
            explode_bitmap("bits").alias("block"),
            F.lit(_MIN_POSITION).alias("position"),
            *measures,
        )
    )
    direct_contributions = (
        block_memberships.groupBy(
            "group", "block", F.expr("block DIV 64 AS word"), *measures
        )
        .agg(F.min("position").alias("position"))
        .join(group_ancestors.drop(*measures), ["group", "word"], "left")
        .filter("bits IS NULL OR getbit(bits, block % 64) = 0")
        .select(indirect_contributions.columns)
    )
    cumulative_window = Window.partitionBy("block").orderBy("position")
    totals = (
        indirect_contributions.union(direct_contributions)
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy("block", "position")
        .agg(*sum_exprs)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .join(cyclic_blocks.selectExpr("block", "true AS in_cycle"), "block", "left")
        .fillna(False, "in_cycle")
        .dropna()
    )
    return skew_join(blocks, totals, ["block", "position"], "inner").drop(
        "block", "position"
    )
