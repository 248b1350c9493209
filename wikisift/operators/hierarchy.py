"""Distances and ancestors in a graph of ``(child, parent)`` edges that may have cycles."""

import math
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.operators.chains import resolve_chains
from wikisift.operators.iteration import joined_often
from wikisift.operators.skew import HotKeys, find_hot_keys, skew_join
from wikisift.sources.scratch import discard, materialize, materialize_with_metrics
from wikisift.sources.tables import create_literal_df

# Levels searched in one Spark query; they share one shuffle of the edges.
_LEVELS_PER_PASS = 8
_PASSES_BEFORE_SHORTCUTS = 4
_SHORTCUTS_PER_EDGE = 16


def depths_from_root(edges: DataFrame, root: str) -> DataFrame:
    """Return ``(node, depth)``, the shortest distance to ``root``, for every node that reaches it.

    Uses breadth-first search. If the graph is deep, weighted shortcut edges are added to the
    unvisited part so that long chains do not cost one iteration per edge.
    ``edges`` should be materialized and deduplicated.
    """
    root_df = create_literal_df(edges.sparkSession, [[root]], "node string")
    nodes = edges.select("child").union(root_df).distinct()
    # A zero-length self-loop carries each node's depth into the next level.
    search_edges = edges.selectExpr("parent AS node", "child", "1L AS length").union(
        nodes.selectExpr("child AS node", "child", "0L AS length")
    )
    visited = root_df.selectExpr("node", "0L AS depth")
    visited, converged = _breadth_first_search(
        search_edges, visited, range(_PASSES_BEFORE_SHORTCUTS)
    )
    if not converged:
        visited, _ = _breadth_first_search(
            search_edges.union(_build_shortcut_edges(edges, visited)), visited, count()
        )
    return visited


def _breadth_first_search(
    edges: DataFrame, visited: DataFrame, passes: Iterable[int]
) -> tuple[DataFrame, bool]:
    """Search from ``visited`` and return the depths and whether they converged within ``passes``."""
    with joined_often(edges, F.expr("octet_length(node || child) + 8")) as edges:
        hot_keys = find_hot_keys(edges, "node")
        visited = visited.withColumn("improved", F.lit(True))
        for _ in passes:
            previous = visited
            for _ in range(_LEVELS_PER_PASS):
                visited = _expand_frontier(edges, visited, hot_keys)
            visited, metrics = materialize_with_metrics(
                visited, improved=F.count_if("improved")
            )
            discard(previous)
            if not metrics["improved"]:
                break
    return visited.drop("improved"), not metrics["improved"]


def _expand_frontier(
    edges: DataFrame, visited: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    candidates = skew_join(edges, visited, "node", "inner", hot_keys).filter(
        "improved OR length = 0"
    )
    return candidates.groupBy(F.col("child").alias("node")).agg(
        F.expr("min(depth + length) AS depth"),
        F.expr(
            "NOT min(depth + length) <=> min(depth) FILTER (WHERE length = 0) AS improved"
        ),
    )


def _build_shortcut_edges(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Build weighted edges that skip whole single-parent chains, and a few dozen hops elsewhere."""
    remaining_edges = materialize(
        skew_join(edges, visited.selectExpr("node AS child"), "child", "left_anti")
    )
    parents = remaining_edges.groupBy(F.col("child").alias("node")).agg(
        F.min("parent").alias("target"), F.count("*").alias("parents")
    )
    chains = resolve_chains(materialize(parents.filter("parents = 1").drop("parents")))
    near_ancestors, _ = ancestors(remaining_edges, _SHORTCUTS_PER_EDGE)
    return (
        near_ancestors.union(chains)
        .filter("distance > 1")
        .select("ancestor", "node", "distance")
    )


def ancestors(
    edges: DataFrame, max_pairs_per_edge: float = math.inf
) -> tuple[DataFrame, bool]:
    """Return the transitive closure as ``(node, ancestor, distance)`` and whether it is complete.

    A node in a cycle is its own ancestor. Each pass doubles the distance covered and extends only
    the frontier: the pairs at exactly the distance covered so far. The search stops early once it
    exceeds ``max_pairs_per_edge`` pairs per input edge. ``edges`` must be distinct.
    """
    pairs = edges.selectExpr("child AS node", "parent AS ancestor", "1L AS distance")
    pairs, input_metrics = materialize_with_metrics(pairs, edges=F.count("*"))
    max_distance = 1
    while True:
        frontier = pairs.filter(F.col("distance") == max_distance).selectExpr(
            "node", "ancestor AS via"
        )
        extended = skew_join(
            frontier, pairs.withColumnRenamed("node", "via"), "via", "inner"
        ).select("node", "ancestor", F.col("distance") + max_distance)
        shortest = (
            pairs.union(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
        frontier_size = F.count_if(F.col("distance") == max_distance)
        next_pairs, metrics = materialize_with_metrics(
            shortest, pairs=F.count("*"), at_rim=frontier_size
        )
        discard(pairs)
        pairs = next_pairs
        if (
            not metrics["at_rim"]
            or metrics["pairs"] > max_pairs_per_edge * input_metrics["edges"]
        ):
            return pairs, not metrics["at_rim"]


def ancestor_bitmaps(edges: DataFrame) -> DataFrame:
    """Return all ancestors of integer nodes as ``(node, word, bits)`` bitmaps, up to 64 per row.

    Bit ``b`` of word ``w`` represents node ``64 w + b``. Uses the same doubling as ``ancestors``:
    ``rim`` holds the frontier, at exactly the distance covered so far, and ``inner`` closer ancestors.
    """
    parent_bitmaps = edges.selectExpr(
        "child AS node", "parent DIV 64 AS word", "shiftleft(1L, parent % 64) AS rim"
    )
    candidates = parent_bitmaps.withColumn("inner", F.lit(0).cast("bigint"))
    bitmaps = None
    while True:
        merged = candidates.groupBy("node", "word").agg(
            F.expr("bit_or(rim) & ~bit_or(inner) AS rim"),
            F.expr("bit_or(inner) AS inner"),
        )
        next_bitmaps, metrics = materialize_with_metrics(
            merged, at_rim=F.count_if(F.col("rim") != 0)
        )
        if bitmaps is not None:
            discard(bitmaps)
        bitmaps = next_bitmaps
        if not metrics["at_rim"]:
            return bitmaps.selectExpr("node", "word", "inner AS bits")
        frontier = bitmaps.filter("rim != 0").select(
            "node", explode_bitmap("rim").alias("via")
        )
        extended = skew_join(
            frontier, bitmaps.withColumnRenamed("node", "via"), "via", "inner"
        ).drop("via")
        candidates = bitmaps.selectExpr(
            "node", "word", "0L AS rim", "inner | rim AS inner"
        ).unionByName(extended)


def explode_bitmap(bits_col: str) -> Column:
    """Explode the set bits of ``bits_col`` into node IDs, using the ``word`` column for the offset."""
    return F.expr(
        f"explode(filter(sequence(64 * word, 64 * word + 63), n -> getbit({bits_col}, n % 64) = 1))"
    )
