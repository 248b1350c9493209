"""Resolve pointer chains to their final targets using pointer jumping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.skew import find_hot_keys, is_small, skew_join
from wikisift.sources.scratch import materialize_with_metrics

# Joining a small table is far cheaper than materializing a pass, so do several jumps per pass.
_SMALL_INPUT_JUMPS = 7


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one row per node, to ``(node, end, hops)``.

    A chain ends at the first target that is not itself a node. Nodes that lead into a cycle are
    dropped. Every pass at least doubles the distance covered, so a chain of length n takes about
    log2(n) passes, and resolved chains are not reprocessed. ``pointers`` should be materialized.
    """
    pending = pointers.selectExpr(
        "node", "target AS end", "1L AS hops", "false AS done"
    )
    resolved: list[DataFrame] = []
    while True:
        all_chains = reduce(DataFrame.unionByName, resolved, pending)
        jump_lookup = all_chains.toDF("end", "next_end", "next_hops", "next_done")
        hot_keys = find_hot_keys(pending, "end")
        for _ in range(_SMALL_INPUT_JUMPS if is_small(all_chains) else 1):
            pending = skew_join(pending, jump_lookup, "end", hot=hot_keys).selectExpr(
                "node",
                "coalesce(next_end, end) AS end",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_done, true) AS done",
            )
        updated, metrics = materialize_with_metrics(
            pending, all=F.count("*"), done=F.count_if("done")
        )
        resolved.append(updated.filter("done"))
        # Each pass resolves at least the shortest pending acyclic chain. If none was resolved,
        # only cycles remain.
        if metrics["done"] in (0, metrics["all"]):
            return reduce(DataFrame.unionByName, resolved).drop("done")
        pending = updated.filter("NOT done")
