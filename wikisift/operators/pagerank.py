"""PageRank with a guaranteed relative error bound for every node.

With uniform restarts, PageRank is proportional to the solution of ``y = 1 + d A y``, where A
distributes each node's value over its outgoing edges. Dangling nodes then need no special handling.
If an estimate's residual is between lo and hi at every node, the estimate is between 1 - hi and
1 - lo times the solution at every node, which gives an exact stopping criterion.

The slowest-converging part of the series is rank mass trapped in closed cycles, which decays by
exactly d per step. Its remainder is a geometric series and is added in closed form (Haveliwala
et al., "Computing PageRank using power extrapolation", 2003).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.iteration import joined_often
from wikisift.operators.skew import HotKeys, find_hot_keys, skew_join
from wikisift.sources.scratch import discard, materialize_with_metrics

# Steps per Spark query; they share one shuffle of the edges. Six covers cycle lengths 1, 2, 3 and 6.
_STEPS_PER_PASS = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(node, score)`` with scores summing to 1, each within relative error ``tolerance``.

    ``edges`` holds distinct ``(source, target)`` pairs of ``nodes`` and should be materialized.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    hot_keys = find_hot_keys(edges, "source")
    edge_weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    # A self-loop with a null share carries each node's running totals into the next step.
    transitions = (
        skew_join(edges, edge_weights, "source", "inner", hot_keys)
        .selectExpr("source AS node", "target", "share")
        .union(
            nodes.selectExpr("node", "node AS target", "CAST(NULL AS double) AS share")
        )
    )
    with joined_often(transitions, row_bytes=F.lit(24)) as transitions:
        return _iterate_until_converged(
            nodes, transitions, hot_keys, damping, tolerance
        )


def _iterate_until_converged(
    nodes: DataFrame,
    transitions: DataFrame,
    hot_keys: HotKeys,
    damping: float,
    tolerance: float,
) -> DataFrame:
    decay = damping**_STEPS_PER_PASS
    estimate = F.col("settled") + F.col("gained") / (1 - decay)
    residual = (F.col("moving") - decay * F.col("started")) / (1 - decay)
    state = nodes.selectExpr("node", "1D AS moving", "0D AS settled", "0D AS gained")
    while True:
        previous_state = state
        state = state.selectExpr(
            "node",
            "moving",
            "moving AS started",
            "settled + gained AS settled",
            "0D AS gained",
        )
        for _ in range(_STEPS_PER_PASS):
            state = _propagate_scores(transitions, state, hot_keys)
        state, metrics = materialize_with_metrics(
            state, lo=F.min(residual), hi=F.max(residual), total=F.sum(estimate)
        )
        discard(previous_state)
        lo = metrics["lo"] or 0.0
        hi = metrics["hi"] or 0.0
        total = metrics["total"] or 1.0
        if hi - lo <= tolerance * (1 - hi):
            return state.select("node", (estimate / total).alias("score"))


def _propagate_scores(
    transitions: DataFrame, state: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    contributions = skew_join(transitions, state, "node", "inner", hot_keys)
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.expr("coalesce(sum(share * moving), 0) AS moving"),
        F.expr("sum(started) FILTER (WHERE share IS NULL) AS started"),
        F.expr("sum(settled) FILTER (WHERE share IS NULL) AS settled"),
        F.expr("sum(gained + moving) FILTER (WHERE share IS NULL) AS gained"),
    )
