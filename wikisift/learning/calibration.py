"""Temperature scaling: fit a single logit scale factor that yields calibrated probabilities.

The log loss is convex in the factor (Guo et al., "On calibration of modern neural networks",
2017). A single-pass grid search over the reviews brackets the minimum, and Newton steps refine it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.sources.scratch import materialize_with_metrics
from wikisift.topics.models import TopicModel

# Scale factors for the initial grid search; the endpoints bound the result.
_SEARCH_GRID = (0.01, 0.1, 0.3, 0.6, 1.0, 2.0, 4.0, 10.0, 100.0)
_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    """The optimal ``factor`` and the mean log loss before and after scaling; None if there are no reviews."""

    reviews: int
    factor: float | None = None
    loss_before: float | None = None
    loss_after: float | None = None


class _LossPoint(NamedTuple):
    factor: float
    loss: float
    slope: float
    curvature: float


def calibrate(reviews: DataFrame, model: TopicModel) -> Calibration:
    """Fit the scale factor on all reviews with a known label and a title the model can score."""
    labels = list(model.labels)
    label_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("label")) - 1
    )
    label_counts = (
        reviews.filter(F.col("label").isin(labels))
        .groupBy("title", label_index.alias("index"))
        .count()
        .groupBy("title")
        .agg(
            F.collect_list(F.struct("index", "count")).alias("votes"),
            F.sum("count").alias("weight"),
        )
    )
    titles = (
        model.with_logits(label_counts)
        .filter("logits IS NOT NULL")
        .withColumn("best", F.array_max("logits"))
        .selectExpr(
            "weight",
            *(f"best - get(logits, {i}) AS gap{i}" for i in range(len(labels))),
            "aggregate(votes, 0D, (sum, v) -> sum + v.count * (best - logits[v.index])) AS missed",
        )
    )
    titles, metrics = materialize_with_metrics(titles, reviews=F.sum("weight"))
    if not metrics["reviews"]:
        return Calibration(0)
    loss_fn = partial(_evaluate_loss, titles, len(labels))
    grid = loss_fn(_SEARCH_GRID)
    optimum = _minimize_loss(loss_fn, grid)
    return Calibration(
        metrics["reviews"],
        optimum.factor,
        grid[_SEARCH_GRID.index(1.0)].loss,
        optimum.loss,
    )


def _evaluate_loss(
    titles: DataFrame, labels: int, factors: Sequence[float]
) -> list[_LossPoint]:
    # Unroll the sums per label so they use codegen; higher-order array functions would be interpreted.
    exp_terms = {f"term{i}": F.expr(f"exp(-factor * gap{i})") for i in range(labels)}
    moments = [
        " + ".join(f"term{i}" + f" * gap{i}" * order for i in range(labels))
        + f" AS m{order}"
        for order in range(3)
    ]
    loss_stats = (
        titles.withColumn("factor", F.explode(F.lit(list(factors))))
        .withColumns(exp_terms)
        .selectExpr("factor", "weight", "missed", *moments)
        .groupBy("factor")
        .agg(
            F.expr("sum(factor * missed + weight * ln(m0)) / sum(weight)"),
            F.expr("sum(missed - weight * m1 / m0) / sum(weight)"),
            F.expr("sum(weight * (m2 / m0 - pow(m1 / m0, 2))) / sum(weight)"),
        )
    )
    return sorted(_LossPoint(*row) for row in loss_stats.collect())


def _minimize_loss(
    loss_fn: Callable[[list[float]], list[_LossPoint]], grid: list[_LossPoint]
) -> _LossPoint:
    if grid[0].slope >= 0:
        return grid[0]
    if grid[-1].slope <= 0:
        return grid[-1]
    low = max(point.factor for point in grid if point.slope < 0)
    high = min(point.factor for point in grid if point.factor > low)
    point = min(
        (point for point in grid if point.factor in (low, high)), key=lambda p: p.loss
    )
    while high - low > _TOLERANCE * high:
        step = point.slope / point.curvature if point.curvature > 0 else math.inf
        if abs(step) <= _TOLERANCE * point.factor:
            break
        # Fall back to log-scale bisection if the Newton step would leave the bracket.
        factor = (
            point.factor - step
            if low < point.factor - step < high
            else math.sqrt(low * high)
        )
        (point,) = loss_fn([factor])
        low, high = (factor, high) if point.slope < 0 else (low, factor)
    return point
