"""Forecast daily views per title.

Most titles have too little traffic to estimate their own seasonality, so a forecast is the title's
level times a weekday factor pooled across all titles. Traffic spikes are poor predictors of the
following week and are clipped before either component is estimated.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.analytics.traffic import filter_to_scope, sum_views
from wikisift.settings import READER_SCOPE, ViewScope
from wikisift.sources.scratch import materialize

# Daily views are capped at twice the title's third-highest daily count, plus this many views.
_SPIKE_CAP_FACTOR = 5


def forecast_views(
    pageviews: DataFrame,
    cutoff_date: date,
    scope: ViewScope = READER_SCOPE,
    horizon: int = 7,
    half_life: float = 28.0,
) -> DataFrame:
    """Return ``(title, dt, forecast)`` for the ``horizon`` days after ``cutoff_date``.

    Covers titles with views in the month of ``cutoff_date``. Uses all history through that date,
    with exponentially decaying weights that halve every ``half_life`` days.
    """
    month_start = cutoff_date.replace(day=1)
    daily_views = sum_views(
        filter_to_scope(pageviews, replace(scope, end=cutoff_date)), "title", "dt"
    )
    title_window = Window.partitionBy("title").orderBy(F.desc("views"))
    title_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spike_cap = (
        2.0 * F.coalesce(F.nth_value("views", 3).over(title_window), F.lit(0))
        + _SPIKE_CAP_FACTOR
    )
    daily_views = materialize(
        daily_views.withColumn(
            "usual", F.greatest(F.least("views", spike_cap), F.lit(0.0))
        )
    )

    daily_totals = dict(daily_views.groupBy("dt").agg(F.sum("usual")).collect())
    history_days = (cutoff_date - min(daily_totals, default=cutoff_date)).days + 1
    weights = {
        cutoff_date - timedelta(days=age): 0.5 ** (age / half_life)
        for age in range(history_days)
    }
    weekday_factors = _compute_weekday_factors(daily_totals, weights)
    exposure = sum(
        weight * weekday_factors[day.weekday()] for day, weight in weights.items()
    )

    weight = F.pow(0.5, F.datediff(F.lit(cutoff_date), "dt") / half_life)
    # Each title has one term per day. Sort them so the floating-point sum is independent of row order.
    terms = F.sort_array(F.collect_list(weight * F.col("usual")))
    levels = daily_views.groupBy("title").agg(
        (F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / exposure).alias(
            "level"
        ),
        F.sum(F.when(F.col("dt") >= month_start, F.col("views"))).alias("month_views"),
    )
    forecast_dates = F.sequence(
        F.date_add(F.lit(cutoff_date), 1), F.date_add(F.lit(cutoff_date), horizon)
    )
    forecast = F.col("level") * F.get(F.lit(weekday_factors), F.weekday("dt"))
    return (
        levels.filter("month_views > 0")
        .withColumn("dt", F.explode(forecast_dates))
        .select("title", "dt", forecast.alias("forecast"))
    )


def backtest(
    pageviews: DataFrame,
    cutoff_date: date,
    scope: ViewScope = READER_SCOPE,
    horizon: int = 7,
) -> DataFrame:
    """Return forecasts as of ``cutoff_date``, joined with the ``actual`` views."""
    test_scope = replace(
        scope, start=cutoff_date + timedelta(1), end=cutoff_date + timedelta(horizon)
    )
    actuals = sum_views(filter_to_scope(pageviews, test_scope), "title", "dt").toDF(
        "title", "dt", "actual"
    )
    forecasts = forecast_views(pageviews, cutoff_date, scope, horizon)
    return forecasts.join(actuals, ["title", "dt"], "left").fillna(0, "actual")


def _compute_weekday_factors(
    daily_totals: dict[date, float], weights: dict[date, float]
) -> list[float]:
    """Return each weekday's traffic relative to the mean, smoothed with one average day at full weight."""
    weighted_views, weight_sums = [0.0] * 7, [0.0] * 7
    for day, weight in weights.items():
        weighted_views[day.weekday()] += weight * daily_totals.get(day, 0.0)
        weight_sums[day.weekday()] += weight
    mean = sum(weighted_views) / sum(weight_sums) or 1.0
    return [
        (total / mean + 1) / (weight_sum + 1)
        for total, weight_sum in zip(weighted_views, weight_sums)
    ]
