"""Suggest missing categories for a title using association rules mined from category co-occurrence.

The confidence of a rule A -> B is the fraction of A's members that are also in B. Each candidate
is scored by its highest-confidence rule, with popular categories as a fallback for remaining slots.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.categories import explode_categories
from wikisift.operators.cooccurrence import cooccurrence_counts
from wikisift.operators.ranking import top_k
from wikisift.operators.skew import skew_join
from wikisift.sources.scratch import materialize, materialize_with_metrics

# Added to a category's size to discount the confidence of low-support rules.
_SMOOTHING = 10
_DEPTH_GROWTH_FACTOR = 8
# A scored candidate. Confidence and popularity are negated so that better candidates sort first.
_CANDIDATE_SCHEMA = "struct<weakness: double, rarity: bigint, candidate: string>"


def suggest_categories(
    category_lists: DataFrame, asking: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` new categories for each title in ``asking``, learned from ``category_lists``.

    Both inputs are materialized ``(title, categories)`` tables. The search uses iterative deepening,
    starting with the top ``3 * k`` rules per category. Only titles whose result could still change
    are searched deeper, so the result is exact and a very long list adds no cost for other titles.
    """
    rules = cooccurrence_counts(
        category_lists.selectExpr("categories AS items")
    ).selectExpr(
        f"""stack(2,
            a, CAST(struct(-shared / (a_total + {_SMOOTHING}), -b_total, b) AS {_CANDIDATE_SCHEMA}),
            b, CAST(struct(-shared / (b_total + {_SMOOTHING}), -a_total, a) AS {_CANDIDATE_SCHEMA})
        ) AS (category, offer)"""
    )
    category_sizes = explode_categories(category_lists).groupBy("category").count()
    popular = category_sizes.selectExpr(
        f"CAST(struct(0, -count, category) AS {_CANDIDATE_SCHEMA}) AS offer"
    )

    rules = materialize(rules)
    depth = 3 * k
    results = []
    while True:
        top_candidates = _best_so_far(asking, rules, popular, depth, k)
        top_candidates, metrics = materialize_with_metrics(
            top_candidates, open=F.count_if(~F.col("certain"))
        )
        results.append(
            top_candidates.filter("certain").select(
                "title", F.posexplode("best.candidate")
            )
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, results).selectExpr(
                "title", "pos + 1 AS rank", "col AS category"
            )
        asking = materialize(
            asking.join(top_candidates.filter("NOT certain"), "title", "left_semi")
        )
        rules = skew_join(
            rules,
            explode_categories(asking).select("category").distinct(),
            "category",
            "left_semi",
        )
        depth *= _DEPTH_GROWTH_FACTOR


def _best_so_far(
    asking: DataFrame, rules: DataFrame, popular: DataFrame, depth: int, k: int
) -> DataFrame:
    """Return each title's ``best`` candidates within ``depth``, marked ``certain`` if the result is final."""
    existing = explode_categories(asking)
    top_rules = materialize(top_k(rules, ["category"], ["offer"], depth))
    rule_candidates = skew_join(existing, top_rules, "category", "inner").select(
        "title", "offer", "rank"
    )

    popular_json = json.dumps(
        [row.offer.asDict() for row in popular.orderBy("offer").take(depth)]
    )
    # A title with m categories excludes at most m candidates, so the top m + k are sufficient.
    top_popular = F.slice(
        F.from_json(F.lit(popular_json), f"array<{_CANDIDATE_SCHEMA}>"),
        1,
        F.size("categories") + k,
    )
    fallback_candidates = asking.select("title", F.posexplode(top_popular)).selectExpr(
        "title", "col", "pos + 1"
    )

    # In each ranked list, the candidate at the depth limit bounds the scores of all later ones.
    candidates = (
        rule_candidates.union(fallback_candidates)
        .withColumn("category", F.col("offer.candidate"))
        .unionByName(
            existing.selectExpr("title", "category", "true AS held"),
            allowMissingColumns=True,
        )
        .groupBy("title", "category")
        .agg(
            F.expr("IF(max(held), NULL, min(offer)) AS offer"),
            F.expr(f"min(IF(rank = {depth}, offer, NULL)) AS last_offer"),
        )
    )
    top_candidates = F.slice(F.sort_array(F.collect_list("offer")), 1, k)
    return (
        candidates.groupBy("title")
        .agg(top_candidates.alias("best"), F.min("last_offer").alias("bound"))
        .selectExpr(
            "title",
            "best",
            f"bound IS NULL OR (get(best, {k - 1}) <= bound) IS TRUE AS certain",
        )
    )


def evaluate_suggestions(
    category_lists: DataFrame, min_categories: int = 3, k: int = 5
) -> DataFrame:
    """Hold out the first category of titles with at least ``min_categories``; flag matching suggestions as ``hit``."""
    is_test = F.size("categories") >= min_categories
    train_categories = F.slice(
        "categories", F.when(is_test, 2).otherwise(1), F.size("categories")
    )
    holdout = F.when(is_test, F.col("categories")[0])
    split = materialize(
        category_lists.select(
            "title", train_categories.alias("categories"), holdout.alias("hidden")
        )
    )
    test_titles = split.filter("hidden IS NOT NULL")
    return (
        suggest_categories(split.drop("hidden"), test_titles.drop("hidden"), k)
        .join(test_titles.select("title", "hidden"), "title")
        .selectExpr("title", "rank", "category", "category = hidden AS hit")
    )
