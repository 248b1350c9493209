"""Analyses of the wiki's own categories.

``title_categories`` has one ``(title, categories)`` row per title, from ``get_title_categories``.
Title-level data is joined before the arrays are exploded, so large categories cannot skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.responses import pivot_title_responses
from wikisift.analytics.traffic import views_desc_order, with_views
from wikisift.operators.cooccurrence import cooccurrence_counts
from wikisift.operators.hierarchy import depths_from_root
from wikisift.operators.ranking import top_k
from wikisift.operators.rollup import rollup_totals
from wikisift.operators.skew import skew_join
from wikisift.settings import REPORT_SCOPE, ROOT_CATEGORY, ViewScope
from wikisift.sources.scratch import materialize
from wikisift.sources.tables import create_literal_df


def get_title_categories(responses: DataFrame) -> DataFrame:
    """Return the distinct ``categories``, in their original order, for each title that has any."""
    categorized = pivot_title_responses(responses, ["categories"]).filter(
        "size(categories) > 0"
    )
    return categorized.select(
        "title", F.array_distinct("categories").alias("categories")
    )


def explode_categories(title_categories: DataFrame) -> DataFrame:
    """Explode to one row per title and ``category``, keeping the other columns."""
    return title_categories.withColumn("category", F.explode("categories")).drop(
        "categories"
    )


def build_category_rows(responses: DataFrame) -> DataFrame:
    """Return one row per title and listed category, with its 1-based position in ``pos``.

    A title with no categories gets one row with ``pos`` 0 and ``state`` ``empty`` or ``unknown``.
    """
    categories = F.col("categories")
    state = (
        F.when(categories.isNull(), "unknown")
        .when(F.size(categories) == 0, "empty")
        .otherwise("listed")
    )
    return (
        pivot_title_responses(responses, ["categories"])
        .withColumn("state", state)
        .select(
            "title", "state", F.posexplode_outer(categories).alias("index", "category")
        )
        .selectExpr("title", "coalesce(index + 1, 0) AS pos", "category", "state")
    )


def aggregate_category_traffic(responses: DataFrame) -> DataFrame:
    """Count the titles in each category and sum their views and edits where available."""
    titles = pivot_title_responses(responses).withColumn(
        "categories", F.array_distinct("categories")
    )
    return (
        explode_categories(titles)
        .groupBy("category")
        .agg(
            F.count("*").alias("titles"),
            F.count("views").alias("titles_with_views"),
            F.sum("views").alias("views"),
            F.count("edits").alias("titles_with_edits"),
            F.sum("edits").alias("edits"),
        )
    )


def get_top_pages(
    title_categories: DataFrame,
    pageviews: DataFrame,
    scope: ViewScope = REPORT_SCOPE,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` most viewed titles per category, with their ``share`` of its views."""
    members = explode_categories(
        materialize(with_views(title_categories, pageviews, scope, repeats=False))
    )
    totals = members.groupBy("category").agg(F.sum("views").alias("total"))
    return (
        top_k(members, ["category"], views_desc_order(), k)
        .join(totals, "category")
        .select(
            "category",
            "rank",
            "title",
            "views",
            F.try_divide("views", "total").alias("share"),
        )
    )


def count_cooccurrences(title_categories: DataFrame) -> DataFrame:
    """Return category pairs that share at least two titles and so may be related or redundant."""
    return cooccurrence_counts(
        title_categories.selectExpr("categories AS items")
    ).selectExpr(
        "a AS category_a",
        "b AS category_b",
        "shared",
        "shared / (a_total + b_total - shared) AS jaccard",
    )


def _build_category_graph(title_categories: DataFrame) -> DataFrame:
    """Return ``(child, parent)`` edges for every category, with a null ``parent`` if it has none."""
    categories = title_categories.select(
        F.explode("categories").alias("title")
    ).distinct()
    edges = categories.join(title_categories, "title", "left")
    return materialize(
        edges.selectExpr("title AS child", "explode_outer(categories) AS parent")
    )


def compute_depths(title_categories: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Compute each category's distance from ``root`` and its ``parent`` on a shortest path.

    Ties are broken by parent name. Both values are null for categories unreachable from the root.
    """
    graph = _build_category_graph(materialize(title_categories))
    parent_depths = depths_from_root(graph.dropna(), root).toDF("parent", "above")
    root_df = create_literal_df(
        title_categories.sparkSession, [(root, -1)], "child string, above bigint"
    )
    parent_candidate = F.when(F.col("above").isNotNull(), F.struct("above", "parent"))
    return (
        skew_join(graph, parent_depths, "parent")
        .unionByName(root_df, allowMissingColumns=True)
        .groupBy("child")
        .agg(F.min(parent_candidate).alias("step"))
        .selectExpr("child AS category", "int(step.above + 1) AS depth", "step.parent")
    )


def aggregate_subtree_views(
    title_categories: DataFrame, pageviews: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Roll up title counts and views over each category's subtree, counting each title once.

    Subcategories count as titles, but a category is excluded from its own totals, even in a cycle.
    """
    titles = materialize(with_views(title_categories, pageviews, scope, repeats=False))
    items = titles.selectExpr("categories AS parents", "1 AS titles", "views")
    return (
        rollup_totals(_build_category_graph(titles), items, ["titles", "views"])
        .join(titles.selectExpr("title AS node", "views AS own_views"), "node", "left")
        .selectExpr(
            "node AS category",
            "titles - IF(in_cycle, 1, 0) AS titles",
            "views - IF(in_cycle, own_views, 0) AS views",
        )
    )
