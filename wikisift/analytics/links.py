"""Graph analyses of a dump's links and redirects.

Pages are deduplicated by title, keeping the highest ``record_id``. That id is also the node id
in the graph algorithms, so they shuffle integers instead of strings.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.pages import pages, filter_non_empty_titles
from wikisift.analytics.traffic import with_views
from wikisift.functions.titles import extract_raw_link_targets, underscores_to_spaces
from wikisift.operators.chains import resolve_chains
from wikisift.operators.components import connected_components
from wikisift.operators.pagerank import pagerank
from wikisift.operators.ranking import top_k
from wikisift.operators.skew import skew_join
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize


class LinkGraph(NamedTuple):
    """Page link graph with ``(node, title)`` nodes and distinct ``(source, target)`` node id pairs."""

    nodes: DataFrame
    edges: DataFrame


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return top_k(
        filter_non_empty_titles(versions), ["title"], [F.desc("record_id")], 1
    ).drop("rank")


def _get_latest_link_targets(records: DataFrame) -> DataFrame:
    """Return each title's link targets, extracting them first to avoid shuffling page text."""
    texts = pages(records, "title", "text")
    targets = extract_raw_link_targets("text").alias("targets")
    return _get_latest_versions(texts.select("record_id", "title", targets))


def _normalize_target(target: Column | str) -> Column:
    return F.trim(underscores_to_spaces(target))


def _build_nodes_and_links(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``(node, title)`` and ``(node, title, target, links)`` DataFrames."""
    # A null target is a sentinel for the page itself. Rows are still partitioned by title here, so
    # counting a page's links needs no shuffle.
    targets = F.array_append(
        F.coalesce("targets", F.array()), F.lit(None).cast("string")
    )
    link_counts = materialize(
        _get_latest_link_targets(records)
        .select(
            F.col("record_id").alias("node"),
            "title",
            F.explode(targets).alias("target"),
        )
        .groupBy("node", "title", _normalize_target("target").alias("target"))
        .agg(F.count("*").alias("links"))
    )
    return link_counts.filter("target IS NULL").select(
        "node", "title"
    ), link_counts.filter("target != ''")


def page_links(records: DataFrame) -> DataFrame:
    """Count links per source page and target, and flag whether the target exists in the dump."""
    nodes, links = _build_nodes_and_links(records)
    links = links.selectExpr("title AS source", "target", "links")
    existing_titles = nodes.selectExpr("title AS target", "true AS target_exists")
    return skew_join(links, existing_titles, "target").fillna(False, "target_exists")


def find_wanted_pages(
    records: DataFrame, pageviews: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Find link targets that have no page, with their number of linking pages and views."""
    nodes, links = _build_nodes_and_links(records)
    targets = links.groupBy("target").count().toDF("title", "linking_pages")
    return with_views(
        targets.join(nodes, "title", "left_anti"), pageviews, scope, repeats=False
    )


def find_orphan_pages(
    records: DataFrame, pageviews: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Find pages that no other page links to, with view counts to help prioritize adding links."""
    nodes, links = _build_nodes_and_links(records)
    linked_titles = (
        links.filter("title != target").selectExpr("target AS title").distinct()
    )
    return with_views(
        nodes.drop("node").join(linked_titles, "title", "left_anti"),
        pageviews,
        scope,
        repeats=False,
    )


def extract_categories_from_links(
    records: DataFrame, prefix: str = "Category:"
) -> DataFrame:
    """Extract each title's distinct ``categories`` from its links, in text order, without API calls.

    The result can replace that of ``categories.get_title_categories``. Categories added by
    templates do not appear in the page text and are not included.
    """
    targets = F.transform(F.coalesce("targets", F.array()), _normalize_target)
    categories = F.array_distinct(
        F.filter(targets, lambda target: target.startswith(prefix))
    )
    return _get_latest_link_targets(records).select(
        "title", categories.alias("categories")
    )


def build_link_graph(records: DataFrame) -> LinkGraph:
    """Build the link graph of existing pages, excluding self-links. Redirects are regular nodes."""
    nodes, links = _build_nodes_and_links(records)
    edges = skew_join(
        links.select("node", "target"),
        nodes.toDF("reached", "target"),
        "target",
        "inner",
    )
    edges = edges.filter("node != reached").selectExpr(
        "node AS source", "reached AS target"
    )
    return LinkGraph(materialize(nodes), materialize(edges))


def compute_page_ranks(
    graph: LinkGraph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each title's PageRank, a measure of importance that needs no view counts."""
    in_links = graph.edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_links")
    )
    return (
        graph.nodes.join(pagerank(graph.nodes, graph.edges, damping, tolerance), "node")
        .join(in_links, "node", "left")
        .fillna(0, "in_links")
        .select("title", "score", "in_links")
    )


def find_connected_components(graph: LinkGraph) -> DataFrame:
    """Return each title's connected ``component``, labelled by its minimum title, and its ``size``."""
    members = graph.nodes.join(connected_components(graph.edges), "node", "left")
    members = materialize(
        members.selectExpr("title", "coalesce(component, node) AS island")
    )
    components = members.groupBy("island").agg(
        F.min("title").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, components, "island", "inner").select(
        "title", "component", "size"
    )


def _get_latest_redirect_targets(records: DataFrame) -> DataFrame:
    return _get_latest_versions(
        pages(records.select("record_id", "xml"), "title", "redirect_target")
    )


def _follow_redirect_chains(latest_pages: DataFrame) -> DataFrame:
    edges = latest_pages.selectExpr(
        "title AS node", "redirect_target AS target"
    ).dropna()
    return resolve_chains(edges).toDF("title", "final_title", "hops")


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Follow each redirect and classify it as ``resolved``, ``broken`` (missing target) or ``loop``."""
    latest_pages = materialize(_get_latest_redirect_targets(records))
    existing_titles = latest_pages.selectExpr(
        "title AS final_title", "'resolved' AS state"
    )
    targets = skew_join(
        _follow_redirect_chains(latest_pages), existing_titles, "final_title"
    ).fillna("broken", "state")
    return (
        latest_pages.filter("redirect_target IS NOT NULL")
        .join(targets, "title", "left")
        .fillna("loop", "state")
        .selectExpr("title", "state", "final_title", "int(hops) AS hops")
    )


def aggregate_redirect_views(
    records: DataFrame, pageviews: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Sum each page's own views and the views of all redirects that resolve to it."""
    latest_pages = materialize(
        with_views(
            _get_latest_redirect_targets(records), pageviews, scope, repeats=False
        )
    )
    redirect_totals = (
        _follow_redirect_chains(latest_pages)
        .join(latest_pages.filter("redirect_target IS NOT NULL"), "title")
        .groupBy(F.col("final_title").alias("title"))
        .agg(F.count("*").alias("redirects"), F.sum("views").alias("redirect_views"))
    )
    return (
        latest_pages.filter("redirect_target IS NULL")
        .selectExpr("title", "views AS own_views")
        .join(redirect_totals, "title", "left")
        .fillna(0, ["redirects", "redirect_views"])
        .withColumn("views", F.col("own_views") + F.col("redirect_views"))
    )
