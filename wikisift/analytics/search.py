"""Full-text search over a dump's pages, using a persisted inverted index and BM25 ranking."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wikisift.analytics.pages import pages, filter_non_empty_titles
from wikisift.functions.titles import extract_letter_tokens
from wikisift.operators.ranking import latest, top_k
from wikisift.operators.skew import skew_join, broadcast_or_skew_join
from wikisift.sources.filesystem import escape_glob
from wikisift.sources.scratch import materialize, materialize_with_metrics, store
from wikisift.sources.tables import create_literal_df

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_POSTINGS_SCHEMA = "title string, length int, word string, count bigint"
_CORPUS_STATS_SCHEMA = "pages bigint, mean_length double"
# Maximum number of terms to push down to the Parquet reader as an IN filter for data skipping.
_MAX_FILTER_TERMS = 200


def _words(text: Column | str) -> Column:
    return F.transform(extract_letter_tokens(text), lambda token: F.lower(token))


def write_search_index(records: DataFrame, index_dir: str) -> None:
    """Index the title and text of the latest page per title, overwriting ``index_dir``."""
    page_versions = filter_non_empty_titles(
        pages(records.select("record_id", "xml"), "title", "text")
    )
    latest_pages = latest(page_versions, ["title"], ["record_id"])
    corpus_stats = Observation()
    postings = (
        latest_pages.select(
            "title", _words(F.concat_ws(" ", "title", "text")).alias("words")
        )
        .withColumn("length", F.size("words"))
        .observe(
            corpus_stats,
            F.count("*").alias("pages"),
            F.avg("length").alias("mean_length"),
        )
        .select("title", "length", F.explode("words").alias("word"))
        # Pages are already partitioned by title, so this aggregation needs no extra shuffle.
        .groupBy("title", "length", "word")
        .count()
    )
    store(postings.sortWithinPartitions("word"), f"{index_dir}/postings")
    stats_row = [corpus_stats.get["pages"], corpus_stats.get["mean_length"]]
    store(
        create_literal_df(records.sparkSession, [stats_row], _CORPUS_STATS_SCHEMA),
        f"{index_dir}/totals",
    )


def search_pages(queries: DataFrame, index_dir: str, k: int = 10) -> DataFrame:
    """Return ``(text, rank, title, score)`` for the top ``k`` pages matching any term of each distinct ``text``."""
    reader = queries.sparkSession.read
    page_count, mean_length = (
        reader.schema(_CORPUS_STATS_SCHEMA)
        .parquet(escape_glob(f"{index_dir}/totals"))
        .first()
    )
    postings = reader.schema(_POSTINGS_SCHEMA).parquet(
        escape_glob(f"{index_dir}/postings")
    )

    query_terms = materialize(
        queries.select("text", F.explode(_words("text")).alias("word")).distinct()
    )
    matched = materialize(_lookup_postings(query_terms, postings))
    idf = F.log((page_count + 1) / (F.count("*") + 0.5))
    query_terms = skew_join(
        query_terms, matched.groupBy("word").agg(idf.alias("rarity")), "word", "inner"
    )

    length_norm = _SATURATION * (
        1
        - _LENGTH_WEIGHT
        + _LENGTH_WEIGHT * F.col("length") / F.lit(mean_length or 1.0)
    )
    term_score = (
        F.col("rarity")
        * (_SATURATION + 1)
        * F.col("count")
        / (F.col("count") + length_norm)
    )
    scores = (
        skew_join(matched, query_terms, "word", "inner")
        .groupBy("text", "title")
        .agg(F.sum(term_score).alias("score"))
    )
    top_hits = top_k(scores, ["text"], [F.round("score", 6).desc(), "title"], k)
    return top_hits.select("text", "rank", "title", "score")


def _lookup_postings(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    distinct_terms, metrics = materialize_with_metrics(
        query_terms.select("word").distinct(), words=F.count("*")
    )
    if metrics["words"] <= _MAX_FILTER_TERMS:
        return postings.filter(
            F.col("word").isin([row.word for row in distinct_terms.collect()])
        )
    return broadcast_or_skew_join(postings, distinct_terms, "word", "inner")
