"""Convert model logits into scores and topics.

A title's scores are the softmax of its logits. Its topic is the highest-scoring label, with ties
broken by label order, or ``uncategorized`` if the model cannot score it. No threshold is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.functions.rendering import format_label
from wikisift.operators.skew import skew_join
from wikisift.settings import UNCATEGORIZED
from wikisift.topics.models import TopicModel


def label_at(model: TopicModel, index: Column | str) -> Column:
    """Return the model's label at a zero-based index."""
    return F.get(F.lit(list(model.labels)).cast("array<string>"), index)


def _with_softmax_terms(titles: DataFrame, model: TopicModel) -> DataFrame:
    # Subtract the maximum logit so the exponentials do not overflow for long titles.
    return (
        model.with_logits(titles)
        .withColumn("_best", F.array_max("logits"))
        .withColumn(
            "_total", F.expr("aggregate(logits, 0D, (sum, x) -> sum + exp(x - _best))")
        )
    )


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so predicate pushdown cannot duplicate their expressions."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def _ranked_labels() -> Column:
    """Return structs of each label's gap from the maximum logit and its index, smallest gap first."""
    gaps_expr = (
        "transform(logits, (x, i) -> named_struct('gap', _best - x, 'index', i))"
    )
    return F.sort_array(F.expr(gaps_expr))


def with_topic(titles: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``topic`` and ``score`` to distinct titles. The score is null for uncategorized titles."""
    top_label = label_at(model, F.expr("int(array_position(logits, _best)) - 1"))
    topic_columns = _pushdown_barrier(
        topic=F.coalesce(top_label, F.lit(UNCATEGORIZED)), score=1 / F.col("_total")
    )
    return _with_softmax_terms(titles, model).select(*titles.columns, topic_columns)


def with_runner_up(titles: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``topic``, ``runner_up`` and the ``margin`` between their scores; all null if unscored."""
    ranked = _with_softmax_terms(titles, model).withColumn("_ranked", _ranked_labels())
    first, second = (F.get("_ranked", position) for position in (0, 1))
    top_two_columns = _pushdown_barrier(
        topic=label_at(model, first["index"]),
        runner_up=label_at(model, second["index"]),
        margin=(1 - F.exp(-second["gap"])) / F.col("_total"),
    )
    return ranked.select(*titles.columns, top_two_columns)


def compute_label_scores(titles: DataFrame, model: TopicModel) -> DataFrame:
    """Return the full distribution: one row per title and ``label``, with ``score`` and ``rank``.

    Score and rank are null in every row for a title that cannot be scored.
    """
    unscored_labels = F.transform(
        F.lit(list(model.labels)),
        lambda _, index: F.struct(
            F.lit(None).cast("double").alias("gap"), index.alias("index")
        ),
    )
    exploded_labels = F.posexplode(F.coalesce(_ranked_labels(), unscored_labels)).alias(
        "_place", "_label"
    )
    gap = F.col("_label.gap")
    return (
        _with_softmax_terms(titles, model)
        .select(*titles.columns, "_total", exploded_labels)
        .select(
            *titles.columns,
            label_at(model, "_label.index").alias("label"),
            (F.exp(-gap) / F.col("_total")).alias("score"),
            F.when(gap.isNotNull(), F.col("_place") + 1).alias("rank"),
        )
    )


def label_rows(df: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``topic``, ``score`` and a formatted ``category`` to rows that may have duplicate titles.

    Each distinct title is scored once. Titles must not be null.
    """
    topics = with_topic(df.select("title").distinct(), model)
    return skew_join(
        df, topics.withColumn("category", format_label("topic", "score")), "title"
    )
