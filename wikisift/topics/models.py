"""The topic model interface and token-based linear models."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wikisift.functions.titles import fold_case, extract_letter_tokens
from wikisift.operators.skew import fits_broadcast, is_small, skew_join
from wikisift.sources import filesystem
from wikisift.sources.scratch import materialize, store
from wikisift.sources.tables import read_tables

# Labels become columns in the query plan, so their count is capped when collecting them.
MAX_LABELS = 1000

_METADATA_FILE = "_model.json"
_VOCABULARY_TASKS = 8


class TopicModel(Protocol):
    """Interface for models that score titles against a list of labels."""

    labels: Sequence[str]

    def with_logits(self, titles: DataFrame) -> DataFrame:
        """Add ``logits``, one double per label, to a DataFrame with one row per ``title``.

        Each title is scored independently. ``logits`` is null if a title cannot be scored.
        """


def collect_labels(labels: DataFrame) -> list[Row]:
    """Collect ordered labels to the driver, raising ``ValueError`` if they exceed ``MAX_LABELS``."""
    rows = labels.take(MAX_LABELS + 1)
    if len(rows) > MAX_LABELS:
        raise ValueError(f"A topic model can have at most {MAX_LABELS} labels")
    return rows


def tokenize_title(folds_case: bool = False) -> Column:
    """Split ``title`` into words, which must be lowercased to match vocabulary tokens."""
    return extract_letter_tokens(fold_case("title") if folds_case else "title")


def can_broadcast_vocabulary(vocabulary: DataFrame, width: int) -> bool:
    """Return whether a vocabulary with ``width`` values per token is small enough to broadcast."""
    token_count, token_bytes = vocabulary.agg(
        F.count("*"), F.sum(F.octet_length("token"))
    ).first()
    return fits_broadcast(
        vocabulary.sparkSession,
        token_count,
        (token_bytes or 0) + 8 * width * token_count,
    )


def sum_token_vectors(
    titles: DataFrame,
    token_vectors: DataFrame,
    column: str,
    width: int,
    can_broadcast: bool,
    folds_case: bool = False,
) -> DataFrame:
    """Add ``column``, the element-wise sum of ``token_vectors[column]`` over each title's tokens.

    The sum is null for a title with no known tokens. ``titles`` must have one row per title, and
    ``can_broadcast`` is the result of ``can_broadcast_vocabulary`` for ``token_vectors``.
    """
    vocabulary = token_vectors.select("token", column).toDF("_token", "_entry")
    sum_vectors = _sum_with_broadcast_join if can_broadcast else _sum_with_salted_join
    return sum_vectors(
        titles, tokenize_title(folds_case), vocabulary, width
    ).withColumnRenamed("_sum", column)


def _sum_with_broadcast_join(
    titles: DataFrame, words: Column, vocabulary: DataFrame, width: int
) -> DataFrame:
    """Sum token vectors with a broadcast join, avoiding a shuffle if titles are already grouped."""
    element_sums_sql = ", ".join(
        f"sum(_times * _entry[{index}])" for index in range(width)
    )
    vector_sum = F.expr(
        f"IF(count(_entry) > 0, CAST(array({element_sums_sql}) AS array<double>), NULL)"
    )
    # Every aggregated row carries the full title, so keep one row per distinct known word to avoid
    # quadratic cost on very long titles. Always keep the first row so that no title is dropped.
    return (
        titles.withColumn("_words", words)
        .select(
            "*", F.posexplode_outer(F.array_distinct("_words")).alias("_place", "_word")
        )
        .withColumn("_token", F.lower("_word"))
        .join(F.broadcast(vocabulary), "_token", "left")
        .filter("_entry IS NOT NULL OR coalesce(_place, 0) = 0")
        .withColumn(
            "_times", F.expr("double(size(_words) - size(array_remove(_words, _word)))")
        )
        .groupBy(titles.columns)
        .agg(vector_sum.alias("_sum"))
    )


def _sum_with_salted_join(
    titles: DataFrame, words: Column, vocabulary: DataFrame, width: int
) -> DataFrame:
    """Sum token vectors by joining only (title ID, token, count) rows, salting frequent tokens."""
    titles_with_id = materialize(
        titles.withColumn("_number", F.monotonically_increasing_id())
    )
    tokens = titles_with_id.select("_number", F.explode(words).alias("_word"))
    token_counts = materialize(
        tokens.groupBy("_number", F.lower("_word").alias("_token")).count()
    )
    # Sort the terms so that the floating-point sum does not depend on row order.
    vector_sum_sql = f"""aggregate(
        sort_array(collect_list(transform(_entry, x -> double(x) * count))),
        array_repeat(0D, {width}),
        (sum, term) -> zip_with(sum, term, (a, b) -> a + b)) AS _sum"""
    sums = (
        skew_join(token_counts, vocabulary, "_token", "inner")
        .groupBy("_number")
        .agg(F.expr(vector_sum_sql))
    )
    return titles_with_id.join(sums, "_number", "left").drop("_number")


@dataclass(frozen=True)
class TokenModel:
    """A linear model: a title's logits are the sum of its tokens' logits.

    ``weights`` has one row ``(token, logits)`` per known token. With a ``bias`` every title can
    be scored; without one, a title needs a known token.
    """

    labels: Sequence[str]
    weights: DataFrame
    bias: Sequence[float] | None = None
    folds_case: bool = False

    @classmethod
    def from_vectors(cls, token_vectors: DataFrame, topic_labels: DataFrame) -> Self:
        """Build a zero-shot model from pretrained word and label vectors in the same embedding space.

        A logit is the dot product of a label's vector with the sum of the title's token vectors.
        Dot products are computed once per token rather than once per title.
        """
        label_rows = collect_labels(topic_labels.orderBy("pos"))
        matrix_json = F.lit(json.dumps([row.vector for row in label_rows]))
        dot_product_sql = "aggregate(zip_with(label, vector, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
        if is_small(token_vectors):
            # A small table would be read by a single task, making it a bottleneck for every query.
            token_vectors = token_vectors.repartition(_VOCABULARY_TASKS, "token")
        weights = token_vectors.withColumn(
            "labels", F.from_json(matrix_json, "array<array<double>>")
        ).selectExpr(
            "token", f"transform(labels, label -> {dot_product_sql}) AS logits"
        )
        return cls([row.label for row in label_rows], weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        metadata = json.loads(
            filesystem.read_text(spark, f"{model_dir}/{_METADATA_FILE}")
        )
        reader = spark.read.schema("token string, logits array<double>")
        return cls(
            weights=reader.parquet(filesystem.escape_glob(model_dir)), **metadata
        )

    def save(self, model_dir: str) -> Self:
        """Overwrite ``model_dir`` with this model and return the reloaded model."""
        spark = self.weights.sparkSession
        store(self.weights, model_dir)
        metadata = {
            "labels": self.labels,
            "bias": self.bias,
            "folds_case": self.folds_case,
        }
        filesystem.publish_text(spark, model_dir, _METADATA_FILE, json.dumps(metadata))
        return self.load(spark, model_dir)

    @cached_property
    def _fits(self) -> bool:
        return can_broadcast_vocabulary(self.weights, len(self.labels))

    def with_logits(self, titles: DataFrame) -> DataFrame:
        if not self.labels:
            return titles.withColumn("logits", F.lit(None).cast("array<double>"))
        logits_df = sum_token_vectors(
            titles,
            self.weights,
            "logits",
            len(self.labels),
            self._fits,
            self.folds_case,
        )
        if self.bias is None:
            return logits_df
        add_bias_sql = ", ".join(
            f"coalesce(logits[{i}], 0) + {b!r}D" for i, b in enumerate(self.bias)
        )
        return logits_df.withColumn("logits", F.expr(f"array({add_bias_sql})"))


def read_vector_model(spark: SparkSession, data_dir: str) -> TokenModel:
    """Build a zero-shot model from the ``token_vectors`` and ``topic_labels`` tables in ``data_dir``."""
    return TokenModel.from_vectors(
        *read_tables(spark, data_dir, "token_vectors", "topic_labels")
    )


def with_unit_vectors(titles: DataFrame, token_vectors: DataFrame) -> DataFrame:
    """Add ``vector``, the L2-normalized sum of a title's token vectors; null if missing or zero."""
    (width,) = token_vectors.select(F.size("vector")).first() or [0]
    summed = sum_token_vectors(
        titles,
        token_vectors,
        "vector",
        width,
        can_broadcast_vocabulary(token_vectors, width),
    )
    return (
        summed.withColumn(
            "_length", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        )
        .withColumn(
            "vector",
            F.expr("IF(_length > 0, transform(vector, x -> x / _length), NULL)"),
        )
        .drop("_length")
    )
