"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns,
even if their names collide with an operator's output columns. Texts are never truncated, nulls in
columns other than ``text`` never cause a row to be dropped, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.llm.corpus import (
    read_corpus_table,
    materialize_with_stats,
    temp_column_name,
)
from wikisift.llm.decontamination import with_contamination
from wikisift.llm.language_id import train_language_filters, with_language
from wikisift.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from wikisift.llm.repeats import with_repeats_removed
from wikisift.llm.sentence_pieces import PieceModel, with_pieces
from wikisift.llm.simhash import drop_near_duplicates
from wikisift.operators.skew import quoted
from wikisift.session import build_session
from wikisift.sources.scratch import discard, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from ``lang``.

    Documents with a null ``lang`` are classified as usual. Duplicate rows get the same result.
    """
    filters = train_language_filters(docs)
    return _apply_text_transform(
        docs, lambda df: with_language(df, filters).filter("NOT rejected")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Identical rows are deduplicated, null IDs sort last, and null and blank texts form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 200 bytes and drop documents that become blank.

    Passages in duplicate rows count as duplicated. Texts that were already null or blank are kept.
    """
    return _apply_text_transform(
        docs, lambda df: _apply_clean_text(with_repeats_removed(df, min_bytes=200))
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the threshold.

    Null and blank texts have no words to match and are kept. Duplicate rows get the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return _apply_clean_text(
            with_contamination(df, benchmark).filter("NOT contaminated")
        )

    return _apply_text_transform(docs, decontaminate)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece IDs, sampled with BPE dropout and verified by decoding.

    All rows are kept; null or empty texts produce no IDs. Existing ``piece_ids``, ``n_pieces`` and
    ``lossless`` columns are overwritten.
    """
    return with_pieces(docs, PieceModel(tokenizer_path(PIECE_MODEL_FILE))).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result, _ = materialize_with_stats(stage(spark, docs, sf_dir))
        discard(docs)
        docs = result
    return docs


def _apply_clean_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text``, dropping rows that cleaning left blank."""
    filtered_df = df.filter(
        F.col("clean_text").eqNullSafe(F.col("text")) | F.col("clean_text").rlike(r"\S")
    )
    return filtered_df.withColumn("text", F.col("clean_text"))


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows and rewrite ``text`` with ``transform``, preserving the other columns in a struct.

    ``n_chars`` is recomputed for rows whose text changed in byte length.
    """
    passthrough_col = temp_column_name()
    original_length_col = temp_column_name()
    passthrough_struct = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias(passthrough_col)
    transformed_df = transform(
        docs.select(
            "doc_id",
            "text",
            passthrough_struct,
            F.octet_length("text").alias(original_length_col),
        )
    )

    columns = {name: F.col(passthrough_col)[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        length_changed = F.octet_length("text") != F.col(original_length_col)
        columns["n_chars"] = F.when(length_changed, char_count).otherwise(
            columns["n_chars"]
        )
    return transformed_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result, as Parquet")
    options = parser.parse_args()
    store(run(build_session("corpus-pipeline"), options.data_dir), options.output)
