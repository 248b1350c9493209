"""Predefined queries that run the corpus operators on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.llm.corpus import in_fold, read_corpus_table
from wikisift.llm.decontamination import with_contamination
from wikisift.llm.language_id import train_language_filters, with_language
from wikisift.llm.licences import with_licences
from wikisift.llm.quality_model import train_quality_model, with_quality_score
from wikisift.llm.quality_rules import with_quality_verdict
from wikisift.llm.repeats import with_repeats_removed
from wikisift.llm.sentence_pieces import PieceModel, with_pieces
from wikisift.llm.simhash import near_duplicate_groups
from wikisift.llm.token_files import read_token_files, write_token_files
from wikisift.llm.toxicity import train_toxicity_model, with_toxicity_score
from wikisift.operators.skew import repartition_small_scan
from wikisift.sources.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "text", *columns)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))


def _select_predictions(
    scored_df: DataFrame, threshold: float, *columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted, *columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of labels from training."""
    documents = _read_documents(spark, data_dir)
    model = train_quality_model(documents, _read_training_labels(spark, data_dir))
    return _select_predictions(with_quality_score(documents, model), 0.3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the word and compression rules."""
    return with_quality_verdict(_read_documents(spark, data_dir)).drop("text")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum."""
    tokens_dir = output_dir or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, tokens_dir, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return (
        read_token_files(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out 20% of labels from training."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, _read_training_labels(spark, data_dir), will_score=True
    )
    return _select_predictions(with_toxicity_score(documents, model), 0.5, "log_ratio")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout and whether they round-trip to its text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return with_pieces(_read_documents(spark, data_dir), model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the matched items."""
    contamination_df = with_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate 200-byte substrings and a checksum of the remaining bytes."""
    return with_repeats_removed(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", in_fold(2, 4)
    )
    filters = train_language_filters(documents.filter("NOT held_out"))
    return with_language(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose text or notice appears in each document."""
    return with_licences(_read_documents(spark, data_dir)).drop("text")


ALL_QUERIES = (
    document_languages,
    near_duplicates,
    repeated_passages,
    benchmark_contamination,
    quality_verdicts,
    quality_scores,
    toxicity_scores,
    document_licences,
    sampled_pieces,
    token_file_contents,
)
