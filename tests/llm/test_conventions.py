"""Contract tests for all operators: edge-case rows, empty input and passthrough columns."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import sorted_rows
from wikisift.llm.decontamination import with_contamination
from wikisift.llm.language_id import train_language_filters, with_language
from wikisift.llm.licences import with_licences
from wikisift.llm.quality_model import train_quality_model, with_quality_score
from wikisift.llm.quality_rules import with_quality_verdict
from wikisift.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from wikisift.llm.repeats import with_repeats_removed
from wikisift.llm.sentence_pieces import PieceModel, with_pieces
from wikisift.llm.simhash import with_fingerprint
from wikisift.llm.toxicity import train_toxicity_model, with_toxicity_score


def labels(docs):
    return docs.selectExpr(
        "doc_id", "nullif(int(doc_id % 3), 2) AS quality", "int(doc_id % 2) AS toxic"
    )


OPERATORS = {
    "fingerprint": with_fingerprint,
    "rules": with_quality_verdict,
    "licences": with_licences,
    "repeats": with_repeats_removed,
    "quality": lambda docs: with_quality_score(
        docs, train_quality_model(docs, labels(docs))
    ),
    "toxicity": lambda docs: with_toxicity_score(
        docs, train_toxicity_model(docs, labels(docs))
    ),
    "language": lambda docs: with_language(docs, train_language_filters(docs)),
    "pieces": lambda docs: with_pieces(
        docs, PieceModel(tokenizer_path(PIECE_MODEL_FILE))
    ),
    "contamination": lambda docs: with_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "id",
    "text_hash",
    "count",
    "label",
    "fold",
    "spans",
    "start",
    "unique",
    "a.b c",
]
OUTPUT_COLUMN_NAMES = [
    "score",
    "kept",
    "n_words",
    "fingerprint",
    "licence",
    "piece_ids",
    "clean_text",
    "item_ids",
]


def with_extra_columns(docs):
    extra_columns = {
        name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    return docs.withColumns(extra_columns | {"lang": F.when(F.col("doc_id") > 4, "aa")})


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_preserves_extra_columns(spark, name):
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 10L AS doc_id, CAST(X'61FF20C3' AS string) AS text"
    )
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS).union(invalid_utf8_df)
    )
    result = OPERATORS[name](docs)

    assert len(set(result.columns)) == len(result.columns)
    assert not any(column.startswith("_") for column in result.columns)
    rows = result.collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(
        docs.select("doc_id", "text")
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert any(rows[0][column] != "mine" for column in OUTPUT_COLUMN_NAMES)
    assert all(row.score == "mine" or 0 <= row.score <= 1 for row in rows)
    first, second = (row for row in rows if row[:2] == EDGE_CASE_ROWS[8])
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert (
        OPERATORS[name](with_extra_columns(create_documents_df(spark, []))).collect()
        == []
    )
