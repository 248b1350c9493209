import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, collect_by_doc_id, prose
from wikisift.llm.queries import PIECE_MODEL_FILE, tokenizer_path


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    passage = prose("passage", 60)
    items = [prose(f"item {n}", 20) for n in range(2)]
    clean_texts = {n: prose(n, 900) for n in range(10)}
    dirty_texts = {
        20: "12345 67890",
        21: prose(21, 100, "dd"),
        22: clean_texts[0],
        23: clean_texts[1].upper() + " an",
        24: f"{prose(24, 80)}({passage})",
        25: f"{prose(25, 80)}[{passage}]",
        26: passage,
        27: f"{prose(27, 50)} {items[0]}",
        28: f"{prose(28, 900)} {items[1]}.",
    }
    rows = [
        (n, text, None if n in (2, 21) else "aa", "web", len(text))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = spark.createDataFrame(enumerate(items), "item_id bigint, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    result = collect_by_doc_id(run(spark, folder))
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    decoded_texts = {
        doc_id: tokenizer.decode(row.piece_ids) for doc_id, row in result.items()
    }
    assert all(
        row.lossless and row.n_chars == len(decoded_texts[doc_id])
        for doc_id, row in result.items()
    )
    assert decoded_texts.pop(28).rstrip(" ,.") == prose(28, 900).rstrip(" ,.")
    assert decoded_texts == clean_texts | {
        24: f"{prose(24, 80)}()",
        25: f"{prose(25, 80)}[]",
    }


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, tiny_wiki, name, stage
):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    extra_columns = [
        "score",
        "rejected",
        "kept",
        "clean_text",
        "contaminated",
        "fingerprint",
        "key",
        "a.b",
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {column: F.lit("mine") for column in extra_columns}
    )

    result = stage(spark, docs, tiny_wiki)
    if name != STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    assert {4, 5, None, 2**63 - 1} <= {row.doc_id for row in output_rows}
    assert {row[column] for row in output_rows for column in extra_columns} == {"mine"}
    assert stage(spark, docs.limit(0), tiny_wiki).collect() == []
