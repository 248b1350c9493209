import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan
from wikisift.llm import decontamination, queries
from wikisift.llm.decontamination import with_contamination
from wikisift.llm.sql import read_corpus_sql
from wikisift.llm.suffix_automaton import SuffixAutomaton
from wikisift.llm.window_filter import build_window_filter, list_windows

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_matching_windows(words, items, window_size):
    for item_id, item in items:
        size = min(window_size, len(item))
        windows = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if size else 0):
            if tuple(words[start : start + size]) in windows:
                yield start, start + size, item_id


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS, max_size=5), WORDS, WORDS, st.integers(1, 5))
def test_automaton_finds_every_window_and_the_longest_match(
    items, prefix, suffix, window_size
):
    words = [*prefix, b"unknown", *suffix]
    indexed_items = list(enumerate(items))
    matches = list(SuffixAutomaton(indexed_items, window_size).occurrences(words))
    expected = set(find_matching_windows(words, indexed_items, window_size))
    assert {
        (start, end, item_id)
        for start, end, _, item_ids in matches
        for item_id in item_ids
    } == expected
    item_texts = [b"".join(item) for item in items]
    for _, end, match_length, _ in matches:
        assert match_length == max(
            end - start
            for start in range(end)
            if any(b"".join(words[start:end]) in text for text in item_texts)
        )


def test_query_matches_sql(spark, small_wiki):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_wiki}/{name}.parquet'"
            )
        expected = connection.execute(
            read_corpus_sql("benchmark_contamination")
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, small_wiki), expected)


@pytest.mark.parametrize("automaton_words", [100_000, 45])
def test_edge_case_rows_match_brute_force_with_and_without_sharding(
    spark, automaton_words
):
    rng = random.Random(1)
    items = [(n, prose(n, 30)) for n in (2, 10)]
    items += [
        (3, items[0][1]),
        (3, "two words"),
        (None, "ONE"),
        (4, None),
        (5, "?!"),
        (6, "été"),
    ]
    contaminated_rows = [
        (20 + n, "-".join(text[rng.randint(0, 40) :] for _, text in items[:2]).upper())
        for n in range(9)
    ]
    rows = EDGE_CASE_ROWS + contaminated_rows

    expected = []
    for doc_id, text in rows:
        hits = list(
            find_matching_windows(
                tokenize(text),
                [(item_id, tokenize(item)) for item_id, item in items],
                13,
            )
        )
        hit_positions = {
            position for start, end, _ in hits for position in range(start, end)
        }
        item_ids = sorted({str(item_id) for *_, item_id in hits if item_id is not None})
        expected.append((doc_id, len(tokenize(text)), len(hit_positions), item_ids))
    result = with_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        automaton_words=automaton_words,
    )
    assert_rows_equal(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_sharded_benchmark_materializes_only_candidates_and_preserves_results(spark):
    benchmark = create_benchmark_df(
        spark, [(n, prose(n, 40)) for n in range(6)] + [(6, "Short ITEM")]
    )
    texts = [prose(f"clean {n}", 100) for n in range(200)] + [None, "", "a short-item!"]
    texts += [
        f"{prose(n, 20).upper()} {prose('own', 50)} {prose(5 - n, 40)}"
        for n in range(6)
    ]
    docs = create_documents_df(spark, texts).withColumns(
        {"n_hit": F.lit("mine"), "a.b c": F.col("doc_id")}
    )

    result = with_contamination(docs, benchmark, automaton_words=90)
    expected = with_contamination(docs, benchmark)
    assert result.dtypes == expected.dtypes
    assert collect_by_doc_id(result) == collect_by_doc_id(expected)
    assert result.count() == len(texts)
    assert 7 <= spark.read.parquet(*result.inputFiles()).count() < 20


@pytest.mark.parametrize("max_bytes", [8, 256, 1 << 20])
def test_window_filter_has_no_false_negatives_even_when_saturated(spark, max_bytes):
    items = [
        (n, prose(n, size, "bb")) for n, size in enumerate([1, 2, 12, 13, 14, 400])
    ] + [(9, None)]
    window_filter = build_window_filter(
        list_windows(
            create_benchmark_df(spark, items).withColumn("shard", F.lit(0)), 13
        ),
        max_bytes,
    )
    texts = [
        " ".join(["x", *tokenize(text)[-13:]]).encode().upper().decode()
        for _, text in items[:-1]
    ] + ["", "?!"]
    word_counts, candidate_spans = window_filter.screen(pa.array(texts))
    assert window_filter.cells.nbytes <= max_bytes
    assert word_counts.tolist() == [len(tokenize(text)) for text in texts]
    spans_by_text = [
        {(span["start"], span["end"]) for span in spans}
        for spans in candidate_spans.to_pylist()
    ]
    assert all(
        (1, word_count) in spans
        for word_count, spans in zip(word_counts[:6], spans_by_text)
    )
    assert spans_by_text[6:] == [set(), set()]


def test_salting_hot_passage_preserves_results(spark, request, monkeypatch):
    rng = random.Random(2)
    items = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(2, 12)))) for n in range(30)
    ]
    items = create_benchmark_df(
        spark, [*items, (30, "the passage that everyone quotes")]
    )
    texts = [
        " ".join(rng.choices("abcdefg", k=30))
        + n % 2 * " The passage that everyone quotes."
        for n in range(300)
    ]
    expected = collect_by_doc_id(
        with_contamination(create_documents_df(spark, texts), items, window=4)
    )

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(decontamination, "_LANE_BYTES", 5000)
    assert (
        collect_by_doc_id(
            with_contamination(
                create_documents_df(spark, texts), items, window=4, automaton_words=40
            )
        )
        == expected
    )


@pytest.mark.parametrize("automaton_words", [100, 1])
def test_partial_match_of_another_item_does_not_extend_short_item_match(
    spark, automaton_words
):
    benchmark = create_benchmark_df(spark, [(1, "c d"), (2, "a b c d e f")])
    result = with_contamination(
        create_documents_df(spark, ["a b c d x"]),
        benchmark,
        automaton_words=automaton_words,
    )
    assert_rows_equal(
        result.select("n_hit", "longest_match", "item_ids"), [(2, 2, ["1"])]
    )


@pytest.mark.parametrize("texts", [[], ["nothing alike", None]])
def test_sharded_benchmark_handles_input_without_candidates(spark, texts):
    result = with_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(1, prose(1, 40))]),
        automaton_words=9,
    )
    assert_rows_equal(
        result.select("clean_text", "n_hit", "item_ids"),
        [(text, 0, []) for text in texts],
    )


def test_match_length_and_coverage_thresholds(spark):
    item_words = [f"w{n}" for n in range(20)]
    texts = [
        " ".join(item_words[:match_length] + ["x"] * padding)
        for match_length, padding in [(12, 0), (13, 247), (13, 248)]
    ]
    texts += [f"Before: {', '.join(item_words).upper()}! After.", None]
    result = with_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(1, " ".join(item_words))]),
    )
    assert "Exchange" not in get_physical_plan(result)
    rows = collect_by_doc_id(result)
    assert [rows[n].contaminated for n in range(5)] == [False, True, False, True, False]
    assert (rows[3].clean_text, rows[3].longest_match, rows[3].hit_spans) == (
        "Before: ! After.",
        20,
        [(1, 21)],
    )
    assert (rows[0].clean_text, rows[4].clean_text) == (texts[0], None)


def test_empty_benchmark_produces_no_matches(spark):
    result = with_contamination(
        create_documents_df(spark, ["a b c"]), create_benchmark_df(spark, [])
    )
    assert_rows_equal(
        result.select("n_words", "n_hit", "contaminated"), [(3, 0, False)]
    )
