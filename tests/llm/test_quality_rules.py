import base64
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import assert_rows_equal
from wikisift.llm import queries
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    with_quality_verdict,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_statistics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    n_repeat_words = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(position - 2, 0), position + 1)
        )
        for position in range(len(words))
    )
    n_dup_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def generate_noise_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a\n \n \na\r\na\n\n"),
        (11, "x x x x"),
        (12, "x x x"),
    ]
    assert_rows_equal(
        with_quality_verdict(create_documents_df(spark, rows)).select(BASE_COLUMNS),
        [compute_base_statistics(*row) for row in rows],
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, small_wiki):
    rows = (
        read_corpus_table(spark, small_wiki, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.quality_verdicts(spark, small_wiki)
    assert_rows_equal(
        result.select(BASE_COLUMNS), [compute_base_statistics(*row) for row in rows]
    )
    high_quality_df = result.join(
        read_corpus_table(spark, small_wiki, "labels"), "doc_id"
    ).filter("quality = 1")
    assert high_quality_df.filter("kept = base_failed").isEmpty()


def test_keeps_prose_of_any_length_and_script(spark):
    texts = [
        prose(n_words, n_words, lang)
        for n_words in (50, 150, 700, 3000, 30_000)
        for lang in SYLLABLES
    ]
    assert {
        row.reason
        for row in with_quality_verdict(create_documents_df(spark, texts)).collect()
    } == {None}


def test_compression_rules_reject_texts_that_pass_word_count_rules(spark):
    url_listing = " ".join(
        f"https://shop.example/catalogue/item?page={n}" for n in range(200)
    )
    cases = {
        url_listing: "repetitive",
        generate_noise_text(1, 200): "incompressible",
        f"{url_listing} {generate_noise_text(2, 400)}": "odd_chunks",
        f"{prose(1, 3000)} {generate_noise_text(3, 100)}": None,
        prose(2, 49): "too_short",
        f"{prose(3, 40)} " * 2: "repeated_words",
        "": "too_short",
    }
    result = collect_by_doc_id(
        with_quality_verdict(create_documents_df(spark, list(cases)))
    )
    assert [(result[n].reason, result[n].kept) for n in range(7)] == [
        (reason, reason is None) for reason in cases.values()
    ]
    assert result[6].compression_ratio is None


def test_compression_bounds_depend_on_length_and_are_inclusive():
    rules = QualityRules(
        bands=(CompressionBand(0, 0.5, 0.9), CompressionBand(100, 0.2, 0.6))
    )
    assert [rules.outside_band(99, ratio) for ratio in (0.4, 0.5, 0.9)] == [
        "repetitive",
        None,
        None,
    ]
    assert [rules.outside_band(100, ratio) for ratio in (0.4, 0.9)] == [
        None,
        "incompressible",
    ]
    with pytest.raises(ValueError):
        QualityRules(bands=(CompressionBand(100, 0.2, 0.6),))
