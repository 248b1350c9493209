import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import assert_rows_equal, parquet_writes, get_physical_plan
from wikisift.llm import queries
from wikisift.llm.anchor_filter import build_anchor_filter, may_be_repeated
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.repeats import with_repeats_removed
from wikisift.llm.suffix_sort import SortedStrings, multikey_quicksort


def brute_force_repeats(rows, length):
    """Yield ``(doc_id, byte count, removed spans, kept bytes)`` by counting every ``length``-byte window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result = with_repeats_removed(
        create_documents_df(spark, rows), length, **options
    ).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in result)
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), row.kept)
        for row in result
    ]
    assert_rows_equal(actual, brute_force_repeats(rows, length))


def test_query_matches_brute_force(spark, tiny_wiki):
    rows = (
        read_corpus_table(spark, tiny_wiki, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeats(rows, 200)
    ]
    assert_rows_equal(queries.repeated_passages(spark, tiny_wiki), expected)


def test_edge_case_and_duplicate_rows_match_brute_force(spark, as_if_large):
    assert_matches_brute_force(
        spark,
        EDGE_CASE_ROWS + [(10, prose("repeated row", 40)), (None, None)] * 10,
        200,
    )


@pytest.mark.parametrize(
    "length, alphabet", [(8, "abc\0é"), (17, "ab"), (30, "aaaaab\0")]
)
def test_dense_repeats_are_found_across_many_small_buckets(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 200)))) for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_rows=60)


def test_frequent_passages_near_min_length_are_compared_across_bucket_boundaries(spark):
    """Passages just under the minimum length only count as repeats if a few adjacent bytes also match."""
    rng = random.Random(1)
    passages = [prose(size, 100)[:size] for size in (190, 193, 196)]

    def padding():
        return "".join(rng.choices("abcdef", k=rng.randint(0, 7)))

    assert_matches_brute_force(
        spark,
        [(n, padding() + rng.choice(passages) + padding()) for n in range(900)],
        200,
        bucket_rows=40,
    )


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    at_min = prose(1, 90)[:200]
    below_min = prose(2, 90)[:199]
    split_text = prose(3, 90)[:300]
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    result = collect_by_doc_id(with_repeats_removed(create_documents_df(spark, texts)))
    assert [result[n].clean_text for n in range(7)] == ["12", "34", *texts[2:]]


def test_suffixes_are_extracted_without_join_and_deduplicated_before_sort(spark):
    rows = [
        (0, f"{prose('loop', 60)}\n" * 300),
        (1, prose("loop", 60)),
        (2, prose("other", 5000)),
    ]
    with parquet_writes() as written_dfs:
        assert_matches_brute_force(spark, rows, 200)
    candidates_df = next(df for df in written_dfs if "suffix" in df.columns)
    assert "Join" not in get_physical_plan(candidates_df)
    assert candidates_df.filter("suffix IS NOT NULL").count() < 50


def test_anchor_filter_has_no_false_negatives_and_few_false_positives(spark):
    anchors_df = spark.range(25_000).selectExpr("xxhash64(id % 20000) AS anchor")
    is_candidate = may_be_repeated(
        build_anchor_filter(anchors_df).value, anchors_df.toArrow()["anchor"].to_numpy()
    )
    assert is_candidate[:5000].all() and is_candidate[5000:20_000].mean() < 0.02


def test_clean_text_drops_partial_utf8_characters(spark):
    passage = prose(4, 60)
    result = collect_by_doc_id(
        with_repeats_removed(
            create_documents_df(spark, [f"{passage}éa", f"{passage}èb", None])
        )
    )
    assert (result[0].kept, result[0].clean_text) == (b"\xa9a", "a")
    assert (result[2].kept, result[2].clean_text) == (b"", None)


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3)))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 97, 255]), max_size=20).map(bytes),
        min_size=1,
    )
)
def test_sorted_strings_computes_ranks_and_longest_common_prefixes(strings):
    result = SortedStrings.of(strings)
    sorted_distinct = sorted(set(strings))
    assert [sorted_distinct[rank] for rank in result.rank] == strings
    lcp_lengths = [
        sum(a[:n] == b[:n] for n in range(1, min(len(a), len(b)) + 1))
        for a, b in zip(sorted_distinct, sorted_distinct[1:])
    ]
    assert result.common.tolist() == [0, *lcp_lengths]
