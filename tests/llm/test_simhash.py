import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import assert_rows_equal, collect_shuffle_stats
from wikisift.llm import queries
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.simhash import (
    near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, brute_force_hamming_pairs(distinct_fingerprints, 3)
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_query_matches_brute_force(spark, tiny_wiki):
    rows = (
        read_corpus_table(spark, tiny_wiki, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force_near_duplicates(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, tiny_wiki), expected)


def test_edge_cases_exact_and_near_duplicates_match_brute_force(spark, as_if_large):
    original = prose("original", 1500)
    near_duplicates = [
        (100 + n, original + " " + prose(n, n % 7 + 1)) for n in range(25)
    ]
    rows = (
        EDGE_CASE_ROWS
        + near_duplicates
        + [(200 + n, prose("copied", 30).upper()) for n in range(30)]
    )
    expected = brute_force_near_duplicates(rows)
    assert len({value for _, value, group_id in expected if group_id == 100}) > 3
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows)),
        [(i, signed(v), g) for i, v, g in expected],
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 4096), (3, 4096), (3, 40), (5, 4096)]
)
def test_edges_preserve_connected_components_with_skewed_buckets(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = set(map(signed, fingerprints))

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = near_duplicate_edges(fingerprints_df, distance, bucket_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, as_if_large
):
    a, b, c = (prose(name, 60) for name in "abc")
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.lit(2), "leader": F.lit(3)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [(*row, 1, 2, 3) for row in [(3, a), (3, b), (None, c), (8, None)]],
    )
    assert (
        sum("text" in columns for columns, _ in collect_shuffle_stats(deduplicated_df))
        == 1
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
