"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations, groupby, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan, settings
from wikisift.operators import skew
from wikisift.operators.cooccurrence import cooccurrence_counts
from wikisift.operators.fingerprints import with_membership, write_fingerprints
from wikisift.operators.heavy_hitters import heavy_hitters
from wikisift.operators.near_matches import one_edit_matches
from wikisift.operators.neighbours import nearest_neighbours
from wikisift.operators.ordering import with_position_and_neighbours
from wikisift.operators.ranking import latest, median_of_counts
from wikisift.operators.subtotals import subtotals
from wikisift.sources.scratch import materialize


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 10 + ["a", "b", ""]
    skewed_df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("a", None),
        ("", 3),
        (None, 4),
        ("unused", 5),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    assert len(skew.find_hot_keys(skewed_df, "key")) == 3
    assert_rows_equal(
        skew.skew_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_skew_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(800_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(800_000).selectExpr("id AS key", "1 AS value")
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        sizes = (
            skew.skew_join(skewed_df, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .sum("value")
            .collect()
        )
    assert sum(size for _, size in sizes) == 800_000
    assert max(size for _, size in sizes) < 800_000 / 4


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew.skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_filter_by_key_presence_avoids_sort_merge_join(spark):
    df = spark.createDataFrame([["7"], ["7"], ["x"], [None]], "key string")
    large_df = spark.range(1000).selectExpr("string(id % 100) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in get_physical_plan(
            skew.filter_by_key_presence(df, large_df, "key")
        )
        assert_rows_equal(
            skew.filter_by_key_presence(df, large_df, "key"), [["7"], ["7"]]
        )
        assert_rows_equal(
            skew.filter_by_key_presence(df, large_df, "key", present=False),
            [["x"], [None]],
        )


def test_latest_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, None, "z"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, time int, number int, value string"
    )
    assert_rows_equal(latest(versions_df, ["key"], ["time", "number"]), rows[2:])


def test_median_of_counts(spark):
    rng = random.Random(1)
    groups = {
        n: [rng.choice([0, 0, 1, 5, 9, 2**60]) for _ in range(n % 9 + 1)]
        for n in range(90)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = median_of_counts(
        spark.createDataFrame(rows, "key int, n bigint"), ["key"], "n"
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize("colours", [2, 8, 9, 32, 33])
def test_subtotals_match_cube(spark, colours):
    df = spark.range(3000).selectExpr(
        "id % 3 AS day",
        f"string(id % {colours}) AS colour",
        "string(id DIV 100 % 2) AS size",
        "pmod(hash(id), 200) AS item",
        "id AS amount",
    )
    cube_df = df.cube("day", "colour", "size").agg(
        F.sum("amount"), F.count_distinct("item")
    )
    actual_df = subtotals(
        df, ["day"], {"colour": "all", "size": "all"}, "amount", "item"
    )
    assert_rows_equal(actual_df, cube_df.dropna(subset="day").fillna("all"))


def test_position_and_neighbours_are_correct_across_partitions(spark, any_size):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, n + 3]), n, rng.choice([None, n])) for n in range(300)
    ]
    expected = []
    for _, group in groupby(sorted(rows), lambda row: row[0]):
        group = list(group)
        padded_values = [None, *(row[2:] for row in group), None]
        expected += [
            (*row, n + 1, padded_values[n], padded_values[n + 2])
            for n, row in enumerate(group)
        ]
    unsorted_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, time int, value int"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        hot_keys = skew.find_hot_keys(unsorted_df, "key")
        assert_rows_equal(
            with_position_and_neighbours(
                unsorted_df, ["key"], ["time"], ["value"], hot_keys
            ),
            expected,
        )


@pytest.mark.parametrize("block", [3, 12, 256])
def test_cooccurrence_counts(spark, any_size, block):
    rng = random.Random(1)
    items = [f"item {n}" for n in range(150)]
    baskets = [
        rng.sample(items, rng.choice([0, 1, 2, 3, 5, 8, 8, 30])) for _ in range(160)
    ]
    baskets += [items, *baskets[:20]]
    totals = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual_df = cooccurrence_counts(
        spark.createDataFrame([[b] for b in baskets], "items array<string>"), block
    )
    assert_rows_equal(
        actual_df,
        [(a, b, n, totals[a], totals[b]) for (a, b), n in pair_counts.items() if n > 1],
    )


def test_cooccurrence_counts_avoid_pair_explosion_on_large_basket(spark):
    baskets = [[f"{n}" for n in range(200_000)], ["1", "2"], ["3", "x"]]
    actual_df = cooccurrence_counts(
        spark.createDataFrame([[b] for b in baskets], "items array<string>")
    )
    assert_rows_equal(actual_df, [("1", "2", 2, 2, 2)])


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_one_edit_matches(spark, any_size):
    rng = random.Random(1)
    texts = {
        "".join(letters) for n in range(1, 5) for letters in product("a 𝛺", repeat=n)
    }
    for length in range(5, 40):
        text = "".join(rng.choices("ab", k=length))
        for position in [0, length, *rng.choices(range(length), k=10)]:
            edited_suffix = (
                rng.choice(["", "a", "b", "𝛺"]) + text[position + rng.randint(0, 1) :]
            )
            texts |= {text, text[:position] + edited_suffix}
    known = {text: rng.random() < 0.5 for text in sorted(texts)}
    expected = {
        a: [b for b in known if known[b] and is_one_edit_apart(a, b)]
        for a in known
        if not known[a]
    }
    actual_df = one_edit_matches(
        materialize(spark.createDataFrame(known.items(), "text string, known boolean"))
    )
    assert_rows_equal(
        actual_df,
        [
            (text, len(matches), min(matches))
            for text, matches in expected.items()
            if matches
        ],
    )


def test_one_edit_matches_handles_very_long_texts(spark):
    text = "".join(random.Random(1).choices("abcé", k=100_000))
    edited_text = text[:70_000] + text[70_001:]
    texts_df = spark.createDataFrame(
        [(text, True), (edited_text, False)], "text string, known boolean"
    )
    assert_rows_equal(one_edit_matches(materialize(texts_df)), [(edited_text, 1, text)])


@pytest.mark.parametrize("members", [0, 1, 63, 1000, 200_000])
def test_fingerprints_are_compact_and_have_no_false_negatives(spark, folder, members):
    texts_df = spark.range(members + 20_000).selectExpr(
        "id", "concat('Title ', id) AS text"
    )
    write_fingerprints(texts_df.where(F.col("id") < members), "text", folder)
    assert (
        sum(file.stat().st_size for file in Path(folder).iterdir())
        <= 4 * members + 4000
    )
    matched_df = with_membership(texts_df, "text", folder, "maybe").where("maybe")
    true_positives, total_positives = matched_df.agg(
        F.count_if(F.col("id") < members), F.count("*")
    ).first()
    assert true_positives == members
    assert total_positives - true_positives <= 3


def test_heavy_hitters_are_exact(spark, any_size):
    df = spark.range(1_200_000, numPartitions=2).selectExpr(
        "IF(id % 1000 = 0, 'tiny', string(id % 2)) AS group",
        "string(IF(id % 3 = 0, id, bigint(100000 / (pmod(hash(id), 100000) + 1)))) AS item",
        "IF(id = 999999, 50000, id % 5 + 1) AS weight",
    )
    item_weights_df = df.groupBy("group", "item").agg(F.sum("weight").alias("weight"))
    exact_df = item_weights_df.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY group) AS total"
    )
    assert_rows_equal(heavy_hitters(df, 0.005), exact_df.where("200 * weight >= total"))


@pytest.mark.parametrize(
    "count, width, tile", [(1, 4, 99), (4, 4, 99), (2000, 32, 9999), (2000, 4, 40)]
)
def test_nearest_neighbours_meet_recall_target(spark, count, width, tile):
    vectors = np.random.default_rng(1).normal(size=(count, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(n), str(n), vector.tolist()) for n, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(
        rows, "item string, query string, vector array<double>"
    )
    actual_pdf = (
        nearest_neighbours(points_df, 6, tile=tile)
        .toPandas()
        .astype({"query": int, "item": int})
    )

    k = min(6, count)
    similarities = vectors @ vectors.T
    assert (
        len(actual_pdf.drop_duplicates(["query", "item"]))
        == len(actual_pdf)
        == count * k
    )
    assert np.allclose(
        actual_pdf.similarity, similarities[actual_pdf["query"], actual_pdf["item"]]
    )
    kth_similarity = np.sort(similarities, axis=1)[:, -k]
    assert (
        np.mean(actual_pdf.similarity >= kth_similarity[actual_pdf["query"]] - 1e-9)
        >= 0.94
    )
