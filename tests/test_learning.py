"""Tests that evaluate the ML models on held-out data and against brute-force results."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, run_sql, sorted_rows, table
from wikisift.analytics.categories import get_title_categories
from wikisift.analytics.pages import get_distinct_titles
from wikisift.learning import calibration, classifier, forecast, similarity, suggestions
from wikisift.plans import learning
from wikisift.sources.tables import read_table, read_tables
from wikisift.topics.models import TokenModel


@pytest.fixture(params=["small_wiki", "odd_wiki"])
def wiki(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(wiki, name):
    return pd.read_parquet(f"{wiki}/{name}.parquet")


def reference_title_vectors(wiki, titles):
    embeddings = {
        row.token: row.vector.astype(float)
        for row in read_pandas_table(wiki, "token_vectors").itertuples()
    }
    tokens = {
        title: map(str.lower, regex.findall(r"\p{L}+", title)) for title in titles
    }
    vectors_by_title = {
        title: [embeddings[token] for token in tokens[title] if token in embeddings]
        for title in tokens
    }
    return {
        title: sum(vectors) for title, vectors in vectors_by_title.items() if vectors
    }


def reference_unit_vectors(wiki):
    vectors = reference_title_vectors(
        wiki, read_pandas_table(wiki, "title_lines").title
    )
    return {
        title: vector / np.linalg.norm(vector)
        for title, vector in vectors.items()
        if vector.any()
    }


@pytest.mark.parametrize(
    "wiki, least", [("small_wiki", 0.25), ("medium_wiki", 0.55)], indirect=["wiki"]
)
def test_classifier_accuracy_on_held_out_reviews(spark, wiki, least, folder):
    reviews_df = read_table(spark, wiki, "topic_reviews")
    _, metrics = classifier.train_on_reviews(
        reviews_df, learning.FIRST_TEST_DAY, folder
    )
    predictions_pdf = classifier.predict(
        get_distinct_titles(reviews_df), TokenModel.load(spark, folder)
    ).toPandas()

    reviews_pdf = read_pandas_table(wiki, "topic_reviews").dropna()
    is_train = reviews_pdf.reviewed_at < pd.Timestamp(learning.FIRST_TEST_DAY)
    test_pdf = reviews_pdf[
        ~is_train & ~reviews_pdf.title.isin(reviews_pdf.title[is_train])
    ].merge(predictions_pdf, on="title")
    assert metrics == (
        len(test_pdf),
        pytest.approx((test_pdf.topic == test_pdf.label).mean()),
    )
    assert metrics.accuracy >= least


def test_classifier_labels_every_listed_or_reviewed_title(spark, odd_wiki):
    predictions_pdf = learning.title_topic_classifier(spark, odd_wiki).toPandas()
    reviews_pdf = read_pandas_table(odd_wiki, "topic_reviews")
    assert sorted(predictions_pdf.title) == sorted(
        {*reviews_pdf.title, *read_pandas_table(odd_wiki, "title_lines").title} - {""}
    )
    assert predictions_pdf.topic.isin(reviews_pdf.label.dropna()).all()
    assert predictions_pdf.confidence.between(0, 1).all()


def test_classifier_ignores_case_and_held_out_reviews(spark, odd_wiki, tmp_path):
    reviews_df = read_table(spark, odd_wiki, "topic_reviews")
    train_df = reviews_df.where(
        F.col("reviewed_at") < learning.FIRST_TEST_DAY
    ).repartition(3)
    titles_df = spark.createDataFrame(
        [["Apple pear"], ["APPLE PEAR"], ["Unheard"], ["7"]], "title string"
    )
    models = [
        classifier.train_on_reviews(df, learning.FIRST_TEST_DAY, f"{tmp_path}/{index}")[
            0
        ]
        for index, df in enumerate([reviews_df, train_df])
    ]
    full_predictions, train_only_predictions = (
        sorted_rows(classifier.predict(titles_df, model)) for model in models
    )
    assert full_predictions == train_only_predictions
    assert full_predictions[1][1:] == full_predictions[2][1:]
    assert all(
        topic in models[0].labels and 0 < confidence <= 1
        for _, topic, confidence in train_only_predictions
    )


@pytest.mark.parametrize(
    "wiki, least", [("small_wiki", 0.5), ("medium_wiki", 0.8)], indirect=["wiki"]
)
def test_distilled_model_agrees_with_teacher_on_unseen_titles(spark, wiki, least):
    predictions_pdf = (
        learning.topic_model_distillation(spark, wiki).toPandas().set_index("title")
    )
    assert (
        predictions_pdf.listed
        == predictions_pdf.index.isin(read_pandas_table(wiki, "title_lines").title)
    ).all()
    labels_pdf = read_pandas_table(wiki, "topic_labels").sort_values("pos")
    matches_teacher = [
        predictions_pdf.predicted[title]
        == labels_pdf.label.iloc[np.argmax(np.stack(labels_pdf.vector) @ vector)]
        for title, vector in reference_title_vectors(
            wiki, predictions_pdf.index[~predictions_pdf.listed]
        ).items()
    ]
    assert np.mean(matches_teacher) >= least


def test_calibration_minimizes_log_loss(spark, wiki):
    labels_pdf = read_pandas_table(wiki, "topic_labels")
    reviews_pdf = read_pandas_table(wiki, "topic_reviews")
    vectors = reference_title_vectors(wiki, reviews_pdf.title)
    valid_pdf = reviews_pdf[
        reviews_pdf.label.isin(labels_pdf.label) & reviews_pdf.title.isin(vectors)
    ]
    logits = np.stack(valid_pdf.title.map(vectors)) @ np.stack(labels_pdf.vector).T
    target_logits = logits[
        np.arange(len(valid_pdf)), valid_pdf.label.map(list(labels_pdf.label).index)
    ]

    def log_loss(factor):
        return np.mean(
            np.logaddexp.reduce(factor * logits, axis=1) - factor * target_logits
        )

    actual = learning.topic_score_calibration(spark, wiki).first()
    assert actual == pytest.approx(
        (len(valid_pdf), actual.factor, log_loss(1), log_loss(actual.factor))
    )
    candidate_factors = [
        *np.geomspace(0.01, 100, 200),
        actual.factor * 1.0001,
        max(actual.factor * 0.9999, 0.01),
    ]
    assert log_loss(actual.factor) <= min(map(log_loss, candidate_factors))


@pytest.mark.parametrize(
    "title, label, factor", [("a", "art", 100), ("a", "law", 0.01), ("b", "art", 0.01)]
)
def test_calibration_factor_stays_within_bounds(spark, title, label, factor):
    weights = [("a", [1.0, 0.0]), ("b", [2.0, 2.0])]
    model = TokenModel(
        ["art", "law"],
        spark.createDataFrame(weights, "token string, logits array<double>"),
    )
    reviews_df = spark.createDataFrame([(title, label)], "title string, label string")
    assert calibration.calibrate(reviews_df, model).factor == factor


def test_clusters_are_compact_converged_and_deterministic(spark, wiki):
    assignments = dict(learning.title_clusters(spark, wiki).collect())
    vectors = reference_unit_vectors(wiki)
    assert assignments.keys() == set(read_pandas_table(wiki, "title_lines").title) - {
        ""
    }
    assert {
        title for title, cluster in assignments.items() if cluster is not None
    } == vectors.keys()

    matrix = np.stack(list(vectors.values()))
    cluster_ids, cluster_indices = np.unique(
        [assignments[title] for title in vectors], return_inverse=True
    )
    centroids = np.stack(
        [
            matrix[cluster_indices == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    squared_distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(26))
    assert len(cluster_ids) >= min(24, len(np.unique(matrix.round(9), axis=0)))
    assert np.mean(squared_distances.argmin(axis=1) == cluster_indices) >= 0.95
    assert ((matrix - centroids[cluster_indices]) ** 2).sum() <= 0.45 * (
        (matrix - matrix.mean(axis=0)) ** 2
    ).sum()

    titles_df, token_vectors_df = read_tables(
        spark, wiki, "title_lines", "token_vectors"
    )
    assert (
        dict(
            similarity.cluster_titles(
                get_distinct_titles(titles_df).repartition(7), token_vectors_df
            ).collect()
        )
        == assignments
    )


def test_related_titles_approximate_nearest_neighbors(spark, wiki, any_size):
    related_pdf = learning.related_titles(spark, wiki).toPandas()
    vectors = reference_unit_vectors(wiki)
    assert set(related_pdf.title) == vectors.keys()
    within_tolerance = []
    matrix = np.stack(list(vectors.values()))
    for title, neighbors_pdf in related_pdf.sort_values("rank").groupby("title"):
        assert list(neighbors_pdf["rank"]) == [1, 2, 3, 4, 5]
        assert len(set(neighbors_pdf.related) - {title}) == 5
        assert neighbors_pdf.similarity.is_monotonic_decreasing
        assert np.allclose(
            neighbors_pdf.similarity,
            [vectors[title] @ vectors[neighbor] for neighbor in neighbors_pdf.related],
        )
        within_tolerance += list(
            neighbors_pdf.similarity >= np.sort(matrix @ vectors[title])[-6] - 0.01
        )
    assert np.mean(within_tolerance) >= 0.9


@pytest.mark.parametrize("wiki", ["small_wiki", "medium_wiki"], indirect=True)
def test_forecast_beats_seasonal_naive_baseline(spark, wiki):
    _, rows = run_sql(
        wiki,
        """SELECT title, dt, sum(views) FROM pageviews WHERE project = 'simple.pedia' AND agent = 'user'
           AND title IS NOT NULL AND views > 0 GROUP BY ALL""",
    )
    daily_views = Counter({(title, day): views for title, day, views in rows})
    results = forecast.backtest(
        read_table(spark, wiki, "pageviews"), date(2024, 12, 31)
    ).collect()

    titles = {title for title, day in daily_views if day.month == 12}
    assert_rows_equal(
        [row[:2] for row in results],
        [(t, date(2025, 1, d)) for t in titles for d in range(1, 8)],
    )
    assert all(row.actual == daily_views[row.title, row.dt] for row in results)
    baseline_error = sum(
        abs(row.actual - daily_views[row.title, row.dt - timedelta(7)])
        for row in results
    )
    assert sum(abs(row.actual - row.forecast) for row in results) < baseline_error
    assert (
        0.5
        < sum(row.forecast for row in results) / sum(row.actual for row in results)
        < 2
    )


def test_forecast_does_not_leak_future_data(spark, odd_wiki):
    pageviews_df = read_table(spark, odd_wiki, "pageviews")
    cutoff_date = date(2024, 12, 31)
    forecasts = sorted_rows(forecast.forecast_views(pageviews_df, cutoff_date))
    history_df = pageviews_df.where(F.col("dt") <= cutoff_date).repartition(3)
    assert_rows_equal(forecast.forecast_views(history_df, cutoff_date), forecasts)
    assert forecasts and all(0 <= value < np.inf for *_, value in forecasts)


def test_old_observations_still_affect_forecast(spark):
    def forecast_next_day(oldest_views):
        cutoff_date = date(2024, 12, 31)
        base_row = {"project": "simple.pedia", "agent": "user", "title": "A"}
        views_by_age = dict.fromkeys(range(300), 20) | {300: oldest_views}
        rows = [
            base_row | {"dt": cutoff_date - timedelta(age), "views": views}
            for age, views in views_by_age.items()
        ]
        # Offset the change with a second title to keep the weekday factors constant.
        rows.append(rows[-1] | {"title": "B", "views": 5 - oldest_views})
        return (
            forecast.forecast_views(
                table(spark, "pageviews", rows), cutoff_date, horizon=1
            )
            .first()
            .forecast
        )

    assert forecast_next_day(0) < forecast_next_day(5) == pytest.approx(20, rel=0.01)


def brute_force_suggestions(categories_by_title):
    """Yield each evaluated title, its held-out category, and its top five candidates by score and by popularity."""
    observed = {
        title: set(names[1:] if len(names) >= 3 else names)
        for title, names in categories_by_title.items()
    }
    category_counts = Counter(name for names in observed.values() for name in names)
    pair_counts = Counter(
        (a, b) for names in observed.values() for a in names for b in names
    )
    for title, names in categories_by_title.items():
        if len(names) >= 3:
            popular = sorted(
                category_counts.keys() - observed[title],
                key=lambda name: (-category_counts[name], name),
            )
            scores = {
                b: max(
                    pair_counts[a, b]
                    / (category_counts[a] + 10)
                    * (pair_counts[a, b] > 1)
                    for a in observed[title]
                )
                for b in popular
            }
            yield title, names[0], sorted(popular, key=scores.get, reverse=True)[
                :5
            ], popular[:5]


def test_suggestions_match_brute_force_scoring(spark, wiki, any_size):
    categories_df = get_title_categories(read_table(spark, wiki, "title_responses"))
    expected = [
        (title, rank, name, name == held_out)
        for title, held_out, top_candidates, _ in brute_force_suggestions(
            dict(categories_df.collect())
        )
        for rank, name in enumerate(top_candidates, 1)
    ]
    assert expected
    assert_rows_equal(suggestions.evaluate_suggestions(categories_df), expected)


def test_rule_search_expands_only_for_titles_with_many_categories(spark):
    shared = [f"Shared {n}" for n in range(40)]
    categories_by_title = {
        f"Title {n}": ["Hidden", f"Kind {n % 12}", f"Kind {n % 12 + 1}", "Common"]
        for n in range(60)
    }
    categories_by_title |= {
        "Long": ["Hidden", *shared, *(f"Own {n}" for n in range(1160))],
        "Medium": ["Hidden", *shared],
    }
    expected = [
        (title, rank, name, False)
        for title, _, top_candidates, _ in brute_force_suggestions(categories_by_title)
        for rank, name in enumerate(top_candidates, 1)
    ]
    categories_df = spark.createDataFrame(
        categories_by_title.items(), "title string, categories array<string>"
    )
    with patch.object(
        suggestions, "_best_so_far", wraps=suggestions._best_so_far
    ) as search_spy:
        assert_rows_equal(suggestions.evaluate_suggestions(categories_df), expected)
    assert [
        (call.args[0].count(), call.args[3]) for call in search_spy.call_args_list
    ] == [(62, 15), (2, 120)]


def test_suggestions_beat_popularity_baseline(spark, small_wiki):
    categories_df = get_title_categories(
        read_table(spark, small_wiki, "title_responses")
    )
    baseline_hits = [
        held_out in popular
        for _, held_out, _, popular in brute_force_suggestions(
            dict(categories_df.collect())
        )
    ]
    hit_count = suggestions.evaluate_suggestions(categories_df).where("hit").count()
    assert hit_count / len(baseline_hits) >= np.mean(baseline_hits) + 0.05
