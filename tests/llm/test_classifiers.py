import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import parquet_writes, settings, collect_shuffle_stats
from wikisift.llm import queries
from wikisift.llm.arrays import sigmoid
from wikisift.llm.corpus import in_fold, labelled_sample, read_corpus_table
from wikisift.llm.kneser_ney import StoredModels
from wikisift.llm.ngram_counts import UNIGRAM_CONTEXT, FOLDS, _emit_partial_ngram_counts
from wikisift.llm.quality_model import Network, train_quality_model, with_quality_score
from wikisift.llm.toxicity import (
    Calibration,
    KneserNeyModels,
    count_ngrams,
    train_toxicity_model,
    with_toxicity_score,
)
from wikisift.llm.word_vectors import learn_word_vectors

QUERIES = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id bigint, quality int, toxic int",
    )


def compute_roc_auc(scores, labels):
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return (positive > negative).mean() + (positive == negative).mean() / 2


@pytest.mark.parametrize("query, label, threshold", QUERIES)
def test_predicts_held_out_labels(spark, medium_wiki, query, label, threshold):
    labels = read_corpus_table(spark, medium_wiki, "labels")
    result = query(spark, medium_wiki).join(labels, "doc_id", "left").toPandas()
    assert len(result) == read_corpus_table(spark, medium_wiki, "documents").count()
    assert (result.predicted == (result.score >= threshold)).all()
    held_out = result[result.held_out & result[label].notna()]
    assert compute_roc_auc(held_out.score.to_numpy(), held_out[label].to_numpy()) > 0.9
    assert (held_out.predicted == held_out[label]).mean() > 0.96
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.035


@pytest.mark.parametrize("query, label, threshold", QUERIES)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, tiny_wiki, folder, query, label, threshold
):
    docs, labels = (
        read_corpus_table(spark, tiny_wiki, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        label, F.when(in_fold(0, 5), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(f"{folder}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    before = collect_by_doc_id(query(spark, tiny_wiki))
    after = collect_by_doc_id(query(spark, folder))
    assert [after[doc_id].score for doc_id in before] == pytest.approx(
        [row.score for row in before.values()], abs=1e-6
    )


def test_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = create_documents_df(spark, [f"text {n}" for n in range(6)])
    labels = create_labels_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 0), (4, 7), (None, 1), (99, 1)],
    )
    assert sorted(labelled_sample(docs, labels, "toxic", 10).collect()) == [
        ("text 0", 1),
        ("text 3", 0),
    ]
    assert labelled_sample(docs, labels, "toxic", 1).count() == 1


@pytest.mark.parametrize(
    "train, score",
    [
        (train_quality_model, with_quality_score),
        (train_toxicity_model, with_toxicity_score),
    ],
)
def test_scores_are_neutral_without_labels_and_higher_with_only_positive_labels(
    spark, train, score
):
    docs = create_documents_df(spark, [prose(n, 30) for n in range(12)] + [None])
    assert {
        row.score
        for row in score(docs, train(docs, create_labels_df(spark, []))).collect()
    } == {0.5}
    positive_labels = create_labels_df(spark, [(n, 1) for n in range(13)])
    assert (
        min(row.score for row in score(docs, train(docs, positive_labels)).collect())
        > 0.5
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    contexts = [("the", "purrs"), ("a", "sleeps"), ("my", "eats")]
    texts = [
        f"{left} {pet} {right}" for left, right in contexts for pet in ("cat", "kitten")
    ] + ["pay more tax today"]
    vectors = learn_word_vectors(create_documents_df(spark, texts))
    cat, kitten, tax, unseen, empty = vectors.pooled(
        pa.array(["cat", "kitten", "tax", "zebra", ""])
    )[:, :-3]
    assert cat @ kitten == pytest.approx(1) and abs(cat @ tax) < 0.5
    assert not unseen.any() and not empty.any()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:1500], labels[:1500], hidden_units=16, seed=0)
    assert (
        (network.probabilities(features[1500:]) > 0.5) == labels[1500:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = (rng.random(len(features)) < sigmoid(features[:, 0])).astype(float)
    overconfident_weights = [
        np.array([[1.0, -1.0]]),
        np.zeros(2),
        np.array([4.0, -4.0]),
        np.zeros(1),
    ]
    network = Network(np.zeros(1), np.ones(1), overconfident_weights)
    network.calibrate(features, labels)
    assert network.temperature == pytest.approx(4, rel=0.1)


def insulting(seed, words):
    """Generate prose with roughly one synthetic insult per 40 words."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(words // 40 + 1):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(["blorg", "SNARF", "grubnik!"])
        )
    return " ".join(tokens)


def test_both_language_models_are_normalized_for_any_context(spark):
    rows = [
        (insulting(n, 60) if n % 4 == 0 else prose(n, 60), int(n % 4 == 0), n % 3)
        for n in range(120)
    ]
    counts = count_ngrams(
        spark.createDataFrame(rows, "text string, label int, fold int")
    )
    models = KneserNeyModels(counts)
    unknown_word = np.uint64(12345)
    words = np.append(counts.words, unknown_word)
    for context in [
        *counts.firsts[::50],
        *counts.words[:20],
        np.uint64(0),
        unknown_word,
    ]:
        probabilities = models.probabilities(np.full_like(words, context), words)
        assert (probabilities > 0).all()
        assert probabilities.sum(axis=1) == pytest.approx([1, 1], abs=1e-4)


def test_partial_ngram_counts_are_sorted_by_ngram_type_and_tally():
    texts = [prose(n % 40, 60) for n in range(60)] + ["", " ?! "]
    (partial_counts,) = _emit_partial_ngram_counts(
        0, 1, 4, [pa.record_batch([texts, np.arange(len(texts)) % 6], ["text", "cell"])]
    )
    assert len(partial_counts) == 4
    for bucket in partial_counts.to_pylist():
        sort_keys = [
            (context == int(UNIGRAM_CONTEXT), tally)
            for context, tally in zip(bucket["previous"], bucket["tally"])
        ]
        assert sort_keys == sorted(sort_keys)


def test_detects_sparse_insults_in_unseen_texts_of_any_length(spark):
    training_texts = [
        insulting(n, 120) if n % 5 == 0 else prose(n, 120) for n in range(300)
    ]
    labels = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = train_toxicity_model(
        create_documents_df(spark, training_texts), labels, class_bytes=100_000
    )
    unseen_texts = [
        generate(f"new {words}", words)
        for words in (30, 300, 10_000)
        for generate in (prose, insulting)
    ]
    result = collect_by_doc_id(
        with_toxicity_score(create_documents_df(spark, [*unseen_texts, None]), model)
    )
    assert [result[n].score > 0.5 for n in range(7)] == [False, True] * 3 + [False]
    assert result[6].log_ratio == 0


def test_toxic_near_duplicates_do_not_bias_scores_for_their_language(spark):
    non_toxic = [prose(n, 120) for n in range(200)] + [
        prose(n, 120, "bb") for n in range(10)
    ]
    toxic = [insulting(f"toxic {n}", 120) for n in range(50)]
    toxic += [f"{prose('post', 300, 'bb')} blorg {n}" for n in range(100)]
    labels = create_labels_df(
        spark, [(n, int(n >= len(non_toxic))) for n in range(len(non_toxic + toxic))]
    )
    model = train_toxicity_model(create_documents_df(spark, non_toxic + toxic), labels)
    result = collect_by_doc_id(
        with_toxicity_score(
            create_documents_df(
                spark, [prose("post", 150, "bb"), insulting("new", 120)]
            ),
            model,
        )
    )
    assert result[0].score < 0.5 < result[1].score


def test_training_counts_words_from_every_labelled_text(spark):
    """Each text is one unique word, so its log ratio favours its class only if it was counted."""
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "concat('w', id) AS text", "int(id % 2) AS toxic"
    )
    ratios = (
        with_toxicity_score(docs, train_toxicity_model(docs, docs))
        .toPandas()
        .groupby("toxic")
        .log_ratio
    )
    assert ratios.max()[0] < ratios.min()[1]


def test_stored_model_scores_match_in_memory_model(spark, as_if_large):
    texts = [insulting(n, 120) if n % 5 == 0 else prose(n, 120) for n in range(300)]
    docs = create_documents_df(spark, [*enumerate(texts, 10), *EDGE_CASE_ROWS])
    labels = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(250)])
    in_memory_model = train_toxicity_model(docs, labels)
    stored_model = train_toxicity_model(docs, labels, class_bytes=4000)
    assert isinstance(in_memory_model.language_models, KneserNeyModels) and isinstance(
        stored_model.language_models, StoredModels
    )
    expected, actual = (
        with_toxicity_score(docs, model)
        .orderBy("doc_id", "text")
        .select("log_ratio", "score")
        .collect()
        for model in (in_memory_model, stored_model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-5)


def test_single_document_words_are_not_shuffled_for_bigram_join(spark):
    rows = [(f"the cat w{n}", n % 2, n % 3) for n in range(30)] + [
        (None, 0, 0),
        ("", 1, 1),
    ]
    counts = count_ngrams(
        spark.createDataFrame(rows, "text string, label int, fold int"), class_bytes=0
    )
    with parquet_writes() as written_dfs, patch("wikisift.llm.kneser_ney.discard"):
        StoredModels(counts, 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_row_counts = [
            sum(task_rows)
            for df in written_dfs[:2]
            for columns, task_rows in collect_shuffle_stats(df)
            if "word_texts" in columns
        ]
    assert shuffled_row_counts == [2, 2]


def test_calibration_and_scoring_share_one_lookup_per_text(spark):
    def collect_scores(df, model):
        scored_df = with_toxicity_score(df, model).orderBy("doc_id", "text")
        return np.array(scored_df.select("log_ratio", "score").collect())

    texts = [insulting(n, 60) if n % 5 == 0 else prose(n, 60) for n in range(150)]
    docs = create_documents_df(spark, [*enumerate(texts, 10), *EDGE_CASE_ROWS])
    unseen_docs = create_documents_df(spark, [insulting("new", 60), None])
    labels = create_labels_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(120)]
        + [(None, 1), (7, 0), (11, 1), (130, None)],
    )
    with parquet_writes() as written_dfs:
        stored_model = train_toxicity_model(
            docs, labels, class_bytes=4000, will_score=True
        )
        actual = collect_scores(docs, stored_model)
    assert sum(df.columns[0] == "text_hash" for df in written_dfs) == FOLDS
    assert ["label", "fold", "text_hash"] in [df.columns for df in written_dfs]

    in_memory_model = train_toxicity_model(docs, labels)
    assert actual == pytest.approx(collect_scores(docs, in_memory_model), abs=1e-5)
    assert collect_scores(unseen_docs, stored_model) == pytest.approx(
        collect_scores(unseen_docs, in_memory_model), abs=1e-5
    )


def test_calibration_weights_entries_by_text_count():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=200)
    lengths = rng.integers(500, size=200)
    text_counts = rng.integers(1, 9, 200)
    ratios = rng.normal(0.02 * labels, 0.02)
    weighted = Calibration.fit(ratios, lengths, labels, 0.1, text_counts)
    expanded = Calibration.fit(
        *(np.repeat(values, text_counts) for values in (ratios, lengths, labels)), 0.1
    )
    assert vars(weighted) == pytest.approx(vars(expanded))


def test_calibration_is_robust_to_outliers_and_discounts_short_texts():
    rng = np.random.default_rng(0)
    ratios = np.concatenate(
        [rng.normal(-0.02, 0.003, 900), rng.normal(0.05, 0.01, 95), np.full(5, 50.0)]
    )
    lengths = np.full(1000, 300)
    labels = np.repeat([0, 1], [900, 100])
    calibration = Calibration.fit(ratios, lengths, labels, prior=0.1)
    assert ((calibration.probabilities(ratios, lengths) > 0.5) == labels).all()
    empty_score, short_score, long_score = calibration.probabilities(
        np.full(3, 0.05), np.array([0, 2, 300])
    )
    assert empty_score < short_score < 0.5 < long_score
