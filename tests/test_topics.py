"""Tests for topic models and labelling jobs. Scorers are stubs with no real topic knowledge."""

import math
import os
import sys
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest
import tokenizers

from tests.support import (
    assert_rows_equal,
    page,
    run_sql,
    settings,
    collect_shuffle_stats,
    sorted_rows,
    stop_at_commit,
    write_chunk,
)
from wikisift.jobs import labelling
from wikisift.operators.skew import HOT_KEY_ROWS
from wikisift.plans import topics
from wikisift.plans.sql import load_equivalent_sql
from wikisift.topics.entailment import EntailmentModel, OnnxLoader, TransformersLoader
from wikisift.topics.labelling import compute_label_scores, with_topic
from wikisift.topics.models import TokenModel
from wikisift.topics.quality import sample_titles_by_topic

REFERENCE_SQL = load_equivalent_sql()


def create_titles_df(spark, *titles):
    return spark.createDataFrame([[title] for title in titles], "title string")


def create_token_model(spark, labels=("art", "law")):
    weights = [("paint", [1.0, 0.0]), ("court", [0.0, 2.0]), ("the", [0.0, 0.0])]
    return TokenModel(
        labels, spark.createDataFrame(weights, "token string, logits array<double>")
    )


def test_title_list_is_categorized_line_by_line(spark, tmp_path, folder, any_size):
    expected = [
        ("Paint", "art (0.73)"),
        ("Paint", "art (0.73)"),
        (" COURT-2paint unknown", "law (0.73)"),
        ("The", "art (0.50)"),
        ("court " * 5000, "law (1.00)"),
        ("Painter", "uncategorized"),
        (" ", "uncategorized"),
    ]
    (tmp_path / "titles.txt").write_text("\n\n".join(title for title, _ in expected))
    categorized = labelling.categorize_title_list(
        spark, f"{tmp_path}/titles.txt", folder, create_token_model(spark)
    )
    assert_rows_equal(categorized.select("title", "category"), expected)
    assert labelling.load_categorized(spark, folder).count() == len(expected)


def test_large_vocabulary_join_is_balanced_and_does_not_shuffle_titles(
    spark, as_if_large
):
    token_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    weights = spark.range(9000).selectExpr(
        f"{token_expr} AS token", "array(1D, 0D) AS logits"
    )
    titles = spark.range(9000).selectExpr(
        f"concat(IF(id % 3 = 0, 'a', {token_expr}), ' ', id) AS title"
    )
    with settings(spark, {HOT_KEY_ROWS: "200", "spark.sql.shuffle.partitions": "12"}):
        scored = TokenModel(["art", "law"], weights).with_logits(titles)
        shuffle_stats = collect_shuffle_stats(scored)
    assert scored.where("logits = array(1D, 0D)").count() == 9000
    assert any("_token" in columns for columns, _ in shuffle_stats)
    for columns, sizes in shuffle_stats:
        assert "_words" not in columns and not {"_token", "title"} <= set(columns)
        assert max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_plain_csv_preserves_all_lines_apart_from_padding_and_outer_pipes(
    spark, odd_wiki
):
    _, expected = run_sql(
        odd_wiki,
        f"FROM title_lines JOIN ({REFERENCE_SQL['label_format']}) USING (title)",
    )
    actual = Counter(sorted_rows(topics.categorized_csv_sink(spark, odd_wiki)))
    assert actual.total() == len(expected)
    assert actual >= Counter(
        (title, text) for _, title, text in expected if title == title.strip(" |")
    )


def test_review_sample_of_dirty_list_covers_every_topic(spark, odd_wiki):
    topic_by_title = {
        title: topic
        for title, topic, _ in run_sql(odd_wiki, REFERENCE_SQL["top_label"])[1]
    }
    sample = topics.topic_review_sample(spark, odd_wiki).toPandas()
    assert sample.title.is_unique
    assert (sample.topic == sample.title.map(topic_by_title)).all()
    assert dict(sample.groupby("topic").weight.sum()) == pytest.approx(
        dict(Counter(topic_by_title.values()))
    )


def test_categorize_dump_resumes_from_saved_title_list(spark, tmp_path, folder):
    dump = write_chunk(
        tmp_path / "dump", "a", [page(title) for title in ("The", "The", "", "7", "8")]
    )
    expected = [("art", 2, 0.5, 0.5), ("uncategorized", 2, 0.5, None)]
    assert_rows_equal(
        labelling.categorize_dump(spark, dump, folder, create_token_model(spark)),
        expected,
    )
    resumed = labelling.categorize_dump(
        spark, f"{dump}/gone", folder, create_token_model(spark), resume=True
    )
    assert_rows_equal(resumed, expected)


def test_refresh_keeps_committed_batches_and_scores_only_new_titles(spark, folder):
    def refresh(titles, label):
        table = labelling.get_topic_table(spark, folder)
        model = create_token_model(spark, (label, "law"))
        return labelling.refresh_topics(
            table, create_titles_df(spark, *titles), model, titles_per_commit=10
        )

    current_titles = ["Paint kept", *(f"Paint {n}" for n in range(20))]
    refresh(["Paint kept", "Paint removed"], "first")
    with stop_at_commit(2):
        refresh(current_titles, "second")
    changes = refresh(current_titles, "third").select("change", "topic").distinct()

    assert_rows_equal(
        changes,
        [
            ("kept", "first"),
            ("removed", "first"),
            ("kept", "second"),
            ("added", "third"),
        ],
    )
    assert_rows_equal(
        labelling.get_topic_table(spark, folder).read().select("title"),
        [[t] for t in current_titles],
    )


def test_scoring_failure_is_isolated_to_failing_title(spark):
    def load_scorer():
        def score(premises, hypotheses):
            if "raises" in premises:
                raise ValueError("too long")
            pairs = zip(premises, hypotheses)
            return [
                math.nan if p == "nan" else float(h == "This example is law.")
                for p, h in pairs
            ]

        return score

    valid_titles = [f"Title {n}" for n in range(100)]
    actual = with_topic(
        create_titles_df(spark, "raises", "nan", *valid_titles),
        EntailmentModel(load_scorer),
    )
    expected = [(title, "law", math.e / (math.e + 25)) for title in valid_titles]
    assert_rows_equal(
        actual,
        [("raises", "uncategorized", None), ("nan", "uncategorized", None), *expected],
    )


def test_model_load_error_fails_job_and_preserves_existing_output(spark, folder):
    titles = create_titles_df(spark, "Paint")
    labelling.categorize(titles, folder, create_token_model(spark))
    with pytest.raises(Exception, match="No such file"):
        labelling.categorize(
            titles, folder, EntailmentModel(OnnxLoader("absent.onnx", "absent.json"))
        )
    assert_rows_equal(
        labelling.load_categorized(spark, folder), [("Paint", "art", 0.73)]
    )


def test_job_fails_when_every_inference_call_fails(spark, folder):
    def load_scorer():
        def score(*_):
            raise MemoryError("no room")

        return score

    with pytest.raises(Exception, match="no room"):
        labelling.categorize(
            create_titles_df(spark, "Paint"), folder, EntailmentModel(load_scorer)
        )
    assert not Path(folder).exists()


def test_transformers_loader_returns_entailment_logit_per_pair(monkeypatch):
    # Both libraries are mocked, so this only verifies how the loader calls them.
    transformers = MagicMock()
    tokenizer = transformers.AutoTokenizer.from_pretrained.return_value
    tokenizer.return_value.to.return_value = {"input_ids": "encoded"}
    model = (
        transformers.AutoModelForSequenceClassification.from_pretrained().to().eval()
    )
    model.config.label2id = {"ENTAILMENT": 0, "CONTRADICTION": 1}
    model.return_value.logits = np.array([[1.0, 2.0], [3.0, 4.0]])
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    monkeypatch.setitem(
        sys.modules, "torch", SimpleNamespace(inference_mode=nullcontext)
    )

    assert TransformersLoader("some-model")()(["a", "b"], ["c", "d"]) == [1.0, 3.0]
    assert tokenizer.call_args.args == (["a", "b"], ["c", "d"])
    model.assert_called_once_with(input_ids="encoded")


def test_model_is_loaded_at_most_once_per_task(spark, tmp_path):
    def load_scorer():
        Path(tmp_path, os.urandom(8).hex()).touch()
        return lambda premises, _: [0.0] * len(premises)

    titles = spark.range(200_000).selectExpr("string(id) AS title")
    assert (
        with_topic(titles, EntailmentModel(load_scorer, ["a", "b"]))
        .where("topic = 'a'")
        .count()
        == 200_000
    )
    assert len(list(tmp_path.iterdir())) <= 8


def build_onnx_sum_model():
    """Build a hand-encoded ONNX protobuf model whose only logit is the sum of the token ids."""

    def encode_message(*fields):
        encoded = b""
        for number, value in fields:
            if isinstance(value, int):
                encoded += bytes(
                    [number << 3, value] if number < 16 else [number << 3, 1, value]
                )
            else:
                encoded += (
                    bytes([number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
                    + value
                )
        return encoded

    def encode_value_info(name, elem_type):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, elem_type)))))
        )

    int64, float32 = 7, 1
    cast_attr = encode_message((1, b"to"), (3, float32), (20, 2))
    axes_attr = encode_message((1, b"axes"), (8, 1), (20, 7))
    graph = encode_message(
        (
            1,
            encode_message(
                (1, b"input_ids"), (2, b"ids"), (4, b"Cast"), (5, cast_attr)
            ),
        ),
        (
            1,
            encode_message(
                (1, b"ids"), (2, b"logits"), (4, b"ReduceSum"), (5, axes_attr)
            ),
        ),
        (2, b"sum"),
        (11, encode_value_info(b"input_ids", int64)),
        (12, encode_value_info(b"logits", float32)),
    )
    return encode_message((1, 7), (7, graph), (8, encode_message((2, 11))))


def test_onnx_model_scores_title_hypothesis_pairs(spark, tmp_path):
    vocabulary = {"[PAD]": 0, "art": 1, "law": 3, "Paint": 2}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[PAD]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").write_bytes(build_onnx_sum_model())
    loader = OnnxLoader(f"{tmp_path}/model.onnx", f"{tmp_path}/tokenizer.json")
    model = EntailmentModel(loader, ["art", "law"])

    logits = model.with_logits(
        create_titles_df(spark, *("Paint " * n for n in range(1, 30)))
    )
    assert_rows_equal(
        logits, [("Paint " * n, [2 * n + 1, 2 * n + 3]) for n in range(1, 30)]
    )
    top_score = 1 / (1 + math.exp(-2))
    scores = compute_label_scores(create_titles_df(spark, "Paint"), model)
    assert_rows_equal(
        scores, [("Paint", "law", top_score, 1), ("Paint", "art", 1 - top_score, 2)]
    )


def test_review_sample_is_uniform_weighted_and_deterministic(spark):
    names = [*(f"Paint {n:04d}" for n in range(2000)), "Court", "Court 2", "Unknown"]
    titles = create_titles_df(spark, *names)
    model = create_token_model(spark)
    sample = sorted_rows(sample_titles_by_topic(titles, model, per_topic=400))

    expected_counts = {("art", 5.0): 400, ("law", 1.0): 2, ("uncategorized", 1.0): 1}
    assert Counter(row[1:] for row in set(sample)) == expected_counts
    quartile_counts = Counter(
        int(title[-4:]) // 500 for title, topic, _ in sample if topic == "art"
    )
    assert all(70 <= count <= 130 for count in quartile_counts.values())
    assert (
        sorted_rows(sample_titles_by_topic(titles.repartition(5), model, per_topic=400))
        == sample
    )
    assert (
        sorted_rows(sample_titles_by_topic(titles, model, per_topic=400, seed=1))
        != sample
    )
