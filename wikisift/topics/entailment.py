"""Zero-shot topic classification with a user-supplied pretrained entailment model.

The title is the premise and each label forms a hypothesis; a label's logit is the model's
entailment logit (Yin, Hay and Roth, "Benchmarking zero-shot text classification", EMNLP 2019).
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wikisift.operators.skew import shuffle_partitions
from wikisift.session import ship_package
from wikisift.settings import DEFAULT_LABELS

log = logging.getLogger(__name__)

# Takes equal-length lists of premises and hypotheses and returns an entailment logit per pair.
PairScorer = Callable[[list[str], list[str]], Sequence[float]]
# Loads a model on an executor. Loaders that compare equal share one cached model per worker.
ScorerLoader = Callable[[], PairScorer]

# A premise and a hypothesis that every working model can score.
SMOKE_TEST_PAIR = ("A song", "This is about music.")


@dataclass(frozen=True)
class OnnxLoader:
    """Loads an ONNX model and its ``tokenizer.json`` from paths accessible to all executors."""

    model_path: str
    tokenizer_path: str
    entailment_index: int = -1
    pad_id: int = 0

    def __call__(self) -> PairScorer:
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_truncation()
        if tokenizer.padding is None:
            tokenizer.enable_padding(pad_id=self.pad_id)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        providers = ["CUDAExecutionProvider", "CPUExecutionProvider"]
        available_providers = [
            name for name in providers if name in onnxruntime.get_available_providers()
        ]
        session = onnxruntime.InferenceSession(
            self.model_path, options, providers=available_providers
        )
        encoding_fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_fields = {
            node.name: encoding_fields[node.name] for node in session.get_inputs()
        }

        def score_pairs(premises: list[str], hypotheses: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(list(zip(premises, hypotheses)))
            input_feed = {
                name: np.array(
                    [getattr(encoding, field) for encoding in encodings], dtype=np.int64
                )
                for name, field in input_fields.items()
            }
            return session.run(None, input_feed)[0][:, self.entailment_index]

        return score_pairs


@dataclass(frozen=True)
class TransformersLoader:
    """Loads a model by name or path. Requires ``transformers`` and ``torch`` on the executors."""

    model: str
    device: str = "cpu"

    def __call__(self) -> PairScorer:
        import torch
        import transformers

        tokenizer = transformers.AutoTokenizer.from_pretrained(self.model)
        classifier = transformers.AutoModelForSequenceClassification.from_pretrained(
            self.model
        )
        classifier = classifier.to(self.device).eval()
        label_to_id = {
            name.lower(): index for name, index in classifier.config.label2id.items()
        }
        entailment_index = label_to_id.get("entailment", -1)

        def score_pairs(premises: list[str], hypotheses: list[str]) -> list[float]:
            inputs = tokenizer(premises, hypotheses, padding=True, return_tensors="pt")
            with torch.inference_mode():
                return (
                    classifier(**inputs.to(self.device))
                    .logits[:, entailment_index]
                    .tolist()
                )

        return score_pairs


@lru_cache(maxsize=1)
def _get_or_load_scorer(loader: ScorerLoader) -> PairScorer:
    scorer = loader()
    # Fail fast so that a broken model is not mistaken for per-title scoring failures.
    if not np.isfinite(scorer([SMOKE_TEST_PAIR[0]], [SMOKE_TEST_PAIR[1]])).all():
        raise ValueError(
            "The entailment model gives no finite score even for a plain title"
        )
    return scorer


@dataclass(frozen=True)
class EntailmentModel:
    """A ``TopicModel`` that scores titles in batches, loading the model once per worker.

    The job fails if the model cannot be loaded or fails the smoke test. A title that cannot be
    scored, such as one over the maximum input length, gets null logits without affecting others.
    """

    loader: ScorerLoader
    labels: Sequence[str] = DEFAULT_LABELS
    template: str = "This example is {}."
    titles_per_call: int = 8

    def with_logits(self, titles: DataFrame) -> DataFrame:
        spark = titles.sparkSession
        ship_package(spark)
        schema = StructType(
            [*titles.schema, StructField("logits", ArrayType(DoubleType()))]
        )
        # Titles are small but inference is slow, so prevent Spark from coalescing partitions by size.
        repartitioned = titles.repartition(shuffle_partitions(spark), "title")
        return repartitioned.mapInArrow(self._score_batches, schema)

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scorer = _get_or_load_scorer(self.loader)
            titles = batch["title"].to_pylist()
            # Batch titles of similar length together to minimize padding.
            sorted_titles = sorted(titles, key=len)
            logits_by_title = {}
            for start in range(0, len(titles), self.titles_per_call):
                logits_by_title |= self._score(
                    scorer, sorted_titles[start : start + self.titles_per_call]
                )
            logits_array = pa.array(
                [logits_by_title.get(title) for title in titles], pa.list_(pa.float64())
            )
            yield batch.append_column("logits", logits_array)

    def _score(self, scorer: PairScorer, titles: list[str]) -> dict[str, np.ndarray]:
        premises = [title for title in titles for _ in self.labels]
        hypotheses = [self.template.format(label) for label in self.labels] * len(
            titles
        )
        try:
            logits = scorer(premises, hypotheses)
        except Exception as exc:
            if len(titles) == 1:
                log.warning("Could not score %r: %s", titles[0], exc)
                return {}
            mid = len(titles) // 2
            return self._score(scorer, titles[:mid]) | self._score(scorer, titles[mid:])
        logit_matrix = np.asarray(logits, dtype=float).reshape(
            len(titles), len(self.labels)
        )
        return {
            title: row
            for title, row in zip(titles, logit_matrix)
            if np.isfinite(row).all()
        }
