"""Language identification using averaged hashed subword embeddings (Joulin et al. 2017).

Each text is represented by the mean of its character n-gram embeddings and classified by a linear
softmax layer. Both are trained with SGD on a bounded sample of labelled texts, part of which is
held out for probability calibration. Inference runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.draws import DEFAULT_SEED, uniform
from tabulens.llm.columns import text_or_empty
from tabulens.runtime import Lookup

UNDETERMINED = "und"
SAMPLE_ROWS = 3_000
# Below this calibrated score a prediction is more likely wrong than right.
MIN_SCORE = 0.5

_BUCKET_BITS = 20
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_EPOCHS = 4
_MIN_STEPS = 6_000
_LEARNING_RATE = 0.3
_HOLDOUT_INTERVAL = 5
_EXCERPT_WORDS = (1, 3, 10)
_SUBWORDS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def hash_subwords(text: str) -> np.ndarray:
    """Hash each character n-gram to a bucket, ignoring case and treating non-letters as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codes.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.uint32)
    codes = np.where(is_letter, codes, _SPACE)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_SUBWORD_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + codes[length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with `embeddings` (at most 64 MB) for trained `buckets` and softmax `weights`.

    The logits of a text with n subwords are scaled by `sharpness` * n / (n + `half_length`), since
    short texts carry less evidence. If a text's coverage (the fraction of its subwords seen in
    training) is below `least_familiar`, its language is treated as unknown.
    """

    languages: tuple[str, ...]
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    least_familiar: float = 0.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "LanguageModel":
        """Train on up to `sample_rows` distinct, untruncated `text` values, balanced by `lang`.

        Rows with a null language or no letters are ignored. If no rows remain, the model predicts
        `und` for every text.
        """
        sample = _balanced_sample(labelled_df, sample_rows)
        languages = tuple(sorted({lang for lang, _ in sample}))
        rng = np.random.default_rng(DEFAULT_SEED)
        training, holdout = [], []
        for label, language in enumerate(languages):
            texts = (text for lang, text in sample if lang == language)
            for i, text in enumerate(texts, start=1):
                split = training if i % _HOLDOUT_INTERVAL else holdout
                split += [
                    (label, example) for example in (text, *_sample_excerpts(text, rng))
                ]
        return cls(languages, *_train_sgd(training, len(languages), rng))._calibrated(
            holdout
        )

    def predict(
        self, text: str, min_score: float = MIN_SCORE
    ) -> tuple[str, float, bool]:
        """Return the top language (first on ties), its probability and whether it is rejected."""
        logits, length, coverage = self._evidence(text)
        if not (length and self.languages):
            return UNDETERMINED, 0.0, True
        probs = _softmax(logits * self.sharpness * length / (length + self.half_length))
        score = float(probs.max())
        is_rejected = score < min_score or coverage < self.least_familiar
        return self.languages[probs.argmax()], score, bool(is_rejected)

    def prediction(self, spark: SparkSession, min_score: float = MIN_SCORE) -> Column:
        """Apply `predict` to `text`, returning a struct of `lang_pred`, `score` and `rejected`."""
        broadcast_embeddings = spark.sparkContext.broadcast(self.embeddings)
        model_without_embeddings = replace(self, embeddings=np.empty(0))
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }

        @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
        def predict_languages(texts: pa.Array) -> pa.Array:
            model = replace(
                model_without_embeddings, embeddings=broadcast_embeddings.value
            )
            predictions = [model.predict(text.as_py(), min_score) for text in texts]
            return pa.array(predictions, pa.struct(fields))

        return predict_languages(text_or_empty())

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.full(2**_BUCKET_BITS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows

    def _evidence(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return a text's logits, subword count and fraction of subwords seen in training."""
        rows = self._row_of_bucket.take(hash_subwords(text))
        known_rows = rows[rows >= 0]
        total = np.zeros(_EMBEDDING_DIM)
        for start in range(0, len(known_rows), _SUBWORDS_PER_BATCH):
            vectors = self.embeddings.take(
                known_rows[start : start + _SUBWORDS_PER_BATCH], axis=0
            )
            total += np.ones(len(vectors), np.float32) @ vectors
        length = max(len(rows), 1)
        return total @ self.weights / length, len(rows), len(known_rows) / length

    def _calibrated(self, holdout: Sequence[tuple[int, str]]) -> "LanguageModel":
        """Return a model whose logit scaling minimizes log loss on the holdout set.

        The coverage threshold is set to half the 5th percentile of the holdout coverage.
        """
        outputs = [(label, *self._evidence(text)) for label, text in holdout]
        valid_outputs = [output for output in outputs if output[2]]
        if not valid_outputs:
            return self
        labels, logits, lengths, coverage = map(np.array, zip(*valid_outputs))
        # Platt's soft targets keep the scale finite when every holdout prediction is correct.
        num_classes = len(self.languages)
        targets = (len(labels) * np.eye(num_classes)[labels] + 1) / (
            len(labels) + num_classes
        )

        def log_loss(scaling: tuple[float, float]) -> float:
            factors = scaling[0] * lengths / (lengths + scaling[1])
            return -(
                targets * np.log(_softmax(logits * factors[:, np.newaxis]) + 1e-300)
            ).sum()

        grid = product(np.geomspace(0.1, 30, 30), (0, 10, 30, 100, 300, 1_000))
        sharpness, half_length = min(grid, key=log_loss)
        threshold = np.quantile(coverage, 0.05) / 2
        return replace(
            self, sharpness=sharpness, half_length=half_length, least_familiar=threshold
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, the calibrated `score` and a `rejected` flag for each row.

    Predictions depend only on the full text. A text is rejected if its score is below `min_score`
    or its subword coverage is too low. A text that is null or has no letters is labelled `und`,
    scores 0 and is rejected. Each input row yields one row, including duplicates and null ids.
    """
    prediction = model.prediction(docs.sparkSession, min_score)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return docs.where(~model.prediction(docs.sparkSession, min_score)["rejected"])


def _balanced_sample(labelled_df: DataFrame, sample_rows: int) -> list[tuple[str, str]]:
    """Sample evenly across languages by text hash, so that duplicate texts count only once."""
    df = labelled_df.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    valid_df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts = Lookup.stored(counts_df, F.octet_length("lang") + 48)
    quota = sample_rows / max(counts.table.count(), 1)
    rank = uniform("language sample", DEFAULT_SEED, "text") * F.col("texts")
    sample_df = (
        counts.attach(valid_df, ["lang"])
        .withColumn("place", rank)
        .where(F.col("place") < quota)
    )
    ordered_df = sample_df.distinct().orderBy("place", "lang").limit(sample_rows)
    return [(row.lang, row.text) for row in ordered_df.collect()]


def _sample_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    """Yield a few random excerpts to augment the data with short examples."""
    words = text.split()
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield " ".join(words[start : start + length])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: Sequence[tuple[int, str]], num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return buckets, embeddings and weights fitted by per-example SGD with learning rate decay."""
    subword_counts = (
        (label, *np.unique_counts(hash_subwords(text))) for label, text in examples
    )
    bags = [
        (label, buckets, counts)
        for label, buckets, counts in subword_counts
        if len(buckets)
    ]
    is_used = np.zeros(2**_BUCKET_BITS, bool)
    for _, buckets, _ in bags:
        is_used[buckets] = True
    bucket_to_row = np.cumsum(is_used, dtype=np.int32) - 1
    bags = [
        (label, bucket_to_row[buckets], np.float32(n / n.sum()))
        for label, buckets, n in bags
    ]

    embeddings = np.zeros((is_used.sum(), _EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_classes)
    ).astype(np.float32)
    num_steps = max(_EPOCHS * len(bags), _MIN_STEPS) if bags else 0
    for step, bag_idx in enumerate(np.resize(rng.permutation(len(bags)), num_steps)):
        label, rows, freqs = bags[bag_idx]
        vectors = embeddings[rows]
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        # Divide by the squared norm so the mean embedding moves equally for long and short texts.
        embeddings[rows] = vectors - np.outer(freqs / (freqs @ freqs), weights @ error)
        weights -= np.outer(mean / (1 + mean @ mean), error)
    return np.flatnonzero(is_used).astype(np.int32), embeddings, weights
