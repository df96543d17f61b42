"""Logistic regression that predicts a paragraph's licence family from its word n-grams.

Features are the unigrams and bigrams of the known notices; all other n-grams are ignored. The
`unknown` class is trained on background paragraphs, and probabilities are calibrated by
temperature scaling on a holdout set.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import regex

from tabulens.functions.draws import DEFAULT_SEED
from tabulens.llm.columns import WORD_PATTERN
from tabulens.llm.licence_notices import HARD_NEGATIVES, SUBJECTS, VERBS

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.6

_EXAMPLES_PER_FAMILY = 160
_WORD_DROPOUT_RATE = 0.1
_LONG_NOTICE_WORDS = 14
_HOLDOUT_INTERVAL = 5
_EPOCHS = 30
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_L2_PENALTY = 1e-4

Words = list[str]
NGram = tuple[str, ...]


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier whose `weights` have one row per n-gram and one column per family.

    The first family is `unknown`. `templates` holds each notice's bigram feature ids, by family.
    """

    families: tuple[str, ...]
    ngrams: Mapping[NGram, int]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[list[int]]]

    @classmethod
    def fit(
        cls, notices: Mapping[str, Sequence[str]], paragraphs: Sequence[str]
    ) -> "LicenceModel":
        """Train on augmented notices, using the `paragraphs` that match no notice as negatives."""
        tokenized = [
            [_words(notice) for notice in family] for family in notices.values()
        ]
        vocab = sorted(
            {
                gram
                for family in tokenized
                for words in family
                for gram in _ngrams(words)
            }
        )
        ngrams = {gram: i for i, gram in enumerate(vocab)}
        bigrams = [
            [_pairs(words) for words in family if len(words) > 1]
            for family in tokenized
        ]

        def is_notice(paragraph: Words) -> bool:
            grams = _pairs(paragraph)
            return any(
                len(grams & t) >= MIN_SIMILARITY * len(t)
                for family in bigrams
                for t in family
            )

        background = [
            words for words in map(_words, paragraphs) if not is_notice(words)
        ]
        examples = list(
            _generate_examples(tokenized, background, random.Random(DEFAULT_SEED))
        )
        features = np.zeros((len(examples), len(ngrams) + 1), np.float32)
        features[:, -1] = 1
        for row, (_, paragraph) in zip(features, examples):
            row[[ngrams[gram] for gram in _ngrams(paragraph) & ngrams.keys()]] = 1
        targets = np.eye(len(tokenized) + 1, dtype=np.float32)[
            [label for label, _ in examples]
        ]

        is_holdout = np.arange(len(examples)) % _HOLDOUT_INTERVAL == 0
        weights = _train_adagrad(features[~is_holdout], targets[~is_holdout])
        weights /= _fit_temperature(features[is_holdout] @ weights, targets[is_holdout])
        templates = [[sorted(map(ngrams.get, t)) for t in family] for family in bigrams]
        return cls(
            (UNKNOWN, *notices), ngrams, weights[:-1], weights[-1], [[], *templates]
        )


def _words(text: str) -> Words:
    return regex.findall(WORD_PATTERN, text.lower())


def _pairs(words: Words) -> set[NGram]:
    return set(zip(words, words[1:]))


def _ngrams(words: Words) -> set[NGram]:
    return set(zip(words)) | _pairs(words)


def _generate_examples(
    notices_by_family: Sequence[Sequence[Words]],
    background: Sequence[Words],
    rng: random.Random,
) -> Iterator[tuple[int, Words]]:
    """Yield labelled background and empty paragraphs, plus augmented hard negatives and notices."""
    hard_negatives = list(map(_words, HARD_NEGATIVES))

    def augment(notice: Words) -> Words:
        if notice[0] == "licensed":
            notice = [*_words(rng.choice(SUBJECTS)), rng.choice(VERBS), *notice[1:]]
        if len(notice) > _LONG_NOTICE_WORDS:
            notice = [word for word in notice if rng.random() > _WORD_DROPOUT_RATE]
        return (
            rng.choice(background) + notice
            if background and rng.random() < 0.5
            else notice
        )

    yield from ((0, paragraph) for paragraph in background)
    yield from (
        (0, augment(rng.choice(hard_negatives)))
        for _ in range(3 * _EXAMPLES_PER_FAMILY)
    )
    yield from ((0, []) for _ in range(_EXAMPLES_PER_FAMILY))
    for label, notices in enumerate(notices_by_family, start=1):
        yield from (
            (label, augment(rng.choice(notices))) for _ in range(_EXAMPLES_PER_FAMILY)
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _train_adagrad(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights by minimizing L2-regularized log loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(DEFAULT_SEED)
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(features)), len(features) // _BATCH_SIZE
        ):
            batch_features = features[batch]
            errors = np.exp(_log_softmax(batch_features @ weights)) - targets[batch]
            gradient = batch_features.T @ errors / len(batch) + _L2_PENALTY * weights
            squared_grad_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights.astype(np.float64)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid search for the temperature that minimizes log loss against Platt's soft targets."""
    smoothed = (len(targets) * targets + 1 / targets.shape[1]) / (len(targets) + 1)
    return min(
        np.geomspace(0.2, 5, 41),
        key=lambda t: -(smoothed * _log_softmax(logits / t)).sum(),
    )
