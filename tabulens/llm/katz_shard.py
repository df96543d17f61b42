"""Katz backoff (Katz 1987) computations on the n-grams of a single shard."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tabulens.llm.batches import find_sorted, find_run_starts

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Count the n-grams that occur r times, for r from 0 to `MAX_DISCOUNTED_COUNT` + 1."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    )


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Compute the Good-Turing discount ratio for each count r from `counts_of_counts`.

    Falls back to 1 (no discount) where the data are too sparse to give a ratio between 0 and 1.
    """
    mass = np.arange(len(frequencies)) * np.array(frequencies, np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = mass[-1] / mass[1]
        ratios = (mass[2:] / mass[1:-1] - cutoff_correction) / (1 - cutoff_correction)
    return [1.0, *np.where((ratios > 0) & (ratios < 1), ratios, 1.0).tolist(), 1.0]


def merge_trigram_counts(
    parts: list[tuple[np.ndarray, np.ndarray]], ranked: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct trigrams and their summed counts. Clears `parts` in place."""
    alphabet = Alphabet.of(
        np.concatenate([codes[codes < 0] for codes, _ in parts]), ranked
    )
    contexts = np.concatenate([alphabet.contexts(codes) for codes, _ in parts])
    last = np.concatenate([alphabet.letters(codes[2]) for codes, _ in parts])
    counts = np.concatenate([part_counts for _, part_counts in parts])
    parts.clear()
    if alphabet.size**3 < 2**63:
        order = np.argsort(contexts * alphabet.size + last)
    else:
        order = np.lexsort((last, contexts))
    starts = find_run_starts(contexts[order], last[order])
    counts = np.add.reduceat(counts[order], starts)
    order = order[starts]
    local_ids = np.stack(
        [*np.divmod(contexts[order], alphabet.size), last[order]], dtype=np.int32
    )
    return alphabet.codes(local_ids), counts


@dataclass(frozen=True)
class Alphabet:
    """An order-preserving mapping from word codes to dense shard-local ids (`letters`).

    The last id is reserved for out-of-vocabulary words.
    """

    rare: np.ndarray
    ranked: int

    @classmethod
    def of(cls, codes: np.ndarray, ranked: int) -> "Alphabet":
        hashes = np.sort(codes[codes < 0])
        return cls(hashes[find_run_starts(hashes)], ranked)

    @property
    def size(self) -> int:
        return len(self.rare) + self.ranked + 1

    def letters(self, codes: np.ndarray) -> np.ndarray:
        local_ids = codes + len(self.rare)
        rare_idx = np.flatnonzero(codes < 0)
        local_ids[rare_idx] = find_sorted(self.rare, codes[rare_idx]) % self.size
        return local_ids.astype(np.int32)

    def codes(self, local_ids: np.ndarray) -> np.ndarray:
        return np.concatenate([self.rare, np.arange(self.ranked)])[local_ids]

    def contexts(self, trigrams: np.ndarray) -> np.ndarray:
        return self.letters(trigrams[0]) * np.int64(self.size) + self.letters(
            trigrams[1]
        )


class NGramCounts:
    """Counts for n-grams of a single order, sorted by context and last word."""

    def __init__(
        self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, radix: int
    ):
        self.counts, self._radix = counts, radix
        is_new = np.diff(contexts, prepend=-1) != 0
        self.contexts = contexts[np.flatnonzero(is_new)]
        self._context_nos = np.cumsum(is_new) - 1
        self._keys = self._context_nos * radix
        self._keys += words

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._context_nos, values)

    def freed(self, discounts: Sequence[float]) -> np.ndarray:
        """Return the count mass that discounting removes from each context."""
        return self.per_context(
            (1 - np.take(discounts, self.counts, mode="clip")) * self.counts
        )

    def probabilities(
        self, discounts: Sequence[float], totals: np.ndarray | int = 0
    ) -> np.ndarray:
        """Normalize discounted counts by the context total, taken from `totals` for split contexts.

        A context with no discounted counts has 1 added to its total to reserve mass for backoff.
        """
        ratios = np.take(discounts, self.counts, mode="clip")
        local_totals = self.per_context(self.counts) + (
            self.per_context(1 - ratios) == 0
        )
        return (
            ratios * self.counts / np.maximum(local_totals, totals)[self._context_nos]
        )

    def backoff_weights(
        self, probs: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each context's leftover probability mass divided by its lower-order equivalent."""
        return (1 - self.per_context(probs)) / (1 - self.per_context(lower_order_probs))

    def find_contexts(self, contexts: np.ndarray) -> np.ndarray:
        return find_sorted(self.contexts, contexts)

    def find(self, context_idx: np.ndarray, words: np.ndarray) -> np.ndarray:
        return find_sorted(self._keys, context_idx * self._radix + words)


class Shard:
    """Merged trigram counts and the counts of their suffix bigrams."""

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray, ranked: int) -> None:
        self.alphabet = alphabet = Alphabet.of(trigrams, ranked)
        contexts = alphabet.contexts(trigrams)
        last = alphabet.letters(trigrams[2])
        self.trigrams = NGramCounts(contexts, last, counts, alphabet.size)

        suffixes = np.add(contexts, last - contexts % alphabet.size, out=contexts)
        self._by_ending = np.argsort(suffixes).astype(np.int32)
        suffixes[:] = suffixes[self._by_ending]
        self._ending_starts = find_run_starts(suffixes).astype(np.int32)
        self.middle, self.last = np.divmod(suffixes[self._ending_starts], alphabet.size)
        totals = np.add.reduceat(counts[self._by_ending], self._ending_starts)
        self.bigrams = NGramCounts(self.middle, self.last, totals, alphabet.size)

    def context_ranks(self) -> np.ndarray:
        """Return the middle and first word ranks of each trigram context, negative if unranked."""
        local_ids = np.divmod(self.trigrams.contexts, self.alphabet.size)
        return np.subtract(local_ids, len(self.alphabet.rare))

    @cached_property
    def bigram_of_trigram(self) -> np.ndarray:
        run_lengths = np.diff(self._ending_starts, append=len(self._by_ending))
        bigram_idx = np.empty_like(self._by_ending)
        bigram_idx[self._by_ending] = np.repeat(
            np.arange(len(run_lengths)), run_lengths
        )
        return bigram_idx


@dataclass(frozen=True)
class BackoffLevel:
    """The n-grams of one order, with their probabilities and per-context backoff weights."""

    ngrams: NGramCounts
    probabilities: np.ndarray
    weights: np.ndarray


def apply_backoff(
    levels: Sequence[BackoffLevel],
    context_indices: Sequence[np.ndarray],
    words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Katz backoff recursively, highest order first. Index -1 marks an unseen context.

    Returns each word's probability factor and a mask of the words that were not found at any of
    these levels and must back off further.
    """
    if not levels:
        return np.ones(len(words)), np.ones(len(words), bool)
    level, context_idx = levels[0], context_indices[0]
    ngram_idx = level.ngrams.find(context_idx, words)
    factors = np.ones(len(words))
    is_unseen = ngram_idx < 0
    factors[~is_unseen] = level.probabilities[ngram_idx[~is_unseen]]

    unseen = np.flatnonzero(is_unseen)
    weighted = unseen[context_idx[unseen] >= 0]
    factors[weighted] = level.weights[context_idx[weighted]]
    lower_contexts = [indices[unseen] for indices in context_indices[1:]]
    lower_factors, is_unseen[unseen] = apply_backoff(
        levels[1:], lower_contexts, words[unseen]
    )
    factors[unseen] *= lower_factors
    return factors, is_unseen
