"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import xxhash

END, UNKNOWN = b" end", b" unknown"


def split_words(text: str | None) -> list[bytes]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [word.encode() for word in re.findall(r"[^\x20\x09-\x0D]+", lowercased)]


def _find_spans(text: str | None, detectors: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = (
        r"(?ia)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    detectors = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return sorted(_find_spans(text, detectors), key=lambda span: span[1])


def find_entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return list(map(int, re.findall("[0-9]", match[0])))

    def is_valid_card(match: re.Match) -> bool:
        digits = get_digits(match)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0

    def is_valid_ip(match: re.Match) -> bool:
        return max(map(int, match[0].split("."))) <= 255

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def simhash(text: str | None) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


class KatzTrigramModel:
    """Dictionary-based trigram language model with Katz backoff."""

    def __init__(self, texts: Iterable[str | None]) -> None:
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(3):
                    self.followers[context[start:]][word] += 1
        self.frequencies = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    @staticmethod
    def events(text: str | None) -> list[tuple[tuple, bytes]]:
        tokens = [END, END, *split_words(text), END]
        return [((a, b), c) for a, b, c in zip(tokens, tokens[1:], tokens[2:])]

    def discount(self, context_length: int, count: int) -> float:
        n = {r: self.frequencies[context_length, r] for r in range(1, 7)}
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1.0
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return ratio if 0 < ratio < 1 else 1.0

    def seen(self, context: tuple) -> dict[bytes, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: n * self.discount(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        return {word: n / total for word, n in discounted.items()}

    def weight(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in seen_probs
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: bytes) -> float:
        seen_probs = self.seen(context)
        if word in seen_probs:
            return seen_probs[word]
        if not context:
            return 1 - sum(seen_probs.values())
        return self.weight(context) * self.probability(context[1:], word)

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, add-one unigram score and Katz score."""
        events = self.events(text)
        unigrams = self.followers.get((), Counter())
        counts = [unigrams[word] for _, word in events]
        total = unigrams.total() + len(unigrams) + 1
        base_score = sum(math.log10((n + 1) / total) for n in counts)
        score = sum(math.log10(self.probability(*event)) for event in events)
        return len(events), sum(map(bool, counts)), base_score, score
