"""Synthetic text samples for the tests."""

import random

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "é😀 x\u00a0y\x0bZ \ufeff",
    "a" * 200_000,
)


def generate_text(
    seed: int, num_words: int, vocab_size: int = 5_000, alphabet: str = "aeioubdklmnrst"
) -> str:
    """Generate random digit-free words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(random.Random(word_id).choices(alphabet, k=3 + word_id % 5))

    return " ".join(generate_word() for _ in range(num_words))
