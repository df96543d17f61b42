"""Detect credentials in text using regular expressions and sliding-window Shannon entropy.

The scan is a single column expression: it needs no shuffle or Python UDF and supports streaming.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.llm import spans
from tabulens.llm.columns import let, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"
REDACTION_MARKER = "[SECRET]"

_ASSIGNMENT_PATTERN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"

# Entropy sums use fixed-point integers, so rounding errors do not accumulate as the window slides.
_ENTROPY_SCALE = 2**32


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet for candidate secrets and its entropy threshold over `window` characters."""

    alphabet: str
    window: int
    least_bits: float

    @property
    def candidate_pattern(self) -> str:
        escaped_chars = "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet)
        return f"[{escaped_chars}]{{{self.window},}}"


HEX = CharacterClass(string.hexdigits, 20, 3.0)
BASE32 = CharacterClass(string.ascii_uppercase + "234567", 20, 3.5)
BASE64 = CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0)
CHARACTER_CLASSES = (HEX, BASE32, BASE64)

# Known high-entropy false positives. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    "^[0-9]++$",  # numbers
    "^[A-Z_/-]++$",  # constants and uppercase words
    "^(?:[A-Z]?[a-z]{2,}+|[_/-][a-z]?[0-9]{0,4}+(?![A-Za-z0-9])|[_/-])++$",  # words, names, paths
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # integrity checksums
    "(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a string over the alphabet.

    A window of w characters with counts c has entropy log2(w) - sum(c log2 c) / w. Each step
    updates two counts and adjusts the sum by table lookup. Strings shorter than w return null.
    """
    window = char_class.window
    entropy_terms = [
        round(c * math.log2(max(c, 1)) * _ENTROPY_SCALE) for c in range(window + 2)
    ]
    deltas = literal_array(
        (curr - prev for prev, curr in zip(entropy_terms, entropy_terms[1:])), "bigint"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            remaining_count = acc["counts"][outgoing] - (incoming != outgoing).cast(
                "int"
            )
            decrement = F.when(i >= window, deltas[remaining_count]).otherwise(0)
            total = acc["total"] + deltas[acc["counts"][incoming]] - decrement
            counts = F.transform(
                acc["counts"],
                lambda n, symbol: n
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return make_state(
                counts, total, F.when(i >= window - 1, F.least(acc["least"], total))
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1
    )
    return math.log2(window) - let(symbols, compute_min_total) / float(
        window * _ENTROPY_SCALE
    )


def find_secrets(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the spans of detected secrets, sorted by start and then by kind in the order below.

    `assign` is a password, token or key assignment with a value of 12 or more characters, `access`
    is a cloud access key id, and `hex` is a run of 16 or more hex digits. `entropy` is a maximal
    run from one character class with a window that meets the class's entropy threshold. The
    allow list applies only to `entropy` spans.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            return ~candidate.rlike(allow_pattern) & (
                max_window_entropy(candidate, char_class) >= char_class.least_bits
            )

        candidates = spans.find(text, char_class.candidate_pattern, ENTROPY_KIND)
        return spans.filter_by_value(candidates, is_secret)

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(F.get(sorted_spans, i - 1))
        )

    assignments = spans.filter_by_value(
        spans.find(text, _ASSIGNMENT_PATTERN, "assign"),
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    access_keys = spans.find(text, _ACCESS_KEY_PATTERN, "access")
    hex_spans = spans.find(text, _HEX_PATTERN, "hex")
    entropy_spans = let(
        F.sort_array(F.concat(*map(find_entropy_spans, char_classes))), deduplicate
    )
    return spans.sort_by_start(
        F.concat(assignments, access_keys, hex_spans, entropy_spans)
    )


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` from `find_secrets`, omitting the secret values.

    Text is scanned in full, and null or empty text has no spans. The result has one row per input
    row, including duplicates and null ids. Empty input returns no rows.
    """
    secret_spans = find_secrets(text_or_empty(), char_classes, allow_list)
    return docs.select("doc_id", spans.drop_span_values(secret_spans).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret in `text` with a marker, preserving all rows, columns and nulls."""
    secret_spans = find_secrets(text_or_empty(), char_classes, allow_list)
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", spans.replace(text, secret_spans, lambda _: F.lit(REDACTION_MARKER))
    )
