"""Mask personal data (PII) and the terms that could disclose it (Sánchez and Batet 2016).

Protected entities are detected with regular expressions. A reader who knows the corpus may still
infer a masked entity c from a co-occurring term t, which reveals PMI(c, t) of the entity's
IC(c) = -log p(c) bits. A term that discloses too large a fraction is generalised, or removed if its
generalisation also discloses too much.

Counts cover full documents across the corpus and use map-side aggregation. A pair is pruned only
if its term and entity frequencies rule out disclosure. Everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.llm import spans
from tabulens.llm.columns import WORD_PATTERN, let, running, text_or_empty
from tabulens.runtime import Lookup, materialize

ENTITY_KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "generalised", "removed"

# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def truncate(term: Column) -> Column:
    """Generalise a term to its prefix, as is common for postcodes and surnames."""
    return F.concat(F.left(term, F.least(F.lit(3), F.length(term) - 1)), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Disclosure thresholds and the rule for generalising terms.

    A term and an entity co-occur if they appear in the same document, at any distance. The term
    discloses the entity if they co-occur in at least `least_documents` documents and PMI is at
    least `threshold` times IC. `generalise` maps a lowercase term to a broader one.
    """

    threshold: float = 0.9
    least_documents: int = 1
    generalise: Callable[[Column], Column] = truncate

    def term_key(self, word: Column) -> Column:
        return F.xxhash64(F.lower(word))

    def broader_key(self, word: Column) -> Column:
        return F.xxhash64(F.lit("broader"), self.generalise(F.lower(word)))

    def keys(self, words: Column) -> Column:
        """Return the distinct hash keys for an array of words and their generalisations."""

        def build_keys(distinct_words: Column) -> Column:
            term_keys = F.transform(distinct_words, self.term_key)
            broader_keys = F.transform(distinct_words, self.broader_key)
            return F.array_union(term_keys, broader_keys)

        return let(F.array_distinct(words), build_keys)


def find_entities(text: Column) -> Column:
    """Return email, IP address, card and phone number spans, ordered by kind and then start.

    IP octets must be at most 255. Card numbers need 13 to 19 digits and a valid Luhn checksum.
    Phone numbers need 9 to 15 digits.
    """

    def is_ip(value: Column) -> Column:
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )

    def is_card(value: Column) -> Column:
        return F.length(_extract_digits(value)).between(13, 19) & _passes_luhn(
            _extract_digits(value)
        )

    def is_phone(value: Column) -> Column:
        return F.length(_extract_digits(value)).between(9, 15)

    numeric_spans = F.concat(
        spans.filter_by_value(spans.find(text, _IP_PATTERN, "ip"), is_ip),
        spans.filter_by_value(spans.find(text, _CARD_PATTERN, "card"), is_card),
        spans.filter_by_value(spans.find(text, _PHONE_PATTERN, "phone"), is_phone),
    )
    return F.concat(
        F.when(text.contains("@"), spans.find(text, _EMAIL_PATTERN, "email")).otherwise(
            F.array()
        ),
        F.when(text.rlike("[0-9]"), numeric_spans).otherwise(F.array()),
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's `doc_id`, masked `spans` and sanitised `text`.

    Spans from `find_entities` come first, followed by `generalised` and then `removed` terms.
    A term is masked only in documents that mention an entity it discloses, so documents without
    personal data are unchanged. Text is scanned in full, and null is treated as empty. Every row
    counts as a document, including duplicates and null ids. Empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scanned_docs = texts.withColumn("entities", find_entities(F.col("text")))
    is_sensitive = F.size("entities") > 0
    sensitive_docs = materialize(
        scanned_docs.where(is_sensitive).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )

    revealing_terms = _find_revealing_terms(
        sensitive_docs, _find_disclosures(texts, sensitive_docs, policy), policy
    )
    annotated_docs = revealing_terms.attach(sensitive_docs, ["row_no"], "left")
    term_spans = F.when(F.col("revealing").isNotNull(), _term_spans(policy)).otherwise(
        F.array()
    )

    def get_replacement(span: Column) -> Column:
        marker = F.format_string("[%s]", F.upper(span["kind"]))
        generalised_term = policy.generalise(F.lower(span["value"]))
        return F.when(span["kind"] == GENERALISED, generalised_term).otherwise(marker)

    flagged_docs = annotated_docs.select(
        "doc_id", "text", F.concat("entities", term_spans).alias("spans")
    )
    clean_docs = scanned_docs.where(~is_sensitive).select(
        "doc_id", "text", F.array().alias("spans")
    )
    return flagged_docs.unionByName(clean_docs).select(
        "doc_id",
        spans.drop_span_values(F.col("spans")).alias("spans"),
        spans.replace(F.col("text"), F.col("spans"), get_replacement).alias("text"),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _entity_key(mention: Column) -> Column:
    """Hash a normalised entity, so formatting variants of an address or number share a key."""
    kind = mention["kind"]
    value = F.lower(mention["value"])
    return F.xxhash64(
        kind,
        F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(value),
    )


def _explode_entities() -> Column:
    return F.explode(F.array_distinct(F.transform("entities", _entity_key))).alias(
        "entity"
    )


def _explode_terms(policy: SanitisationPolicy) -> Column:
    return F.explode(
        policy.keys(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    ).alias("term")


def _extract_tokens() -> Column:
    """Return entity spans and the word spans that do not overlap them, sorted by start."""

    def drop_overlapping_words(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), span["start"])
            next_start = F.coalesce(F.get(sorted_spans, i + 1)["start"], span["end"])
            return (span["kind"] != "word") | (
                (prev_end <= span["start"]) & (span["end"] <= next_start)
            )

        return F.filter(sorted_spans, should_keep)

    return let(
        spans.sort_by_start(
            F.concat("entities", spans.find(F.col("text"), WORD_PATTERN, "word"))
        ),
        lambda tokens: let(
            running(tokens["end"], F.greatest),
            lambda ends: drop_overlapping_words(tokens, ends),
        ),
    )


def _filter_word_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda token: token["kind"] == "word")


def _find_disclosures(
    texts: DataFrame, sensitive_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the (`term`, `entity`) pairs where the term discloses the entity."""
    num_docs = texts.count()
    information_content = F.log2(num_docs / F.col("n_entity"))

    def is_disclosure(n_both: Column) -> Column:
        pmi = information_content + F.log2(n_both / F.col("n_term"))
        has_min_support = n_both >= policy.least_documents
        return (
            has_min_support
            & (information_content > 0)
            & (pmi >= policy.threshold * information_content)
        )

    def count_frequencies(occurrences: DataFrame, key: str) -> DataFrame:
        counts = occurrences.groupBy(key).agg(F.count("*").alias(f"n_{key}"))
        return counts.where(F.col(f"n_{key}") >= policy.least_documents)

    mentions = sensitive_docs.select("row_no", _explode_entities())
    entity_counts = Lookup.stored(count_frequencies(mentions, "entity"))
    entities = (
        entity_counts.attach(mentions, ["entity"])
        # Entities unique to the same document have identical scores, so keep one representative.
        .groupBy(
            "row_no", "n_entity", F.expr("if(n_entity > 1, entity, NULL) AS recurring")
        )
        .agg(F.min("entity").alias("entity"))
        .drop("recurring")
    )
    doc_terms = sensitive_docs.select("row_no", _explode_terms(policy))
    # A term above this frequency cannot disclose an entity, even if it occurs in all its documents.
    frequency_bound = F.col("n_entity") * F.pow(
        2.0, (1 - policy.threshold) * information_content
    )
    max_frequency = entity_counts.table.agg(F.max(frequency_bound)).first()[0] or 0
    term_counts = count_frequencies(texts.select(_explode_terms(policy)), "term")
    term_counts = term_counts.where(F.col("n_term") <= max_frequency + 1)
    candidate_terms = term_counts.join(
        doc_terms.select("term").distinct(), "term", "left_semi"
    )
    terms = Lookup.stored(candidate_terms).attach(doc_terms, ["term"])
    return (
        Lookup.stored(entities)
        .attach(terms, ["row_no"])
        # The smaller frequency bounds the co-occurrence count, which prunes frequent terms.
        .where(is_disclosure(F.least("n_term", "n_entity")))
        .groupBy("term", "entity", "n_term", "n_entity")
        .agg(F.count("*").alias("n_both"))
        .where(is_disclosure(F.col("n_both")))
        .select("term", "entity")
    )


def _find_revealing_terms(
    sensitive_docs: DataFrame, disclosures: DataFrame, policy: SanitisationPolicy
) -> Lookup:
    """Build a lookup from `row_no` to the term keys that disclose an entity in that document."""
    doc_terms = sensitive_docs.select("row_no", _explode_terms(policy))
    revealing_terms = (
        Lookup.stored(disclosures)
        .attach(doc_terms, ["term"])
        .join(
            sensitive_docs.select("row_no", _explode_entities()),
            ["row_no", "entity"],
            "left_semi",
        )
        .groupBy("row_no")
        .agg(F.collect_set("term").alias("revealing"))
    )
    return Lookup.stored(revealing_terms, 8 * F.size("revealing") + 48)


def _term_spans(policy: SanitisationPolicy) -> Column:
    """Return the spans of a document's `revealing` terms, sorted by kind and then start."""

    def is_revealing(key: Column) -> Column:
        return F.array_contains("revealing", key)

    def classify_word(word: Column) -> Column:
        should_remove = is_revealing(policy.broader_key(word["value"]))
        kind = F.when(should_remove, REMOVED).otherwise(GENERALISED)
        return spans.span(kind, word["start"], word["end"], word["value"])

    revealing_words = spans.filter_by_value(
        _filter_word_tokens(_extract_tokens()),
        lambda w: is_revealing(policy.term_key(w)),
    )
    return F.sort_array(F.transform(revealing_words, classify_word))
