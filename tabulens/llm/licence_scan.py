"""Detect each document's licence by classifying its paragraphs.

A trained classifier predicts each paragraph's licence family, and similarity to that family's
templates confirms the prediction. The model is embedded as array literals in a single column
expression, so the scan needs no shuffle or Python UDF.
"""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.draws import DEFAULT_SEED, uniform, uniform_index
from tabulens.llm.columns import let, text_or_empty, extract_words
from tabulens.llm.licence_model import MIN_SIMILARITY, UNKNOWN, LicenceModel
from tabulens.llm.licence_notices import NOTICES

SAMPLE_ROWS = 1_000
MIN_PROBABILITY = 0.5

# A line ending in a letter, digit, comma or semicolon is treated as wrapped and continues the
# paragraph unless a blank line follows.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[\x20\t\r]*+\n|(?<![\p{L}\p{N},;]\r?\n))"


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_rows: int = SAMPLE_ROWS,
) -> LicenceModel:
    """Train on `notices`, with up to `sample_rows` random paragraphs as background text."""
    text = text_or_empty()
    is_sampled = (
        uniform("licence sample", DEFAULT_SEED, text) * docs.count() < sample_rows
    )
    paragraph = let(
        F.split(text, _PARAGRAPH_BREAK_PATTERN),
        lambda parts: parts[
            uniform_index(F.size(parts), "paragraph", DEFAULT_SEED, text)
        ],
    )
    paragraphs_df = (
        docs.where(is_sampled).select(paragraph.alias("paragraph")).distinct()
    )
    sample_df = paragraphs_df.orderBy(F.xxhash64("paragraph")).limit(sample_rows)
    return LicenceModel.fit(notices, [row.paragraph for row in sample_df.collect()])


def classify_paragraph(paragraph: Column, model: LicenceModel) -> Column:
    """Return a struct of the predicted `family`, its `probability` and the template `similarity`.

    Ties resolve to the first family. Similarity is the fraction of a template's bigrams found in
    the paragraph, maximized over the family's templates. It is null for `unknown`.
    """
    weights = literal_array(model.weights.round(6), "array<double>")
    templates = literal_array(model.templates, "array<array<int>>")

    def add_weights(logits: Column, feature: Column) -> Column:
        return F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        )

    def build_prediction(features: Column, logits: Column, best_idx: Column) -> Column:
        exp_sum = F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logits[best_idx])
        )
        similarities = F.transform(
            templates[best_idx],
            lambda t: F.size(F.array_intersect(t, features)) / F.size(t),
        )
        return F.struct(
            literal_array(model.families, "string")[best_idx].alias("family"),
            (1 / exp_sum).alias("probability"),
            F.array_max(similarities).alias("similarity"),
        )

    def predict(features: Column) -> Column:
        return let(
            F.aggregate(features, literal_array(model.bias, "double"), add_weights),
            lambda logits: let(
                F.array_position(logits, F.array_max(logits)) - 1,
                lambda best_idx: build_prediction(features, logits, best_idx),
            ),
        )

    return let(_extract_features(paragraph, model), predict)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `licence`, `probability`, `similarity` and `notices` for each row.

    `notices` lists the paragraphs (zero-indexed) classified into a known family. A notice is
    `confirmed` if it meets both thresholds. `licence` is the family of the most probable confirmed
    notice (first on ties), or `unknown` if there is none, as for a null or empty text. Texts are
    not truncated. Each input row yields one row, including duplicates and null ids.
    """

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def build_notice(prediction: Column) -> Column:
            is_confirmed = (prediction["probability"] >= min_probability) & (
                prediction["similarity"] >= min_similarity
            )
            notice = prediction.withField("paragraph", index).withField(
                "confirmed", is_confirmed
            )
            return F.when(prediction["family"] != UNKNOWN, notice)

        return let(classify_paragraph(paragraph, model), build_notice)

    def get_most_probable(confirmed: Column) -> Column:
        sort_keys = F.transform(
            confirmed, lambda x, i: F.struct(-x["probability"], i.alias("i"))
        )
        return F.get(confirmed, F.array_min(sort_keys)["i"])

    notices = F.array_compact(
        F.transform(F.split(text_or_empty(), _PARAGRAPH_BREAK_PATTERN), detect_notice)
    )
    best_notice = let(
        F.filter("notices", lambda notice: notice["confirmed"]), get_most_probable
    )
    licence = F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence")
    return (
        docs.select("doc_id", notices.alias("notices"))
        .withColumn("best", best_notice)
        .select("doc_id", licence, "best.probability", "best.similarity", "notices")
    )


def _extract_features(paragraph: Column, model: LicenceModel) -> Column:
    """Return the feature ids of the model's n-grams that occur in the paragraph."""
    # Spark map lookups are linear scans, so hash the words into many small maps.
    buckets = [{} for _ in model.ngrams]
    successors = [{} for _ in model.ngrams]
    for (first, *rest), feature_id in model.ngrams.items():
        if rest:
            successors[model.ngrams[(first,)]][rest[0]] = feature_id
        else:
            buckets[zlib.crc32(first.encode()) % len(buckets)][first] = feature_id
    unigram_maps, bigram_maps = (
        literal_array(x, "map<string, int>") for x in (buckets, successors)
    )

    def encode_words(words: Column) -> Column:
        def add_bigrams(unigram_ids: Column) -> Column:
            bigram_ids = F.transform(
                unigram_ids, lambda x, i: bigram_maps[x][F.get(words, i + 1)]
            )
            return F.array_compact(F.array_union(unigram_ids, bigram_ids))

        return let(
            F.transform(words, lambda w: unigram_maps[F.crc32(w) % len(buckets)][w]),
            add_bigrams,
        )

    return let(extract_words(paragraph), encode_words)
