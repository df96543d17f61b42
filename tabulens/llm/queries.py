"""Jobs that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.llm import personal_data, spans
from tabulens.llm.decontamination import find_contamination
from tabulens.llm.embedding_dedup import find_near_duplicate_vectors
from tabulens.llm.katz import KatzModel
from tabulens.llm.katz_scoring import score_documents
from tabulens.llm.language import LanguageModel, identify_languages
from tabulens.llm.licence_scan import fit_licence_model, scan_licences
from tabulens.llm.packing import pack_documents
from tabulens.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tabulens.llm.simhash import find_near_duplicate_groups
from tabulens.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages
from tabulens.sources.tables import load_table

TOKENIZER_FILENAME = "byte_bpe_50k.json"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Select the documents that each model holds out from training for evaluation.
KATZ_HOLDOUT_FILTER = "crc32(string(doc_id)) % 7 = 2"
LANGUAGE_ID_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    scan_results = scan_secrets(load_table(spark, data_dir, "documents"))
    return scan_results.select("doc_id", *_span_summary_columns(PATTERN_KINDS))


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents with their BM25 neighbours into sequences of 1,024 tokens."""
    pieces = pack_documents(
        load_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def katz_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on 6/7 of them and stored in `model_dir`."""
    docs = load_table(spark, data_dir, "documents")
    model = KatzModel.fit(docs.where(~F.expr(KATZ_HOLDOUT_FILTER)), model_dir)
    return score_documents(docs, model).select(
        "doc_id",
        F.expr(KATZ_HOLDOUT_FILTER).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.summary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match."""
    docs = load_table(spark, data_dir, "documents")
    matches = find_contamination(docs, load_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.expr("count(*) AS n_items"),
        F.expr("max(similarity) AS similarity"),
        F.expr("min_by(item_id, struct(-similarity, item_id)) AS best_item"),
    )
    joined = docs.select("doc_id").join(
        match_stats, F.expr("doc_id <=> found_in"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "zeroifnull(similarity) AS similarity",
        "best_item",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licence family of every document."""
    docs = load_table(spark, data_dir, "documents")
    scan_results = scan_licences(docs, fit_licence_model(docs))
    confirmed_expr = "filter(notices, notice -> notice.confirmed)"
    return scan_results.selectExpr(
        "* EXCEPT (notices)",
        f"array_join(sort_array(array_distinct({confirmed_expr}.family)), ',') AS families",
        "bigint(size(notices)) AS n_predicted",
        f"bigint(size({confirmed_expr})) AS n_confirmed",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a SimHash Hamming distance of at most 3."""
    groups = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a third of them from training."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = F.expr(LANGUAGE_ID_HOLDOUT_FILTER)
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's propagated trust score."""
    return classify_pages(load_table(spark, data_dir, "pages"), URL_RULES)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document, and the terms that disclose it."""
    sanitised_docs = personal_data.sanitise(load_table(spark, data_dir, "documents"))
    return sanitised_docs.select(
        "doc_id", *_span_summary_columns(personal_data.ENTITY_KINDS)
    )


def _span_summary_columns(kinds: tuple[str, ...]) -> list[Column]:
    """Return a span count for each of `kinds`, a checksum of those spans, and all `spans`."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    ]
