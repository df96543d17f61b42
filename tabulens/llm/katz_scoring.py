"""Score documents with a persisted Katz backoff model.

Each token's trigram is routed to the shard that holds its context, which backs off as far as its
local tables allow. The few tokens that need a split word's bigram or an unranked word's unigram
complete the backoff through joins. Shards emit packed partial sums, one row per document bucket.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulens.functions.arrays import literal_array
from tabulens.llm import trigrams
from tabulens.llm.batches import find_run_starts, iter_run_slices, iter_text_slices
from tabulens.llm.columns import text_or_empty
from tabulens.llm.katz import (
    NO_CONTEXT,
    STEP_SPARK_CONF,
    KatzModel,
    Vocabulary,
    read_shard,
)
from tabulens.llm.katz_shard import BackoffLevel, apply_backoff
from tabulens.llm.trigrams import BATCH_BYTES, ShardLayout
from tabulens.runtime import (
    Lookup,
    materialize,
    repartition_if_small,
    compute_num_tasks,
)
from tabulens.session import temporary_settings
from tabulens.sources.tables import ResultFolder

TOKENS_PER_TASK = 16_000_000

_TOKENS_PER_BATCH = 2**17
# Log probabilities are summed in fixed point so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**32
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
# Each row holds either the packed partial sums for one document bucket or one pending token.
_PARTIALS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "middle", "last", "bucket"), "int64")
    | {"sums": pa.list_(pa.binary())}
)


def score_documents(
    docs: DataFrame, model: KatzModel, tokens_per_task: int = TOKENS_PER_TASK
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each `doc_id`.

    Tokens are the words of the full text plus an end token, so a null or empty text has one token.
    `score` is their log10 probability, and `base_score` is the same under an add-one smoothed
    unigram model. A model trained on no documents has no known tokens and scores 0. Rows with the
    same id are aggregated into one document, rows with a null id are dropped, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    with temporary_settings(spark, STEP_SPARK_CONF):
        doc_ratio = texts.count() / max(model.vocabulary.summary.documents, 1)
        num_buckets = compute_num_tasks(
            spark, doc_ratio * model.vocabulary.summary.tokens, tokens_per_task
        )
        shard_scores = _score_in_shards(
            texts, model, doc_ratio / tokens_per_task, num_buckets
        )
        partials = ResultFolder.of(spark, None, "katz-scores").write(
            "parts", shard_scores
        )
        pending = materialize(
            partials.where("last IS NOT NULL").select("doc_id", "middle", "last")
        )
        resolved = Lookup.stored(_score_pending_tokens(pending, model)).attach(
            pending, ["middle", "last"]
        )
    return (
        partials.where("bucket IS NOT NULL")
        .repartitionById(num_buckets, F.col("bucket").cast("int"))
        .select("sums")
        .mapInArrow(
            _aggregate_partial_sums,
            ", ".join(f"{name} bigint" for name in ("doc_id", *_SUM_COLUMNS)),
        )
        .unionByName(resolved, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumns(
            {name: F.col(name) / _FIXED_POINT_SCALE for name in ("base_score", "score")}
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def _score_pending_tokens(pending: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the `score` of each pending `last` word given its `middle` word."""
    unigram = F.coalesce("unigram", F.lit(model.vocabulary.summary.unknown))
    probability = F.coalesce("bigram", F.coalesce("weight", F.lit(1.0)) * unigram)
    score = F.rint(F.log10(probability) * _FIXED_POINT_SCALE).cast("bigint")
    return (
        pending.select("middle", "last")
        .distinct()
        .join(model.split_bigrams(), ["middle", "last"], "left")
        .join(model.split_backoffs(), "middle", "left")
        .join(model.unigrams(), "last", "left")
        .select("middle", "last", score.alias("score"))
    )


def _score_in_shards(
    texts: DataFrame, model: KatzModel, tasks_per_token: float, num_buckets: int
) -> DataFrame:
    """Score trigrams by shard, returning partial sums and pending tokens.

    To limit skew, a shard expected to receive too many tokens for one task is replicated, with
    `portion` as the salt.
    """
    vocabulary = model.vocabulary
    discounts = model.discounts
    shards_df = model.shards()
    pair_backoffs = model.pair_backoffs()
    loads = model.counts().select("shard", "tokens").toArrow()
    salt_counts = np.ones(vocabulary.layout().shards, np.int64)
    salt_counts[loads["shard"]] += np.int64(
        tasks_per_token * loads["tokens"].to_numpy()
    )

    requests = repartition_if_small(texts).mapInArrow(
        lambda batches: _build_score_requests(
            batches, vocabulary.layout(), salt_counts
        ),
        "shard int, portion int, trigrams array<binary>, doc_ids array<binary>",
    )
    if salt_counts.max() == 1:
        keys = ["shard"]
        requests = requests.repartition(vocabulary.summary.buckets, "shard")
    else:
        salts = F.sequence(
            F.lit(0), literal_array(salt_counts, "int")[F.col("shard")] - 1
        )
        keys = ["shard", "portion"]
        shards_df = shards_df.withColumn("portion", F.explode(salts))

    def score_group(shard_table: pa.Table, blocks: pa.Table) -> pa.Table:
        if not blocks.num_rows:
            return _PARTIALS_SCHEMA.empty_table()
        sums, pending = zip(
            *_score_shard(shard_table, blocks, vocabulary, discounts, *pair_backoffs)
        )
        return pa.Table.from_batches(
            [_pack_sums_by_bucket(np.hstack(sums), num_buckets), *pending]
        )

    cogrouped = shards_df.groupBy(*keys).cogroup(requests.groupBy(*keys))
    return cogrouped.applyInArrow(score_group, from_arrow_schema(_PARTIALS_SCHEMA))


def _build_score_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, salt_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield packed trigrams and document ids for each text slice, one row per shard and salt."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], BATCH_BYTES):
            codes, lengths = layout.trigrams(batch["text"][text_slice])
            doc_ids = np.repeat(batch["doc_id"][text_slice].to_numpy(), lengths)
            routes = layout.shard_of(codes)
            salted_idx = np.flatnonzero(salt_counts[routes] > 1)
            salts = (
                trigrams.hash_int64(doc_ids[salted_idx])
                % salt_counts[routes[salted_idx]]
            )
            routes[salted_idx] += salts * layout.shards

            routes, positions = zip(*trigrams.group_by_route(routes, codes))
            route_salts, shards = np.int32(np.divmod(routes, layout.shards))
            packed = [
                trigrams.pack_trigrams(codes.take(idx, axis=1)) for idx in positions
            ]
            packed_ids = [trigrams.pack_numbers(doc_ids[idx]) for idx in positions]
            yield pa.record_batch(
                {
                    "shard": shards,
                    "portion": route_salts,
                    "trigrams": packed,
                    "doc_ids": packed_ids,
                }
            )


def _score_shard(
    shard_table: pa.Table,
    blocks: pa.Table,
    vocabulary: Vocabulary,
    discounts: Row,
    pair_totals: np.ndarray,
    pair_weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield partial sums and pending token rows for each batch of request blocks.

    The sums are a matrix with document ids in the first row, then one row per sum column.
    """
    layout = vocabulary.layout()
    unigrams = vocabulary.ranked_probabilities()
    shard = read_shard(shard_table, layout)

    def read_weights(name: str) -> np.ndarray:
        arrays = [
            trigrams.unpack_numbers(x, np.float64)
            for x in shard_table[name].to_pylist()
        ]
        return arrays[0] if arrays else np.empty(0)

    totals = pair_totals[layout.pair_nos(*shard.context_ranks())]
    order3, order2 = shard.trigrams, shard.bigrams
    levels = [
        BackoffLevel(
            order3,
            order3.probabilities(discounts.trigrams, totals),
            read_weights("trigram_weights"),
        ),
        BackoffLevel(
            order2,
            order2.probabilities(discounts.bigrams),
            read_weights("bigram_weights"),
        ),
    ]
    # Each token is the middle word of one trigram, with the end token doubling as the start token.
    # The base score can therefore be summed over middle words, whose counts are available locally.
    local_counts = np.append(shard.bigrams.per_context(shard.bigrams.counts), 0)
    add_one_total = vocabulary.summary.tokens + vocabulary.summary.types + 1

    for codes, doc_ids, doc_idx in _unpack_blocks(blocks):
        # Sort into table order so that lookups access memory sequentially rather than randomly.
        order = np.argsort(contexts := shard.alphabet.contexts(codes))
        middle, first, last = codes.take(order, axis=1)
        contexts = contexts[order]
        doc_idx = doc_idx[order]
        is_split = layout.is_split(middle)
        middle_idx = shard.bigrams.find_contexts(contexts // shard.alphabet.size)
        middle_idx[is_split] = -1
        context_indices = shard.trigrams.find_contexts(contexts), middle_idx
        factors, is_unseen = apply_backoff(
            levels, context_indices, shard.alphabet.letters(last)
        )
        factors[is_unseen] *= pair_weights[
            layout.pair_nos(middle[is_unseen], first[is_unseen])
        ]
        is_pending = is_unseen & (is_split | (last < 0))
        unigram_idx = np.flatnonzero(is_unseen & ~is_pending)
        factors[unigram_idx] *= unigrams[last[unigram_idx]]

        counts = local_counts[middle_idx]
        counts[is_split] = layout.counts[middle[is_split]]
        log_probs = (
            np.rint(np.log10(p) * _FIXED_POINT_SCALE)
            for p in ((counts + 1) / add_one_total, factors)
        )
        sums = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
        for total, terms in zip(sums, (np.ones(len(doc_idx)), counts > 0, *log_probs)):
            np.add.at(total, doc_idx, terms.astype(np.int64))

        context = np.where(
            is_split[is_pending], layout.hashes_of(middle[is_pending]), NO_CONTEXT
        )
        word = layout.hashes_of(last[is_pending])
        pending = _build_partials_batch(
            doc_id=doc_ids[doc_idx[is_pending]], middle=context, last=word
        )
        yield np.vstack([doc_ids, sums]), pending


def _unpack_blocks(blocks: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of unpacked trigrams, document ids and each trigram's index into those ids."""
    parts, num_tokens, doc_offset = [], 0, 0
    for i, (packed, packed_ids) in enumerate(
        zip(blocks["trigrams"], blocks["doc_ids"]), start=1
    ):
        doc_ids, doc_idx = trigrams.unpack_dictionary_encoded(packed_ids.as_py())
        parts.append(
            (trigrams.unpack_trigrams(packed.as_py()), doc_ids, doc_offset + doc_idx)
        )
        num_tokens = num_tokens + len(doc_idx)
        doc_offset = doc_offset + len(doc_ids)
        if num_tokens >= _TOKENS_PER_BATCH or i == blocks.num_rows:
            yield tuple(map(np.hstack, zip(*parts)))
            parts, num_tokens, doc_offset = [], 0, 0


def _pack_sums_by_bucket(sums: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    bucket = trigrams.hash_int64(sums[0]) % num_buckets
    order = np.argsort(bucket, kind="stable")
    packed = [
        trigrams.pack_matrix(sums[:, order[run]])
        for run in iter_run_slices(bucket[order])
    ]
    return _build_partials_batch(bucket=np.unique(bucket), sums=packed)


def _build_partials_batch(**columns: Sequence) -> pa.RecordBatch:
    (num_rows,) = set(map(len, columns.values()))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _PARTIALS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_PARTIALS_SCHEMA)


def _aggregate_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate the packed partial sums by document id."""

    def merge_partials(partials: list[np.ndarray]) -> np.ndarray:
        sums = np.hstack(partials)
        sums = sums.take(np.argsort(sums[0]), axis=1)
        starts = find_run_starts(sums[0])
        return np.vstack([sums[0, starts], np.add.reduceat(sums[1:], starts, axis=1)])

    partials, buffered_bytes = [np.empty((1 + len(_SUM_COLUMNS), 0), np.int64)], 0
    for batch in batches:
        for packed in batch["sums"]:
            partials.append(
                trigrams.unpack_matrix(packed.as_py(), 1 + len(_SUM_COLUMNS))
            )
            buffered_bytes += partials[-1].nbytes
            if buffered_bytes > max(partials[0].nbytes, BATCH_BYTES):
                partials, buffered_bytes = [merge_partials(partials)], 0
    yield pa.record_batch(list(merge_partials(partials)), ["doc_id", *_SUM_COLUMNS])
