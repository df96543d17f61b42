"""Pack lexically similar documents into training sequences.

Each context window starts with a seed document and is filled greedily with the unused documents
that BM25 ranks highest across the corpus (Staniszewski et al. 2023). A document that overflows
continues in the next window as its seed, so only the last sequence of each chain needs padding.

A corpus that fits in one shard is packed as a single chain in one task. A larger corpus uses a
sharded index, and every shard is searched for each seed; see `chaining`.
"""

import json
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.functions.draws import DEFAULT_SEED, random_sort_key
from tabulens.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    iter_text_slices,
)
from tabulens.llm.bm25 import Bm25Index, CorpusStatistics, count_terms
from tabulens.llm.chaining import ShardedIndex, chain_documents
from tabulens.llm.columns import text_or_empty
from tabulens.llm.tokenizing import Encoder
from tabulens.runtime import (
    collect_bounded,
    materialize,
    repartition_if_small,
    compute_num_tasks,
)

CONTEXT_WINDOW = 1_024
EOS_TOKEN_ID = 0
SHARD_TOKENS = 2_000_000

# Fixed cost per document, in tokens, which limits the number of documents in a shard.
_DOCUMENT_OVERHEAD = 640
_SHARDS_PER_TASK = 4
# Longer chains need less padding, but more passes over the index.
_WINDOWS_PER_CHAIN = 128
_BYTES_PER_BATCH = 32 * 2**20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_WINDOW,
    eos_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces that pack without gaps.

    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian uint32. Null
    or empty text yields only the EOS token, and long text spans multiple sequences. Score ties
    are broken by a hash, so packing is deterministic. Rows are deduplicated on id and text, null
    ids are preserved, and empty input returns no pieces.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(_vocabulary_size(tokenizer_json), eos_id + 1)
    dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    tokenized = materialize(_tokenize(texts, tokenizer_json, eos_id, dtype))

    doc_freqs, num_docs, num_tokens = _count_document_frequencies(
        tokenized, eos_id, vocab_size, dtype
    )
    corpus_stats = CorpusStatistics.of(doc_freqs, num_docs, num_tokens)
    num_shards = math.ceil((num_tokens + _DOCUMENT_OVERHEAD * num_docs) / shard_tokens)
    keyed_docs = tokenized.withColumn(
        "draw", random_sort_key("packing", DEFAULT_SEED, "doc_id", "ids")
    )
    if num_shards > 1:
        index = ShardedIndex.of(keyed_docs, corpus_stats, num_shards, dtype)
        num_chains = max(num_shards, num_tokens // (_WINDOWS_PER_CHAIN * window))
        try:
            chain_ids, positions = chain_documents(
                index.lengths, index.best_unused, num_chains, window
            )
        finally:
            index.documents.unpersist()
        chained_docs = _with_chain_positions(
            keyed_docs, index.draws, chain_ids, positions
        )
    else:
        chained_docs = keyed_docs.withColumns(
            {"chain": F.lit(0).cast("bigint"), "turn": F.col("draw")}
        )

    def pack_chain(table: pa.Table) -> pa.Table:
        chain = table.sort_by("turn")
        if num_shards == 1:
            ids, lengths = from_binary_array(chain["ids"].combine_chunks(), dtype)
            order = compute_retrieval_order(
                Bm25Index(ids, lengths, corpus_stats), lengths, window
            )
            chain = chain.take(order)
        return _split_chain(chain, window, dtype)

    return (
        chained_docs.repartition(
            compute_num_tasks(spark, num_shards, _SHARDS_PER_TASK), "chain"
        )
        .dropDuplicates(["chain", "turn"])
        .groupBy("chain")
        .applyInArrow(pack_chain, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per `sequence_id` with binary `ids` and its pieces' `doc_ids` and `lengths`.

    A sequence is padded to `window` tokens unless its length is a power of two.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def compute_retrieval_order(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> list[int]:
    """Return document indices in packing order: each seed, then its top unused neighbours."""
    used_mask = np.zeros(len(lengths))
    order = []
    window_tokens = 0
    while len(order) < len(lengths):
        # With no overflow from the previous window, use the first unused document as the seed.
        needs_seed = window_tokens == 0
        scores = used_mask.copy() if needs_seed else used_mask + index.scores(order[-1])
        while window_tokens < window and len(order) < len(lengths):
            best_idx = int(scores.argmax())
            scores[best_idx] = used_mask[best_idx] = -np.inf
            order.append(best_idx)
            window_tokens += lengths[best_idx]
            if needs_seed:
                break
        window_tokens %= window
    return order


def _vocabulary_size(tokenizer_json: str) -> int:
    """Read the vocabulary size from the JSON, so only executors spend memory on the tokenizer."""
    config = json.loads(tokenizer_json)
    added_tokens = {token["content"] for token in config["added_tokens"]}
    return len(added_tokens.union(dict(config["model"]["vocab"])))


def _tokenize(
    texts: DataFrame, tokenizer_json: str, eos_id: int, dtype: np.dtype
) -> DataFrame:
    """Return each `doc_id` with its token `ids`, terminated by `eos_id`."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][row_slice], dtype)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets += np.arange(len(offsets))
                columns = [batch["doc_id"][row_slice], to_binary_array(ids, offsets)]
                yield pa.record_batch(columns, ["doc_id", "ids"])

    return texts.mapInArrow(tokenize_batches, "doc_id bigint, ids binary")


def _count_document_frequencies(
    tokenized: DataFrame, eos_id: int, vocab_size: int, dtype: np.dtype
) -> tuple[np.ndarray, int, int]:
    """Return the document frequency of each token id, and the total document and token counts."""
    count_cols = ["frequency", "tokens"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(count_cols), vocab_size), np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["ids"], _BYTES_PER_BATCH // 16):
                ids, lengths = from_binary_array(batch["ids"][row_slice], dtype)
                totals[0] += np.bincount(
                    count_terms(ids, lengths, vocab_size)[1], minlength=vocab_size
                )
                totals[1] += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([seen_ids, *totals[:, seen_ids]], ["term", *count_cols])

    partial_counts = tokenized.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in ["term", *count_cols])
    )
    totals = np.zeros((vocab_size, len(count_cols)), np.int64)
    for term, *counts in collect_bounded(
        partial_counts.groupBy("term").sum(*count_cols), vocab_size, "token ids"
    ):
        totals[term] = counts
    doc_freqs, token_counts = totals.T
    return doc_freqs, int(doc_freqs[eos_id]), int(token_counts.sum())


def _with_chain_positions(
    docs: DataFrame, sort_keys: np.ndarray, chain_ids: np.ndarray, positions: np.ndarray
) -> DataFrame:
    """Add each document's `chain` and position (`turn`), looked up by its sort key (`draw`).

    Broadcasting sorted arrays costs 16 bytes per document. A join would make the driver JVM hold
    the same data as rows, in its tasks and in a hash table.
    """
    order = np.argsort(sort_keys)
    assignments = [values.astype(np.uint32)[order] for values in (chain_ids, positions)]
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (sort_keys[order], assignments)
    )

    @F.arrow_udf("struct<chain: bigint, turn: bigint>")
    def lookup_position(keys: pa.Array) -> pa.Array:
        lookup_keys, columns = lookup_broadcast.value
        indices = np.searchsorted(lookup_keys, keys.to_numpy())
        fields = [column[indices].astype(np.int64) for column in columns]
        return pa.StructArray.from_arrays(fields, ["chain", "turn"])

    return docs.withColumn("place", lookup_position("draw")).select(
        *docs.columns, "place.*"
    )


def _split_chain(chain: pa.Table, window: int, dtype: np.dtype) -> pa.Table:
    ids, lengths = from_binary_array(chain["ids"].combine_chunks(), dtype)
    doc_offsets = lengths_to_offsets(lengths)
    boundaries = np.union1d(doc_offsets, np.arange(0, len(ids), window))
    doc_idx = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
    sequence_idx, offset = np.divmod(boundaries[:-1], window)
    return pa.table(
        {
            "doc_id": chain["doc_id"].take(doc_idx),
            "start": boundaries[:-1] - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_idx],
            "sequence_id": (chain["chain"][0].as_py() << 32) + sequence_idx,
            "offset": offset,
            "ids": to_binary_array(ids.astype("<u4"), boundaries),
        }
    )
