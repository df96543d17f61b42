"""Pack context windows with each seed document's top unused BM25 neighbours across all shards.

The document that overflows a window becomes the seed of the next, so each chain of windows is built
sequentially. Chains are processed round-robin, and one index scan advances many of them by a step.
The search is exact: a block of documents is skipped for a seed only if an upper bound shows that
none of them can be in its top k. This avoids most of the computation, but the remaining cost is
still quadratic in the number of documents.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulens.functions.arrays import literal_array
from tabulens.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    iter_run_slices,
    iter_text_slices,
)
from tabulens.llm.bm25 import (
    Bm25Queries,
    CorpusStatistics,
    Vocabularies,
    quantize_impacts,
    compute_term_impacts,
)
from tabulens.models.histogram_trees import warm_up_allocator
from tabulens.runtime import create_local_dataframe, materialize

# A seed that exhausts its fetched neighbours searches again in the next round.
_SEEDS_AT_ONCE, _NEIGHBOURS_AT_ONCE = 2_048, 256
_BYTES_PER_BATCH = 2 * 2**20
_STRIP_DOCUMENTS = 1_024
_MAX_UINT32 = 2**32 - 1
# `total` is the sum of a document's impacts, which is an upper bound on its score.
_DOCUMENT_SCHEMA = pa.schema(
    {"draw": "i8", "length": "i8", "vocabulary": "i8", "total": "f8"}
    | {"terms": "binary", "impacts": "binary"}
)


@dataclass(frozen=True)
class ShardedIndex:
    """The terms and BM25 impacts of all documents, numbered by shard and then by `draw`.

    `documents` is cached because every scan reads it. Unpersist it after the last scan.
    """

    documents: DataFrame
    shards: int
    draws: np.ndarray
    lengths: np.ndarray
    term_shares: np.ndarray
    dtype: np.dtype

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        corpus_stats: CorpusStatistics,
        num_shards: int,
        dtype: np.dtype,
    ) -> "ShardedIndex":
        """Index the token `ids`, deduplicated by `draw`. Vocabularies are fitted on shard 0 only."""
        shard_id = F.pmod("draw", F.lit(num_shards)).cast("int")
        sample_df = (
            docs_df.select(shard_id.alias("shard"), "draw", "ids")
            .where("shard = 0")
            .distinct()
        )
        vocabularies = _fit_vocabularies(sample_df, corpus_stats, dtype)

        def encode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_text_slices(batch["ids"], _BYTES_PER_BATCH):
                    ids, lengths = from_binary_array(batch["ids"][chunk], dtype)
                    doc_idx, term_ids, impacts = compute_term_impacts(
                        ids, lengths, corpus_stats
                    )
                    impacts, offsets = quantize_impacts(
                        doc_idx, impacts
                    ), lengths_to_offsets(np.bincount(doc_idx))
                    binary_cols = (
                        to_binary_array(values, offsets)
                        for values in (term_ids.astype(dtype), impacts)
                    )
                    clusters = vocabularies.cheapest(doc_idx, term_ids)
                    numeric_cols = [
                        batch["draw"][chunk],
                        lengths,
                        clusters,
                        np.bincount(doc_idx, impacts),
                    ]
                    yield pa.record_batch(
                        [*numeric_cols, *binary_cols], _DOCUMENT_SCHEMA
                    )

        shards_df = materialize(
            docs_df.select("draw", "ids")
            .mapInArrow(encode_documents, from_arrow_schema(_DOCUMENT_SCHEMA))
            .withColumn("shard", shard_id)
            .repartitionById(
                docs_df.sparkSession.sparkContext.defaultParallelism, "shard"
            )
            .dropDuplicates(["shard", "draw"])
            .groupBy("shard")
            .agg(
                F.sort_array(F.collect_list(F.struct(*_DOCUMENT_SCHEMA.names))).alias(
                    "docs"
                )
            )
        )
        metadata = (
            shards_df.select("shard", "docs.draw", "docs.length")
            .toArrow()
            .sort_by("shard")
        )
        draws, lengths = (
            metadata[name].combine_chunks() for name in ("draw", "length")
        )
        doc_offsets = lengths_to_offsets(draws.value_lengths().to_numpy()).tolist()
        if doc_offsets[-1] > _MAX_UINT32:
            raise ValueError(f"An index holds at most {_MAX_UINT32} documents.")
        flattened = (column.flatten().to_numpy() for column in (draws, lengths))
        shard_starts = np.take(
            doc_offsets, np.searchsorted(metadata["shard"], np.arange(num_shards))
        )
        doc_number = F.get(literal_array(shard_starts, "bigint"), "shard") + F.col(
            "place"
        )
        index_df = (
            shards_df.select("shard", F.posexplode("docs").alias("place", "doc"))
            .select(doc_number.alias("number"), "doc.*")
            .drop("draw", "length")
            .sortWithinPartitions(F.desc("total"))
        )
        return cls(
            index_df.persist(), len(metadata), *flattened, vocabularies.shares, dtype
        )

    def best_unused(self, seeds: np.ndarray, is_used: np.ndarray) -> np.ndarray:
        """Return the numbers of each seed's top unused documents across all shards, best first."""
        sc = self.documents.sparkSession.sparkContext
        shares = self.term_shares
        queries_bc = sc.broadcast(
            Bm25Queries(*self._terms_of(seeds), shares.shape[1], shares)
        )
        unused_df = self._only(~is_used)

        def search_partition(
            k: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            warm_up_allocator()
            blocks = (
                block for batch in batches for block in _batch_by_vocabulary(batch)
            )
            yield pa.record_batch(
                {"ranks": [_search_top_k(blocks, queries_bc.value, k).tobytes()]}
            )

        def collect_task_top_k(k: int) -> list[np.ndarray]:
            results = unused_df.mapInArrow(
                partial(search_partition, k), "ranks binary"
            ).toArrow()["ranks"]
            return [
                np.frombuffer(result.as_buffer(), "i8").reshape(len(seeds), -1)
                for result in results
            ]

        task_fraction = math.ceil(self.shards / sc.defaultParallelism) / self.shards
        rank_keys = _merge_task_top_k(
            collect_task_top_k, _NEIGHBOURS_AT_ONCE, task_fraction
        )
        queries_bc.destroy()
        return _MAX_UINT32 - (np.sort(rank_keys)[:, ::-1] & _MAX_UINT32)

    def _terms_of(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_seed = np.zeros(len(self.draws), bool)
        is_seed[seeds] = True
        terms_by_doc = dict(self._only(is_seed).select("number", "terms").collect())
        return from_binary_array(
            pa.array([terms_by_doc[seed] for seed in seeds]), self.dtype
        )

    def _only(self, mask: np.ndarray) -> DataFrame:
        """Filter `documents` by a boolean mask, packed into a bitmap.

        The bitmap is passed as a scalar subquery because Spark retains the plan string of every
        scan, and a literal would be included there in full.
        """
        bitmap = np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little")
        bitmap_df = create_local_dataframe(
            self.documents.sparkSession, [[bitmap.view("<i8")]], "bits array<bigint>"
        )
        word = F.get(bitmap_df.scalar(), F.expr("int(number div 64)"))
        return self.documents.where(F.getbit(word, F.expr("int(number % 64)")) == 1)


def chain_documents(
    lengths: np.ndarray,
    find_neighbours: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_chains: int,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign documents to chains. Return each document's chain id and assignment order."""
    is_used, num_assigned = np.zeros(len(lengths), bool), 0
    chain_ids, assignment_order = np.zeros((2, len(lengths)), np.int64)
    seeds, window_tokens = np.zeros((2, num_chains), np.int64)
    unused_docs = (doc_idx for doc_idx in range(len(lengths)) if not is_used[doc_idx])

    def assign_to_chain(chain: int, doc_idx: int) -> None:
        nonlocal num_assigned
        is_used[doc_idx], chain_ids[doc_idx], assignment_order[doc_idx] = (
            True,
            chain,
            num_assigned,
        )
        if (
            not window_tokens[chain]
            or window_tokens[chain] + lengths[doc_idx] >= window
        ):
            seeds[chain] = doc_idx
        window_tokens[chain] = (window_tokens[chain] + lengths[doc_idx]) % window
        num_assigned += 1

    # Each batch scans the whole index, so split evenly to avoid a scan for a few leftover chains.
    num_batches = max(1, round(num_chains / _SEEDS_AT_ONCE))
    for chain_batch in cycle(np.array_split(np.arange(num_chains), num_batches)):
        for chain in chain_batch:
            # Seed a window with the first unused document if nothing overflowed into it.
            while not window_tokens[chain] and num_assigned < len(lengths):
                assign_to_chain(chain, next(unused_docs))
        if num_assigned == len(lengths):
            break
        for chain, neighbours in zip(
            chain_batch, find_neighbours(seeds[chain_batch], is_used)
        ):
            for doc_idx in neighbours[~is_used[neighbours]]:
                assign_to_chain(chain, doc_idx)
                if seeds[chain] == doc_idx:
                    break
    return chain_ids, assignment_order


def _fit_vocabularies(
    sample_df: DataFrame, corpus_stats: CorpusStatistics, dtype: np.dtype
) -> Vocabularies:
    """Fit the vocabularies on an executor to avoid collecting the sampled shard to the driver."""

    def fit(table: pa.Table) -> pa.Table:
        ids, lengths = from_binary_array(
            table.sort_by("draw")["ids"].combine_chunks(), dtype
        )
        return pa.table(
            {"shares": [Vocabularies.of(ids, lengths, corpus_stats).shares.tobytes()]}
        )

    rows = sample_df.groupBy("shard").applyInArrow(fit, "shares binary").collect()
    if not rows:
        return Vocabularies.of(np.empty(0, dtype), np.empty(0, np.int64), corpus_stats)
    return Vocabularies(
        np.frombuffer(rows[0].shares, np.float32).reshape(-1, len(corpus_stats.idf))
    )


def _batch_by_vocabulary(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split documents into single-vocabulary blocks, ordered by descending score upper bound."""
    clusters = docs["vocabulary"].to_numpy()
    upper_bounds = docs["total"].to_numpy()
    order = np.lexsort((-upper_bounds, clusters))
    blocks = [
        block
        for run in iter_run_slices(clusters[order])
        for block in np.array_split(
            order[run], math.ceil(len(order[run]) / _STRIP_DOCUMENTS)
        )
    ]
    return map(docs.take, sorted(blocks, key=lambda block: -upper_bounds[block[0]]))


def _search_top_k(
    blocks: Iterable[pa.RecordBatch], queries: Bm25Queries, size: int
) -> np.ndarray:
    """Return each query's top `size` rank keys (see `_ranks`) across all document blocks."""
    top_k = np.zeros((len(queries), size), np.int64)
    min_scores = np.zeros(len(queries), "f4")
    num_docs = 0
    for docs in blocks:
        term_ids, terms_per_doc = from_binary_array(docs["terms"], queries.dtype)
        impacts, _ = from_binary_array(docs["impacts"], np.dtype(np.float32))
        doc_numbers = docs["number"].to_numpy()
        cluster = docs["vocabulary"][0].as_py()
        query_idx, scores = queries.scores_reaching(
            min_scores, term_ids, terms_per_doc, impacts, cluster
        )
        top_k[query_idx] = _select_top_k(
            [
                top_k[query_idx],
                _ranks_reaching(min_scores[query_idx], scores, doc_numbers),
            ],
            size,
        )
        min_scores[query_idx] = (
            (top_k[query_idx].min(axis=1) >> 32).astype(np.int32).view(np.float32)
        )
        num_docs += len(docs)
    return np.sort(top_k)[:, max(size - num_docs, 0) :]


def _ranks_reaching(
    least: np.ndarray, scores: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Return zero-padded rank keys for the scores at or above each row's threshold in `least`.

    If many scores qualify, filtering is skipped and the keys for all scores are returned.
    """
    meets_threshold = scores >= least[:, np.newaxis]
    if 8 * np.count_nonzero(meets_threshold) >= meets_threshold.size:
        return _ranks(scores, numbers)
    flat_idx = np.flatnonzero(meets_threshold)
    row_idx, col_idx = np.divmod(flat_idx, len(numbers))
    counts = np.bincount(row_idx, minlength=len(scores))
    rank_keys = np.zeros((len(scores), counts.max()), np.int64)
    rank_keys[np.arange(counts.max()) < counts[:, None]] = _ranks(
        scores.take(flat_idx), numbers[col_idx]
    )
    return rank_keys


def _ranks(scores: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Pack scores and document numbers into int64 rank keys. Lower numbers rank higher on ties."""
    # Scores are non-negative, so their bit patterns sort in the same order as their values.
    rank_keys = np.left_shift(scores.view(np.int32), 32, dtype=np.int64)
    rank_keys |= _MAX_UINT32 - numbers
    return rank_keys


def _merge_task_top_k(
    collect_task_top_k: Callable[[int], list[np.ndarray]],
    size: int,
    task_fraction: float,
) -> np.ndarray:
    """Merge per-task results into the global top `size`.

    Each task holds a random `task_fraction` of the documents, so it returns only slightly more
    than its expected share of the results. If that limit may have dropped a global top result, all
    tasks are rerun with the full `size`.
    """
    task_k = min(
        size, math.ceil(size * task_fraction + 6 * math.sqrt(size * task_fraction) + 4)
    )
    task_results = collect_task_top_k(task_k)
    top_k = _select_top_k(task_results, size)
    threshold = top_k.min(axis=1) if top_k.shape[1] == size else -1
    truncated = (result for result in task_results if result.shape[1] == task_k)
    if task_k < size and any(
        (result.min(axis=1) > threshold).any() for result in truncated
    ):
        return _select_top_k(collect_task_top_k(size), size)
    return top_k


def _select_top_k(arrays: list[np.ndarray], size: int) -> np.ndarray:
    """Stack the arrays horizontally and return each row's `size` largest values, unsorted."""
    rank_keys = np.hstack(arrays)
    if rank_keys.shape[1] > size:
        rank_keys.partition(-size)
    return rank_keys[:, -size:]
