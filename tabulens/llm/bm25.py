"""A BM25 inverted index over one shard of tokenized documents (Robertson and Zaragoza 2009).

Terms are token ids, so corpus-wide statistics fit in a single fixed-size array.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tabulens.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

K1 = 1.2
B = 0.75

# Posting lists covering more than this fraction of the shard's documents are stored densely.
_DENSE_TERM_FRACTION = 1 / 32
# Terms shared by more than this fraction of query-document pairs are also stored densely.
_DENSE_PAIR_FRACTION = 1 / 2_048
_VOCABULARIES = 8
_GROUPING_TERMS = 2_048
_GROUPING_STEPS = 8
_OUTLIER_FRACTION = 1 / 20


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term inverse document frequencies and the mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int
    ) -> "CorpusStatistics":
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_tokens / max(num_docs, 1))


def count_terms(
    ids: np.ndarray, lengths: np.ndarray, terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the terms in each document, given the concatenated token ids of all documents.

    Returns (document indices, term ids, term frequencies), sorted by document and then term.
    """
    term_bits = terms.bit_length()
    key_type = np.uint32 if len(lengths) << term_bits <= 2**32 else np.uint64
    keys = (
        np.repeat(np.arange(len(lengths), dtype=key_type) << term_bits, lengths) | ids
    )
    keys.sort()
    starts = find_run_starts(keys)
    unique_keys = keys[starts].astype(np.int64)
    return (
        unique_keys >> term_bits,
        unique_keys & (2**term_bits - 1),
        np.diff(starts, append=len(keys)),
    )


def compute_term_impacts(
    ids: np.ndarray, lengths: np.ndarray, corpus_stats: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `count_terms`, but return each term's BM25 score contribution instead of its count."""
    doc_idx, term_ids, tf = count_terms(ids, lengths, len(corpus_stats.idf))
    saturation = np.float32(K1 * (1 - B + B * lengths / corpus_stats.mean_length))
    tf = tf.astype(np.float32)
    return (
        doc_idx,
        term_ids,
        corpus_stats.idf[term_ids] * tf * (K1 + 1) / (tf + saturation[doc_idx]),
    )


def quantize_impacts(doc_idx: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Round impacts to 23 bits relative to their document's total so that all sums are exact.

    This makes scores independent of the matrix shapes, and therefore of the number of cores.
    """
    step = np.ldexp(np.float32(1), np.frexp(np.bincount(doc_idx, impacts))[1] - 23)[
        doc_idx
    ]
    return np.rint(impacts / step) * step


class Bm25Index:
    """Scores all documents in a shard, using any one of them as the query.

    Scores from long posting lists are precomputed for all queries with one matrix multiplication.
    Short posting lists are traversed at query time.
    """

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, corpus_stats: CorpusStatistics
    ) -> None:
        num_docs = len(lengths)
        vocab_size = len(corpus_stats.idf)
        doc_idx, term_ids, impacts = compute_term_impacts(ids, lengths, corpus_stats)

        doc_freqs = np.bincount(term_ids, minlength=vocab_size)
        is_dense = doc_freqs > _DENSE_TERM_FRACTION * num_docs
        # Sparse terms all map to dummy column 0, which is then dropped.
        dense_impacts = np.zeros((num_docs, is_dense.sum() + 1), np.float32)
        dense_impacts[doc_idx, (np.cumsum(is_dense) * is_dense)[term_ids]] = impacts
        self._dense_scores = (
            np.float32(dense_impacts[:, 1:] > 0) @ dense_impacts[:, 1:].T
        )

        sparse_idx = np.flatnonzero(~is_dense[term_ids])
        self._query_terms = term_ids[sparse_idx]
        self._query_offsets = lengths_to_offsets(
            np.bincount(doc_idx[sparse_idx], minlength=num_docs)
        )
        term_order = sparse_idx[
            np.argsort(self._query_terms.astype(ids.dtype), kind="stable")
        ]
        self._documents = doc_idx[term_order]
        self._impacts = impacts[term_order]
        self._list_sizes = np.where(is_dense, 0, doc_freqs)
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each document's BM25 score for the distinct terms of document `query_doc`."""
        terms = self._query_terms[
            self._query_offsets[query_doc] : self._query_offsets[query_doc + 1]
        ]
        postings = concat_ranges(self._list_starts[terms], self._list_sizes[terms])
        dense_scores = self._dense_scores[query_doc]
        return dense_scores + np.bincount(
            self._documents[postings], self._impacts[postings], len(dense_scores)
        )


@dataclass(frozen=True)
class Vocabularies:
    """Clusters of documents with similar terms, such as documents in the same language.

    `shares` holds the fraction of each cluster's documents that contain each term. A document's
    cluster only affects how fast it is scored, never whether it is scored.
    """

    shares: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, lengths: np.ndarray, corpus_stats: CorpusStatistics
    ) -> "Vocabularies":
        """Cluster a sample with spherical k-means, reserving cluster 0 for the whole corpus."""
        corpus_shares = np.exp(-corpus_stats.idf)
        if not len(lengths):
            return cls(corpus_shares[np.newaxis])
        top_terms = np.argsort(corpus_stats.idf, kind="stable")[:_GROUPING_TERMS]
        doc_idx, term_ids, _ = count_terms(ids, lengths, len(corpus_shares))
        doc_terms = _build_doc_term_matrix(
            term_ids,
            np.bincount(doc_idx),
            np.float32(1),
            _build_column_index(top_terms, len(corpus_shares)),
        )
        centroids = doc_terms[:_VOCABULARIES]
        for _ in range(_GROUPING_STEPS):
            labels = (
                doc_terms @ centroids.T / np.linalg.norm(centroids, axis=1).clip(1)
            ).argmax(axis=1)
            centroids = np.array(
                [doc_terms[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        shares = np.tile(corpus_shares, (1 + len(centroids), 1))
        # Drop outlier terms so that a few mixed documents do not inflate a cluster's vocabulary.
        # Those documents can fall back to cluster 0.
        shares[1:, top_terms] = centroids * (
            centroids > np.minimum(corpus_shares[top_terms] / 2, _OUTLIER_FRACTION)
        )
        return cls(shares)

    def cheapest(self, doc_idx: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Assign each document to the cluster with the lowest estimated `Bm25Queries` cost."""
        corpus_shares = self.shares[0]
        costs = [
            _DENSE_PAIR_FRACTION * is_dense.sum()
            + np.bincount(doc_idx, (corpus_shares * ~is_dense)[term_ids])
            for is_dense in self.shares * corpus_shares > _DENSE_PAIR_FRACTION
        ]
        return np.argmin(costs, axis=0)


class Bm25Queries:
    """Scores the documents of any shard against the distinct terms of each query in a batch.

    Terms shared by many query-document pairs are scored with one dense matrix multiplication, and
    the rest by traversing posting lists. The split is based on `shares`, the fraction of each
    cluster's documents that contain each term. The matrix and posting lists are built lazily, so
    only the terms are serialized to the tasks.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        terms_per_query: np.ndarray,
        terms: int,
        shares: np.ndarray | None = None,
    ) -> None:
        self._list_sizes = np.bincount(term_ids, minlength=terms)
        if shares is None:
            shares = self._list_sizes[np.newaxis] / len(terms_per_query)
        self._is_long = shares * self._list_sizes > _DENSE_PAIR_FRACTION * len(
            terms_per_query
        )
        self._long = np.flatnonzero(self._is_long.any(axis=0))
        self._term = term_ids
        self._sizes = terms_per_query
        self._list_starts = lengths_to_offsets(self._list_sizes)
        self.dtype, self._layouts = term_ids.dtype, {}

    def __len__(self) -> int:
        return len(self._sizes)

    def scores(
        self, term_ids: np.ndarray, terms_per_doc: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        """Return the query-by-document score matrix, given flattened document terms and impacts."""
        return self.scores_reaching(
            np.zeros(len(self)), term_ids, terms_per_doc, impacts
        )[1]

    def scores_reaching(
        self,
        min_scores: np.ndarray,
        term_ids: np.ndarray,
        terms_per_doc: np.ndarray,
        impacts: np.ndarray,
        cluster: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the queries for which a document may reach `min_scores`.

        Other queries are pruned using two upper bounds on a score: the sum of the document's
        impacts, and the sum of the maximum impacts of the query's terms (Ding and Suel 2011). After
        `quantize_impacts`, both bounds hold without rounding error.
        """
        column_index, sparse_sizes, query_matrix = self._layout(cluster)
        doc_idx = np.repeat(np.arange(len(terms_per_doc)), terms_per_doc)
        term_ids = term_ids.astype(np.intp)
        active_idx = np.flatnonzero(
            min_scores
            <= np.add.reduceat(impacts, lengths_to_offsets(terms_per_doc)[:-1]).max()
        )

        # Pruned queries all map to dummy row 0, which is then dropped.
        row_starts = np.zeros(len(self), np.intp)
        row_starts[active_idx] = np.arange(1, len(active_idx) + 1) * len(terms_per_doc)
        match_idx = np.flatnonzero((sparse_sizes > 0).take(term_ids))
        query_counts = sparse_sizes.take(term_ids.take(match_idx))
        query_idx = self._queries.take(
            concat_ranges(
                self._list_starts.take(term_ids.take(match_idx)), query_counts
            )
        )
        flat_idx = row_starts.take(query_idx) + doc_idx.take(match_idx).repeat(
            query_counts
        )
        sparse_scores = np.zeros((len(active_idx) + 1, len(terms_per_doc)), np.float32)
        np.add.at(
            sparse_scores.reshape(-1),
            flat_idx,
            impacts.take(match_idx).repeat(query_counts),
        )

        dense_impacts = _build_doc_term_matrix(
            term_ids, terms_per_doc, impacts, column_index
        )
        active_queries = query_matrix.take(active_idx, axis=0).astype(np.float32)
        upper_bounds = active_queries @ dense_impacts.max(axis=0) + sparse_scores[
            1:
        ].max(axis=1)
        candidate_idx = np.flatnonzero(min_scores[active_idx] <= upper_bounds)
        scores = active_queries.take(candidate_idx, axis=0) @ dense_impacts.T
        scores += sparse_scores.take(candidate_idx + 1, axis=0)
        return active_idx[candidate_idx], scores

    @cached_property
    def _holds(self) -> np.ndarray:
        column_index = _build_column_index(self._long, len(self._list_sizes))
        return np.ascontiguousarray(
            _build_doc_term_matrix(self._term, self._sizes, np.True_, column_index)
        )

    @cached_property
    def _queries(self) -> np.ndarray:
        query_idx = np.arange(len(self), dtype=np.min_scalar_type(len(self))).repeat(
            self._sizes
        )
        return query_idx.take(np.argsort(self._term, kind="stable"))

    def _layout(self, cluster: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a cluster's dense column index, sparse posting list sizes and query-term matrix."""
        if cluster not in self._layouts:
            is_dense = self._is_long[cluster]
            self._layouts[cluster] = (
                _build_column_index(np.flatnonzero(is_dense), len(is_dense)),
                np.where(is_dense, 0, self._list_sizes),
                self._holds.compress(is_dense[self._long], axis=1),
            )
        return self._layouts[cluster]


def _build_column_index(selected_terms: np.ndarray, terms: int) -> np.ndarray:
    """Map each term id to its one-based position in `selected_terms`, or 0 if not selected."""
    column_index = np.zeros(terms, np.intp)
    column_index[selected_terms] = np.arange(1, len(selected_terms) + 1)
    return column_index


def _build_doc_term_matrix(
    term_ids: np.ndarray,
    terms_per_doc: np.ndarray,
    values: np.ndarray | np.generic,
    column_index: np.ndarray,
) -> np.ndarray:
    """Build a dense document-term matrix of `values` for the terms selected in `column_index`."""
    matrix = np.zeros((len(terms_per_doc), column_index.max() + 1), values.dtype)
    flat_idx = column_index.take(term_ids)
    flat_idx += np.arange(0, matrix.size, matrix.shape[1]).repeat(terms_per_doc)
    matrix.reshape(-1)[flat_idx] = values
    return matrix[:, 1:]
