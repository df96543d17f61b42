"""Word trigrams encoded as integer arrays and partitioned into shards as compressed blocks.

A shuffled Spark row costs about 20 bytes, several times the source text per trigram. To amortize
this, all trigrams that a batch sends to the same shard are packed into a single row.

Frequent words are encoded as their rank, and all others as their hash, which is always negative.
A trigram array has three rows: the middle, first and last words, which is also the sort order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from tabulens.llm.batches import find_sorted, lengths_to_offsets, iter_run_slices

MOST_RANKED_WORDS = 2**20
BATCH_BYTES = 4 * 2**20

_SIGN_BIT = np.int64(-(2**63))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The empty string is the boundary token: it ends each text and pads its start twice.
BOUNDARY_HASH = np.uint64(xxhash.xxh64_intdigest(b"")).view(np.int64) | _SIGN_BIT


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct token hashes, each token's index into them, and token counts per text.

    Each text is ASCII-lowercased, split on ASCII whitespace, and ends with a boundary token.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = token_lists.value_lengths().to_numpy()
    return hashes.view(np.int64) | _SIGN_BIT, tokens.indices.to_numpy(), lengths


@dataclass(frozen=True)
class ShardLayout:
    """Assigns trigrams to shards based on the `hashes` and `counts` of the ranked words.

    The middle word is the partition key, which co-locates complete contexts with their backoff
    bigrams. To handle skew, a word too frequent for one shard is sub-partitioned by the preceding
    word. Contexts that are still too frequent (`split_pairs`) are further split by the next word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    least_shards: int
    split_pairs: np.ndarray

    @cached_property
    def shards(self) -> int:
        return max(self.least_shards, math.ceil(self._places[-1] / self.width))

    @cached_property
    def split_words(self) -> int:
        return np.count_nonzero(self.counts > self.width)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def width(self) -> int:
        return int(self.counts.sum()) // self.least_shards + 1

    @cached_property
    def _places(self) -> np.ndarray:
        """Start offset of each word. Words that fill over half a shard get dedicated shards."""
        padding = np.where(2 * self.counts > self.width, -self.counts % self.width, 0)
        return lengths_to_offsets(self.counts + padding)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def hashes_of(self, codes: np.ndarray) -> np.ndarray:
        hashes, is_ranked = codes.copy(), codes >= 0
        hashes[is_ranked] = self.hashes[codes[is_ranked]]
        return hashes

    def is_split(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < self.split_words)

    def pair_keys(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return an integer key for each context of two split words, and -1 for the rest."""
        return np.where(
            self.is_split(middle) & self.is_split(first), middle << 24 | first, -1
        )

    def pair_nos(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return each context's index in `split_pairs`, or -1 if it is absent."""
        return find_sorted(self.split_pairs, self.pair_keys(middle, first))

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each token, and the token count of each text."""
        hashes, token_indices, lengths = tokenize(texts)
        last = self.codes(hashes)[token_indices]
        middle = np.roll(last, 1)
        first = np.where(middle == last[-1], middle, np.roll(last, 2))
        return np.stack([middle, first, last]), lengths

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard of each trigram.

        Ranked words are range-partitioned evenly by cumulative count. Others are hash-partitioned.
        """
        middle, first, last = trigrams
        offsets = self._places[np.maximum(middle, 0)]
        skewed = np.flatnonzero(self.is_split(middle))
        is_split_pair = self.pair_nos(middle[skewed], first[skewed]) >= 0
        offsets[skewed] += (
            hash_int64(first[skewed] + is_split_pair * last[skewed])
            % self.counts[middle[skewed]]
        )
        shards = offsets // self.width
        rare = np.flatnonzero(middle < 0)
        shards[rare] = middle[rare] % self.shards
        return shards


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each 64-bit value."""
    return (values.view(np.uint64) * _HASH_MULTIPLIER >> 16).view(np.int64)


def group_by_route(
    routes: np.ndarray, trigrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each route with the indices of its trigrams, sorted for best compression."""
    middle, first, last = (np.maximum(codes + 1, 0) for codes in trigrams)
    order = np.argsort(middle << 42 | first << 21 | last)
    downcast_routes = routes.astype(np.min_scalar_type(routes.max()))
    order = order[np.argsort(downcast_routes[order], kind="stable")]
    return (
        (int(routes[order[run.start]]), order[run])
        for run in iter_run_slices(downcast_routes[order])
    )


def pack_trigrams(trigrams: np.ndarray) -> list[bytes]:
    """Compress trigrams as hashes, then byte planes of delta-encoded contexts and of last words."""
    middle, first, last = (np.maximum(codes + 1, 0) for codes in trigrams)
    deltas = np.diff(middle << 24 | first, prepend=0)
    return _compress(
        [trigrams[trigrams < 0], *_to_byte_planes(deltas, 6), *_to_byte_planes(last, 3)]
    )


def unpack_trigrams(packed: Sequence[bytes]) -> np.ndarray:
    hashes, *planes = _decompress(packed)
    contexts = np.cumsum(_from_byte_planes(planes[:6]))
    trigrams = np.stack(
        [contexts >> 24 & 0xFFFFFF, contexts & 0xFFFFFF, _from_byte_planes(planes[6:])]
    )
    trigrams -= 1
    trigrams[trigrams < 0] = hashes.view(np.int64)
    return trigrams


def pack_numbers(values: np.ndarray) -> list[bytes]:
    """Compress arbitrary 64-bit values as a delta-encoded dictionary and indices into it."""
    indices, dictionary = pd.factorize(values.view(np.int64), sort=True)
    width = len(dictionary).bit_length() // 8 + 1
    return _compress([np.diff(dictionary, prepend=0), *_to_byte_planes(indices, width)])


def unpack_numbers(packed: Sequence[bytes], dtype: type = np.int64) -> np.ndarray:
    dictionary, indices = unpack_dictionary_encoded(packed)
    return dictionary[indices].view(dtype)


def unpack_dictionary_encoded(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack numbers into a dictionary of distinct values and each number's index into it."""
    deltas, *planes = _decompress(packed)
    return np.cumsum(deltas.view(np.int64)), _from_byte_planes(planes)


def pack_matrix(values: np.ndarray) -> list[bytes]:
    """Compress a matrix of 64-bit integers as byte planes."""
    return _compress(_to_byte_planes(values.ravel(), 8))


def unpack_matrix(packed: Sequence[bytes], num_rows: int) -> np.ndarray:
    return _from_byte_planes(_decompress(packed)).reshape(num_rows, -1)


def _to_byte_planes(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]


def _from_byte_planes(planes: Sequence[np.ndarray]) -> np.ndarray:
    values = np.zeros(len(planes[0]), "<i8")
    for target, plane in zip(_to_byte_planes(values, len(planes)), planes):
        target[:] = plane
    return values


def _compress(arrays: Sequence[np.ndarray]) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(np.ascontiguousarray(array).data) for array in arrays]


def _decompress(packed: Sequence[bytes]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    return [np.frombuffer(decompressor.decompress(frame), np.uint8) for frame in packed]
