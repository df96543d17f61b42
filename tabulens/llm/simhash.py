"""Group near-duplicate documents using SimHash (Charikar 2002; Manku et al. 2007).

Only ids and fingerprints are shuffled. Fingerprints are deduplicated before the search, so its
cost does not depend on the number of exact duplicates.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.llm.columns import text_or_empty
from tabulens.llm.components import with_component_id
from tabulens.llm.vantage_tree import find_spanning_links
from tabulens.runtime import Lookup, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. Text shorter than a shingle forms one shingle, and text with no words gives 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py(), shingle_words) for value in texts), pa.int64()
        )

    return fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and the `component_id` of its group.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component is labelled with its smallest id. Text is hashed in full; null and empty text have
    fingerprint 0. Rows are deduplicated by id, keeping the smallest fingerprint. Rows with null
    ids are dropped, and empty input returns no rows.
    """
    hashed_docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"),
        fingerprint(text_or_empty(), shingle_words).alias("own"),
    )
    doc_fingerprints = materialize(
        hashed_docs.groupBy("doc_id").agg(F.min("own").alias("fingerprint"))
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    duplicate_lookup = Lookup.stored(nodes.where("n > 1").drop("n"))
    doc_nodes = duplicate_lookup.attach(doc_fingerprints, ["fingerprint"], "left")
    edges = find_spanning_links(nodes, max_distance, shard_rows)
    components = with_component_id(
        doc_nodes.withColumn("node", F.coalesce("node", "doc_id")), edges
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row for the smallest id in each group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
