"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are split into word shingles, weighted by inverse document frequency across benchmark items.
Shingles absent from the benchmark have zero weight. Each item-sized window gets a weighted SimHash.
Multi-index hashing (Norouzi et al. 2012) pairs it with all items of that size within the Hamming
radius, and candidate pairs are verified by exact weighted similarity.

Two pruning rules skip only windows that cannot be the best match for any item: a window must start
at a shingle with nonzero weight and contain enough weight to reach the threshold. As a result,
clean text is never shuffled. Everything runs in the JVM.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.llm.columns import let, text_or_empty, extract_words
from tabulens.runtime import Lookup, materialize, compute_num_tasks

_FINGERPRINT_BITS = 64
# Weights are scaled to integers so that sums do not depend on summation order.
_WEIGHT_SCALE = 1_000
_WINDOW_STARTS_PER_TASK = 200_000
_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window must contain at least a `threshold` fraction of an item's weight.

    Fingerprints within Hamming distance `radius` differ by at most `radius // blocks` bits in at
    least one block, so probing all such values finds every one. A window at the default threshold
    is about 10 bits from its item, and an exact copy is at distance 0.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def _bits_of_blocks(self) -> list[range]:
        return [
            range(block, _FINGERPRINT_BITS, self.blocks) for block in range(self.blocks)
        ]

    def block_values(self, fingerprint: Column) -> Column:
        """Return an array of the fingerprint masked to each block's bits."""
        masks = (
            F.lit(_bit_mask(bits)).cast("bigint") for bits in self._bits_of_blocks()
        )
        return F.array(*map(fingerprint.bitwiseAND, masks))

    def flips(self, block: Column) -> Column:
        """Return all masks that flip at most `radius // blocks` bits within a block."""
        flip_counts = range(self.radius // self.blocks + 1)
        masks = [
            [
                _bit_mask(flipped)
                for n in flip_counts
                for flipped in combinations(bits, n)
            ]
            for bits in self._bits_of_blocks()
        ]
        return literal_array(masks, "array<bigint>")[block]


def simhash(shingles: Column) -> Column:
    """Compute the 64-bit SimHash of an array of structs with a `shingle` hash and a `weight`."""

    def accumulate_bit(fingerprint: Column, bit: Column) -> Column:
        def add_signed_weight(acc: Column, x: Column) -> Column:
            return acc + x["weight"] * (2 * F.bit_get(x["shingle"], bit) - 1)

        is_set = F.aggregate(shingles, F.lit(0).cast("bigint"), add_signed_weight) > 0
        return fingerprint.bitwiseOR(
            F.call_function("shiftleft", is_set.cast("bigint"), bit)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_FINGERPRINT_BITS - 1)),
        F.lit(0).cast("bigint"),
        accumulate_bit,
    )


def join_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to items of the same `size` whose `fingerprint` is within the Hamming radius.

    Each pair is emitted once, by the first matching block, with its `item_key` and `distance`.
    """
    exploded_blocks = F.posexplode(config.block_values(F.col("fingerprint"))).alias(
        "block", "bits"
    )
    index = (
        items.select("item_key", "size", "fingerprint", exploded_blocks)
        .withColumn("flip", F.explode(config.flips(F.col("block"))))
        .selectExpr(
            "size", "block", "bits ^ flip AS bits", "item_key", "fingerprint AS target"
        )
    )
    candidates = Lookup.stored(index).attach(
        windows.select("*", exploded_blocks), ["size", "block", "bits"]
    )
    diff_bits = F.expr("fingerprint ^ target")
    block_matches = F.transform(
        config.block_values(diff_bits),
        lambda bits: F.bit_count(bits) <= config.radius // config.blocks,
    )
    return (
        candidates.withColumn("distance", F.bit_count(diff_bits))
        .where(F.col("distance") <= config.radius)
        .where(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("block", "bits", "target")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching window for each `doc_id` and benchmark `item_id` found in it.

    `first_word` is the window's zero-based word offset. Ties go to the earliest window.
    `similarity` is the fraction of the item's shingle weight in the window, and `distance` is the
    Hamming distance between their fingerprints.

    Matching ignores case and punctuation, and texts are not truncated. Documents and items that
    are null or shorter than one shingle never match. Duplicate rows count once, null ids are
    preserved, and empty input returns no rows.
    """
    best_match = F.max(
        F.expr("struct(similarity, -position AS earliness, distance)")
    ).alias("best")
    return (
        _find_verified_windows(docs, benchmark, config)
        .groupBy("doc_key.doc_id", "item_id")
        .agg(best_match)
        .selectExpr(
            "doc_id",
            "item_id",
            "-best.earliness AS first_word",
            "best.similarity",
            "best.distance",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    contaminated = (
        _find_verified_windows(docs, benchmark, config).select("doc_key").distinct()
    )
    keyed_docs = docs.select(_doc_key(), F.struct("*").alias("row"))
    return (
        Lookup.stored(contaminated, F.lit(64))
        .attach(keyed_docs, ["doc_key"], "left_anti")
        .select("row.*")
    )


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _doc_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def _hash_shingles(length: int) -> Column:
    """Hash each shingle of `length` consecutive words in the text."""

    def hash_ngrams(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, i: F.xxhash64(*(words[i + k] for k in range(length)))
        )

    return let(extract_words(text_or_empty()), hash_ngrams)


def _weight(shingles: Column) -> Column:
    return F.aggregate(
        shingles, F.lit(0).cast("bigint"), lambda acc, x: acc + x["weight"]
    )


def _build_weighted_items(keyed_items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute `size` (in shingles), weighted `item_shingles` and `fingerprint` per unique text."""
    texts = keyed_items.dropDuplicates(["item_key"])
    shingled = materialize(
        texts.select("item_key", _hash_shingles(config.shingle_words).alias("all"))
    )
    exploded_shingles = shingled.selectExpr(
        "item_key", "size(all) AS size", "explode(array_distinct(all)) AS shingle"
    )
    idf = F.log1p(shingled.count() / F.count("*"))
    weights = exploded_shingles.groupBy("shingle").agg(
        F.ceil(_WEIGHT_SCALE * idf).alias("weight")
    )
    item_shingles = F.col("item_shingles")
    return materialize(
        Lookup.stored(weights)
        .attach(exploded_shingles, ["shingle"])
        .groupBy("item_key", "size")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("item_shingles"))
        .withColumns(
            {
                "item_weight": _weight(item_shingles),
                "fingerprint": simhash(item_shingles),
            }
        )
    )


def _apply_bloom_filter(df: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """Keep rows whose `shingle` passes a Bloom filter built from the `size` entries.

    The filter has at most `_FILTER_WORDS` rows of two integers, so it can be broadcast to avoid
    shuffling the corpus even when the benchmark's shingles are too large to broadcast.
    """
    word_index = F.pmod(
        F.shiftright("shingle", 24), F.lit(min(size, _FILTER_WORDS))
    ).alias("word_no")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {n} & 63))" for n in (0, 6, 12, 18))
    )
    bloom_filter = entries.groupBy(word_index).agg(F.bit_or(mask).alias("word"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "word_no")
    return joined.where(F.col("word").bitwiseAND(mask) == mask).select(*df.columns)


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return candidate windows with a `fingerprint`, keyed by `doc_key`, `position` and `size`."""
    num_shingles, max_size = (
        items.selectExpr("sum(size)", "max(size)").fillna(1).first()
    )
    item_shingles = items.selectExpr("size", "item_weight", "inline(item_shingles)")
    weights = Lookup.counted(
        item_shingles.select("shingle", "weight").distinct(), num_shingles
    )
    min_weights = item_shingles.groupBy("shingle", "size").agg(
        F.min("item_weight").alias("lightest")
    )

    exploded_shingles = F.posexplode(_hash_shingles(config.shingle_words)).alias(
        "position", "shingle"
    )
    doc_shingles = docs.select(_doc_key(), "text").select("doc_key", exploded_shingles)
    lookahead = (
        Window.partitionBy("doc_key").orderBy("position").rangeBetween(0, max_size - 1)
    )
    entry = F.struct("position", F.struct("shingle", "weight").alias("weighted"))
    bloom_hits = materialize(
        _apply_bloom_filter(doc_shingles, item_shingles, num_shingles).distinct()
    )
    num_tasks = compute_num_tasks(
        docs.sparkSession, bloom_hits.count(), _WINDOW_STARTS_PER_TASK
    )
    matched_shingles = weights.attach(bloom_hits, ["shingle"]).repartition(
        num_tasks, "doc_key"
    )
    window_starts = matched_shingles.withColumn(
        "ahead", F.collect_list(entry).over(lookahead)
    )

    window_shingles = F.filter(
        "ahead", lambda x: x["position"] < F.expr("position + size")
    )["weighted"]
    # Materialize, or Spark would recompute the fingerprint in every filter it infers.
    return materialize(
        Lookup.counted(min_weights, num_shingles)
        .attach(window_starts, ["shingle"])
        .where(_weight(window_shingles) / F.col("lightest") >= config.threshold)
        .select(
            "doc_key",
            "position",
            "size",
            F.array_distinct(window_shingles).alias("shingles"),
        )
        .withColumn("fingerprint", simhash(F.col("shingles")))
    )


def _find_verified_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the window-item pairs whose exact `similarity` meets the threshold."""
    keyed_items = benchmark.select(
        "item_id", "text", F.xxhash64(extract_words(text_or_empty())).alias("item_key")
    )
    items = _build_weighted_items(keyed_items, config)
    item_lookup = Lookup.stored(
        items.select("item_key", "item_shingles", "item_weight"),
        32 * F.size("item_shingles") + 64,
    )
    candidates = materialize(
        join_within_radius(_find_candidate_windows(docs, items, config), items, config)
    )
    shared_weight = _weight(F.array_intersect("shingles", "item_shingles"))
    verified = materialize(
        item_lookup.attach(candidates, ["item_key"])
        .withColumn("similarity", shared_weight / F.col("item_weight"))
        .where(F.col("similarity") >= config.threshold)
        .select("item_key", "doc_key", "position", "similarity", "distance")
    )
    id_lookup = Lookup.stored(keyed_items.select("item_key", "item_id").distinct())
    return id_lookup.attach(verified, ["item_key"])
