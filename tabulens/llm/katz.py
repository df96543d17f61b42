"""A trigram language model with Good-Turing discounts and Katz backoff, fitted on all n-grams.

The model is stored as a folder of tables. `counts` and `weights` are bucketed by shard, so scoring
never shuffles them. Cross-shard statistics are stored in unbucketed tables: `unigrams`, the
`bigrams` and `backoffs` of words split across shards, and the `pair_backoffs` of the split `pairs`.
Words are identified by 63-bit hashes. Leftover unigram probability mass goes to the unknown word.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.draws import DEFAULT_SEED
from tabulens.llm import katz_shard, trigrams
from tabulens.llm.batches import find_run_starts, iter_text_slices
from tabulens.llm.columns import text_or_empty
from tabulens.llm.katz_shard import MAX_DISCOUNTED_COUNT, Shard
from tabulens.llm.trigrams import BATCH_BYTES, MOST_RANKED_WORDS, ShardLayout
from tabulens.runtime import (
    collect_bounded,
    create_local_dataframe,
    repartition_if_small,
    compute_num_tasks,
)
from tabulens.session import temporary_settings
from tabulens.sources.tables import ResultFolder, table_path

SHARD_TOKENS = 1_000_000

# Sentinel middle word that denotes a unigram lookup of the last word.
NO_CONTEXT = 0

# Every step writes a table, so its shuffle files can be cleaned up as soon as it finishes.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * BATCH_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}

_SHARDS_PER_BUCKET = 2
_MAX_BUCKETS = 100_000
_BANDS_PER_DOUBLING = 8
# Fraction of texts sampled to choose which pairs to split. Affects only where they are counted.
_PAIR_SAMPLE = 1 / 16
_SUMMARY_SCHEMA = (
    "documents bigint, tokens bigint, types bigint, least_ranked bigint, least_shards int,"
    " buckets int, total bigint, unknown double, discounts array<double>"
)
_COUNTS_SCHEMA = (
    "shard int, tokens bigint, trigrams array<binary>, counts array<binary>,"
    " frequencies array<array<bigint>>,"
    " needs array<struct<middle: bigint, last: bigint, n: bigint>>"
)
_WEIGHTS_SCHEMA = (
    "shard int, bigram_weights array<binary>, trigram_weights array<binary>,"
    " pair_sums array<struct<pair_no: bigint, n: double, freed: double, shorter: double>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Unigram `summary` statistics and the ranked words broadcast to tasks (at most 16 MB)."""

    summary: Row
    ranked: Broadcast
    split_pairs: np.ndarray

    def layout(self) -> ShardLayout:
        return ShardLayout(
            *self.ranked.value, self.summary.least_shards, self.split_pairs
        )

    def ranked_probabilities(self) -> np.ndarray:
        _, counts = self.ranked.value
        return (
            np.take(self.summary.discounts, counts, mode="clip")
            * counts
            / self.summary.total
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model, backed by the tables in `folder`."""

    folder: ResultFolder

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "KatzModel":
        """Fit the model on the full text of every row, treating null as empty.

        `folder` must not already contain a model. Shard size affects only task speed and memory
        usage, never the probabilities.
        """
        model = cls(ResultFolder.of(docs.sparkSession, folder, "katz"))
        texts = repartition_if_small(docs.select(text_or_empty().alias("text")))
        with temporary_settings(docs.sparkSession, STEP_SPARK_CONF):
            model._count_words(texts, shard_tokens)
            model._choose_split_pairs(texts)
            model._count_trigrams(texts)
            model._discount()
            model._weigh_contexts()
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        return cls(ResultFolder(spark, folder))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        pairs = self.folder.read("pairs").toArrow()["pair"].to_numpy()
        return replace(self._words, split_pairs=np.sort(pairs))

    @cached_property
    def _words(self) -> Vocabulary:
        summary = self.folder.read("summary").first()
        words = (
            self.folder.read("unigrams")
            .where(F.col("n") >= summary.least_ranked)
            .toArrow()
        )
        ranked = words.sort_by([("n", "descending"), ("last", "ascending")])
        arrays = ranked["last"].to_numpy(), ranked["n"].to_numpy()
        ranked_broadcast = self.folder.spark.sparkContext.broadcast(arrays)
        return Vocabulary(summary, ranked_broadcast, np.empty(0, np.int64))

    @cached_property
    def discounts(self) -> Row:
        """Good-Turing discount factors for `bigrams` and `trigrams`, indexed by count."""
        return self.folder.read("discounts").first()

    def unigrams(self) -> DataFrame:
        """Return each word as `last`, with its probability as `unigram`."""
        summary = self.vocabulary.summary
        probability = _discount_factor(summary.discounts) * F.col("n") / summary.total
        return self.folder.read("unigrams").select("last", probability.alias("unigram"))

    def split_bigrams(self) -> DataFrame:
        """Return the `bigram` probability of each `last` word given a split `middle` word."""
        probability = (
            _discount_factor(self.discounts.bigrams) * F.col("n") / F.col("total")
        )
        bigram_counts = self.folder.read("bigrams").join(
            self.split_backoffs(), "middle"
        )
        return bigram_counts.select("middle", "last", probability.alias("bigram"))

    def split_backoffs(self) -> DataFrame:
        """Return the `total` and `weight` of each split `middle` word (always a ranked word)."""
        return F.broadcast(self.folder.read("backoffs"))

    def pair_backoffs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return split-pair totals and weights, ending with defaults 0 and 1 for other contexts."""
        pairs = self.folder.read("pair_backoffs").toArrow().sort_by("pair_no")
        return np.append(pairs["total"], 0), np.append(pairs["weight"], 1.0)

    def counts(self) -> DataFrame:
        """Return one row per `shard`, with its packed trigram counts and their sum as `tokens`."""
        return self._bucketed("counts", _COUNTS_SCHEMA)

    def shards(self) -> DataFrame:
        """Return one row per `shard`, with its packed counts and backoff weights."""
        counts = self.counts().drop("frequencies", "needs")
        return counts.join(
            self._bucketed("weights", _WEIGHTS_SCHEMA).drop("pair_sums"), "shard"
        )

    def _count_words(self, texts: DataFrame, shard_tokens: int) -> None:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text_slice in iter_text_slices(batch["text"], 3 * BATCH_BYTES):
                    hashes, tokens, _ = trigrams.tokenize(batch["text"][text_slice])
                    yield pa.record_batch({"last": hashes, "n": np.bincount(tokens)})

        partial_counts = texts.mapInArrow(count_words, "last bigint, n bigint")
        words = self._write(
            "unigrams", partial_counts.groupBy("last").agg(F.sum("n").alias("n"))
        )
        # The log-scale bands are narrow enough that each discounted count gets its own band.
        histogram = words.groupBy(
            F.floor(_BANDS_PER_DOUBLING * F.log2("n")).alias("band")
        ).agg(
            *map(F.expr, ("min(n) AS least", "count(*) AS types", "sum(n) AS tokens")),
            F.sum(
                F.when(F.col("last") == int(trigrams.BOUNDARY_HASH), F.col("n"))
            ).alias("ends"),
        )
        bands = sorted(
            collect_bounded(histogram, 64 * _BANDS_PER_DOUBLING, "bands"), reverse=True
        )
        summary = _summarize_unigrams(self.folder.spark, bands, shard_tokens)
        self._write(
            "summary",
            create_local_dataframe(self.folder.spark, [summary], _SUMMARY_SCHEMA),
        )

    def _choose_split_pairs(self, texts: DataFrame) -> None:
        """Find skewed contexts. Each would overflow a shard, so there are fewer than shards."""
        vocabulary = self._words

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layout = vocabulary.layout()
            for batch in batches:
                for text_slice in iter_text_slices(batch["text"], BATCH_BYTES):
                    (middle, first, _), _ = layout.trigrams(batch["text"][text_slice])
                    pairs = np.unique_counts(layout.pair_keys(middle, first))
                    yield pa.record_batch(list(pairs), ["pair", "n"])

        sample = texts.sample(_PAIR_SAMPLE, DEFAULT_SEED)
        partial_counts = sample.mapInArrow(count_pairs, "pair bigint, n bigint")
        pairs = (
            partial_counts.where("pair >= 0").groupBy("pair").agg(F.sum("n").alias("n"))
        )
        self._write(
            "pairs", pairs.where(F.col("n") > _PAIR_SAMPLE * vocabulary.layout().width)
        )

    def _count_trigrams(self, texts: DataFrame) -> None:
        vocabulary = self.vocabulary

        def merge_counts(
            key: tuple, blocks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _count_shard(key[0].as_py(), blocks, vocabulary.layout())

        blocks = texts.mapInArrow(
            lambda batches: _count_trigram_blocks(batches, vocabulary.layout()),
            "shard int, trigrams array<binary>, counts array<binary>",
        )
        by_shard = blocks.repartition(vocabulary.summary.buckets, "shard").groupBy(
            "shard"
        )
        self._write_bucketed(
            "counts", by_shard.applyInArrow(merge_counts, _COUNTS_SCHEMA)
        )

    def _discount(self) -> None:
        """Aggregate split-word bigrams, then compute all discounts and split-word backoffs."""
        counts = self.counts()
        partial_counts = counts.selectExpr("inline(needs)").where(
            F.col("middle") != NO_CONTEXT
        )
        total_counts = partial_counts.groupBy("middle", "last").agg(
            F.sum("n").alias("n")
        )
        bigrams = self._write("bigrams", total_counts)

        per_order = counts.selectExpr("posexplode(frequencies) AS (level, own)")
        split_freqs = bigrams.where(F.col("n") <= MAX_DISCOUNTED_COUNT + 1).selectExpr(
            "0", "int(n)", "1L"
        )
        all_freqs = per_order.selectExpr(
            "level", "posexplode(own) AS (n, ngrams)"
        ).union(split_freqs)
        frequencies = np.zeros((2, MAX_DISCOUNTED_COUNT + 2), np.int64)
        for level, n, ngrams in (
            all_freqs.groupBy("level", "n").sum("ngrams").take(frequencies.size)
        ):
            frequencies[level, n] = ngrams
        discounts = [
            katz_shard.good_turing_discounts(order_freqs) for order_freqs in frequencies
        ]
        schema = "bigrams array<double>, trigrams array<double>"
        self._write(
            "discounts", create_local_dataframe(self.folder.spark, [discounts], schema)
        )

        masses = {
            "freed": (1 - _discount_factor(discounts[0])) * F.col("n"),
            "shorter": F.col("unigram"),
        }
        partial_sums = bigrams.join(self.unigrams(), "last").withColumns(masses)
        self._write("backoffs", _compute_backoff_weights(partial_sums, "middle"))

    def _weigh_contexts(self) -> None:
        """Join each shard to the cross-shard probabilities it needs and write backoff weights."""
        vocabulary = self.vocabulary
        discounts = self.discounts
        unigrams = self.unigrams().select(F.lit(NO_CONTEXT), "last", "unigram")
        dependency_probs = (
            self.counts()
            .selectExpr("shard", "posexplode(needs) AS (need_no, need)")
            .select("shard", "need_no", "need.middle", "need.last")
            .join(self.split_bigrams().union(unigrams), ["middle", "last"])
            .selectExpr("shard", "need_no", "bigram AS probability")
            .repartition(vocabulary.summary.buckets, "shard")
        )

        def compute_weights(shard_row: pa.Table, dependencies: pa.Table) -> pa.Table:
            probabilities = dependencies.sort_by("need_no")["probability"].to_numpy()
            return _compute_shard_weights(
                shard_row, probabilities, vocabulary, discounts
            )

        shard_rows = self.counts().select("shard", "trigrams", "counts")
        cogrouped = shard_rows.groupBy("shard").cogroup(
            dependency_probs.groupBy("shard")
        )
        self._write_bucketed(
            "weights", cogrouped.applyInArrow(compute_weights, _WEIGHTS_SCHEMA)
        )
        pair_sums = self._bucketed("weights", _WEIGHTS_SCHEMA).selectExpr(
            "inline(pair_sums)"
        )
        self._write("pair_backoffs", _compute_backoff_weights(pair_sums, "pair_no"))

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = table_path(self.folder.path, name)
        df.write.parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def _write_bucketed(self, name: str, df: DataFrame) -> None:
        """Write a table bucketed by shard.

        Bucketing requires a catalog table. It is external, so dropping it keeps the data files.
        """
        temp_table = f"katz_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").bucketBy(
            self.vocabulary.summary.buckets, "shard"
        )
        writer.saveAsTable(temp_table, path=table_path(self.folder.path, name))
        self.folder.spark.sql(f"DROP TABLE {temp_table}")

    def _bucketed(self, name: str, schema: str) -> DataFrame:
        spark = self.folder.spark
        temp_table = f"katz_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema}) USING parquet CLUSTERED BY (shard)"
            f" INTO {self.vocabulary.summary.buckets} BUCKETS LOCATION {{path}}",
            path=table_path(self.folder.path, name),
        )
        df = spark.table(temp_table)
        spark.sql(f"DROP TABLE {temp_table}")
        return df


def read_shard(shard_row: pa.Table, layout: ShardLayout) -> Shard:
    """Deserialize a shard from a `counts` row, or return an empty shard if there is no row."""
    if not shard_row.num_rows:
        return Shard(
            np.empty((3, 0), np.int64), np.empty(0, np.int64), len(layout.hashes)
        )
    counts = trigrams.unpack_numbers(shard_row["counts"][0].as_py())
    return Shard(
        trigrams.unpack_trigrams(shard_row["trigrams"][0].as_py()),
        counts,
        len(layout.hashes),
    )


def _discount_factor(discounts: Sequence[float]) -> Column:
    """Look up the discount factor for the count column `n`."""
    return literal_array(discounts, "double")[F.least("n", F.lit(len(discounts) - 1))]


def _compute_backoff_weights(partial_sums: DataFrame, context_col: str) -> DataFrame:
    """Aggregate partial `n`, `freed` and `shorter` into a `total` and `weight` per split context."""
    total = "(sum(n) + int(sum(freed) = 0))"
    weight = f"(1 - sum(n - freed) / {total}) / (1 - sum(shorter))"
    return partial_sums.groupBy(context_col).agg(
        F.expr(f"{total} AS total"), F.expr(f"{weight} AS weight")
    )


def _summarize_unigrams(
    spark: SparkSession, bands: Sequence[Row], shard_tokens: int
) -> tuple:
    """Build the `summary` row from word-count bands sorted by descending frequency."""
    tokens = sum(band.tokens for band in bands)
    types = sum(band.types for band in bands)
    num_docs = sum(band.ends or 0 for band in bands)
    within_limit = np.cumsum([band.types for band in bands]) <= MOST_RANKED_WORDS
    min_ranked_count = min(
        (b.least for b, fits in zip(bands, within_limit) if fits), default=tokens + 1
    )

    types_by_count = {band.least: band.types for band in bands}
    frequencies = [types_by_count.get(n, 0) for n in range(MAX_DISCOUNTED_COUNT + 2)]
    discounts = katz_shard.good_turing_discounts(frequencies)
    leftover_mass = sum(
        n * freq * (1 - discounts[n]) for n, freq in enumerate(frequencies)
    )
    total = tokens + (leftover_mass == 0)

    num_tasks = compute_num_tasks(spark, tokens, _SHARDS_PER_BUCKET * shard_tokens)
    layout_sizes = _SHARDS_PER_BUCKET * num_tasks, min(num_tasks, _MAX_BUCKETS)
    return (
        num_docs,
        tokens,
        types,
        min_ranked_count,
        *layout_sizes,
        total,
        (leftover_mass or 1) / total,
        discounts,
    )


def _count_trigram_blocks(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Emit one row of packed trigrams and partial counts per text slice and shard."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], BATCH_BYTES):
            slice_trigrams, _ = layout.trigrams(batch["text"][text_slice])
            shards, packed, counts = [], [], []
            for shard, positions in trigrams.group_by_route(
                layout.shard_of(slice_trigrams), slice_trigrams
            ):
                shard_trigrams = slice_trigrams.take(positions, axis=1)
                starts = find_run_starts(*shard_trigrams)
                shards.append(shard)
                packed.append(
                    trigrams.pack_trigrams(shard_trigrams.take(starts, axis=1))
                )
                counts.append(
                    trigrams.pack_numbers(np.diff(starts, append=len(positions)))
                )
            columns = [pa.array(shards, pa.int32()), pa.array(packed), pa.array(counts)]
            yield pa.record_batch(columns, ["shard", "trigrams", "counts"])


def _count_shard(
    shard_id: int, blocks: Iterator[pa.RecordBatch], layout: ShardLayout
) -> pa.RecordBatch:
    """Merge a shard's blocks incrementally so that memory scales with its distinct trigrams."""
    partials = []
    num_unmerged = 0
    num_ranked = len(layout.hashes)
    for batch in blocks:
        for packed, counts in zip(batch["trigrams"], batch["counts"]):
            block_trigrams = trigrams.unpack_trigrams(packed.as_py())
            partials.append((block_trigrams, trigrams.unpack_numbers(counts.as_py())))
            num_unmerged += block_trigrams.shape[1]
            if num_unmerged > 1.5 * SHARD_TOKENS:
                partials = [katz_shard.merge_trigram_counts(partials, num_ranked)]
                num_unmerged = 0
    merged, counts = katz_shard.merge_trigram_counts(partials, num_ranked)
    packed_cols = {
        "trigrams": [trigrams.pack_trigrams(merged)],
        "counts": [trigrams.pack_numbers(counts)],
    }

    shard = Shard(merged, counts, num_ranked)
    is_split, rare_indices = _find_shard_dependencies(shard, layout)
    middle, last = (
        layout.hashes_of(shard.alphabet.codes(ids[is_split]))
        for ids in (shard.middle, shard.last)
    )
    dependencies = {
        "middle": np.append(middle, np.full(len(rare_indices), NO_CONTEXT)),
        "last": np.append(last, shard.alphabet.rare[rare_indices]),
        "n": np.append(shard.bigrams.counts[is_split], np.zeros_like(rare_indices)),
    }
    complete_counts = shard.bigrams.counts[~is_split], counts
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "tokens": [counts.sum()],
            **packed_cols,
            "frequencies": [[katz_shard.counts_of_counts(c) for c in complete_counts]],
            "needs": _to_single_list_array(pa.record_batch(dependencies)),
        }
    )


def _find_shard_dependencies(
    shard: Shard, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of bigrams split across shards, and the unranked last words of the rest."""
    is_split = layout.is_split(shard.middle - len(shard.alphabet.rare))
    is_needed = np.zeros(shard.alphabet.size, bool)
    is_needed[shard.last[~is_split]] = True
    return is_split, np.flatnonzero(is_needed[: len(shard.alphabet.rare)])


def _compute_shard_weights(
    shard_row: pa.Table,
    dependency_probs: np.ndarray,
    vocabulary: Vocabulary,
    discounts: Row,
) -> pa.Table:
    layout = vocabulary.layout()
    shard = read_shard(shard_row, layout)
    is_split, rare_indices = _find_shard_dependencies(shard, layout)
    unigram_probs = np.append(
        np.zeros(len(shard.alphabet.rare)), vocabulary.ranked_probabilities()
    )
    bigram_probs = shard.bigrams.probabilities(discounts.bigrams)
    bigram_probs[is_split], unigram_probs[rare_indices] = np.split(
        dependency_probs, [is_split.sum()]
    )
    trigram_level = shard.trigrams
    lower_order_probs = bigram_probs[shard.bigram_of_trigram]
    trigram_weights = trigram_level.backoff_weights(
        trigram_level.probabilities(discounts.trigrams), lower_order_probs
    )

    # Backoff weights for split pairs are computed later, from sums aggregated across shards.
    pair_indices = layout.pair_nos(*shard.context_ranks())
    trigram_weights[pair_indices >= 0] = 1
    pair_sums = {
        "pair_no": pair_indices,
        "n": trigram_level.per_context(trigram_level.counts),
        "freed": trigram_level.freed(discounts.trigrams),
        "shorter": trigram_level.per_context(lower_order_probs),
    }
    bigram_weights = shard.bigrams.backoff_weights(
        bigram_probs, unigram_probs[shard.last]
    )
    return pa.table(
        {
            "shard": shard_row["shard"],
            "bigram_weights": [trigrams.pack_numbers(bigram_weights)],
            "trigram_weights": [trigrams.pack_numbers(trigram_weights)],
            "pair_sums": _to_single_list_array(
                pa.record_batch(pair_sums).filter(pair_indices >= 0)
            ),
        }
    )


def _to_single_list_array(batch: pa.RecordBatch) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, batch.num_rows], batch.to_struct_array())
