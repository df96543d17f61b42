"""Group near-duplicate embeddings using a sharded proximity graph.

Distinct vectors are assigned to overlapping cluster shards, and each shard builds a robust-pruned
graph. Each vector's adjacency lists are merged, and the vector is then queried in each of its
shards. Links are verified in double precision and counted locally, so a task emits only a count
and one spanning edge per vector. A cluster too large for one shard is split into blocks, each of
which is queried with the vectors of the others.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from tabulens.functions.distances import apply_in_chunks
from tabulens.functions.draws import DEFAULT_SEED, uniform
from tabulens.llm import proximity_graph
from tabulens.llm.batches import union_groups, lengths_to_offsets
from tabulens.llm.components import with_component_id
from tabulens.operators.cells import (
    block_pairs,
    feature_matrix,
    assign_blocks,
    assign_overlapping_cells,
)
from tabulens.runtime import Lookup, materialize, compute_num_tasks

COSINE_THRESHOLD = 0.95

# The search also traverses points slightly beyond the threshold, since they may lead to matches.
_REACH_FACTOR, _ROUNDING = 1.5, 1e-5
_POINTS_PER_TASK = 20_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphIndex:
    """Settings for sharding, graph construction, search and the recall audit.

    The audit compares batches of about `audit_queries` random vectors against all rows by brute
    force, until `audit_linked` of them have a true link or all vectors are checked. While recall
    is below `least_recall`, the index is rebuilt with a larger overlap, degree and beam width, up
    to `widenings` times.
    """

    shard_rows: int = 1_536
    overlap: int = 3
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    audit_queries: int = 1_000
    audit_linked: int = 100
    least_recall: float = 0.95
    widenings: int = 3

    def widened(self) -> "GraphIndex":
        updates = {
            "overlap": self.overlap + 1,
            "degree": self.degree + 8,
            "beam": 2 * self.beam,
        }
        return replace(self, **updates, widenings=self.widenings - 1)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: GraphIndex = GraphIndex(),
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id`, `kept` and estimated `recall`.

    Two `embedding` values are linked if the search finds the pair and their cosine similarity is
    at least `threshold`. Exact duplicates are always linked. Each component is identified by its
    smallest id, which is the one kept.

    Vectors that are null, empty, all zero or contain a null or non-finite value have no links, and
    vectors of different dimensions never link. Rows with the same id are deduplicated to the
    greatest valid vector. Rows with a null id are dropped, and empty input returns no rows.
    `recall` is null if no two distinct vectors have a true link.
    """
    vectors = materialize(
        embeddings.where("vec_id IS NOT NULL")
        .select(
            F.col("vec_id").cast("bigint"),
            _valid_vector_or_null(F.col("embedding")).alias("embedding"),
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    digest = F.expr(
        "struct(xxhash64(embedding) AS wide, hash(embedding) AS narrow) AS digest"
    )
    points = materialize(
        vectors.where("embedding IS NOT NULL")
        .groupBy(digest)
        .agg(F.min("vec_id"), F.count("*"), F.first("embedding"))
        .toDF("digest", "row_id", "copies", "features")
    )

    while True:
        matches = _search(points.drop("digest"), threshold, index)
        counts = matches.groupBy("row_id").agg(F.sum("links").alias("links"))
        recall = _estimate_recall(points, counts, threshold, index)
        if recall is None or recall >= index.least_recall or not index.widenings:
            break
        logger.info("The audit measured a recall of %.3f; widening the index.", recall)
        index = index.widened()

    link_totals = points.join(counts, "row_id", "left").selectExpr(
        "digest", "row_id AS node", "copies - 1 + zeroifnull(links) AS n_links"
    )
    digest_lookup = Lookup.stored(link_totals.where("n_links > 0"), F.lit(80))
    joined = digest_lookup.attach(vectors.select("vec_id", digest), ["digest"], "left")
    nodes = joined.withColumn("node", F.coalesce("node", "vec_id"))
    return with_component_id(nodes, matches.select("row_id", "root")).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.expr("vec_id = component_id AS kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling them first to avoid overflow."""
    vectors = feature_matrix(rows).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(points: DataFrame, threshold: float, index: GraphIndex) -> DataFrame:
    """Return rows with a linked point's `row_id`, a partial `links` count and a reachable `root`."""
    num_tasks = compute_num_tasks(points.sparkSession, points.count(), _POINTS_PER_TASK)
    radius = math.sqrt(2 - 2 * threshold)
    cells = assign_overlapping_cells(
        points, index.overlap, index.shard_rows, radius, _normalize_vectors
    )
    sharded_points = assign_blocks(cells, index.shard_rows)

    def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
        return rows.repartition(num_tasks, *keys).groupBy(*keys)

    adjacency = repartition_and_group(sharded_points, "cell", "block").applyInArrow(
        lambda shard: _build_shard(shard, index),
        "row_id bigint, cell bigint, block bigint, blocks bigint, neighbours array<bigint>",
    )
    point_window = Window.partitionBy("row_id")
    neighbour_lists = F.collect_list("neighbours").over(point_window)
    merged_adjacency = (
        adjacency.withColumn("neighbours", F.array_distinct(F.flatten(neighbour_lists)))
        .withColumn("cells", F.collect_list("cell").over(point_window))
        .selectExpr(
            "* EXCEPT (cells)", "filter(cells, other -> other < cell) AS earlier_cells"
        )
    )
    paired = map(block_pairs, (sharded_points, merged_adjacency))
    vectors, graph = (repartition_and_group(df, "cell", "low", "high") for df in paired)
    return materialize(
        vectors.cogroup(graph).applyInArrow(
            lambda block_pair, adj_lists: _search_shard(
                block_pair, adj_lists, threshold, index.beam
            ),
            "row_id bigint, links bigint, root bigint",
        )
    )


def _build_shard(shard: pa.Table, index: GraphIndex) -> pa.Table:
    ordered = shard.sort_by("row_id")
    points = _normalize_vectors(ordered).astype(np.float32)
    sources, targets = proximity_graph.robust_prune(points, index.degree, index.alpha)
    offsets = lengths_to_offsets(np.bincount(sources, minlength=len(points)))
    neighbours = ordered["row_id"].to_numpy()[
        targets[np.argsort(sources, kind="stable")]
    ]
    adj_lists = pa.ListArray.from_arrays(offsets, neighbours)
    return ordered.select(["row_id", "cell", "block", "blocks"]).append_column(
        "neighbours", adj_lists
    )


def _search_shard(
    block_pair: pa.Table, adj_lists: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Query the `low` block's graph with the `high` block's vectors. The blocks may be the same."""
    sort_keys = [("block", "ascending"), ("row_id", "ascending")]
    rows = block_pair.sort_by(sort_keys)
    nodes = adj_lists.sort_by(sort_keys)
    indexed_nodes = nodes.filter(pc.field("block") == pc.field("low"))
    query_indices = np.flatnonzero(rows["block"].to_numpy() == rows["high"].to_numpy())
    ids = rows["row_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    vectors = _normalize_vectors(rows)

    is_candidate = np.zeros((len(ids), len(ids)), bool)
    if indexed_nodes.num_rows:
        vectors_f32 = vectors.astype(np.float32)
        squared_radius = _REACH_FACTOR * (2 - 2 * threshold) + _ROUNDING
        graph = _build_induced_subgraph(indexed_nodes)
        points = vectors_f32[: indexed_nodes.num_rows]
        hits = proximity_graph.range_search(
            graph, points, vectors_f32[query_indices], squared_radius, beam
        )
        for query, node in hits:
            is_candidate[query_indices[query], node] = True
    first, second = np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
    is_link = (
        proximity_graph.paired_dot_products(vectors, first, vectors, second)
        >= threshold
    )
    is_link &= ~_have_common_cell(
        nodes["earlier_cells"].combine_chunks(), first, second
    )
    first, second = first[is_link], second[is_link]

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    np.add.at(link_counts, first, copies[second])
    np.add.at(link_counts, second, copies[first])
    union_groups(roots, first, second)
    return pa.table({"row_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _build_induced_subgraph(nodes: pa.Table) -> np.ndarray:
    """Build a graph from the merged adjacency lists, keeping only edges between `nodes`."""
    adj_lists = nodes["neighbours"].combine_chunks()
    targets = pc.index_in(adj_lists.flatten(), nodes["row_id"]).fill_null(-1).to_numpy()
    sources = adj_lists.value_parent_indices().to_numpy()
    is_internal = targets >= 0
    return proximity_graph.build_undirected_graph(
        len(adj_lists), sources[is_internal], targets[is_internal]
    )


def _have_common_cell(
    cells: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that share a cell. Such pairs are counted in that cell."""
    lengths = cells.value_lengths().to_numpy()
    row_idx = cells.value_parent_indices().to_numpy()
    # Pad each row with a unique negative sentinel so that padding never matches across rows.
    codes = np.tile(-1 - np.arange(len(cells)), (lengths.max(), 1))
    slot_idx = np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]
    codes[slot_idx, row_idx] = cells.flatten().dictionary_encode().indices
    shares_cell = np.zeros(len(first), bool)
    for left_codes, right_codes in product(codes, repeat=2):
        shares_cell |= left_codes[first] == right_codes[second]
    return shares_cell


def _estimate_recall(
    points: DataFrame, counts: DataFrame, threshold: float, index: GraphIndex
) -> float | None:
    """Estimate link recall on a sample, returning the lower of the micro and macro averages."""
    num_points, sample_counts = points.count(), []
    batch_col = F.floor(
        uniform("audit", DEFAULT_SEED, "row_id") * num_points / index.audit_queries
    )
    for batch_id in range(math.ceil(num_points / index.audit_queries)):
        sample_counts += _count_found_and_true_links(
            points.where(batch_col == batch_id), points, counts, threshold
        )
        if len(sample_counts) >= index.audit_linked:
            break
    if not sample_counts:
        return None
    found_counts, true_counts = np.array(sample_counts).T
    return float(
        min(found_counts.sum() / true_counts.sum(), np.mean(found_counts / true_counts))
    )


def _count_found_and_true_links(
    sampled_points: DataFrame, points: DataFrame, counts: DataFrame, threshold: float
) -> list[Row]:
    """Return the found and ground-truth link counts for each sampled point with true links."""
    sample = sampled_points.select("row_id", "copies", "features").toArrow()
    dims = pc.list_value_length(sample["features"])
    queries_by_dim = {
        dim.as_py(): sample.filter(pc.equal(dims, dim)) for dim in dims.unique()
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, queries in queries_by_dim.items():
                candidates = batch.filter(
                    pc.equal(pc.list_value_length(batch["features"]), dim)
                )
                if candidates.num_rows:
                    yield _count_true_links(queries, candidates, threshold)

    ground_truth = (
        points.select("row_id", "copies", "features")
        .mapInArrow(count_links, "row_id bigint, wanted bigint")
        .groupBy("row_id")
        .agg(F.sum("wanted").alias("wanted"))
    )
    joined = ground_truth.join(counts, "row_id", "left").fillna(0, ["links"])
    return joined.select("links", "wanted").collect()


def _count_true_links(
    queries: pa.Table, batch: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    points = _normalize_vectors(batch)
    ids = batch["row_id"].to_numpy()
    copies = batch["copies"]

    def count_chunk_links(chunk: np.ndarray, chunk_ids: np.ndarray) -> np.ndarray:
        return (
            (chunk @ points.T >= threshold) & (chunk_ids[:, np.newaxis] != ids)
        ) @ copies.to_numpy()

    query_ids = queries["row_id"].to_numpy()
    true_counts = apply_in_chunks(
        count_chunk_links, _normalize_vectors(queries), query_ids
    )
    return pa.record_batch({"row_id": query_ids, "wanted": true_counts}).filter(
        true_counts > 0
    )
