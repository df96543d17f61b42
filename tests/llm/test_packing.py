import math
import os
import pickle
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabulens.llm import chaining, queries
from tabulens.llm.bm25 import (
    Bm25Index,
    Bm25Queries,
    CorpusStatistics,
    compute_term_impacts,
)
from tabulens.llm.packing import (
    assemble_sequences,
    pack_documents,
    compute_retrieval_order,
)
from tabulens.llm.queries import get_tokenizer_path
from tabulens.llm.tokenizing import Encoder
from tests.comparing import physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = (
    *(
        "word",
        "'s",
        "'",
        "ll",
        "12",
        "!?",
        "é",
        "語",
        "😀",
        "<|endoftext|>",
        "<",
        "\x00",
        "\x1c",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u2003",
        "\u0085",
        "\u1680",
    ),
)


def assert_valid_packing(chunks, texts, window):
    """Assert that every token is in exactly one chunk and chunks fill sequences without gaps."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert set(chunks["doc_id"]) == set(texts)
    for group_col, position_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_chunks = chunks.sort_values(position_col)
        ends = sorted_chunks.groupby(group_col)["length"].cumsum()
        assert (ends - sorted_chunks["length"]).equals(sorted_chunks[position_col])
    for doc_id, doc_chunks in chunks.groupby("doc_id"):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        assert (
            set(doc_chunks["doc_tokens"])
            == {doc_chunks["length"].sum()}
            == {len(token_ids)}
        )
        for row in doc_chunks.itertuples():
            chunk = np.array(token_ids[row.start : row.start + row.length], "<u4")
            assert (
                row.ids_crc32 == zlib.crc32(chunk)
                and 0 < row.length <= window - row.offset
            )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(41)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(3_000)]
    ids, offsets = Encoder(tokenizer_json).encode(
        pa.array(["skipped", *texts])[1:], np.dtype("<u2")
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [doc.tolist() for doc in np.split(ids, offsets[1:-1])] == [
        enc.ids for enc in expected
    ]


def test_index_computes_bm25_and_seeds_select_best_unused_document():
    rng = np.random.default_rng(42)
    docs = [rng.zipf(1.3, length) % 900 for length in rng.integers(1, 60, 120)]
    lengths = np.array(list(map(len, docs)))
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, docs))), minlength=900)
    stats = CorpusStatistics.of(doc_freqs, len(docs), lengths.sum())
    index = Bm25Index(np.concatenate(docs).astype("<u2"), lengths, stats)

    def compute_bm25(query, doc):
        norm = 1.2 * (0.25 + 0.75 * len(doc) / lengths.mean())
        term_freqs = Counter(doc)
        idf = {
            t: math.log(1 + (120 - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
            for t in set(query)
        }
        return sum(idf[t] * term_freqs[t] * 2.2 / (term_freqs[t] + norm) for t in idf)

    order = compute_retrieval_order(index, lengths, 64)
    assert sorted(order) == list(range(120))
    starts = np.cumsum(lengths[order]) - lengths[order]
    for i in np.flatnonzero(starts % 64):
        seed = order[np.searchsorted(starts, starts[i] // 64 * 64, side="right") - 1]
        expected = np.array([compute_bm25(docs[seed], doc) for doc in docs])
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)
        assert expected[order[i]] == pytest.approx(expected[order[i:]].max(), rel=1e-5)


def test_seeds_select_best_unused_document_across_shards(table, monkeypatch):
    monkeypatch.setattr(chaining, "_SEEDS_AT_ONCE", 5)
    monkeypatch.setattr(chaining, "_NEIGHBOURS_AT_ONCE", 3)
    rng = np.random.default_rng(43)
    docs = [(rng.zipf(1.3, n) % 900).astype("<u2") for n in rng.integers(1, 60, 50)]
    lengths = np.array(list(map(len, docs)))
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, docs))), minlength=900)
    stats = CorpusStatistics.of(doc_freqs, len(docs), lengths.sum())
    docs_df = table(enumerate(doc.tobytes() for doc in docs), "draw bigint, ids binary")
    index = chaining.ShardedIndex.of(docs_df, stats, 11, np.dtype("<u2"))
    chains, steps = chaining.chain_documents(index.lengths, index.best_unused, 9, 64)
    assert sorted(steps) == sorted(index.draws) == list(range(50))

    unsharded_index = Bm25Index(np.concatenate(docs), lengths, stats)
    order = index.draws[steps.argsort()]
    seeds = {}
    offsets = Counter()
    for step, (chain, doc) in enumerate(zip(chains[steps.argsort()], order)):
        if offsets[chain]:
            scores = unsharded_index.scores(seeds[chain])
            assert scores[doc] == pytest.approx(scores[order[step:]].max(), rel=1e-5)
        if not offsets[chain] or offsets[chain] + lengths[doc] >= 64:
            seeds[chain] = doc
        offsets[chain] = (offsets[chain] + lengths[doc]) % 64


def test_batched_query_scores_match_single_query_scores():
    rng = np.random.default_rng(44)
    lengths = rng.integers(1, 60, 120)
    token_ids = (rng.zipf(1.3, lengths.sum()) % 900).astype("<u2")
    stats = CorpusStatistics.of(rng.integers(1, 120, 900), len(lengths), len(token_ids))
    doc_indices, terms, impacts = compute_term_impacts(token_ids, lengths, stats)
    sizes = np.bincount(doc_indices)
    index = Bm25Index(token_ids, lengths, stats)
    scores = Bm25Queries(terms, sizes, 900).scores(terms, sizes, impacts)
    assert scores == pytest.approx(
        np.array(list(map(index.scores, range(120)))), rel=1e-5
    )


def test_seed_retrieves_its_duplicate_across_shards(documents):
    # Every text has 32 tokens, so each sequence holds a seed and one neighbour.
    vocabulary = Tokenizer.from_file(get_tokenizer_path()).get_vocab()
    words = sorted(
        token[1:] for token in vocabulary if re.fullmatch("Ġ[a-z]{6}", token)
    )
    texts = ["".join(f" {word}" for word in words[31 * n :][:31]) for n in range(30)]
    chunks_df = pack_documents(
        documents(enumerate(texts * 2)), get_tokenizer_path(), 64, 0, 8_000
    )
    sequences = [row.doc_ids for row in assemble_sequences(chunks_df, 64).collect()]
    assert (
        np.mean([len(ids) == 2 and ids[0] % 30 == ids[1] % 30 for ids in sequences])
        > 0.6
    )


def test_packing_edge_cases_and_duplicates_is_independent_of_partitioning(documents):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                generate_text(1, 20_000),
                *[generate_text(2, 30)] * 200,
            ]
        )
    )
    docs_df = documents([*texts.items(), (3, texts[3])])

    def pack_to_pandas(df):
        chunks_df = pack_documents(
            df, get_tokenizer_path(), window=64, shard_tokens=30_000
        )
        checksums_df = chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
        return checksums_df.toPandas().sort_values(
            ["sequence_id", "offset"], ignore_index=True
        )

    chunks = pack_to_pandas(docs_df)
    assert_valid_packing(chunks, texts, 64)
    docs_per_shard = chunks.groupby(chunks["sequence_id"] // 2**32)["doc_id"].nunique()
    assert len(docs_per_shard) >= 5 and docs_per_shard.max() < 70
    assert (chunks.groupby("sequence_id")["length"].sum() < 64).sum() <= len(
        docs_per_shard
    )
    assert chunks.equals(pack_to_pandas(docs_df.repartition(11)))


def test_sequences_group_documents_by_topic(documents):
    alphabets = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]
    docs_df = documents(
        (n, generate_text(n, 12, 40, alphabets[n % 4])) for n in range(200)
    )
    sequences = assemble_sequences(
        pack_documents(docs_df, get_tokenizer_path(), 128), 128
    ).collect()
    assert np.mean([len({n % 4 for n in row.doc_ids}) == 1 for row in sequences]) > 0.9


@pytest.mark.parametrize(
    "text, ids", [("a b c", [64, 275, 269, 0]), ("a b", [64, 275, 0, 9, 9])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(documents, text, ids):
    chunks_df = pack_documents(documents([(None, text)]), get_tokenizer_path(), 5)
    (row,) = assemble_sequences(chunks_df, 5, pad_id=9).collect()
    assert (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids) == (ids, [None])


def test_null_text_yields_eos_token_and_empty_table_yields_no_chunks(documents):
    chunks_df = pack_documents(documents([(1, None)]), get_tokenizer_path())
    assert chunks_df.select("doc_id", "length", "ids").collect() == [(1, 1, bytes(4))]
    assert pack_documents(documents([]), get_tokenizer_path()).count() == 0


def test_job_packs_corpus_with_little_padding(spark, data_dir, corpus):
    chunks = queries.retrieval_packing(spark, data_dir).toPandas()
    assert_valid_packing(chunks, corpus["text"].to_dict(), 1_024)
    assert chunks["length"].sum() > 0.99 * 1_024 * chunks["sequence_id"].nunique()


@pytest.mark.parametrize("lead, asked", [(0, [70]), (10**6, [70, 256])])
def test_merge_requests_full_top_k_only_when_one_task_dominates(lead, asked):
    ranks = np.random.default_rng(45).permutation(8 * 3 * 400).reshape(8, 3, 400)
    ranks[0] += lead
    requested = []

    def get_top_k_per_task(k):
        requested.append(k)
        return list(np.sort(ranks)[:, :, -k:])

    top_k = chaining._merge_task_top_k(get_top_k_per_task, 256, 1 / 8)
    assert (
        np.array_equal(np.sort(top_k), np.sort(np.hstack(ranks))[:, -256:])
        and requested == asked
    )


def test_seed_lookup_does_not_inline_seeds_in_plan(table, monkeypatch):
    docs = {7 * n: np.array([n, n + 1], "<u2").tobytes() for n in range(300)}
    stats = CorpusStatistics.of(np.ones(301), 300, 600)
    docs_df = table(docs.items(), "draw bigint, ids binary")
    index = chaining.ShardedIndex.of(docs_df, stats, 21, np.dtype("<u2"))
    plans, collect = [], type(docs_df).collect
    monkeypatch.setattr(
        type(docs_df),
        "collect",
        lambda df: plans.append(physical_plan(df)) or collect(df),
    )
    seeds = np.arange(299, -1, -2)
    terms, sizes = index._terms_of(seeds)
    assert np.array_equal(7 * terms[::2], index.draws[seeds]) and set(sizes) == {2}
    assert plans and not any("INSET" in plan for plan in plans)


def test_chain_assignment_avoids_join_and_local_table_scan(documents):
    docs_df = documents((n, generate_text(n, 12)) for n in range(20))
    chunks_df = pack_documents(docs_df, get_tokenizer_path(), 256, shard_tokens=4_000)
    plan = physical_plan(chunks_df)
    assert "LocalTableScan" not in plan and "Join" not in plan
    assignments = (
        chunks_df.selectExpr("doc_id", "sequence_id >> 32 AS chain")
        .distinct()
        .toPandas()
    )
    assert (
        sorted(assignments["doc_id"]) == list(range(20))
        and assignments["chain"].nunique() > 1
    )


def generate_two_topic_corpus(num_docs):
    """Return synthetic documents from two token ID ranges, along with their corpus statistics.

    A few documents span both ranges, and the last 40 are duplicates.
    """
    rng = np.random.default_rng(46)
    docs = [
        rng.integers(
            *[(0, 150), (150, 300), (0, 300)][n % 2 if n % 50 else 2], length, "<u2"
        )
        for n, length in enumerate(rng.integers(1, 120, num_docs - 40))
    ]
    docs += [docs[1]] * 40
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, docs))), minlength=300)
    return docs, CorpusStatistics.of(doc_freqs, num_docs, sum(map(len, docs)))


def test_score_bounds_prune_most_pairs_without_changing_top_k(table, monkeypatch):
    docs, stats = generate_two_topic_corpus(1_200)
    docs_df = table(enumerate(doc.tobytes() for doc in docs), "draw bigint, ids binary")
    index = chaining.ShardedIndex.of(docs_df, stats, 3, np.dtype("<u2"))
    seeds = np.flatnonzero(
        (index.draws % 6 < 2) & (index.lengths > 30) | (index.draws == 1)
    )
    seed_queries = Bm25Queries(*index._terms_of(seeds), 300, index.term_shares)
    (batch,) = index.documents.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(chaining, "_STRIP_DOCUMENTS", 32)
    all_ranks = chaining._search_top_k(
        chaining._batch_by_vocabulary(batch), seed_queries, len(docs)
    )
    pair_counts = []
    rank_fn = chaining._ranks_reaching
    monkeypatch.setattr(
        chaining,
        "_ranks_reaching",
        lambda *args: pair_counts.append(args[1].size) or rank_fn(*args),
    )
    top_k = chaining._search_top_k(
        chaining._batch_by_vocabulary(batch), seed_queries, 5
    )
    assert (
        np.array_equal(top_k, all_ranks[:, -5:])
        and sum(pair_counts) < all_ranks.size / 2
    )

    unsharded_index = Bm25Index(
        np.concatenate(docs), np.array(list(map(len, docs))), stats
    )
    expected = np.sort([unsharded_index.scores(seed) for seed in index.draws[seeds]])
    assert np.allclose(
        (all_ranks >> 32).astype(np.int32).view(np.float32), expected, rtol=1e-5
    )


def test_search_returns_all_unused_documents_with_empty_shards(table):
    docs, stats = generate_two_topic_corpus(130)
    docs_df = table(
        ((2 * n + 1, d.tobytes()) for n, d in enumerate(docs)),
        "draw bigint, ids binary",
    )
    index = chaining.ShardedIndex.of(docs_df, stats, 6, np.dtype("<u2"))
    unused = [0, 63, 64, 127, 129]
    neighbours = index.best_unused(np.array([5, 128]), ~np.isin(np.arange(130), unused))
    assert np.sort(neighbours).tolist() == [unused, unused]


def test_remainder_chains_do_not_trigger_extra_search_pass(monkeypatch):
    monkeypatch.setattr(chaining, "_SEEDS_AT_ONCE", 10)
    batch_sizes = set()

    def fake_best_unused(seeds, used):
        batch_sizes.add(len(seeds))
        return np.tile(np.flatnonzero(~used), (len(seeds), 1))

    chains, steps = chaining.chain_documents(np.full(200, 45), fake_best_unused, 22, 64)
    assert (
        batch_sizes == {11}
        and set(chains) == set(range(22))
        and sorted(steps) == list(range(200))
    )


def test_search_plan_size_does_not_grow_with_document_count(spark):
    mask = np.random.default_rng(47).random(100_000) < 0.5
    indices = np.arange(len(mask))
    docs_df = spark.range(len(indices)).toDF("number")
    index = chaining.ShardedIndex(
        docs_df, 1, indices, indices, np.ones((1, 1)), np.dtype("<u2")
    )
    filtered_df = index._only(mask)
    assert np.array_equal(np.sort(filtered_df.toArrow()["number"]), indices[mask])
    assert len(physical_plan(filtered_df)) < 5_000


def test_queries_have_low_serialization_overhead():
    docs, _ = generate_two_topic_corpus(1_200)
    terms = np.concatenate(list(map(np.unique, docs)))
    sizes = [len(set(doc)) for doc in docs]
    assert (
        len(pickle.dumps(Bm25Queries(terms, np.array(sizes), 300))) < 1.5 * terms.nbytes
    )


def test_driver_does_not_load_tokenizer_or_collect_token_ids(documents, monkeypatch):
    docs_df = documents((n, generate_text(n, 12)) for n in range(20))
    collected_columns = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or to_arrow(df),
    )
    load_calls, load = [], Encoder.tokenizer.func
    monkeypatch.setattr(
        Encoder.tokenizer,
        "func",
        lambda encoder: load_calls.append(True) or load(encoder),
    )
    chunks_df = pack_documents(docs_df, get_tokenizer_path(), 256, shard_tokens=4_000)
    assert {row.doc_id for row in chunks_df.collect()} == set(range(20))
    assert not load_calls and "ids" not in collected_columns
