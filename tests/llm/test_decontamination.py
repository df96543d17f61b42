import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from tabulens import runtime
from tabulens.llm import decontamination, queries
from tabulens.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
    join_within_radius,
)
from tests.comparing import rows_by_key
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

QUESTION_PREFIX = "which of the following best describes the"
QUESTIONS = [
    f"{QUESTION_PREFIX} {generate_text(3, 40)}",
    f"{QUESTION_PREFIX} {generate_text(4, 25)}",
]
BENCHMARK_ITEMS = [
    generate_text(1, 60),
    generate_text(2, 14),
    *QUESTIONS,
    generate_text(5, 5),
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def max_window_similarities(texts, items):
    """Return the highest weighted similarity of any item-sized window, per text and item."""
    item_freqs = Counter(shingle for item in items for shingle in set(shingles(item)))
    weights = {shingle: math.log1p(len(items) / n) for shingle, n in item_freqs.items()}
    similarities = {}
    for doc_id, doc in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(map(shingles, items)):
            overlaps = (
                set(doc[i : i + len(item)]) & set(item) for i in range(len(doc))
            )
            max_overlap = max(
                (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
            )
            similarities[doc_id, item_id] = max_overlap / sum(
                map(weights.get, set(item))
            )
    return similarities


@pytest.fixture(scope="module")
def benchmark(cluttered):
    return lambda rows: cluttered(rows, "item_id bigint, text string")


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=7, blocks=4)])
def test_join_returns_each_pair_within_hamming_radius_once(table, matching):
    rng = random.Random(6)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        target ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for target in targets
        for num_flips in range(22)
    ]

    def to_df(values, id_col):
        signed_rows = [
            (i, 9, value - (value >> 63 << 64)) for i, value in enumerate(values)
        ]
        return table(signed_rows, f"{id_col} bigint, size int, fingerprint bigint")

    matches_df = join_within_radius(
        to_df(probes, "probe"), to_df(targets, "item_key"), matching
    )
    assert sorted(matches_df.select("probe", "item_key", "distance").collect()) == [
        (i, j, (probe ^ target).bit_count())
        for i, probe in enumerate(probes)
        for j, target in enumerate(targets)
        if (probe ^ target).bit_count() <= matching.radius
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(
    documents, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(runtime, "HOT_KEYS", 3)
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", 8)
    rng = random.Random(7)
    texts = [
        QUESTION_PREFIX,
        BENCHMARK_ITEMS[1],
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[2]}".upper(),
    ]
    for i in range(80):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(i % 3):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["xyz"] * rng.randint(0, 1)
        texts.append(
            f"{generate_text(100 + i, i)} {', '.join(words)}! {generate_text(i + 9, 30)}"
        )

    matches = find_contamination(
        documents(enumerate(texts)), benchmark(enumerate(BENCHMARK_ITEMS))
    )
    matches = rows_by_key(matches, "doc_id", "item_id")
    reference = max_window_similarities(texts, BENCHMARK_ITEMS)
    expected = {pair: score for pair, score in reference.items() if score >= 0.8 - 1e-9}
    similarities = {pair: row.similarity for pair, row in matches.items()}
    assert similarities == pytest.approx(expected, abs=1e-3)
    assert min(expected.values()) < 0.9 and any(
        0.5 < score < 0.8 for score in reference.values()
    )
    assert matches[2, 2][2:] == (60, 1.0, 0)


def test_removes_only_contaminated_rows_from_edge_case_input(documents, benchmark):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(8, 50)),
        *[(20, generate_text(9, 50))] * 2,
    ]
    leaked = [
        (20, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
        *[(21, f"{generate_text(10, 40_000)} {BENCHMARK_ITEMS[1]}")] * 2,
    ]
    items_df = benchmark(
        [
            (None, BENCHMARK_ITEMS[1]),
            *[(1, BENCHMARK_ITEMS[1])] * 2,
            (2, None),
            (3, ""),
            (4, "one"),
        ]
    )
    decontaminated_df = remove_contaminated(documents(clean + leaked), items_df)
    assert Counter(decontaminated_df.collect()) == Counter(documents(clean).collect())
    matches = rows_by_key(
        find_contamination(documents(clean + leaked), items_df), "doc_id", "item_id"
    )
    assert set(matches) == {
        (doc_id, item_id) for doc_id in (20, 21, None) for item_id in (1, None)
    }


def test_empty_tables_produce_no_matches(documents, benchmark):
    assert (
        find_contamination(documents([]), benchmark(enumerate(BENCHMARK_ITEMS))).count()
        == 0
    )
    assert remove_contaminated(
        documents(enumerate(BENCHMARK_ITEMS)), benchmark([])
    ).count() == len(BENCHMARK_ITEMS)


def test_job_flags_verbatim_items_but_not_unrelated_text(spark, data_dir, corpus):
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet")["text"]
    item_shingles = {shingle for item in items for shingle in shingles(item)}
    results = rows_by_key(queries.benchmark_contamination(spark, data_dir), "doc_id")
    assert any(row.contaminated for row in results.values())
    for doc_id, text in corpus["text"].items():
        is_verbatim = any(i in text for i in items)
        has_overlap = bool(item_shingles & set(shingles(text)))
        assert is_verbatim <= results[doc_id].contaminated <= has_overlap
