import zlib

import numpy as np
import pytest

from tabulens.llm import katz, katz_shard, queries, trigrams
from tabulens.llm.katz import KatzModel
from tabulens.llm.katz_scoring import score_documents
from tests.comparing import rows_by_key
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150, 400) for seed in range(40)),
    *["the same old line"] * 30,
    " of the ".join(generate_text(50, 900, 400).split()),
]
HELD_OUT_TEXTS = [
    *(generate_text(seed, 150, 900) for seed in range(60, 70)),
    "the same old story of the never seen",
    " Of THE ".join(generate_text(51, 20_000, 900).split()),
]


def assert_scores_match(results, texts, reference):
    assert len(results) == len(texts)
    for doc_id, text in texts.items():
        row = results[doc_id]
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(text), rel=1e-9, abs=1e-8)


@pytest.fixture(scope="module")
def model(documents, tmp_path_factory):
    """Fit a model with few ranked words and many shards to cover every token routing path."""
    model_dir = str(tmp_path_factory.mktemp("katz") / "it's here")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(katz, "MOST_RANKED_WORDS", 60)
        patch.setattr(katz, "SHARD_TOKENS", 100)
        patch.setattr(katz, "_PAIR_SAMPLE", 1.0)
        fitted = KatzModel.fit(
            documents(enumerate(TRAINING_TEXTS)), model_dir, shard_tokens=400
        )
    return KatzModel.load(fitted.folder.spark, model_dir)


@pytest.mark.parametrize("tokens_per_task", [10**9, 300])
def test_scores_match_reference_model(documents, model, tokens_per_task):
    layout = model.vocabulary.layout()
    assert (
        layout.split_words >= 2 and len(layout.hashes) < model.vocabulary.summary.types
    )
    texts = dict(enumerate([*TRAINING_TEXTS, *HELD_OUT_TEXTS], start=-5)) | {
        2**63 - 1: "of",
        -(2**63): "the",
    }
    results = rows_by_key(
        score_documents(documents(texts.items()), model, tokens_per_task), "doc_id"
    )
    assert_scores_match(results, texts, brute_force.KatzTrigramModel(TRAINING_TEXTS))


def test_frequent_bigram_does_not_skew_shards(model):
    assert len(model.vocabulary.split_pairs) == 1
    assert (
        max(row.tokens for row in model.counts().select("tokens").collect()) < 2 * 400
    )


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    reference = brute_force.KatzTrigramModel(TRAINING_TEXTS)
    words = [*reference.followers[()], brute_force.UNKNOWN]
    unseen = [(b"never", b"the"), (b"the", b"never")]
    for context in [
        *list(reference.followers)[::97],
        (b"same", b"old"),
        (b"of", b"the"),
        *unseen,
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-9)


def test_scores_are_summed_for_duplicate_doc_ids(documents, model):
    docs_df = documents([(1, "of the"), (2, "of the"), (2, "of the"), (None, "of the")])
    results = rows_by_key(score_documents(docs_df, model), "doc_id")
    assert set(results) == {1, 2} and results[2][1:5] == tuple(
        2 * x for x in results[1][1:5]
    )
    assert score_documents(documents([]), model).count() == 0


def test_model_fitted_on_empty_corpus_has_no_known_tokens(documents):
    scores_df = score_documents(documents([(1, "a b")]), KatzModel.fit(documents([])))
    assert scores_df.collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_fit_does_not_overwrite_existing_model(documents, model):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        KatzModel.fit(documents([]), model.folder.path)


def test_blocks_round_trip_and_merge_for_any_vocabulary_size():
    rng = np.random.default_rng(31)
    word_ids = np.array([0, 1, 2**20 - 1, -1, -(2**63), -12345])
    trigram_ids = rng.choice(word_ids, (3, 1_000))
    assert np.array_equal(
        trigrams.unpack_trigrams(trigrams.pack_trigrams(trigram_ids)), trigram_ids
    )
    weights = rng.random(70_000)
    assert np.array_equal(
        trigrams.unpack_numbers(trigrams.pack_numbers(weights), float), weights
    )
    expected = np.unique(trigram_ids, axis=1, return_counts=True)
    for num_ranked in (2**20, 2**24):
        merged = katz_shard.merge_trigram_counts(
            [(trigram_ids, np.ones(1_000, int))], num_ranked
        )
        assert all(map(np.array_equal, merged, expected))


def test_job_fits_on_training_split_only(spark, data_dir, corpus):
    texts = corpus["text"].to_dict()
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = brute_force.KatzTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    results = rows_by_key(queries.katz_scores(spark, data_dir), "doc_id")
    assert_scores_match(results, texts, reference)
    assert {doc_id for doc_id, row in results.items() if row.held_out} == held_out
    assert {row.train_tokens for row in results.values()} == {
        reference.followers[()].total()
    }
