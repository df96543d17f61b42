import zlib

import numpy as np
import pytest

from tabulens.llm import language, queries
from tabulens.llm.language import LanguageModel, drop_rejected, identify_languages
from tests.comparing import rows_by_key
from tests.llm.samples import generate_text

# Synthetic languages with mostly overlapping alphabets.
ALPHABET_BY_LANGUAGE = {"aa": "aeioubdklmn", "bb": "aeioubdkrst", "cc": "aeiöülmnrst"}


def generate_labeled_texts(first_seed, count, num_words):
    seeds = range(first_seed, first_seed + count)
    return [
        (generate_text(s, num_words, 10**9, alphabet), lang)
        for lang, alphabet in ALPHABET_BY_LANGUAGE.items()
        for s in seeds
    ]


@pytest.fixture(scope="module")
def labelled(cluttered):
    edge_cases = [(None, "aa"), ("", "bb"), ("123", "dd"), ("unlabelled", None)]
    duplicates = generate_labeled_texts(0, 1, 40)[:1] * 150
    return cluttered(
        [*generate_labeled_texts(0, 100, 40), *edge_cases, *duplicates],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_identifies_language_of_held_out_texts(documents, model):
    held_out = [
        *generate_labeled_texts(1_000, 50, 30),
        *generate_labeled_texts(2_000, 1, 20_000),
    ]
    results = identify_languages(
        documents(enumerate(text for text, _ in held_out)), model
    ).collect()
    assert model.languages == tuple(ALPHABET_BY_LANGUAGE)
    assert [(row.lang_pred, row.rejected) for row in results] == [
        (lang, False) for _, lang in held_out
    ]


def test_single_word_scores_are_calibrated(model):
    predictions = [
        (*model.predict(text), lang)
        for text, lang in generate_labeled_texts(3_000, 400, 1)
    ]
    is_correct = np.array([predicted == lang for predicted, *_, lang in predictions])
    _, scores, rejected, _ = map(np.array, zip(*predictions))
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[rejected].mean() < 0.75 and is_correct[~rejected].mean() > 0.85


def test_rejects_texts_without_letters_or_in_unseen_script(documents, model):
    valid_rows = [(None, generate_labeled_texts(5, 1, 40)[0][0])] * 2
    docs_df = documents(
        [*enumerate([None, "", "12 ?! 😀", "совсем другой язык"]), *valid_rows]
    )
    *undetermined, unseen_script, _, _ = identify_languages(docs_df, model).collect()
    assert [row[1:] for row in undetermined] == [("und", 0.0, True)] * 3
    assert unseen_script.lang_pred in ALPHABET_BY_LANGUAGE and unseen_script.rejected
    assert drop_rejected(docs_df, model).collect() == documents(valid_rows).collect()
    assert identify_languages(documents([]), model).count() == 0


def test_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    sample = language._balanced_sample(labelled, 90)
    assert sample == language._balanced_sample(labelled.repartition(5), 90)
    assert len(set(sample)) == len(sample) <= 90
    assert all(
        sum(label == lang for label, _ in sample) > 15 for lang in ALPHABET_BY_LANGUAGE
    )


def test_model_fitted_without_labels_predicts_undetermined(documents, labelled):
    result_df = identify_languages(
        documents([(1, "words")]), LanguageModel.fit(labelled.limit(0))
    )
    assert result_df.collect() == [(1, "und", 0.0, True)]


def test_job_is_accurate_on_held_out_documents(spark, data_dir, corpus):
    results = rows_by_key(queries.language_id(spark, data_dir), "doc_id")
    held_out = [n for n in corpus.index if zlib.crc32(str(n).encode()) % 3 == 1]
    assert {doc_id for doc_id, row in results.items() if row.held_out} == set(held_out)
    assert (
        np.mean([results[n].lang_pred == corpus["lang"][n] for n in held_out]) >= 0.95
    )
    assert all(0 <= row.score <= 1 for row in results.values())
