"""All credentials in this module are synthetic test data."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabulens.llm import queries, secret_scan
from tabulens.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.comparing import rows_by_key, physical_plan
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS

RANDOM_KEY = "q7Zp3Xv9Lm2Rt8Kw5Ny1Hb6Gc4Jd0Sf"
FRAGMENTS = (
    *(
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "secret",
        " = ",
        ":",
        "'",
        '"',
        " ",
        "\n",
    ),
    *("AKIA", "QWERTY7", "09afbe31", "0f", "x_y.z/w+v", "é", "😀"),
)


def test_pattern_spans_match_brute_force_on_random_fragments(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=150)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "token=secret = abcdefghijklmnop"]
    actual = rows_by_key(scan_secrets(documents(enumerate(texts))), "doc_id")
    seen_kinds = set()
    for doc_id, text in enumerate(texts):
        pattern_spans = [
            tuple(span) for span in actual[doc_id].spans if span.kind != "entropy"
        ]
        assert pattern_spans == brute_force.find_secret_spans(text)
        seen_kinds |= {kind for kind, *_ in pattern_spans}
    assert seen_kinds == set(secret_scan.PATTERN_KINDS)


@pytest.mark.parametrize("characters", secret_scan.CHARACTER_CLASSES)
def test_sliding_window_entropy_matches_brute_force(table, characters):
    rng = random.Random(2)
    window_size = characters.window
    alphabets = [characters.alphabet[-size:] for size in (1, 2, 5, 16, 99)]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (window_size, 90)
    ]
    df = table(zip([*texts, texts[0][1:]]), "text string")
    *actual, short_text_entropy = (
        row[0] for row in df.select(max_window_entropy("text", characters)).collect()
    )
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    assert actual == pytest.approx(
        [max(map(brute_force.entropy, w)) for w in windows], abs=1e-8
    )
    assert short_text_entropy is None


def test_entropy_scan_flags_unlabelled_keys_unless_allow_listed(documents):
    padded_key = "A" * 300 + RANDOM_KEY
    non_secrets = [
        "3f2b8c1d-9e4a-47D6-B05C-7A1E8d3c6F92",
        f"sha512-{RANDOM_KEY}",
        "quickBrownFoxJumpsOverLazyDogFactory",
        "QUICK_BROWN_FOX_JUMPS_OVER_LAZY_DOG",
        "/usr/lib/jvm/quick-brown_fox/2024/v2/zephyr",
        "9182736450918273645091827364",
    ]
    df = documents(enumerate([f"é use {RANDOM_KEY}.", padded_key, *non_secrets]))

    def get_entropy_spans(**kwargs):
        spans_df = scan_secrets(df, **kwargs).selectExpr("doc_id", "inline(spans)")
        return {
            row.doc_id: row[2:] for row in spans_df.where("kind = 'entropy'").collect()
        }

    assert get_entropy_spans() == {0: (6, 6 + len(RANDOM_KEY)), 1: (0, len(padded_key))}
    assert set(get_entropy_spans(allow_list=())) == set(range(8))
    assert set(get_entropy_spans(allow_list=["q7Zp"])) == {2, 4, 5, 6, 7}


def test_redaction_masks_all_secrets_and_preserves_other_content(documents):
    text_with_secrets = (
        f"\ufeff😀 token = '9c1f0e7ab35d48e2a6b7' and \ufeff{RANDOM_KEY} é"
    )
    texts = [text_with_secrets, "é 0f1e2d3c4b5a69788 " * 5_000, *EDGE_CASE_TEXTS]
    df = documents(enumerate(texts))
    redacted_df = redact_secrets(df)
    expected = [
        "\ufeff😀 [SECRET]' and \ufeff[SECRET] é",
        "é [SECRET] " * 5_000,
        *EDGE_CASE_TEXTS[:-1],
    ]
    assert [row.text for row in redacted_df.collect()] == [*expected, "[SECRET]"]
    assert redacted_df.drop("text").collect() == df.drop("text").collect()


def test_scan_secrets_preserves_row_count(documents):
    result_df = scan_secrets(
        documents([(1, RANDOM_KEY), (1, RANDOM_KEY), (None, None)])
    )
    assert result_df.select("doc_id", F.size("spans")).collect() == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert scan_secrets(documents([])).count() == 0


def test_secret_scan_job_hashes_pattern_spans(spark, data_dir, corpus):
    result_df = queries.secret_scan(spark, data_dir)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    actual = rows_by_key(result_df, "doc_id")
    for doc_id, text in corpus["text"].items():
        spans = brute_force.find_secret_spans(text)
        digest = hashlib.sha256(brute_force.format_spans(spans).encode()).hexdigest()
        assert actual[doc_id].base_sha256 == digest
        assert actual[doc_id].n_hex == sum(kind == "hex" for kind, *_ in spans)
