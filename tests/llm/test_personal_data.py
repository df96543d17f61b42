"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random

import pytest

from tabulens import runtime
from tabulens.llm import queries
from tabulens.llm.columns import text_or_empty
from tabulens.llm.personal_data import (
    ENTITY_KINDS,
    SanitisationPolicy,
    find_entities,
    sanitise,
)
from tests.comparing import rows_by_key
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS

FRAGMENTS = (
    *(
        "ann",
        "_b",
        "@",
        "@mail.example",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+4",
        "(",
        ")",
        "é",
        "😀",
    ),
    *("4111 1111 1111 1111", "10.0.0", "255", "256", "007", "7", "555-0100", ";", ";"),
)
FILLER_TEXT = " and so on" * 8
PII_TEXTS = [
    f"Write to Quillfeather of Harbourview at kim@mail.example.{FILLER_TEXT} Zanzibar.",
    f"KIM@mail.example is how Harbourview reaches quillfeather.{FILLER_TEXT} Zanzibar.",
    f"Ask kim@mail.example{FILLER_TEXT} about Quillfeather.",
    "Call Oddfellow at +1 (202) 555-0143.",
    *["It is hard to write to all of them at once, and so on."] * 59,
    "It is hard to write to Quillfeather.",
]


def test_entity_spans_match_brute_force_on_random_fragments(documents):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f"]
    actual = (
        documents(enumerate(texts)).select(find_entities(text_or_empty())).collect()
    )
    assert [[span[:3] for span in row[0]] for row in actual] == [
        brute_force.find_entity_spans(text) for text in texts
    ]
    assert {span.kind for row in actual for span in row[0]} == set(ENTITY_KINDS)


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_disclosing_terms_are_generalised_or_removed(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(runtime, "HOT_KEYS", 2)
    # The email address appears in 3 of the 4 documents containing the name, and 3 of 64 overall.
    disclosure = 1 + math.log(3 / 4) / math.log(64 / 3)
    actual = rows_by_key(
        sanitise(
            documents(enumerate(PII_TEXTS)), SanitisationPolicy(disclosure - 0.01)
        ),
        "doc_id",
    )
    assert (
        actual[0].text
        == f"Write to [REMOVED] of har* at [EMAIL].{FILLER_TEXT} [REMOVED]."
    )
    removed_spans = [("removed", 9, 21), ("removed", 138, 146)]
    assert actual[0].spans == [
        ("email", 40, 56),
        ("generalised", 25, 36),
        *removed_spans,
    ]
    assert actual[2].text == f"[REMOVED] [EMAIL]{FILLER_TEXT} [REMOVED] [REMOVED]."
    assert actual[3].text == "[REMOVED] [REMOVED] at [PHONE]."
    assert (actual[4].text, actual[4].spans) == (PII_TEXTS[4], [])


def test_term_below_disclosure_threshold_is_preserved(documents):
    disclosure = 1 + math.log(3 / 4) / math.log(64 / 3)
    actual = rows_by_key(
        sanitise(
            documents(enumerate(PII_TEXTS)), SanitisationPolicy(disclosure + 0.01)
        ),
        "doc_id",
    )
    assert actual[0].text.startswith("Write to Quillfeather of har* at [EMAIL].")


def test_disclosing_term_is_removed_regardless_of_distance_to_entity(documents):
    padding = FILLER_TEXT * 100
    texts = [
        f"kim@mail.example{padding} Zanzibar",
        f"Zanzibar{padding} kim@mail.example",
        *[FILLER_TEXT] * 20,
    ]
    actual = rows_by_key(sanitise(documents(enumerate(texts))), "doc_id")
    assert (actual[0].text, actual[1].text) == (
        f"[EMAIL]{padding} [REMOVED]",
        f"[REMOVED]{padding} [EMAIL]",
    )


def test_entities_unique_to_one_document_are_sanitised(documents):
    texts = [
        "Call Oddfellow at +1 (202) 555-0143 or 10.0.0.1.",
        *["Call at noon or later."] * 20,
    ]
    actual = rows_by_key(sanitise(documents(enumerate(texts))), "doc_id")
    assert actual[0].text == "Call [REMOVED] at [PHONE] or [IP]."


def test_sanitise_preserves_row_count_for_edge_cases(documents):
    long_texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "x" * 200_000 + " @",
        "+1" + " " * 100_000,
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), *[(None, "at 10.0.0.1")] * 2]
    rows.append((99, "a@b" + ".c" * 50_000))
    actual = sanitise(documents(rows)).collect()
    assert len(actual) == len(rows)
    expected_redactions = {None: "[REMOVED] [IP]", 99: "[EMAIL]"}
    assert {row.doc_id: row.text for row in actual} == {
        doc_id: text or "" for doc_id, text in rows
    } | expected_redactions
    assert sanitise(documents([])).count() == 0


def test_personal_data_scan_job_hashes_entity_spans(spark, data_dir, corpus):
    actual = rows_by_key(queries.personal_data_scan(spark, data_dir), "doc_id")
    for doc_id, text in corpus["text"].items():
        formatted_spans = brute_force.format_spans(brute_force.find_entity_spans(text))
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(formatted_spans.encode()).hexdigest()
        )
        assert actual[doc_id].spans.startswith(formatted_spans) and bool(
            actual[doc_id].spans
        ) == bool(formatted_spans)


@pytest.mark.parametrize(
    "others, expected", [(3, "[REMOVED] [IP]"), (4, "Oddfellow [IP]")]
)
def test_term_is_removed_up_to_document_frequency_cutoff(documents, others, expected):
    # A term in 4.47 of 20 documents has half the information content of an entity in 1 of 20.
    texts = ["Oddfellow 10.0.0.1", *["Oddfellow"] * others, *["noon"] * (19 - others)]
    assert (
        rows_by_key(
            sanitise(documents(enumerate(texts)), SanitisationPolicy(0.5)), "doc_id"
        )[0].text
        == expected
    )
