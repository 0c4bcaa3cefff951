"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm import pii, queries
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXT_FRAGMENTS = [
    *"019 -.+@a_(),é\n",
    "255",
    "256",
    "4111111111111111",
    "4111 1111 ",
    "a@b.c",
    "+12 345",
    "1.2.3.4",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(d)
            for i, digit in enumerate(reversed(digits))
            for d in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def find_pii_matches(text):
    return [(span.kind, text[span.start : span.end]) for span in pii.find_spans(text)]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=1500)
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in pii.find_spans(text) if span.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("card", "3782 822463 10005", "3782 822463 10006"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000", "DE89370400440532013001"),
        ("cpf", "529.982.247-25", "529.982.247-26"),
        ("ssn", "123-45-6789", "666-45-6789"),
        ("ip", "2001:db8::8a2e:370:7334", "12:30:45"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_regex_matches(kind, valid, invalid):
    assert find_pii_matches(f"It is {valid}, or {invalid}.") == [(kind, valid)]


@pytest.mark.parametrize(
    "iban", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "NO9386011117947"]
)
@pytest.mark.parametrize("after", [" BIC GKCCBEBB", " EUR", " 2024", "."])
def test_iban_match_ends_at_country_specific_length(iban, after):
    assert find_pii_matches(iban + after) == [("iban", iban)]


def test_duplicate_rows_each_keep_their_spans(spark):
    result = pii.with_personal_data(documents(spark, [(1, "to a@b.example")] * 3))
    assert [[span[:3] for span in row["pii"]] for row in result.collect()] == [
        [("email", 3, 14)]
    ] * 3


def test_context_accepts_or_rejects_candidates_but_never_drops_base_spans():
    assert (
        find_pii_matches("We counted 030 1234567 of them")
        == find_pii_matches("Your order 123-45-6789")
        == []
    )
    assert find_pii_matches("Please call 030 1234567") == [("phone", "030 1234567")]
    scores = [
        pii.find_spans(f"{word} 10.2.3.4")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores[0] < pii.MIN_SCORE < scores[1] < scores[2]


def test_card_with_trailing_digits_is_detected_as_non_base_span():
    assert [
        span[:3] + span[4:] for span in pii.find_spans("4111111111111111 1225 123")
    ] == [("card", 0, 16, False)]


@pytest.mark.parametrize("unit", ["a", "1", "0.", "1 ", "a@", "+1(", "A1:"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_spans(unit * 100_000 + " @ 1.2.3." + "0" * 5000)
    assert time.process_time() - start_time < 5


def test_redaction_replaces_spans_and_preserves_text_without_pii(spark):
    texts = ["😀 Mail +4930123456@b.example or 192.0.2.1.", *EDGE_CASE_TEXTS]
    expected = ["😀 Mail <EMAIL> or <IP>.", *[text or "" for text in EDGE_CASE_TEXTS]]
    assert collect_by_doc_id(pii.redact(documents(spark, texts)), "text") == dict(
        enumerate(expected)
    )
    assert list(
        collect_by_doc_id(
            pii.with_personal_data(documents(spark, EDGE_CASE_TEXTS)), "pii"
        ).values()
    ) == [[]] * len(EDGE_CASE_TEXTS)
    assert pii.with_personal_data(documents(spark, [])).collect() == []


def test_query_reports_base_spans_for_every_document(spark, corpus):
    texts = collect_by_doc_id(queries.read_table(spark, corpus, "documents"), "text")
    n_found = 0
    for doc_id, *counts, digest, spans in queries.personal_data(
        spark, corpus
    ).collect():
        expected = reference_base_spans(texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        n_found += len(serialized_spans)
    assert n_found > 20 and not texts
