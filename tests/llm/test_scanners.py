"""Tests for the PII and credential scanners. All addresses, numbers and keys are fake."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm import credentials, jobs, personal_data
from reelyard.llm.credentials import (
    CREDENTIAL_SCANNER,
    PROXIMITY_CHARS,
    find_credentials,
)
from reelyard.llm.personal_data import PII_SCANNER, find_personal_data
from tests.llm.corpora import documents, read_document_texts
from tests.support import assert_same_rows, rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "Zq8vT3xLm0Pw7RbK2nYs5HdJ"
FRAGMENTS = [
    *"a Z é 😀 @ . - + ( ) = : \" ' 0 7 25 256 10.1. x@y.z +1 4111 1111 4111111111111111".split(),
    *"token PassWord api_key apikey ſecret AKIA ABCD1234 deadbeef00".split(),
    *[" ", "\n"],
]

PII_CASES = [
    ("card 4111-1111-1111-1111 or 4111-1111-1111-1112", ["card"]),
    ("DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00", ["iban"]),
    ("BE68 5390 0754 7034 BANK", ["iban"]),
    ("SSN: 123-45-6789", ["social_security"]),
    ("part 123-45-6789", []),
    ("SSN 666-45-6789", []),
    ("routing 123456780, routing 123456781", ["routing_number"]),
    ("call (555) 010-9999", ["local_phone"]),
    ("call about order 555-010-9999", []),
    ("call +1 (555) 010-9999", ["phone"]),
    ("server 2001:db8::1 at 12:30:45", ["ipv6"]),
    ("host ab::cd", ["ipv6"]),
    ("1.2.3.400.5.6.7.8", ["ip"]),
]
CREDENTIAL_CASES = [
    (f"just {HIGH_ENTROPY_TOKEN}", []),
    ("user = alice\nhost = db.example.org", []),
    (f"{FAKE_ACCESS_KEY_ID} {HIGH_ENTROPY_TOKEN}", ["access", "random"]),
    (
        f"{FAKE_ACCESS_KEY_ID}{' ' * (PROXIMITY_CHARS - 1)}{HIGH_ENTROPY_TOKEN}",
        ["access", "random"],
    ),
    (f"{FAKE_ACCESS_KEY_ID}{' ' * PROXIMITY_CHARS}{HIGH_ENTROPY_TOKEN}", ["access"]),
    (f"{FAKE_ACCESS_KEY_ID}\n \n{HIGH_ENTROPY_TOKEN}", ["access"]),
    (f"{FAKE_ACCESS_KEY_ID} Antidisestablishmentarianism", ["access"]),
    (
        "[a]\nuser=bob\npwd=hunt2\nhost=db:5432\n[b]\nuser=eve",
        ["account", "short_assign", "host"],
    ),
    ("redis://cache.example.org takes password: opensesame", ["service_url", "assign"]),
    ("see postgres://bob:hunter2@db.example.org/shop", ["login_url"]),
    (f"user: bob token={HIGH_ENTROPY_TOKEN}", ["account", "assign"]),
    (f"ghp_{HIGH_ENTROPY_TOKEN}", ["service_token"]),
    (
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
        ["private_key"],
    ),
]


def plain_personal_data(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_valid_card(match):
        doubled = [
            sum(divmod(2 * digit, 10)) for digit in extract_digits(match)[-2::-2]
        ]
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(match)[::-2] + doubled) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def plain_credentials(text):
    keyword_pattern = "(?i)(?:password|passwd|secret|token|api_?key)"
    detectors = {
        "assign": (rf"""{keyword_pattern}["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in detectors.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_core_spans_match_reference_regexes(text):
    actual = [
        span[:3]
        for span in find_personal_data(text)
        if span.kind in personal_data.CORE_KINDS
    ]
    assert actual == plain_personal_data(text)
    actual = [
        span[:3]
        for span in find_credentials(text)
        if span.kind in credentials.CORE_KINDS
    ]
    assert actual == plain_credentials(text)


@pytest.mark.parametrize(
    ("job", "plain", "kinds"),
    [
        (jobs.personal_data_spans, plain_personal_data, personal_data.CORE_KINDS),
        (jobs.credential_spans, plain_credentials, credentials.CORE_KINDS),
    ],
)
def test_reports_contain_core_span_counts_and_digest(spark, corpus, job, plain, kinds):
    def build_expected_report(text):
        spans = plain(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    expected = [
        (doc_id, *build_expected_report(text))
        for doc_id, text in read_document_texts(corpus)
    ]
    assert_same_rows(job(spark, corpus), expected)


@pytest.mark.parametrize(
    ("scanner", "cases"),
    [(PII_SCANNER, PII_CASES), (CREDENTIAL_SCANNER, CREDENTIAL_CASES)],
)
def test_ambiguous_spans_require_checksum_context_or_nearby_match(
    spark, scanner, cases
):
    docs_df = documents(spark, [text for text, _ in cases])
    assert rows(docs_df.select("text", scanner.spans("text")["kind"])) == cases


def test_context_adjusts_core_span_score_without_suppressing_span():
    texts = ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"]
    assert [find_personal_data(text)[0].score for text in texts] == [0.9, 0.6, 0.3]


def test_paired_credential_spans_reference_each_other():
    spans = find_credentials(
        f"😀 {FAKE_ACCESS_KEY_ID} {HIGH_ENTROPY_TOKEN}\n\n{FAKE_ACCESS_KEY_ID}"
    )
    assert [(span.start, span.partner_start) for span in spans] == [
        (2, 23),
        (23, 2),
        (49, None),
    ]


def test_redaction_replaces_overlapping_spans_once(spark):
    docs_df = documents(spark, [f"é token = {'ab12' * 8}, a@b.org", "clean", "", None])
    redacted_df = docs_df.select(
        PII_SCANNER.redacted(CREDENTIAL_SCANNER.redacted("text"))
    )
    assert rows(redacted_df) == [("é [ASSIGN], [EMAIL]",), ("clean",), ("",), (None,)]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", ":", "token ", "user=abc pwd=wxyz "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    text = unit * (300_000 // len(unit)) + " @"
    start_time = time.process_time()
    find_personal_data(text)
    find_credentials(text)
    assert time.process_time() - start_time < 5
