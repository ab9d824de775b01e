"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.pii import find_personal_data, find_spans, redact
from tests.llm.corpora import to_multiset, documents, with_clashing_columns


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if n % 2 else d for n, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_@.+- (1٣😀",
    "b@c.de",
    "255.",
    "256",
    "0.0",
    "4111 1111 1111 1111",
    "+49 30 1234567",
]
NEGATIVE_CONTEXT_WORDS = [" version ", " order ", " git "]


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + NEGATIVE_CONTEXT_WORDS), max_size=14).map(
        "".join
    )
)
@settings(deadline=None, max_examples=1_500)
def test_base_pii_types_match_brute_force(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == brute_force_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 a@b.cd_e@f.gh!", "😀 <EMAIL><EMAIL>!"),
        ("1.2.3.4@x.yz and 1.2.3.256", "<EMAIL> and 1.2.3.256"),
        ("4111-1111-1111-1111, 4111-1111-1111-1112", "<CARD>, 4111-1111-1111-1112"),
        ("GB82 WEST 1234 5698 7654 32 or", "<IBAN> or"),
        ("GB83WEST12345698765432", "GB83WEST12345698765432"),
        ("at 2001:db8::1 from 12:30:45", "at <IPV6> from 12:30:45"),
        ("SSN 123-45-6789", "SSN <SSN>"),
        ("item 123-45-6789", "item 123-45-6789"),
        ("SSN 666-45-6789", "SSN 666-45-6789"),
        ("call (212) 555-0100", "call <LOCAL_PHONE>"),
        ("call +1 (212) 555-0100", "call <PHONE>"),
        ("password=0a1b2c3d4e5f6a7b8c", "password=<SECRET>"),
        ("commit 0a1b2c3d4e5f6a7b8c", "commit 0a1b2c3d4e5f6a7b8c"),
    ],
)
def test_redaction_applies_validators_and_context(text, masked):
    assert redact(text, find_spans(text)) == masked


def test_context_words_adjust_confidence_score():
    texts = [
        "server 1.2.3.4",
        "1.2.3.4",
        "version 1.2.3.4",
        f"version{' ' * 50}1.2.3.4",
    ]
    assert [find_spans(text)[0].score for text in texts] == [1.0, 0.7, 0.5, 0.7]
    assert find_spans(texts[2], threshold=0.6) == []


def test_handles_edge_cases_and_long_documents(spark):
    long_text = f"{'a' * 300_000}@ {'7' * 300_000} {'9' * 9_000}.1.1.1 {'1 ' * 100_000}"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.cd"),
        (3, long_text + "a@b.cd"),
        (3, long_text + "a@b.cd"),
    ]
    result = find_personal_data(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(result.select("doc_id", "redacted").collect()) == to_multiset(
        [
            (1, ""),
            (2, ""),
            (None, "<EMAIL>"),
            (3, long_text + "<EMAIL>"),
            (3, long_text + "<EMAIL>"),
        ]
    )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
