"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillcast.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    detect_spans,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    """Find valid email, IP, card and phone spans by running each regex over the full text."""
    matches = (
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_pii_matches(text: str) -> list[tuple[str, str]]:
    (spans,) = detect_spans(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_anchor_expansion_matches_full_text_regex_scan():
    rng = random.Random(0)
    fragments = [
        *"@@..++  --()aZ%é😀İ\n٣",
        *"0 1 7 255 256 0004 1.2 .3.4 4242 4242424242 b.c".split(),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    detected_spans = detect_spans(pa.array(texts))
    actual = [
        [span for span in spans if span.kind in PATTERNS] for spans in detected_spans
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span.kind for spans in actual for span in spans} == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("see https://example.org/~ada.", "address", "https://example.org/~ada"),
        ("(ftp://ada:pw@host/x)", "address", "ftp://ada:pw@host/x"),
        ("call TEL:555-0100, please", "address", "TEL:555-0100"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            "account",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account number: 0012-3456.", "account", "0012-3456"),
        ('access_token = "0a1b2c3d4e5f" ok', "secret", "0a1b2c3d4e5f"),
        (
            "to ada.l [AT] example [dot] org.",
            "spelled_email",
            "ada.l [AT] example [dot] org",
        ),
        ("ada(at)mail.example.org, or", "spelled_email", "ada(at)mail.example.org"),
        ("from [2001:DB8::8a2e:7334]:443", "ipv6", "2001:DB8::8a2e:7334"),
        ("2001:db8:0:0:0:0:2:1: refused", "ipv6", "2001:db8:0:0:0:0:2:1"),
        ("4242 4242 4242 4242 12/29", "joined_card", "4242 4242 4242 4242"),
        ("order 5551 3782-822463-10005", "joined_card", "3782-822463-10005"),
        ("+1 (555) 010-0199. 2021-03-04", "joined_phone", "+1 (555) 010-0199"),
    ],
)
def test_detects_additional_pii_types_from_uri_schemes_and_context(text, kind, value):
    assert get_pii_matches(text) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed as at https://example.org/licenses/2.0",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "an account of 1999, a token gesture, the secret: patience",
        "hotel:1234567 @home 1.2.3 +1 555",
        "at 12:30:45, add::bad::face, a::b:c, 00:1a:2b:3c:4d:5e, look (at) this. Then [at] 3.50",
        "2001 2002 2003 2004 2005 2006 2007, 4242 4242 4242 4243 12/29, +1234567890123456789 or so",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert get_pii_matches(text) == []


def test_adjacent_numbers_are_each_detected_once():
    phone = "+1 555 010 0199"
    card = "4242424242424242"
    assert get_pii_matches(f"{phone} or {card} or") == [
        ("phone", phone),
        ("card", card),
    ]
    assert get_pii_matches(f"{phone} {card} {card} 10.0.0.1") == [
        ("joined_phone", phone),
        *[("joined_card", card)] * 2,
        ("ip", "10.0.0.1"),
    ]


@pytest.mark.parametrize(
    "flood",
    [
        "9",
        "1.",
        "a",
        "a@",
        "+1 ",
        "http://",
        "token=",
        "iban ",
        "4000 ",
        "a:",
        "a.[at]",
    ],
)
def test_detects_email_after_many_repeated_anchors(flood):
    assert get_pii_matches(flood * 100_000 + "\nada@example.org")[-1] == (
        "email",
        "ada@example.org",
    )


def test_edge_case_rows_have_no_spans_and_duplicate_rows_have_identical_spans():
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "😀 10.0.0.1")] * 2]
    result_df = find_personal_data(
        with_conflicting_columns(create_documents_df(rows), "spans")
    )
    assert_conflicting_columns_preserved(result_df)
    spans = sorted([tuple(span) for span in row.spans] for row in result_df.collect())
    assert spans == [[]] * len(EDGE_CASE_TEXTS) + [[("ip", 2, 10)]] * 2
    assert find_personal_data(create_documents_df([])).collect() == []


def test_redaction_masks_overlapping_spans_once():
    docs = create_documents_df(
        [(1, "É mailto:Ada@example.org or +1 (555) 010-0199."), (2, None)]
    )
    assert_rows_equal(
        redact_personal_data(docs), [(1, "É [ADDRESS] or [PHONE]."), (2, "")]
    )
