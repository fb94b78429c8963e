"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic or published samples."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstrata.llm.personal_data import find_spans, mask_spans, with_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"a1.-_+@ (é",
    "a@b.c",
    "10.0.0.1",
    "256",
    "0007",
    "4111111111111111",
    "4111 1111 ",
    "+1 (555) 010-",
    "order ",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for i, d in enumerate(reversed(digits))
            for c in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_spans(text):
    """Find email, IP, card and phone spans using regexes and validators, ignoring context."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1000)
def test_detects_common_pii_types_in_any_context(text):
    assert [
        span[:3]
        for span in find_spans(text)
        if span.kind in ("email", "ip", "card", "phone")
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 ann@example.org, 10.0.0.1", "🙂 [EMAIL], [IP]"),
        ("4111-1111-1111-1111 or 4111-1111-1111-1112", "[CARD] or 4111-1111-1111-1112"),
        ("to GB82 WEST 1234 5698 7654 32 now", "to [IBAN] now"),
        ("to GB83WEST12345698765432 now", "to GB83WEST12345698765432 now"),
        ("IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "IBAN [IBAN] BIC GKCCBEBB"),
        ("pay ES91 2100 0418 4502 0005 1332 EUR 50", "pay [IBAN] EUR 50"),
        ("BE68 5390 0754 7034 BE68 5390 0754 7034", "[IBAN] [IBAN]"),
        ("card 4111 1111 1111 1111 12/27", "card [EMBEDDED_CARD] 12/27"),
        ("amex 2026 3782-822463-10005 123", "amex 2026 [EMBEDDED_CARD] 123"),
        ("rows 4111 1111 1111 1111 1234", "rows 4111 1111 1111 1111 1234"),
        ("4111111111111112 4111111111111111", "4111111111111112 [EMBEDDED_CARD]"),
        ("serial 4111111111111111 2026", "serial 4111111111111111 2026"),
        ("+1 (555) 010-0199 (555) 010-0198", "[EMBEDDED_PHONE]"),
        ("+44 20 7946 0958 020 7946 0959 020 7946 0960.", "[EMBEDDED_PHONE]."),
        ("+1 (555) 010-0199 555-010-0198 192.168.10.20", "[EMBEDDED_PHONE] [IP]"),
        ("+1 (555) 010-0199 2026-01-05", "[EMBEDDED_PHONE] 2026-01-05"),
        ("+1 (555) 010-0199 4111111111111111", "[EMBEDDED_PHONE] [EMBEDDED_CARD]"),
        ("+1 (555) 010-0199 192.168.10.20", "[EMBEDDED_PHONE] [IP]"),
        ("+1 (555) 010-0199 - 192.168.10.20", "[EMBEDDED_PHONE] - [IP]"),
        ("from 2001:db8::8a2e:370:7334: refused", "from [IPV6]: refused"),
        ("x[1::2] at 10:30:59 in face::add", "x[1::2] at 10:30:59 in face::add"),
        ("SSN 078-05-1120", "SSN [SSN]"),
        ("part 078-05-1120", "part 078-05-1120"),
        ("SSN 666-05-1120", "SSN 666-05-1120"),
        ("call (555) 010-0199", "call [LOCAL_PHONE]"),
        ("call about order 555-010-0199", "call about order 555-010-0199"),
        ("call +1 (555) 010-0199", "call [PHONE]"),
        ('token = "9f8e7d6c5b4a3f2e1d0c"', 'token = "[SECRET]"'),
        ("ann@example.org token=9f8e7d6c5b4a3f2e1d0c", "[EMAIL] token=[SECRET]"),
        (
            "an example token=9f8e7d6c5b4a3f2e1d0c",
            "an example token=9f8e7d6c5b4a3f2e1d0c",
        ),
        ("id=9f8e7d6c5b4a3f2e1d0c", "id=9f8e7d6c5b4a3f2e1d0c"),
        ("root@10.0.0.1!", "[EMAIL]!"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert mask_spans(text, find_spans(text)) == expected


def test_context_keywords_adjust_score():
    scores = [
        find_spans(f"{word} 4111111111111111")[0].score
        for word in ("invoice", "plain", "visa")
    ]
    assert scores == sorted(set(scores))


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a.", "=a", "+1 ", "1:", "1234 "):
        find_spans(fragment * 100_000 + " @ " + "9" * 5000 + ".1.1.1")
    assert time.process_time() - start_time < 20


def test_scans_all_rows_and_preserves_input_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é ann@example.org",
        "é ann@example.org",
        "x " * 600_000 + "password=4b1d2c3e5f6a7b8c",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "measured", "spans"
    )
    actual = with_personal_data(docs).collect()
    expected = [
        *EDGE_CASE_TEXTS,
        "é [EMAIL]",
        "é [EMAIL]",
        "x " * 600_000 + "password=[SECRET]",
    ]
    assert Counter(row.masked_text for row in actual) == Counter(expected)
    spans = sorted(span[:3] for row in actual for span in row.spans)
    assert spans == [*[("email", 2, 17)] * 2, ("secret", 1200009, 1200025)]
    assert {row.measured for row in actual} == {"mine"}
    assert with_personal_data(documents(spark, [])).count() == 0
