"""PII detection and masking: regexes find candidate spans, validators check them, and context words adjust scores."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from reelstrata.llm.tasks import Columns, annotate

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words that suggest a number or key is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "checksum commit dummy example invoice isbn order sample serial sku version".split()
)

_CARD_CONTEXT_WORDS = "amex card credit debit mastercard visa"
_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telephone"
_HOST_CONTEXT_WORDS = "address client host ip server"
_LONG_NUMBER = "[0-9][ 0-9-]{14}"
_PII_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double>>, masked_text string"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """A regex-based detector for one type of PII.

    Group 1 of `pattern` captures the span. A match without that group only skips text in which no span can start,
    which keeps the search linear. `hint` is an RE2 prefilter that must match any text containing a span; texts that
    do not match it are skipped.

    A pattern can overmatch, for example by including `EUR` after an account number. If `shortens` is set, trailing
    words are dropped until the match passes validation. A `fallback` span is kept only if no other span covers it.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting_words: str = ""
    shortens: bool = False
    fallback: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield validated matches from left to right, each scored by its context."""
        for match in re.finditer(self.pattern, text):
            candidate = match[1]
            while candidate and not self.confirms(candidate):
                candidate = (
                    candidate.rpartition(" ")[0].rstrip(" (.-")
                    if self.shortens
                    else None
                )
            if candidate:
                start = match.start(1)
                end = match.start(1) + len(candidate)
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                yield Span(self.kind, start, end, self._score_amid(context))

    def _score_amid(self, context: str) -> float:
        """Adjust the base score for context, ignoring negative words inside addresses such as `order@example.org`."""
        has_positive = not _extract_words(context).isdisjoint(
            self.supporting_words.split()
        )
        has_negative = not _extract_words(
            re.sub(r"[\w-]+(?:[.@][^\W\d][\w-]*)+", " ", context)
        ).isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                max(self.score + (has_positive - has_negative) * CONTEXT_WEIGHT, 0.0),
                1.0,
            ),
            6,
        )


def _extract_words(text: str) -> set[str]:
    return set(re.findall(r"[^\W\d_]+", text.lower()))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn checksum."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = account.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    """Check for an IPv6 address with at least three groups. Shorter matches like `a::b` or `1::2` are usually code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall("[^:]+", text)) >= 3


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_phone_list(text: str) -> bool:
    """Check whether the text is an international number followed by national numbers of 9 to 11 digits each."""
    boundaries = set()
    for n_digits in accumulate(len(_extract_digits(word)) for word in text.split()):
        if 10 <= n_digits <= 15 or not boundaries.isdisjoint(
            range(n_digits - 11, n_digits - 8)
        ):
            boundaries.add(n_digits)
    return n_digits > 15 and n_digits in boundaries


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return bool(_extract_digits(text)) and len(set(text)) >= 6


# At the default threshold, base scores of 0.8 or more pass in any context. Those below 0.5 need a supporting word.
RECOGNISERS = (
    Recogniser(
        "email",
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        hint="@",
        score=0.9,
        supporting_words="contact email mail mailto",
    ),
    Recogniser(
        "ip",
        r"([0-9]+(?:\.[0-9]+){3})|[0-9]+",
        "[0-9]",
        0.8,
        _is_ipv4,
        _HOST_CONTEXT_WORDS,
    ),
    Recogniser(
        "card", r"([0-9](?:[ -]?[0-9])+)", "[0-9]", 0.85, _is_card, _CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "phone",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        "[0-9]",
        0.8,
        _is_phone,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.9,
        confirms=passes_mod_97,
        supporting_words="account bank iban transfer",
        shortens=True,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!:?\w)",
        hint=":[0-9A-Fa-f]*:",
        score=0.8,
        confirms=_is_ipv6,
        supporting_words=_HOST_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        hint="[0-9]",
        score=0.4,
        confirms=_is_social_security_number,
        supporting_words="security social ssn taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"\+[0-9][ ().0-9-]+|(?<![\w.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        hint="[0-9]",
        score=0.4,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "secret",
        r"""[=:] ?["']?([A-Za-z0-9][A-Za-z0-9+/_-]{11,})""",
        hint="[=:]",
        score=0.3,
        confirms=_looks_random,
        supporting_words="apikey authorization key passwd password pwd secret token",
    ),
    # Fallbacks for card and phone numbers adjacent to other digits, such as an expiry date or a second number.
    Recogniser(
        "embedded_card",
        r"(?<![\w.-])([0-9]{15,16})(?![\w-])",
        hint=_LONG_NUMBER,
        score=0.6,
        confirms=_is_card,
        supporting_words=_CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "embedded_card",
        r"\b(?=([0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b)",
        hint=_LONG_NUMBER,
        score=0.4,
        confirms=_is_card,
        supporting_words=_CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "embedded_phone",
        r"(\+[0-9][ ()0-9-]+[0-9])(?!\w|\.[0-9])",
        hint="[0-9]",
        score=0.6,
        confirms=_is_phone_list,
        supporting_words=_PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recogniser(
        "embedded_phone",
        r"(\+[0-9][ ().0-9-]{8,30}[0-9])\b",
        hint="[0-9]",
        score=0.6,
        confirms=_is_phone,
        supporting_words=_PHONE_CONTEXT_WORDS,
        shortens=True,
        fallback=True,
    ),
)


def with_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the PII `spans` found in each full text, and `masked_text` with each span replaced by a tag.

    Spans are sorted by start offset, then by recogniser. Spans of different types may overlap and are then masked
    together. A null or empty text has no spans and is left unchanged. Rows are processed independently. Existing
    `spans` and `masked_text` columns are overwritten, and all others are preserved.
    """
    detect = partial(_detect_and_mask, recognisers=recognisers, least_score=least_score)
    return annotate(docs, detect, _PII_SCHEMA, text).withColumn(
        "masked_text", coalesce("masked_text", text)
    )


def _detect_and_mask(
    texts: pa.Array, recognisers: Sequence[Recogniser], least_score: float
) -> Columns:
    """Detect and mask PII in a batch. `masked_text` is null for unchanged texts to avoid sending them back."""
    hint_matches = {
        hint: np.asarray(pc.match_substring_regex(texts, hint).fill_null(False))
        for hint in {recogniser.hint for recogniser in recognisers}
    }
    spans = [[]] * len(texts)
    masked_texts = [None] * len(texts)
    for row in np.flatnonzero(sum(hint_matches.values())):
        text = texts[row].as_py()
        spans[row] = find_spans(
            text,
            [rec for rec in recognisers if hint_matches[rec.hint][row]],
            least_score,
        )
        masked_texts[row] = mask_spans(text, spans[row]) if spans[row] else None
    return {"spans": spans, "masked_text": masked_texts}


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    least_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the spans in `text` that score at least `least_score`, sorted by start offset."""
    candidates = [
        (span, rec.fallback)
        for rec in recognisers
        for span in rec.find(text)
        if span.score >= least_score
    ]
    spans, max_end = [], 0
    for span, is_fallback in sorted(
        candidates, key=lambda entry: (entry[0].start, entry[1])
    ):
        if not is_fallback or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a tag such as `[EMAIL]`. Spans must be sorted by start offset."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
