"""Rule-based PII detection using regex patterns and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BASE_PII_TYPES = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labeled text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Group 1 captures the match. If it fails at the start of a character run, it fails at every later
# position in that run, so the second alternative consumes the run to keep the search linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def base_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost matches that pass validation, sorted by start, then type."""
    has_digits = any(digit in text for digit in "0123456789")
    spans = [
        Span(pii_type, *match.span())
        for pii_type, pattern in _PATTERNS.items()
        if ("@" in text if pii_type == "email" else has_digits)
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(pii_type, match[1])
    ]
    return sorted(spans, key=lambda span: span.start)


def _is_valid_match(pii_type: str, match: str) -> bool:
    if pii_type == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if pii_type == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return pii_type == "email" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
