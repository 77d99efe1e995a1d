"""Rule-based PII detection for email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def has_byte_sized_parts(address: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in re.findall(r"[0-9]+", address)
    )


def _is_card(number: str) -> bool:
    return 14 <= len(digits := extract_digits(number)) <= 19 and passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 10 <= len(extract_digits(number)) <= 15


# Maps each kind to (prefilter characters, pattern, validator); every match contains one of the characters.
# The lookbehinds do not affect the results. They keep matching linear on very long runs of letters or digits.
_RULES: dict[str, tuple[str, regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (
        "0123456789",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        has_byte_sized_parts,
    ),
    "card": ("0123456789", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PROVEN_KINDS = tuple(_RULES)


def contains_any(text: str, substrings) -> bool:
    """Return whether the text contains any substring. This cheap prefilter skips most regexes for most texts."""
    return any(substring in text for substring in substrings)


def find_proven_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _RULES.items()
        if contains_any(text, prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
