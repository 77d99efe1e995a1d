"""Generate candidate PII spans and extract format and context features for the classifier.

Candidate generation favours recall: spans may overlap, and the same span may be emitted for several PII kinds.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

from tillrank.llm.pii.rules import (
    PROVEN_KINDS,
    Span,
    contains_any,
    has_byte_sized_parts,
    passes_luhn,
)

KINDS = (*PROVEN_KINDS, "national_id", "iban", "secret")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# Entries are (kind, prefilter substrings, pattern); every match contains one of the substrings. Matching takes
# linear time: each quantifier is either bounded, or possessive and tried only at the start of a run.
_GENERATORS = [
    (
        "email",
        ("@", "at]", "at)", "AT]", "AT)"),
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,6}}",
            re.IGNORECASE,
        ),
    ),
    (
        "ip",
        string.digits,
        re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ),
    (
        "ip",
        ":",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
    ),
    (
        "iban",
        string.digits,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){1,7} ?[0-9]{1,4}\b"),
    ),
    (
        "secret",
        string.digits,
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}", re.ASCII),
    ),
]

# Digit groups joined by short separators. Any run of whole groups is a candidate for each kind with that digit count.
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_GAP = re.compile(r"\)?[ ./-]?")
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))

# English, German, French and Spanish keywords that indicate a PII kind or a non-PII ("harmless") value.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip host client server login address adresse".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
    "national_id": "ssn social security taxpayer passport ausweis passeport pasaporte".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "secret": "token secret password key apikey bearer passwort clé clave".split(),
    "harmless": (
        "order invoice tracking serial isbn sku part version build commit checksum sha md5 uuid ref timestamp total "
        "price bestellung rechnung commande facture pedido factura"
    ).split(),
}
_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
}

_CONTEXT_CHARS = 40
_NO_KEYWORD_DISTANCE = 99
_LETTERS = re.compile(r"[^\W\d_]+5?")
_YEAR = re.compile(r"(?:19|20)\d\d")
_DATE = re.compile(
    rf"(?<!\d)(?:{_YEAR.pattern}[./-][01]\d[./-][0-3]\d|(?:[0-3]?\d[./-]){{2}}{_YEAR.pattern})(?!\d)"
)


def generate_candidates(text: str) -> Iterator[Span]:
    for kind, substrings, pattern in _GENERATORS:
        if contains_any(text, substrings):
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    if contains_any(text, string.digits):
        yield from _numbers(text)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(text, span),
    ]


def _numbers(text: str) -> Iterator[Span]:
    run: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(text):
        continues_run = run and _GAP.fullmatch(text, run[-1].end(), group.start())
        run = [*run[1 - _MAX_DIGITS :], group] if continues_run else [group]
        n_digits = 0
        for start_group in reversed(run):
            n_digits += start_group.end() - start_group.start(1)
            if n_digits > _MAX_DIGITS:
                break
            kinds = (
                kind for kind, counts in _DIGIT_COUNTS.items() if n_digits in counts
            )
            yield from (Span(kind, start_group.start(), group.end()) for kind in kinds)


def _format_features(value: str) -> list[float]:
    groups = re.findall(r"[0-9]+", value)
    group_lengths = [len(group) for group in groups] or [0]
    char_counts = Counter(value)
    charsets = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.hexdigits,
        "aeiou",
    )
    return [
        len(value),
        sum(group_lengths),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        max(map(len, re.findall(r"[a-z]+", value)), default=0),
        *(char_counts[char] for char in " .-/:_@[+"),
        char_counts["("] - char_counts[")"],
        value[0] == "+",
        value[0] == "(",
        value[0] == "0",
        *(
            sum(count for char, count in char_counts.items() if char in charset)
            / len(value)
            for charset in charsets
        ),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        passes_luhn("".join(groups)),
        _passes_iban_check(value),
        has_byte_sized_parts(value),
        bool(_DATE.search(value)),
        sum(bool(_YEAR.fullmatch(group)) for group in groups),
        "::" in value,
        bool(re.search(rf"{_DOT}[^\W\d]{{2,}}$", value, re.IGNORECASE)),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    adjacent_chars = before[-2:].rjust(2) + after[:2].ljust(2)
    distances = []
    for words in (
        _LETTERS.findall(before.lower())[::-1],
        _LETTERS.findall(after.lower()),
    ):
        word_kinds = [_KIND_BY_KEYWORD.get(word) for word in words]
        distances += [
            word_kinds.index(kind) if kind in word_kinds else _NO_KEYWORD_DISTANCE
            for kind in (span.kind, "harmless")
        ]
    return [
        *distances,
        *(char.isdigit() for char in adjacent_chars),
        *(char.isalpha() for char in adjacent_chars[1:3]),
        adjacent_chars[1] in "-./+(",
        adjacent_chars[0] == ")",
        adjacent_chars[2] in "-./)" and adjacent_chars[3].isalnum(),
        contains_any(before[-4:], "=:"),
    ]


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _passes_iban_check(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        bool(re.fullmatch(r"[A-Z]{2}[A-Z0-9]{8,32}", compact))
        and iban_remainder(compact) == 1
    )
