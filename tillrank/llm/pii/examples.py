"""Generate synthetic labelled training data for an unlabelled corpus.

Random PII values and similar-looking non-PII values (hard negatives) are inserted between words from the corpus.
A model trained on this data covers the formats below. Manually annotated texts can be added with a union.
"""

import math
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillrank.llm.batches import map_texts
from tillrank.llm.corpus import hash_sample, text_or_empty
from tillrank.llm.pii.candidates import CONTEXT_KEYWORDS, iban_remainder
from tillrank.llm.pii.detection import SPANS_TYPE, span_array
from tillrank.llm.pii.rules import Span, extract_digits, passes_luhn

# In a template, ``<name>`` or ``<name:count>`` expands to random characters from that class, and ``<w>`` to a word.
_CHARACTER_CLASSES = {
    "d": string.digits,
    "n": "123456789",
    "b": "01",
    "x": "0123456789abcdef",
    "u": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_PII_FORMATS = {
    "email": [
        "<w>@<w>.org",
        "<w>.<d:2>@<w><d>.example.com",
        "<w>_<w>@<w>.de",
        "<w> @ <w>.com",
        "<w> [at] <w> [dot] net",
        "<w>.<w>(at)<w>.fr",
    ],
    "ip": [
        "1<d:2>.<n><d>.<d>.2<b><d>",
        "<n><d>[.]<d>[.]1<d:2>[.]<n>",
        ":".join(["<x:4>"] * 8),
        "fe80::<x:3>:<x:4>",
    ],
    "card": [
        "<n><d:3> <d:4> <d:4> <d:4>",
        "<n><d:3>-<d:4>-<d:4>-<d:4>",
        "37<d:2> <d:6> <d:5>",
    ],
    "phone": [
        "+1 (<d:3>) <d:3>-<d:4>",
        "+<n><d> <d:3> <d:7>",
        "+<n><d> <d:3> <d:3> <d:3>",
        "+<n><d:10>",
        "(<d:3>) <d:3>-<d:4>",
        "0<n> <d:2> <d:2> <d:2> <d:2>",
        "00 <n><d> <n> <d:2> <d:2> <d:2> <d:2>",
        "0<n><d:2>/<d:7>",
    ],
    "iban": [
        "DE00<d:18>",
        "DE00 <d:4> <d:4> <d:4> <d:4> <d:2>",
        "GB00 <u:4> <d:4> <d:4> <d:4> <d:2>",
        "ES00<d:20>",
    ],
    "secret": ["sk_<a:12><d><a:19>", "<a:20><d><a:22>=", "<a:9><d><a:14>"],
}

# Formats that are PII unless preceded by a non-PII keyword.
_DEFAULT_PII_FORMATS = {
    "card": ["<d:16>", "<n><d:15>"],
    "phone": ["<n><d:2>-<d:3>-<d:4>", "<n><d:2>.<d:3>.<d:4>"],
    "national_id": ["<d:3>-<d:2>-<d:4>"],
}

# Formats that are PII only when preceded by a keyword for that kind.
_KEYWORD_REQUIRED_FORMATS = {
    "card": ["<d:13>", "<d:15>", "<d:19>"],
    "phone": ["<d:10>", "<n><d:2>-<d:4>", "<n><d:2> <d:3> <d:3>", "<d:8>"],
    "national_id": ["<d:9>"],
    "secret": [
        "<x:31><d>",
        "<x:39><d>",
        "<x:63><d>",
        "<U:19><d>",
        "<x:8>-<x:4>-4<x:3>-<x:4>-<x:12>",
    ],
}

# Dates, times, amounts, lists, versions, ISBNs, file names and other values that are never PII.
_NON_PII_FORMATS = [
    "20<b><d>-0<n>-<b><n>",
    "<b><n>.0<n>.19<d:2>",
    "0<n>/<b><n>/20<b><d>",
    "20<b><d>-0<n>-<b><n> <b><d>:<b><d>:<b><d>",
    "19<d:2>-20<b><d>",
    "19<d:2> 19<d:2> 20<b><d> 20<b><d>",
    "<n> <d:3> <d:3>",
    "<n><d>.<d:3>.<d:3>",
    "<n><d:4>.<d:2>",
    "<d>.<d:9>",
    "<d>.<d:15>",
    "<n><d> <n><d> <n> <n><d:2> <n><d> <n><d> <n><d>",
    "<n><d:2> <n><d:3> <n><d> <n><d:4>",
    "<n>.<d>.<n><d:3>.<d:2>",
    "<n>.<d:2>.9<d:2>.<d>",
    "978-<d>-<d:3>-<d:5>-<d>",
    "<w>@<n>.<d>.<d>",
    "<w>@<w>",
    "<n> @ <n>.<d:2>",
    "<w>-<w>-<w>-20<d:2>",
    "<w>_<w>_<w><d>",
    "<w>/<w>/<d:4>/<w>",
]


def synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, max_documents: int = 250, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and ``spans`` using words from up to ``max_documents`` documents."""
    sample = hash_sample(
        docs.select("doc_id", text_or_empty().alias("text")),
        max_documents,
        seed,
        "doc_id",
    )
    examples_per_doc = math.ceil(n_examples / max(sample.count(), 1))

    def generate_batch(batch: pa.RecordBatch) -> dict:
        examples = []
        for row in batch.to_pylist():
            rng = random.Random(f"{seed} {row['doc_id']}")
            words = re.findall(r"(?<!\S)[^\W\d_]{1,24}(?![^\s.,])", row["text"]) or [
                "word"
            ]
            examples += [make_example(words, rng) for _ in range(examples_per_doc)]
        texts, spans = zip(*examples)
        return {"text": pa.array(texts), "spans": span_array(spans)}

    return map_texts(
        sample.repartition(col("doc_id")),
        generate_batch,
        f"text string, spans {SPANS_TYPE}",
    )


def make_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    """Generate one text and its PII spans. Values are sometimes adjacent so the model learns span boundaries."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice([0, 0, 2, 5, 9]))
        )
        kind, template, keyword = _choose_value(rng)
        quote = '"' if rng.random() < 0.15 else ""
        text += (
            keyword + rng.choice([" ", ": ", " = ", " no. ", " is "]) if keyword else ""
        ) + quote
        value = _fill_template(template, words, rng)
        if kind:
            value = _with_check_digits(kind, value, rng)
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value + quote + rng.choice([" ", " ", " ", ". ", ", ", "\n", "!! ", "### "])
        )
    return text + " ".join(rng.choices(words, k=rng.randint(0, 5))), spans


def _choose_value(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Sample a PII kind (``None`` for non-PII), a format template and an optional context keyword."""
    formats = rng.choice(
        [
            _UNAMBIGUOUS_PII_FORMATS,
            _DEFAULT_PII_FORMATS,
            _KEYWORD_REQUIRED_FORMATS,
            None,
        ]
    )
    if formats is None:
        return (
            None,
            rng.choice(_NON_PII_FORMATS),
            rng.choice([None, None, rng.choice(CONTEXT_KEYWORDS["harmless"])]),
        )
    kind = rng.choice(list(formats))
    keyword_kind = rng.choice(
        [None, kind, None if formats is _UNAMBIGUOUS_PII_FORMATS else "harmless"]
    )
    is_pii = (
        keyword_kind == kind
        or keyword_kind is None
        and formats is not _KEYWORD_REQUIRED_FORMATS
    )
    return (
        kind if is_pii else None,
        rng.choice(formats[kind]),
        keyword_kind and rng.choice(CONTEXT_KEYWORDS[keyword_kind]),
    )


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                words if match[1] == "w" else _CHARACTER_CLASSES[match[1]],
                k=int(match[2] or 1),
            )
        )

    return re.sub(r"<(\w)(?::(\d+))?>", expand_placeholder, template)


def _with_check_digits(kind: str, value: str, rng: random.Random) -> str:
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    # Leave some checksums invalid: a mistyped card number is almost as sensitive as a valid one.
    if kind == "card" and rng.random() < 0.6:
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value)[:-1] + digit)
        )
    return value
