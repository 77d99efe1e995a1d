"""Full-text statistics used by the quality rules. All counts are 0 for null or empty text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillrank.llm.batches import (
    Words,
    from_binaries,
    map_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    splitmix64,
)
from tillrank.llm.corpus import KEY_COLUMN, row_key

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_punctuation",
    "n_capital_words",
    "n_repeat_words",
    "n_dup_lines",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its row ``key`` and the following counts:

    ``n_words``, ``word_chars``
        Words, and the total code points in those words.
    ``n_symbols``, ``n_punctuation``
        Characters in :data:`SYMBOLS`, and ASCII punctuation characters.
    ``n_capital_words``
        Words of two or more characters whose letters are all upper-case.
    ``n_repeat_words``
        Words covered by a trigram that occurs at least twice in the document, including the first occurrence.
    ``n_dup_lines``
        Non-blank lines that duplicate an earlier line in the document.
    """

    def compute_batch_statistics(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        repetition_counts = {
            "n_repeat_words": _count_repeated_words(words),
            "n_dup_lines": _count_duplicate_lines(batch["text"]),
        }
        return (
            {"key": batch["key"]} | _compute_word_statistics(words) | repetition_counts
        )

    schema = ", ".join([KEY_COLUMN, *(f"{name} bigint" for name in STATISTICS)])
    return map_texts(docs.select(row_key(), "text"), compute_batch_statistics, schema)


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    word_bytes, byte_offsets = from_binaries(words.distinct, np.uint8)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_stats = {
        "word_chars": lengths,
        "n_symbols": run_sums(_build_byte_mask(SYMBOLS)[word_bytes], byte_offsets),
        "n_punctuation": run_sums(
            _build_byte_mask(string.punctuation)[word_bytes], byte_offsets
        ),
        "n_capital_words": pc.utf8_is_upper(words.distinct).to_numpy(
            zero_copy_only=False
        )
        & (lengths > 1),
    }
    counts = {
        name: run_sums(values[words.codes], words.offsets)
        for name, values in word_stats.items()
    }
    return {"n_words": np.diff(words.offsets)} | counts


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_run_ids(words.offsets)
    starts = np.flatnonzero(
        text_ids[REPEAT_WINDOW - 1 :] == text_ids[: 1 - REPEAT_WINDOW]
    )
    ngram_hashes = text_ids[starts].astype(np.uint64) + 1
    for step in range(REPEAT_WINDOW):
        ngram_hashes = splitmix64(ngram_hashes) + words.codes[starts + step].astype(
            np.uint64
        )
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return run_sums(is_covered, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = offsets_to_run_ids(
        lengths_to_offsets(pc.list_value_length(lines_per_text).to_numpy())
    )[has_word]
    keys = np.sort(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
