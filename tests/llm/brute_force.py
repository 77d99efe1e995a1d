"""Pure-Python reference implementations of the first three pipeline stages."""

from collections import Counter, defaultdict

from tests.llm.support import ascii_lower, split_words
from tests.support import sorted_rows


def reference_text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_line_dedup(rows, min_chars=40, min_documents=5):
    """Return each row's id, original lines and lines retained after deduplication."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None})
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (doc_id, lines, [line for line in lines if should_keep(doc_id, line)])
        for doc_id, lines in doc_lines
    ]


def reference_duplicate_groups(rows):
    """Return each row's id, shingle count and group id by comparing all pairs that share a shingle."""
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 75 * (len(shingles) + len(shingle_sets[j]) - overlap)
                and j not in groups[i]
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sorted_rows(
        [
            (row[0], len(shingles), group_id)
            for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
        ]
    )
