"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillrank.llm import standard
from tillrank.llm.tokenizing import resolve_tokenizer_path

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row keep size draw origin score label value lines position node count kept copies whole cutoff piece length "
    "ids start offset text_hash n_words held_out spans vector cell number rank a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def random_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random lowercase words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(
    text: str | None, end_id: int, name: str = standard.VOCABULARY_FILE
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def serialize_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, source])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "web" for row in rows], pa.string()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(document_table(list(rows))).repartition(partitions)


def read_rows(corpus_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    rows = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    shared_line = "This Line is long enough and occurs in rather many documents."
    return [
        *(
            (doc_id, f"{random_text(doc_id, 80)}\n{shared_line}", "abc"[doc_id % 3])
            for doc_id in range(20, 40)
        ),
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, random_text(4, 60_000), "Z"),
        (5, "x" * 20_000 + " " + "7" * 6_000, "é"),
        (
            6,
            "ÉCOLE École école İ ΣΑΣ \x1c\x85 é ́ \U0001f600\x00 it's <|endoftext|>",
            "",
        ),
        (7, "one two", "\U0001f600"),
        (8, "ONE\ttwo\n", "～"),
        *[(9, random_text(9, 70), "b")] * 3,
        (10, random_text(10, 60), "b"),
        (10, random_text(11, 65), "c"),
        (None, random_text(12, 90), None),
        (None, None, None),
        (
            -(2**63),
            "\U0001f600 write to ann@example.org or call +1 (555) 010-2345",
            "a",
        ),
        (2**63 - 1, f"\n\n  {shared_line.upper()}\t\r\n{shared_line}\n", "a"),
    ]


def write_corpus(
    output_dir: Path, rows: list[tuple], labels: list[tuple], vectors: list[tuple]
) -> str:
    pq.write_table(document_table(rows), output_dir / "documents.parquet")
    for name, values, schema in [
        ("labels", labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        (
            "embeddings",
            vectors,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    ]:
        records = [dict(zip(schema, row)) for row in values]
        schema = pa.schema(schema | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
