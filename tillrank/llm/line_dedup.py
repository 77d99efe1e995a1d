"""Line-level deduplication across documents, using only DataFrame functions.

Lines are normalised (whitespace trimmed, A-Z lowercased) and compared by a 128-bit hash. Only the hashes are
sorted, and the result is joined back as one small bitmap per affected document.

Null or empty text counts as one empty line. Documents are counted by distinct ``doc_id``, so rows that share an id
are one document. A null id counts as one document and sorts lowest. Empty input produces empty output.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    first,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillrank.llm.corpus import WHITE_SPACE, to_keyed_rows, row_key, text_or_empty
from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.workspace import get_shuffle_partitions, written

_HASH_COLUMNS = ["high", "low"]

# A line hash is a hot key if it fills about a tenth of a partition. This affects partitioning only, not results.
_SAMPLES_PER_PARTITION = 200
_HOT_KEY_MIN_SAMPLES = 20


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the row ``key`` and a ``keep`` bitmap for each document that has lines to drop.

    A normalised line of at least ``min_chars`` code points that appears in at least ``min_documents`` documents is
    kept only in the one with the largest id. Bit ``i % 64`` of ``keep[i // 64]`` is set if line ``i`` is kept. The
    bitmap is sparse: 64-bit words in which every line is kept are omitted.
    """
    line_hashes = written(_hash_lines(docs, min_chars), "line-hashes")
    duplicates = _with_document_frequency(line_hashes).filter(
        (col("holders") >= min_documents)
        & ~col("doc_id").eqNullSafe(col("first_holder"))
    )
    bitmap_words = duplicates.groupBy(
        "doc_id", "text_hash", shiftright("position", 6).alias("word")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return bitmap_words.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines, returning a ``row`` struct, the original ``n_lines`` and ``n_dropped``.

    Text with no dropped lines is unchanged, even if null. Text with every line dropped becomes an empty string.
    """
    joined = to_keyed_rows(docs).join(broadcast_if_small(bitmaps), "key", "left")
    with_lines = joined.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    # Map lookups are linear scans, so look up each bitmap word once per 64 lines.
    kept_lines = expr(
        """flatten(zip_with(
               transform(sequence(0, shiftright(size(lines), 6)), word -> slice(lines, 64 * word + 1, 64)),
               transform(sequence(0, shiftright(size(lines), 6)), word -> coalesce(try_element_at(keep, word), -1L)),
               (stretch, bits) -> filter(stretch, (line, position) -> getbit(bits, position) = 1)))"""
    )
    text = when(col("keep").isNull(), col("row.text")).otherwise(
        array_join(kept_lines, "\n")
    )
    n_dropped = expr(
        "aggregate(map_values(keep), 0L, (total, bits) -> total + bit_count(~bits))"
    )
    return with_lines.select(
        col("row").withField("text", text).alias("row"),
        size("lines").cast("bigint").alias("n_lines"),
        zeroifnull(n_dropped).alias("n_dropped"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return all documents with the duplicate lines identified by :func:`build_keep_bitmaps` removed."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    ).select("row.*")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    with_lines = docs.select(row_key(), split(text_or_empty(), "\n").alias("lines"))
    lines = with_lines.select("key.*", posexplode("lines").alias("position", "line"))
    long_lines = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    return long_lines.withColumn("line", _ascii_lower(col("line"))).select(
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        "doc_id",
        "text_hash",
        "position",
    )


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is much faster, but would also change letters outside A-Z.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _with_document_frequency(lines: DataFrame) -> DataFrame:
    """Add each line's document frequency (``holders``) and the largest ``doc_id`` containing it (``first_holder``).

    Hashes are range-partitioned and sorted by descending document id, then position, so the occurrence to keep
    comes first. Hot hashes are salted to avoid skew and take their values from a separate aggregation.
    """
    salt = when(
        col("hot.holders").isNotNull(), xxhash64("doc_id", "text_hash", "position")
    )
    salted = lines.join(
        broadcast_if_small(_find_hot_hashes(lines)), _HASH_COLUMNS, "left"
    ).withColumn("lane", salt)
    ordered_window = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(
        desc("doc_id"), "position"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_key = struct("doc_id")
    return (
        salted.repartitionByRange(*_HASH_COLUMNS, "lane")
        .withColumn(
            "is_new_holder", ~lag(doc_key).over(ordered_window).eqNullSafe(doc_key)
        )
        .withColumns(
            {
                "holders": coalesce(
                    "hot.holders", count_if("is_new_holder").over(full_window)
                ),
                "first_holder": coalesce(
                    "hot.first_holder", first("doc_id").over(full_window)
                ),
            }
        )
    )


def _find_hot_hashes(lines: DataFrame) -> DataFrame:
    """Detect hot hashes by sampling, then compute their exact document frequency and largest id over all lines."""
    sample_size = _SAMPLES_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    sample = lines.sample(min(1.0, sample_size / max(lines.count(), 1)), seed=0)
    hot = (
        sample.groupBy(*_HASH_COLUMNS)
        .count()
        .filter(col("count") >= _HOT_KEY_MIN_SAMPLES)
        .select(*_HASH_COLUMNS)
    )
    hash_doc_pairs = (
        lines.join(broadcast_if_small(hot), _HASH_COLUMNS)
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
    )
    return hash_doc_pairs.groupBy(*_HASH_COLUMNS).agg(
        struct(
            count("*").alias("holders"), F.max("doc_id").alias("first_holder")
        ).alias("hot")
    )
