"""Predefined plans that run each corpus operator on a folder of tables with the standard arguments.

A plan is a function of ``(spark, folder)`` that returns a compact report, with checksums in place of texts and
token ids. All files are written under ``spark.checkpoint.dir``. Call the operator directly to get the full texts,
spans and files. Where a result can be expressed in SQL, ``<PLAN>_SQL`` holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2

from tillrank.llm import line_dedup, standard, token_store
from tillrank.llm.corpus import in_fold, read_corpus_table
from tillrank.llm.near_duplicates import group_near_duplicates
from tillrank.llm.nearest import quantize, top_inner_products
from tillrank.llm.packing import pack_documents
from tillrank.llm.perplexity import score_documents
from tillrank.llm.pii.detection import find_personal_data, fit_detector, format_spans
from tillrank.llm.pii.examples import synthetic_examples
from tillrank.llm.pii.rules import PROVEN_KINDS
from tillrank.llm.pitman_yor import fit_language_model
from tillrank.llm.quality_classifier import fit_classifier, score_quality
from tillrank.llm.quality_rules import evaluate_quality
from tillrank.workspace import make_unique_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, after quantising to 1/64."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def bit_packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    store_path = make_unique_path(spark, "tokens")
    token_store.write_tokens(
        _documents(spark, folder),
        store_path,
        standard.build_encoder(standard.STORED_END_ID),
    )
    stored_tokens = token_store.read_tokens(spark, store_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a byte-level quality classifier, holding one of five folds out of training."""
    docs = _documents(spark, folder)
    held_out = in_fold(0, 5).alias("held_out")
    network = fit_classifier(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, network).select("doc_id", held_out, "score", predicted)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each chunk."""
    chunks = pack_documents(
        _documents(spark, folder), standard.build_encoder(standard.PACKED_END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-validated spans, and all spans as text."""
    docs = _documents(spark, folder)
    detections = find_personal_data(docs, fit_detector(synthetic_examples(docs)))
    count_exprs = [
        f"bigint(size(filter(proven, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PROVEN_KINDS
    ]
    digest = sha2(format_spans("proven"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *map(expr, count_exprs), digest, format_spans("spans").alias("spans")
    )


def pitman_yor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = _documents(spark, folder)
    held_out = in_fold(2, 7).alias("held_out")
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard source mix."""
    allocations = standard.build_mix(_documents(spark, folder)).allotments()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its minimum id, and whether the document is kept."""
    groups = group_near_duplicates(_documents(spark, folder)).withColumn(
        "component_id", col("keeper.doc_id")
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and the isolation forest."""
    results = evaluate_quality(
        _documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of shared lines removed from each document and a digest of the remaining text."""
    docs = _documents(spark, folder)
    digest = sha2(coalesce("row.text", lit("")), 256).alias("kept_sha256")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", digest)


SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
holders AS (SELECT key, count(DISTINCT doc_id) AS holders, max(doc_id) AS keeper FROM keyed GROUP BY key),
judged AS (
    SELECT *, length(key) >= 40 AND holders >= 5 AND doc_id <> keeper AS dropped FROM keyed JOIN holders USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
