"""Document quality scoring with a byte-level convolutional network. Scores depend only on the text.

Null text is treated as empty. Every row is scored, including rows with null or duplicate ids. Null labels and
labels with no matching document are ignored; with no labels, every score is 0.5. Empty input produces an
empty result.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tillrank.llm.batches import map_texts
from tillrank.llm.byte_network import ByteNetwork, split_into_chunks, train
from tillrank.llm.corpus import hash_sample, quality_labels, text_or_empty


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier for ``labels.quality`` on a uniform sample of at most ``max_documents`` labelled documents.

    Training uses every chunk of the sampled texts, so they must fit in driver memory. Duplicate rows are
    counted once.
    """
    matched_labels = quality_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_docs = _select_text_bytes(docs).join(
        broadcast(hash_sample(matched_labels, max_documents, seed, "doc_id")), "doc_id"
    )
    # Apply the limit again, since different texts with the same id could still exceed max_documents.
    sample = (
        sampled_docs.distinct()
        .orderBy(xxhash64("text", "label"))
        .limit(max_documents)
        .toArrow()
    )
    chunks = [split_into_chunks(text.as_py()) for text in sample["text"]]
    return train(chunks, sample["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is of good quality."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": network.probabilities(batch["text"].to_pylist()),
        }

    return map_texts(
        _select_text_bytes(docs), score_batch, "doc_id bigint, score double"
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
