"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the corpus tables. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns. See each operator's module for how it handles null ids,
null, empty and very long texts, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillrank.llm import standard
from tillrank.llm.corpus import read_corpus_table
from tillrank.llm.line_dedup import drop_duplicate_lines
from tillrank.llm.near_duplicates import drop_near_duplicates
from tillrank.llm.packing import pack_documents
from tillrank.llm.quality_rules import drop_rejected
from tillrank.session import get_session
from tillrank.sources.files import require_path_absent
from tillrank.workspace import written


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and recompute ``n_chars`` if present. No documents are dropped."""
    cleaned = drop_duplicate_lines(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting zero, one or two copies of each row."""
    return standard.build_mix(docs).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and position in a packed sequence."""
    return pack_documents(docs, standard.build_encoder(standard.PACKED_END_ID))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="the folder to create for the result")
    args, spark = parser.parse_args(), get_session()
    require_path_absent(spark, args.output_path)
    run(spark, args.corpus).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
