"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input tables directory.
All stages except the last preserve the documents schema.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from hashpulse.llm import lines, mixing, packing, quality, queries, simhash
from hashpulse.session import build_session, discard, tidy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop those it rejects, including all with no words."""
    return quality.filter_by_quality(docs, quality.train(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, drop documents with no words left, and recompute ``n_chars``."""
    deduped_df = lines.without_repeated_runs(docs, report=False).filter(
        col("text").rlike(mixing.WORD)
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping the smallest id in each group."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to meet its source's target. Upsampled copies keep the original id."""
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all documents, including upsampled copies, into 2,048-token sequences.

    Returns one row per chunk with its token ``ids``; ``packing.assemble_sequences`` concatenates them.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = source_df = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = tidy(stage)(spark, docs, sf_dir)
        if previous_df is not source_df:
            discard(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
