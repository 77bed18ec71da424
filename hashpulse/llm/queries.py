"""Predefined queries. Each applies one operator, as it runs in production, to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    collect_list,
    concat,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hashpulse.llm import (
    captures,
    chat,
    embeddings,
    exact,
    licenses,
    lines,
    mixing,
    packing,
    quality,
    simhash,
    tokens,
    warc,
)
from hashpulse.session import new_scratch_path

# Weights are assigned cyclically to sources in code point order. The budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their CRC-32 before shuffling."""
    pieces = tokens.tokenize_into_pieces(documents, packing.SEQUENCE_TOKENS)
    return packing.pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text under the loss mask.

    Long conversations are formatted and parsed in parts. Only the two digests need the full plain text
    in a single row, because SHA-256 digests of separate parts cannot be combined.
    """
    parsed = chat.parse_conversations(chat.format_conversations(turns))
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    text_cols = {
        "listed": array_join(turn_texts, ""),
        "loss_text": array_join("loss_texts", ""),
    }
    loss_chars = aggregate(
        "loss_texts", lit(0).cast("bigint"), lambda acc, text: acc + length(text)
    )
    count_cols = {
        "n_turns": size("turns"),
        "loss_chars": loss_chars,
        "formatted_chars": length("formatted"),
    }
    conversations = (
        parsed.filter("NOT is_split")
        .withColumns(text_cols | count_cols)
        .select("conv_id", *text_cols, *count_cols)
    )

    def concat_parts(text: Column) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", text.alias("text"))))["text"], ""
        )

    if not (parts := parsed.filter("is_split")).isEmpty():
        agg_exprs = [concat_parts(text) for text in text_cols.values()] + [
            F.sum(count) for count in count_cols.values()
        ]
        conversations = conversations.union(parts.groupBy("conv_id").agg(*agg_exprs))
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of matches at cosine similarity >= 0.95 and its group's representative."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the representative of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each page's capture."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page_captures = captures.assemble_captures(
        warc.read_records(spark, path), keep_payloads=False
    )

    def extract_page_id(metadata_col: str) -> Column:
        return captures.header_value(get(f"{metadata_col}.content", 0), "page-id").cast(
            "bigint"
        )

    return page_captures.select(
        extract_page_id("metadata").alias("page_id"),
        coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        size("requests").alias("n_requests"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus and return each document's quality score and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents")
    return quality.classify(documents, quality.train(documents)).select(
        "doc_id", "quality", "kept"
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, after whitespace normalization, and its representative."""
    groups = exact.exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with repeated runs of lines removed, and the removed line numbers."""
    cleaned = lines.without_repeated_runs(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "removed_lines", size("removed_lines").alias("n_removed")
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the supporting sentences."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "category", "sentence_ids", "findings")
