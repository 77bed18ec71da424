"""Join decisions computed on narrow rows back to their source documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from hashpulse.operators.frames import broadcast_if_small

DOCUMENT_KEY = ("doc_id", "content")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: the ID, plus a text hash to disambiguate null or duplicate IDs."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("content"),
    ]


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def apply_decisions(
    documents: DataFrame,
    decisions_df: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join decisions to documents and call ``apply_fn`` with the result and the decision struct (null if unmatched).

    ``decisions_df`` must be materialized and have at most one row per ``DOCUMENT_KEY``. It is broadcast if
    its measured size is small, which avoids shuffling the documents. Otherwise they are shuffled once.
    """
    temp_col = f"decision_{uuid.uuid4().hex}"
    lookup_df = broadcast_if_small(decisions_df).select(
        struct(*decisions_df.columns).alias(temp_col)
    )
    decision, (doc_id, content_hash) = col(temp_col), key_columns()
    joined_df = documents.join(
        lookup_df,
        doc_id.eqNullSafe(decision["doc_id"]) & (content_hash == decision["content"]),
        "left",
    )
    return apply_fn(joined_df, decision).drop(temp_col)
