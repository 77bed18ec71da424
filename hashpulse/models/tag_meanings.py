"""Detect synonymous hashtags from their context words.

A single short text carries little signal, so texts are pooled by tag (Mehrotra et al., SIGIR 2013). Tags
on the same subject can share words without being synonyms. Unlike synonyms, they tend to co-occur, so a
word whose associated tags often co-occur in its texts is treated as a subject word and excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hashpulse.models.association import (
    content_words,
    hashtags,
    poisson_log_likelihood_ratio,
)
from hashpulse.operators.frames import count_per_key, join_aggregate, top_k_per_group
from hashpulse.session import materialize, tidy

# A word is associated with a tag above this ``poisson_log_likelihood_ratio``. The excess is its weight.
_MIN_LOG_LIKELIHOOD_RATIO = 1.0

# A word seen with a tag only in multi-tag texts is attributed to the other tags below this share of the tag's texts.
_MIN_COOCCURRENCE_SHARE = 0.25

# A tag with less than this share of its weight in non-subject words represents the whole subject and is not merged.
_MIN_OWN_SHARE = 0.25

# An overlap of fewer words suggests a name or fixed phrase rather than a shared meaning.
_MIN_COMMON_WORDS = 3


@tidy
def similar_tags(
    posts: DataFrame,
    min_texts: int = 5,
    min_similarity: float = 0.6,
    max_shared_use: float = 0.05,
) -> DataFrame:
    """Map tags to more frequent synonyms for trends, returning ``tag``, ``texts``, ``merge_into`` and ``similarity``.

    ``posts`` needs a ``text`` column; ``author_id`` is optional. Texts are deduplicated by words and tags,
    so copies and reposts have no effect. Each author's texts have a total weight of one per tag, so a bot
    cannot dominate a tag. Tags with fewer than ``min_texts`` distinct texts are skipped. A word is a subject
    word if two of its associated tags co-occur in more than a ``max_shared_use`` fraction of its texts.
    A merge target must have a similarity of at least ``min_similarity`` and must not be merged itself.
    """
    author = (
        col("author_id") if "author_id" in posts.columns else lit(None).cast("bigint")
    )
    dedup_keys = [
        hashtags("text").alias("tags"),
        sort_array(content_words("text")).alias("words"),
    ]
    deduplicated = (
        posts.filter(col("text").contains("#"))
        .groupBy(*dedup_keys)
        .agg(F.min(author).alias("author_id"))
    )
    texts = materialize(
        deduplicated.withColumn("text_id", monotonically_increasing_id())
    )
    associations = materialize(_find_associated_words(texts, min_texts))
    flagged = join_aggregate(
        associations,
        _find_subject_words(texts, associations, max_shared_use),
        "word",
        "left",
    )
    is_tag_specific = isnull("shared")
    tag_window = Window.partitionBy("tag")
    specific_share = F.sum(when(is_tag_specific, col("weight"))).over(
        tag_window
    ) / F.sum("weight").over(tag_window)
    specific_words = flagged.withColumn("own_share", specific_share).filter(
        is_tag_specific & (col("own_share") >= _MIN_OWN_SHARE)
    )
    pairs = materialize(
        find_similar_tag_pairs(materialize(specific_words), min_similarity)
    )
    canonical_pairs = pairs.join(
        pairs.select(col("tag").alias("merge_into")), "merge_into", "left_anti"
    )
    best_matches = top_k_per_group(
        canonical_pairs, ["tag"], [desc("similarity"), "merge_into"], 1
    )
    return best_matches.select("tag", "texts", "merge_into", "similarity")


def _find_associated_words(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return each overrepresented ``tag`` and ``word`` pair with its author-weighted count ``n`` and ``weight``.

    ``texts`` is the tag's total text count.
    """
    # Add an empty tag and word to every text as sentinels, so one aggregation also yields per-tag and per-word totals.
    tag_uses = texts.withColumn("tag", explode(array_append("tags", "")))
    tag_uses = tag_uses.withColumn(
        "voice", xxhash64("tag", isnull("author_id"), coalesce("author_id", "text_id"))
    )
    repeat_authors = count_per_key(
        tag_uses.dropna(subset="author_id"), ["voice"], "written"
    ).filter("written > 1")
    counts = materialize(
        join_aggregate(tag_uses, repeat_authors, "voice", "left")
        .withColumn("word", explode(array_append("words", "")))
        .groupBy("tag", "word")
        .agg(
            count("*").alias("texts"),
            F.round(F.sum(1 / coalesce("written", lit(1))), 6).alias("n"),
            bool_or(size("tags") == 1).alias("also_alone"),
        )
    )
    eligible_tags = counts.filter((col("word") == "") & (col("texts") >= min_texts))
    tag_totals = eligible_tags.select("tag", "texts", col("n").alias("voices"))
    share = col("n") / counts.filter("tag = '' AND word = ''").select("n").scalar()
    word_shares = counts.filter("tag = ''").select("word", share.alias("share"))
    pair_counts = counts.filter("tag != '' AND word != '' AND n > 1").drop("texts")
    candidates = join_aggregate(
        join_aggregate(pair_counts, tag_totals, "tag"), word_shares, "word"
    )
    candidates = candidates.filter(
        col("also_alone") | (col("n") >= _MIN_COOCCURRENCE_SHARE * col("voices"))
    )
    weight = (
        poisson_log_likelihood_ratio(col("n"), col("voices") * col("share"))
        - _MIN_LOG_LIKELIHOOD_RATIO
    )
    return candidates.select(
        "tag", "texts", "word", "n", weight.alias("weight")
    ).filter("weight > 0")


def _find_subject_words(
    texts: DataFrame, associations: DataFrame, max_shared_use: float
) -> DataFrame:
    """Return each ``word`` whose associated tags often co-occur in its texts, with that text count as ``shared``."""
    multi_tag_texts = texts.filter(size("tags") > 1).select(
        "text_id", "words", explode("tags").alias("tag")
    )
    matches = multi_tag_texts.select(
        "text_id", "tag", explode("words").alias("word")
    ).join(associations, ["tag", "word"], "left_semi")
    cooccurrences = count_per_key(
        count_per_key(matches, ["text_id", "word"], "tags").filter("tags > 1"),
        ["word"],
        "shared",
    )
    word_totals = associations.groupBy("word").agg(F.sum("n").alias("uses"))
    # Discount one co-occurrence, which could be due to chance.
    return (
        cooccurrences.join(word_totals, "word")
        .filter(col("shared") - 1 > max_shared_use * col("uses"))
        .drop("uses")
    )


def find_similar_tag_pairs(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``tag`` with every more frequent tag (``merge_into``) whose cosine ``similarity`` meets the threshold.

    Prefix filtering avoids an all-pairs comparison without missing matches (Bayardo et al., WWW 2007).
    Each tag's words are ordered by how many tags use them, rarest first, and its prefix ends once the
    remaining weights cannot reach ``min_similarity``. Two tags can only match if their prefixes overlap.
    """
    with_tag_counts = join_aggregate(
        weights, count_per_key(weights, ["word"], "n_tags"), "word"
    )
    tag_window = Window.partitionBy("tag")
    weight_sq = col("weight") ** 2
    suffix_norm_sq = F.sum(weight_sq).over(
        tag_window.orderBy(desc("n_tags"), desc("word"))
    )
    normalized = with_tag_counts.withColumn(
        "weight", col("weight") / sqrt(F.sum(weight_sq).over(tag_window))
    )
    vectors = materialize(
        normalized.select(
            "tag",
            "texts",
            "word",
            "weight",
            (suffix_norm_sq >= min_similarity**2).alias("leads"),
        )
    )

    target_vectors = vectors.toDF(
        "merge_into", "their_texts", "word", "their_weight", "leads"
    )
    is_more_frequent = struct(
        -col("their_texts"), col("merge_into").alias("tag")
    ) < struct(-col("texts"), "tag")
    candidates = (
        vectors.filter("leads")
        .join(target_vectors.filter("leads"), "word")
        .filter(is_more_frequent)
    )
    cosine = F.sum(col("weight") * col("their_weight"))
    return (
        join_aggregate(
            vectors, candidates.select("tag", "merge_into").distinct(), "tag"
        )
        .join(target_vectors, ["merge_into", "word"])
        .groupBy("tag", "texts", "merge_into")
        .agg(F.round(cosine, 6).alias("similarity"), count("*").alias("common"))
        .filter(
            (col("similarity") >= min_similarity) & (col("common") >= _MIN_COMMON_WORDS)
        )
        .drop("common")
    )
