"""Diagnostics for maintaining the manually curated lists: tracked terms, topic terms and the lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    locate,
    max_by,
    position,
    size,
    struct,
    substr,
    try_divide,
    when,
)

from hashpulse.functions.text import line_tags
from hashpulse.functions.valence import (
    POLARITIES,
    SCORE_SCALE,
    to_fixed_point,
    polarity,
    polarity_counts,
)
from hashpulse.operators.charts import DEFAULT_TOP_K
from hashpulse.operators.frames import count_per_key, top_k_per_group
from hashpulse.operators.sentiment import Vocabulary, score
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.operators.trends import explode_line_tags


def audit_topic_terms(lines: DataFrame, rules: TopicRules) -> DataFrame:
    """Report whether each topic term is duplicated, concatenated or redundant, and how many lines it matches.

    ``covered_by`` is a shorter term of the same topic that matches wherever this one does.
    ``sole_lines`` counts the lines that match only this term.
    """
    terms = TermList(rules.table)
    topic_terms = rules.table.groupBy("topic", "term").agg(
        count("*").cast("int").alias("entries")
    )
    redundant_terms = (
        terms.with_contained(topic_terms, "term", "inner")
        .select(
            "topic", "term", explode(array_remove("inner", col("term"))).alias("other")
        )
        .join(
            topic_terms.select("topic", col("term").alias("other")),
            ["topic", "other"],
            "left_semi",
        )
        .groupBy("topic", "term")
        .agg(F.min("other").alias("covered_by"))
    )
    match_counts = (
        terms.with_contained(lines, "line")
        .select((size("terms") == 1).alias("is_sole"), explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_lines"), count_if("is_sole").alias("sole_lines"))
    )
    return (
        topic_terms.withColumn("glued", locate("#", "term", 2) > 0)
        .join(redundant_terms, ["topic", "term"], "left")
        .join(match_counts, "term", "left")
        .fillna(0)
        .select(
            "topic", "term", "entries", "glued", "covered_by", "n_lines", "sole_lines"
        )
    )


def find_unmatched_tag_variants(lines: DataFrame, terms: TermList) -> DataFrame:
    """Find tokens that contain a tracked tag but do not equal it, so the trend job does not count them for it.

    ``kind`` gives the reason: the token is 'tracked' itself, has 'punctuation' attached, is a 'longer' tag,
    or has the term 'embedded' after a prefix.
    """
    token, term = col("token"), col("term")
    start = position(term, token)
    remainder = concat(left(token, start - 1), substr(token, start + length(term)))
    kind = (
        when(array_contains("terms", token), "tracked")
        .when(~remainder.rlike(r"[\p{L}\p{Nd}]"), "punctuation")
        .when(start == 1, "longer")
        .otherwise("embedded")
    )
    totals = count_per_key(
        explode_line_tags(lines), [col("tag").alias("token")], "total"
    )
    return (
        terms.with_contained(totals, "token")
        .withColumn("term", explode("terms"))
        .filter(term.contains("#") & (term != token))
        .select("term", "token", kind.alias("kind"), "total")
    )


def compute_topic_overlap(lines: DataFrame, rules: TopicRules) -> DataFrame:
    """Count the lines matching each topic by their assigned topic (``winner``), including the topic itself."""
    matches = rules.with_all(lines).select(
        get("topics", 0).alias("winner"), explode("topics").alias("topic")
    )
    share = col("n_lines") / F.sum("n_lines").over(Window.partitionBy("topic"))
    return count_per_key(matches, ["topic", "winner"], "n_lines").withColumn(
        "share", share
    )


def find_tag_candidates(
    lines: DataFrame,
    rules: TopicRules,
    min_cooccurrences: int = 2,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Suggest the top ``k`` tags to add to each topic, ranked by co-occurrence with the topic.

    ``affinity`` is the topic's share of the tag's classified lines and must exceed 0.5.
    ``gain`` is the number of unclassified lines that adding the tag would classify.
    """
    tagged_lines = rules.assign(lines.filter(col("line").contains("#")))
    topic_tags = tagged_lines.select(
        "topic", explode(array_distinct(line_tags("line"))).alias("tag")
    )
    classified_count = when(col("topic").isNotNull(), col("n"))
    candidates = (
        count_per_key(topic_tags, ["tag", "topic"], "n")
        .groupBy("tag")
        .agg(
            max_by("topic", classified_count).alias("topic"),
            F.max(classified_count).alias("together"),
            (F.max(classified_count) / F.sum(classified_count)).alias("affinity"),
            (F.sum("n") - F.sum(classified_count)).alias("gain"),
        )
        .filter((col("together") >= min_cooccurrences) & (col("affinity") > 0.5))
    )
    unmatched_tags = rules.assign(
        candidates.withColumnRenamed("topic", "leans_to"), "tag"
    ).filter(isnull("topic"))
    top_tags = top_k_per_group(
        unmatched_tags, ["leans_to"], [desc("together"), "tag"], k
    )
    return top_tags.select(
        col("leans_to").alias("topic"), "rank", "tag", "together", "affinity", "gain"
    )


def sweep_polarity_thresholds(
    classified: DataFrame, threshold_pcts: Sequence[int] = range(0, 55, 5)
) -> DataFrame:
    """Count polarities per topic at each neutral-band threshold, given in hundredths."""
    return (
        count_per_key(classified, ["topic", "compound"], "n")
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn(
            "polarity",
            polarity(
                to_fixed_point(col("compound")),
                col("threshold_pct") * (SCORE_SCALE // 100),
            ),
        )
        .groupBy("topic", "threshold_pct")
        .agg(
            *(
                F.sum(when(col("polarity") == p, col("n")).otherwise(0)).alias(p)
                for p in POLARITIES
            )
        )
    )


def find_lexicon_gaps(
    lines: DataFrame, vocabulary: Vocabulary, min_lines: int = 5
) -> DataFrame:
    """Find frequent out-of-vocabulary words and the net sentiment (``lean``) of the lines that contain them."""
    return (
        score(lines, vocabulary)
        .select("hits", "polarity", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("hits") == 0).alias("unscored_lines"),
            *polarity_counts("positive", "negative"),
        )
        .filter(when(col("n_lines") >= min_lines, col("word").rlike("[a-z]")))
        .join(vocabulary.terms().toDF("word"), "word", "left_anti")
        .withColumn("lean", (col("positive") - col("negative")) / col("n_lines"))
    )


def build_rating_confusion_matrix(
    rated_lines: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build the 3x3 confusion matrix of human ``label`` against predicted ``polarity``, including zero counts."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("polarity"),
            count_if((col("label") == label) & (col("polarity") == predicted)).alias(
                "ratings"
            ),
        )
        for label, predicted in product(POLARITIES, repeat=2)
    ]
    shares = {
        f"share_of_{name}": try_divide(
            "ratings", F.sum("ratings").over(Window.partitionBy(name))
        )
        for name in ("label", "polarity")
    }
    scored_ratings = score(
        rated_lines.filter(col("label").isin(*POLARITIES)), vocabulary
    )
    return (
        scored_ratings.agg(array(*cells).alias("cells"))
        .select(inline("cells"))
        .withColumns(shares)
    )
