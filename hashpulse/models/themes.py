"""Theme discovery by community detection on a word co-occurrence graph.

Edges connect words that co-occur significantly more often than expected by chance. Label propagation
(Raghavan et al., 2007) then finds the communities, so the number of themes is not fixed and small themes
keep their own label. Each line, along with its hashtags, is assigned to the theme its words score highest for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hashpulse.models.association import (
    content_words,
    hashtags,
    poisson_log_likelihood_ratio,
)
from hashpulse.operators.frames import (
    count_per_key,
    join_aggregate,
    last_per_key,
    sum_per_key,
    top_k_per_group,
)
from hashpulse.operators.topics import TopicRules
from hashpulse.session import discard, materialize, tidy

# Maximum distance between co-occurring words. Keeps the pair count linear in line length.
COOCCURRENCE_WINDOW = 8

# Sets the significance threshold: about this many edges are expected by chance, regardless of feed size.
_CHANCE_EDGES = 100

# Smaller communities are treated as fixed phrases rather than themes.
_MIN_WORDS = 4


@tidy
def discover_themes(lines: DataFrame, rules: TopicRules, shown: int = 10) -> DataFrame:
    """Discover themes, including rare ones, in all lines that match no topic, with or without hashtags.

    Each ``theme`` is named after its highest-weighted word and has a line count (``n_lines``), its top
    ``shown`` ``words`` by weight and its top ``shown`` ``hashtags`` by usage. Lines with no theme word
    are counted in a row with a null theme, so ``n_lines`` sums to the number of lines without a topic.
    Duplicate lines all count towards ``n_lines``, but are deduplicated for co-occurrence counts.
    """
    unmatched = rules.assign(lines).filter(isnull("topic"))
    token_cols = [content_words("line").alias("words"), hashtags("line").alias("tags")]
    distinct_texts = count_per_key(unmatched, token_cols, "n_lines")
    texts = materialize(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )
    theme_words = materialize(
        _detect_communities(
            materialize(_build_cooccurrence_edges(texts.select("words").distinct()))
        )
    )

    word_scores = join_aggregate(
        texts.select("text_id", explode("words").alias("word")), theme_words, "word"
    )
    theme_scores = sum_per_key(
        word_scores.select("text_id", "label", "loyalty"), ["text_id", "label"]
    )
    best_themes = last_per_key(
        theme_scores.withColumn("loyalty", F.round("loyalty", 6)),
        ["text_id"],
        ["loyalty", "label"],
    )
    labelled_texts = materialize(
        texts.join(best_themes, "text_id", "left")
        .select("label", "tags", "n_lines")
        .fillna({"label": ""})
    )
    tag_counts = sum_per_key(
        labelled_texts.select("label", explode("tags").alias("tag"), "n_lines"),
        ["label", "tag"],
    )

    def aggregate_top_items(
        df: DataFrame, order_col: str, item_col: str, output_col: str
    ) -> DataFrame:
        top_items = top_k_per_group(df, ["label"], [desc(order_col), item_col], shown)
        return top_items.groupBy("label").agg(
            sort_array(collect_list(struct("rank", item_col)))[item_col].alias(
                output_col
            )
        )

    array_cols = (coalesce(name, array()).alias(name) for name in ("words", "hashtags"))
    return (
        sum_per_key(labelled_texts.drop("tags"), ["label"])
        .join(
            aggregate_top_items(theme_words, "weight", "word", "words"), "label", "left"
        )
        .join(
            aggregate_top_items(tag_counts, "n_lines", "tag", "hashtags"),
            "label",
            "left",
        )
        .select(get("words", 0).alias("theme"), "n_lines", *array_cols)
    )


def _build_cooccurrence_edges(texts: DataFrame) -> DataFrame:
    """Return significant edges from ``word`` to ``other``, with their ``weight`` and the word's pair count (``uses``)."""
    tokens = texts.select("words", posexplode("words").alias("place", "word"))
    cooccurrences = tokens.select(
        "word",
        explode(F.slice("words", col("place") + 2, COOCCURRENCE_WINDOW)).alias("other"),
    )
    pair_keys = [
        least("word", "other").alias("word"),
        greatest("word", "other").alias("other"),
    ]
    pairs = materialize(count_per_key(cooccurrences, pair_keys, "n"))
    num_pairs, total_count = pairs.agg(count("*"), zeroifnull(F.sum("n"))).first()

    symmetric_pairs = pairs.union(pairs.select("other", "word", "n"))
    marginals = symmetric_pairs.groupBy("word").agg(
        F.sum("n").cast("double").alias("uses")
    )
    candidate_edges = join_aggregate(
        join_aggregate(symmetric_pairs.filter("n > 2"), marginals, "word"),
        marginals.toDF("other", "theirs"),
        "other",
    )
    weight = F.round(
        poisson_log_likelihood_ratio(
            col("n"), col("uses") * col("theirs") / max(2 * total_count, 1)
        ),
        3,
    ).cast("decimal(24,3)")
    significant_edges = candidate_edges.withColumn("weight", weight).filter(
        col("weight") > math.log(max(num_pairs / _CHANCE_EDGES, 1))
    )
    return significant_edges.select("word", "other", "weight", "uses")


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Return each theme ``word`` with its ``label``, in-community edge ``weight`` and weight per use (``loyalty``)."""
    labels = _propagate_labels(edges)
    large_communities = count_per_key(labels, ["label"], "size").filter(
        col("size") >= _MIN_WORDS
    )
    weight_per_use = (col("weight") / col("uses")).alias("loyalty")
    return join_aggregate(labels, large_communities, "label").select(
        "word", "label", "weight", weight_per_use
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``word`` the neighbouring ``label`` with the highest total ``weight``, until convergence.

    Edge weights are symmetric, so synchronous updates either converge or oscillate between two states
    (Poljak and Sura, 1983). Once they oscillate, adjacent words no longer update in the same iteration. Each
    update then increases the in-community weight or, on a tie, picks a larger label, which guarantees termination.
    """
    # A self-loop with the word's maximum edge weight stops two words from swapping labels indefinitely.
    self_loops = edges.groupBy("word", col("word").alias("other")).agg(
        F.max("weight"), F.max("uses")
    )
    labels = materialize(
        self_loops.select(
            "word", col("word").alias("label"), col("word").alias("before")
        )
    )
    edges = materialize(edges.union(self_loops))
    oscillation_detected = False
    while True:
        neighbour_labels = join_aggregate(
            edges, labels.select(col("word").alias("other"), "label"), "other"
        )
        label_weights = neighbour_labels.groupBy("word", "uses", "label").agg(
            F.sum("weight").alias("weight")
        )
        history = labels.select(
            "word", col("label").alias("before"), col("before").alias("earlier")
        )
        next_labels = materialize(
            last_per_key(label_weights, ["word"], ["weight", "label"]).join(
                history, "word"
            )
        )
        discard(labels)
        one_step_changes, two_step_changes = next_labels.agg(
            *(count_if(col("label") != col(name)) for name in ("before", "earlier"))
        ).first()
        if not one_step_changes:
            return next_labels
        labels = next_labels
        oscillation_detected = oscillation_detected or not two_step_changes
        if oscillation_detected:
            labels = materialize(_defer_conflicting_updates(next_labels, edges))
            discard(next_labels)


def _defer_conflicting_updates(next_labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Defer one update when two adjacent words both change label. Hash ordering avoids long dependency chains."""
    changed_words = next_labels.filter(col("label") != col("before")).select("word")
    conflicts = join_aggregate(
        join_aggregate(edges, changed_words, "word"),
        changed_words.toDF("other"),
        "other",
    )
    word_sort_key, other_sort_key = (
        struct(xxhash64(endpoint).alias("hash"), col(endpoint).alias("word"))
        for endpoint in ("word", "other")
    )
    deferred_words = (
        conflicts.filter(word_sort_key > other_sort_key)
        .select("word", lit(True).alias("waits"))
        .distinct()
    )
    label = when(col("waits"), col("before")).otherwise(col("label"))
    return next_labels.join(deferred_words, "word", "left").select(
        "word", label.alias("label"), "before"
    )
