"""Mix sources to target weights with Pareto order sampling (Rosen, 1997), using only Spark expressions.

Each source has a target word count. Its documents are first replicated once per full copy of the source
that fits in the target. The remainder is sampled without replacement: documents are ranked by random
odds divided by their inclusion odds, and those with the lowest values get one extra copy.
The sample size is measured in words, so each source is within half a document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hashpulse.llm.documents import DOCUMENT_KEY, apply_decisions, key_columns
from hashpulse.llm.ordering import with_global_rank
from hashpulse.operators.frames import is_small, join_skewed
from hashpulse.session import materialize, tidy

WORD = r"[^\x20\x09-\x0D]+"

# Cap inclusion probabilities to keep their odds finite.
_ALMOST_CERTAIN = 0.999

Weights = Mapping[str | None, float] | Sequence[float]


@tidy
def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    length_damping: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include. ``documents`` needs ``doc_id``, ``text`` and ``source``.

    The result contains the document key, ``source``, ``size`` in words, the source's ``source_size``
    and ``target``, the number of ``copies`` and their total word count (``taken``).

    ``weights`` is either a mapping from source to weight, where omitted sources get zero, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The total target is ``budget`` times
    the corpus word count. Each source's target is capped at ``max_repeats`` times its size, and the excess
    is redistributed to the other sources.

    The probability of an extra copy is proportional to ``size ** -length_damping``, which spreads the word
    budget over more distinct documents; 0 samples uniformly. The random draw depends only on ``seed`` and
    the document. Duplicate rows all count, null is a separate source, and texts with no words get no copies.
    """
    size = zeroifnull(regexp_count("text", lit(WORD))).cast("bigint").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(
        documents.select(*key_columns(), struct("source").alias("stratum"), size)
    )
    length_weight = F.pow(greatest("size", lit(1)), -length_damping)
    source_totals = materialize(
        doc_sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size"),
            F.sum(length_weight * col("size")).alias("preferred_size"),
            ceil(sqrt(count("*"))).alias("bands"),
        )
    )
    sources = materialize(
        _with_targets(_with_weights(source_totals, weights), budget, max_repeats)
    )

    full_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sources = sources.withColumns(
        {
            "whole": full_copies,
            "sample_size": col("target") - full_copies * col("source_size"),
        }
    )
    cutoffs = materialize(
        _with_sampling_cutoffs(
            sources, _with_pareto_ranking(doc_sizes, sources, length_weight, seed)
        )
    )
    sampled = _draw_sample(
        _with_pareto_ranking(doc_sizes, cutoffs, length_weight, seed)
    )
    copies = when(col("size") > 0, col("whole") + col("drawn").cast("int")).otherwise(0)
    return sampled.select(
        *DOCUMENT_KEY,
        "stratum.source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row of ``documents`` according to a plan from ``plan_mix``.

    Rows with the same id and text are indistinguishable, so each gets their rounded mean number of copies.
    """
    copy_counts = plan.groupBy(*DOCUMENT_KEY).agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )

    def replicate_rows(joined: DataFrame, decision: Column) -> DataFrame:
        row = struct(
            *(col("`" + name.replace("`", "``") + "`") for name in documents.columns)
        )
        return joined.select(
            inline(array_repeat(row, coalesce(decision["copies"], lit(1))))
        )

    return apply_decisions(
        documents, materialize(copy_counts.filter("copies != 1")), replicate_rows
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        cases = (
            when(col("stratum.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cyclic_weight = get(
        lit([float(weight) for weight in values]),
        (col("rank") % len(values)).cast("int"),
    )
    return (
        with_global_rank(sources, [asc_nulls_last("stratum.source")])
        .withColumn("weight", cyclic_weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until no more sources reach their cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _with_pareto_ranking(
    doc_sizes: DataFrame, sources: DataFrame, length_weight: Column, seed: int
) -> DataFrame:
    """Join documents to their sources and add the Pareto ``ranking`` value and its bucket, ``band``."""
    if is_small(sources.select("*", "stratum.source")):
        joined = doc_sizes.join(broadcast(sources), "stratum")
    else:
        joined = join_skewed(doc_sizes, sources, ["stratum"])
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / float(1 << 52)
    uncapped_prob = zeroifnull(
        try_divide(col("sample_size") * length_weight, "preferred_size")
    )
    inclusion_prob = least(uncapped_prob, lit(_ALMOST_CERTAIN))
    ranking = when(
        inclusion_prob > 0,
        (uniform / (1 - uniform)) / (inclusion_prob / (1 - inclusion_prob)),
    )
    band = floor(col("bands") * col("ranking") / (1 + col("ranking")))
    return joined.withColumn("ranking", ranking).withColumn("band", band)


def _with_sampling_cutoffs(sources: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add each source's cutoff band (``last_band``) and the number of words to sample from it (``wanted``)."""
    bands = ranked.filter(col("band").isNotNull()).groupBy(
        "stratum", "sample_size", "band"
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy("band")
    ) - col("size")
    cutoffs = (
        bands.agg(F.sum("size").alias("size"))
        .withColumn("wanted", col("sample_size") - preceding_size)
        .filter("0 < wanted AND wanted <= size")
    )
    return sources.join(
        cutoffs.select("stratum", col("band").alias("last_band"), "wanted"),
        "stratum",
        "left",
    )


def _draw_sample(ranked: DataFrame) -> DataFrame:
    """Flag sampled documents as ``drawn``. Only the cutoff band, about sqrt(n) of a source's n rows, is sorted."""
    in_cutoff_band = coalesce(col("band") == col("last_band"), lit(False))
    window = (
        Window.partitionBy("stratum")
        .orderBy("ranking", *DOCUMENT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_closer_to_target = F.sum("size").over(window) - col("size") / 2 <= col("wanted")
    other_bands = ranked.filter(~in_cutoff_band).withColumn(
        "drawn", coalesce(col("band") < col("last_band"), lit(False))
    )
    return other_bands.union(
        ranked.filter(in_cutoff_band).withColumn("drawn", is_closer_to_target)
    )
