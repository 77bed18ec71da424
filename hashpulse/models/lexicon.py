"""Learn word valences from human ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from hashpulse.functions.text import clean_words
from hashpulse.functions.valence import POLARITIES, polarity_sign
from hashpulse.operators.sentiment import MIN_WORD_LENGTH
from hashpulse.session import materialize

MAX_VALENCE = 4

# Pseudo-count of average-rated lines added to each word, which shrinks rare words' valences towards zero.
_PRIOR_LINES = 5


def learn_valences(rated_lines: DataFrame, min_support: int = 10) -> DataFrame:
    """Estimate a ``valence`` for each ``term`` that occurs in at least ``min_support`` valid training ratings.

    Ratings are encoded as 1, 0 and -1. The valence is the smoothed mean rating of the term's lines minus
    the global mean, scaled to the lexicon's range. The result can be used as a lexicon.
    """
    training = rated_lines.filter(~col("holdout") & col("label").isin(*POLARITIES))
    training = training.withColumn("rating", polarity_sign(col("label")))
    residual_sum = (
        col("ratings") - col("support") * training.agg(avg("rating")).scalar()
    )
    polarity_score = greatest(
        lit(-1), least(lit(1), residual_sum / (col("support") + _PRIOR_LINES))
    )
    return (
        training.select(
            "rating",
            explode(array_distinct(clean_words("line", MIN_WORD_LENGTH))).alias("term"),
        )
        .groupBy("term")
        .agg(count("*").alias("support"), F.sum("rating").alias("ratings"))
        .filter(col("support") >= min_support)
        .select(
            "term",
            "support",
            (polarity_score * MAX_VALENCE).cast("decimal(6,3)").alias("valence"),
        )
    )


def write_lexicon(rated_lines: DataFrame, path: str) -> DataFrame:
    """Learn valences, write them as a lexicon to a new directory, and return them with their ``support``."""
    learned_valences = materialize(learn_valences(rated_lines))
    learned_valences.select("term", "valence").write.parquet(path)
    return learned_valences


def join_known_valences(learned_valences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each learned term's ``known_valence`` from ``lexicon``, or null if the term is missing from it."""
    known_valences = lexicon.groupBy("term").agg(
        F.max("valence").alias("known_valence")
    )
    return learned_valences.join(known_valences, "term", "left").select(
        "term", "support", "known_valence", "valence"
    )
