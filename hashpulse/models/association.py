"""Tokenization and association scoring shared by the word and hashtag models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    when,
)

from hashpulse.functions.text import MESSAGE_TOKEN_SEPARATORS, clean_words, without_tags

_MIN_WORD_LENGTH = 3


def content_words(text: Column | str) -> Column:
    """Extract a text's distinct words in order of appearance, excluding tags, numbers and very short words."""
    words = array_distinct(
        clean_words(without_tags(text, MESSAGE_TOKEN_SEPARATORS), _MIN_WORD_LENGTH)
    )
    return coalesce(F.filter(words, lambda word: word >= "a"), array())


def hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags that start with a letter, sorted, lowercased and without punctuation."""
    matches = regexp_extract_all(lower(text), lit(r"#\pL[\pL\pM\pN_]*"), 0)
    return coalesce(sort_array(array_distinct(matches)), array())


def poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, otherwise 0."""
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)
