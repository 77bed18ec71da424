"""Line splitting, tokenization, hashtag and mention extraction, and text cleaning."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

LINE_END_PATTERN = r"\r\n|\n|\r"

# Token delimiters for a single line and for a whole message.
LINE_TOKEN_SEPARATORS = " "
MESSAGE_TOKEN_SEPARATORS = r" \r\n"

# Java regex matches an enumerated character class with one lookup, but checks ranges sequentially.
_LOWER_ALPHANUMERIC = string.ascii_lowercase + string.digits
_WORD_CHAR_CLASS = r"\p{L}\p{N}_"

# A URL is a scheme (any Unicode word), "://" and everything up to whitespace. The scheme needs an ASCII alphanumeric
# that is not part of a mention. Each word is tried once, from its start, to avoid rescanning long words.
_URL_PATTERN = rf"(?U)(?<![{_WORD_CHAR_CLASS}])(?:(?<=@)[{_LOWER_ALPHANUMERIC}]+)?+[{_WORD_CHAR_CLASS}&&[^{_LOWER_ALPHANUMERIC}]]*+[{_WORD_CHAR_CLASS}]++://\S+"


def lines_of(text: Column | str) -> Column:
    """Split text into lines on CRLF, LF or CR, ignoring a single trailing line terminator."""
    return split(
        regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", ""), LINE_END_PATTERN
    )


def tokens(line: Column | str) -> Column:
    """Split a line on single spaces. Empty tokens are kept, and tabs are not delimiters."""
    return split(line, " ")


def line_tags(line: Column | str) -> Column:
    """Extract the lowercased tokens that contain '#', preserving punctuation and duplicates."""
    return _extract_hashtags(line, LINE_TOKEN_SEPARATORS)


def message_tags(text: Column | str) -> Column:
    """Extract the hashtags from all lines of a message."""
    return _extract_hashtags(text, MESSAGE_TOKEN_SEPARATORS)


def _extract_hashtags(text: Column | str, separators: str) -> Column:
    pattern = f"[{separators}]([^{separators}#]*+#[^{separators}]*)"
    return regexp_extract_all(concat(lit(" "), lower(text)), lit(pattern), 1)


def mentions(text: Column | str) -> Column:
    """Extract the distinct lowercased handles that follow an '@'."""
    handles = regexp_extract_all(text, lit("@([A-Za-z0-9_]+)"), 1)
    return array_distinct(transform(handles, lambda handle: lower(handle)))


def clean_words(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercased ASCII alphanumeric words, excluding mentions and URLs.

    A mention ends at its first underscore, and a URL at the next Unicode whitespace.
    """
    lowercased = lower(text)
    without_urls = when(
        contains(text, lit("://")), regexp_replace(lowercased, _URL_PATTERN, " ")
    ).otherwise(lowercased)
    # Running the lookbehind only after the first character matches cuts runtime by a third.
    word_pattern = f"[{_LOWER_ALPHANUMERIC}](?<![@{_LOWER_ALPHANUMERIC}].)[{_LOWER_ALPHANUMERIC}]{{{min_length - 1},}}"
    return regexp_extract_all(without_urls, lit(word_pattern), 0)


def clean_text(text: Column | str) -> Column:
    """Strip mentions, URLs and special characters, joining the cleaned words with single spaces."""
    return array_join(clean_words(text), " ")


def without_tags(text: Column | str, separators: str = LINE_TOKEN_SEPARATORS) -> Column:
    """Remove all tokens that contain '#'."""
    return regexp_replace(
        text, f"(?<![^{separators}])[^{separators}#]*+#[^{separators}]*", ""
    )


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal terms.

    Terms are grouped by first character, so hashtag alternatives are only tried where the text
    has a '#'. This is several times faster than searching for each term separately.
    """
    branches = [
        re.escape(prefix)
        + "(?:"
        + "|".join(re.escape(term[1:]) for term in group)
        + ")"
        for prefix, group in groupby(sorted(terms), key=lambda term: term[:1])
    ]
    return text.rlike("|".join(branches)) if branches else lit(False)
