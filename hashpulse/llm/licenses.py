"""Detect the licenses declared in documents using sentence-matching rules (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the IDs of known license
sentences. The ID sequence is then matched against ordered rules, so licenses with shared wording,
such as the BSD family, are distinguished by their sequence of sentences.
The scan is a single pass over whole texts and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    size,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from hashpulse.llm.batches import apply_text_udf
from hashpulse.llm.license_rules import (
    CATEGORIES,
    CONJUNCTIONS,
    KEYWORD_PATTERN,
    QUALIFIER_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Maximum number of unrecognised sentences allowed between consecutive sentences of a rule.
MAX_GAP = 2

# Sentences can span lines. They end at a line with no words or at terminal punctuation, except in "v." and "ver.".
_SENTENCE_END_RE = re.compile(r"(?<!\b[vV])(?<!\b[vV]er)[.!?](?=\s|$)|\n[^\w\n]*(?=\n)")
_NON_WORD_RE = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
_LICENSE_FIELD_RE = re.compile(r"\blicense[\"']? ?[:=]")
_NEGATION_RE = re.compile(r"\b(?:not|never|no longer|isn t|aren t)(?: be| been)? $")
_KNOWN_SENTENCE_RE = re.compile(
    r"\b(?:"
    + "|".join(f"({pattern})" for pattern in SENTENCE_PATTERNS.values())
    + r")(?:\b|(?=v?\d))"
)
_KEYWORD_RE = re.compile(KEYWORD_PATTERN, re.IGNORECASE)
_QUALIFIER_RE = re.compile(
    "|".join(f"({pattern})" for pattern in QUALIFIER_PATTERNS.values())
)
_SENTENCE_IDS = list(SENTENCE_PATTERNS)
_QUALIFIER_IDS = list(QUALIFIER_PATTERNS)

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"sentence_ids": pa.list_(pa.string()), "findings": pa.list_(_FINDING_TYPE)}
)


class Mention(NamedTuple):
    """A match of a known sentence: the pattern ID, the sentence index, and the sentence's start and end offsets."""

    identifier: str
    sentence: int
    start: int
    end: int


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan each row's ``text`` for license declarations and add the following columns.

    - ``sentence_ids``: the IDs of the matched sentences, in order.
    - ``findings``: each matched rule's ``license`` and ``category``, with the ``start`` and ``end`` offsets
      of its sentences in code points.
    - ``licenses``: the distinct licenses, sorted. "All rights reserved" is excluded when another license
      is found, since open licenses also begin with that phrase.
    - ``category``: the most restrictive category among them, ``unclear`` if known sentences match no rule,
      or ``none`` if no known sentences are found, as with null or empty text.

    Rows are scanned independently, so duplicate rows get the same result.
    """
    scan_result = apply_text_udf(
        _scan, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    scanned_df = documents.withColumns(
        {
            "sentence_ids": scan_result["sentence_ids"],
            "findings": scan_result["findings"],
        }
    )
    non_proprietary = F.filter(
        "findings", lambda finding: finding["category"] != "proprietary"
    )
    findings = when(size(non_proprietary) > 0, non_proprietary).otherwise(
        col("findings")
    )
    ranked_categories = (
        when(array_contains(findings["category"], category), category)
        for category in reversed(CATEGORIES)
    )
    category = coalesce(
        *ranked_categories, when(size("sentence_ids") > 0, "unclear").otherwise("none")
    )
    return scanned_df.withColumns(
        {
            "licenses": sort_array(array_distinct(findings["license"])),
            "category": category,
        }
    )


def _scan(texts: pa.Array) -> pa.Array:
    results = []
    for text, has_keyword in zip(
        texts,
        pc.match_substring_regex(texts, KEYWORD_PATTERN, ignore_case=True).to_pylist(),
    ):
        mentions = list(find_mentions(text.as_py())) if has_keyword else []
        results.append(
            ([mention.identifier for mention in mentions], list(match_rules(mentions)))
        )
    return pa.array(results, _SCAN_RESULT_TYPE)


def normalise(sentence: str) -> str:
    """Normalise a sentence's case and spelling, and strip line breaks, comment markers and punctuation.

    Shorthand such as "2.0+" and "License:" is expanded first, since its meaning depends on the punctuation.
    """
    expanded = re.sub(
        r"(?<=\d)\+", " or later ", sentence.lower().replace("licenc", "licens")
    )
    return _NON_WORD_RE.sub(
        " ", _LICENSE_FIELD_RE.sub("license licensed under ", expanded)
    ).strip()


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield known sentences in order, with each notice followed by its qualifiers. Negated matches are skipped."""
    start = 0
    for sentence_index, end in enumerate(
        [*(boundary.end() for boundary in _SENTENCE_END_RE.finditer(text)), len(text)]
    ):
        raw = text[start:end]
        sentence = normalise(raw) if _KEYWORD_RE.search(raw) else ""
        matches, has_notice = list(_KNOWN_SENTENCE_RE.finditer(sentence)), False
        for match, search_end in zip(
            matches,
            [*(next_match.start() for next_match in matches[1:]), len(sentence)],
        ):
            is_dangling_conjunction = (
                not has_notice and match[0].partition(" ")[0] in CONJUNCTIONS
            )
            if is_dangling_conjunction or _NEGATION_RE.search(
                sentence, max(match.start() - 20, 0), match.start()
            ):
                has_notice = False
                continue
            identifiers = [_SENTENCE_IDS[match.lastindex - 1]]
            if identifiers[0].endswith("-notice"):
                has_notice = True
                qualifiers = _QUALIFIER_RE.finditer(sentence, match.end(), search_end)
                identifiers += dict.fromkeys(
                    _QUALIFIER_IDS[qualifier.lastindex - 1] for qualifier in qualifiers
                )
            yield from (
                Mention(identifier, sentence_index, end - len(raw.lstrip()), end)
                for identifier in identifiers
            )
        start = end


def match_rules(
    mentions: Sequence[Mention], rules: Sequence[LicenseRule] = RULES
) -> Iterator[tuple[str, str, int, int]]:
    """Yield (license, category, start, end) for each match. The first matching rule consumes its mentions."""
    pos = 0
    while pos < len(mentions):
        rule, end = next(
            (
                (rule, end)
                for rule in rules
                if (end := _find_match_end(rule, mentions, pos))
            ),
            (None, pos + 1),
        )
        if rule:
            yield rule.license, rule.category, mentions[pos].start, mentions[
                end - 1
            ].end
        pos = end


def _find_match_end(
    rule: LicenseRule, mentions: Sequence[Mention], start: int
) -> int | None:
    pos = start
    for expected_id in rule.sentences:
        is_within_gap = pos < len(mentions) and (
            pos == start
            or mentions[pos].sentence - mentions[pos - 1].sentence <= MAX_GAP + 1
        )
        if is_within_gap and mentions[pos].identifier == expected_id.removesuffix("?"):
            pos += 1
        elif not expected_id.endswith("?"):
            return None
    return pos
