"""Tests for removing repeated runs of lines, checked against a brute-force search of all earlier positions."""

import random

import pytest

from hashpulse.llm import lines
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    generate_prose,
    with_conflicting_columns,
)


def compute_expected_removed_lines(texts, min_lines, min_words):
    """Return each text's line indices in repeated runs that meet either threshold, including trailing blank lines."""
    nonblank_lines = [
        [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for text in texts
    ]
    suffixes = [
        (doc_id, doc_lines[start:])
        for doc_id, doc_lines in enumerate(nonblank_lines)
        for start in range(len(doc_lines))
    ]
    removed = [set() for _ in texts]
    for index, (doc_id, suffix) in enumerate(suffixes):
        for _, earlier_suffix in suffixes[:index]:
            run_length = [
                *(left[1] == right[1] for left, right in zip(suffix, earlier_suffix)),
                False,
            ].index(False)
            if (
                run_length >= min_lines
                or sum(len(line.split()) for _, line in suffix[:run_length])
                >= min_words
            ):
                end = (
                    suffix[run_length][0]
                    if run_length < len(suffix)
                    else texts[doc_id].count("\n") + 1
                )
                removed[doc_id].update(range(suffix[0][0], end))
    return removed


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (2, 50), (4, 7)])
def test_removed_runs_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(10)
    line_pool = ["a", " a\r", "b b", "c", "d d d", "", "  ", "é e e e e e e"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(70)]
    removed = compute_expected_removed_lines(texts, min_lines, min_words)
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in removed[doc_id]
            ),
            sorted(removed[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            lines.without_repeated_runs(documents(spark, texts), min_lines, min_words)
        )
        == expected
    )


def test_winnowing_selects_expected_fraction_of_lines():
    text = "\n".join(map(str, range(5000))).encode()
    assert len(
        lines.winnow_fingerprints(text, min_lines=9, min_words=50)
    ) == pytest.approx(5000 * 2 / (9 + 1), rel=0.1)


def test_keeps_common_passage_only_in_first_document(spark):
    rng = random.Random(11)
    passage = generate_prose(rng, 60)
    unique_parts = [
        (generate_prose(rng, 20), generate_prose(rng, 20)) for _ in range(600)
    ]
    texts = [
        f"{prefix}\n{passage}\n{suffix}\nA short common line."
        for prefix, suffix in unique_parts
    ]
    expected = [
        texts[0],
        *(f"{prefix}\n{suffix}" for prefix, suffix in unique_parts[1:]),
    ]
    assert collect_sorted_rows(
        lines.without_repeated_runs(documents(spark, texts), report=False)
    ) == list(enumerate(expected))


def test_keeps_only_first_occurrence_of_isolated_short_line(spark):
    # The texts are synthetic.
    texts = ["a\nShare this.\nb", "c\n Share this.\nd\nShare this.", "e\nf\ne"]
    cleaned_df = lines.without_repeated_runs(documents(spark, texts))
    assert collect_sorted_rows(cleaned_df) == [
        (0, texts[0], []),
        (1, "c\nd", [1, 3]),
        (2, "e\nf", [2]),
    ]


def test_flags_only_complete_lines_when_passage_starts_and_ends_mid_line(spark):
    rng = random.Random(12)
    prefix, middle, suffix = (generate_prose(rng, 20) for _ in range(3))
    texts = [
        f"{unique_word} {prefix}\n{middle}\n{suffix} {unique_word}"
        for unique_word in ("One.", "Two.")
    ]
    assert collect_sorted_rows(
        lines.repeated_lines(documents(spark, texts)), "doc_id", "lines"
    ) == [(1, [1])]


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = generate_long_text().replace(". ", ".\n")
    rows = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, long_text),
        (5, f"new\n{long_text}"),
    ]
    input_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    cleaned_df = lines.without_repeated_runs(input_df)
    assert cleaned_df.columns == input_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, "c"),
        *rows[1:-1],
        (5, "new"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert lines.without_repeated_runs(documents(spark, [])).collect() == []
