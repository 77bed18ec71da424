"""The classifier is trained on unlabeled data and evaluated against human labels. The junk defined here is synthetic."""

import random

import numpy as np
import pytest

from hashpulse.llm import quality, queries
from hashpulse.llm.weak_labels import ABSTAIN, GOOD, JUNK, LabelModel
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    generate_prose,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(12)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_junk = np.array([0.6, 0.9, 0.7, 0.8, 0.5])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, JUNK)
    votes = np.where(
        rng.random((60_000, 5))
        < np.where(true_labels == GOOD, accuracy_on_good, accuracy_on_junk),
        true_labels,
        -true_labels,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_junk]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_held_out_predictions_match_human_labels(spark, sample_dir):
    corpus_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.train(corpus_df.join(labels_df, "doc_id", "left_anti"))
    predictions = collect_sorted_rows(
        quality.classify(corpus_df, model)
        .select("doc_id", "kept")
        .join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert np.mean([is_kept for label, is_kept in predictions if label == 1]) >= 0.99
    assert np.mean([is_kept for label, is_kept in predictions if label == 0]) <= 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(13)
    clean_df = documents(
        spark,
        [generate_prose(rng, rng.randrange(300)) for _ in range(300)] + ["Yes.", "A"],
    )
    assert quality.filter_by_quality(clean_df, quality.train(clean_df)).count() == 302


def test_handles_edge_case_rows_with_small_training_sample(spark):
    rng = random.Random(14)
    good_rows = [(n, generate_prose(rng, 80)) for n in range(600)] + [
        (None, generate_prose(rng, 80)),
        (600, generate_long_text()),
    ]
    junk_rows = [
        (n, generate_prose(rng, 80).upper().replace(" ", "$$$ "))
        for n in range(700, 900)
    ]
    input_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [
                *good_rows,
                good_rows[0],
                *junk_rows,
                (901, None),
                (902, ""),
                (903, " \n"),
            ],
        )
    )
    scored_df = quality.classify(input_df, quality.train(input_df, sample_rows=100))
    assert scored_df.columns == input_df.columns
    assert collect_sorted_rows(scored_df.filter("kept"), "doc_id") == [
        (None,),
        (0,),
        *zip(range(601)),
    ]
    assert (
        collect_sorted_rows(scored_df.filter("doc_id > 900"), "quality") == [(0.0,)] * 3
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_model_trained_on_empty_corpus_keeps_nonempty_documents(spark, texts):
    model = quality.train(documents(spark, texts))
    assert collect_sorted_rows(
        quality.filter_by_quality(documents(spark, [*texts, "word"]), model), "text"
    ) == [("word",)]
