"""A weakly supervised quality classifier that needs no labelled data.

The labelling functions in ``weak_labels`` vote on every document, and their accuracies are estimated from
all votes. Posterior labels for a bounded sample then train a logistic regression on hashed word features.
This model makes the final decision because its scores are smooth and cover documents the rules abstain on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from xxhash import xxh32_intdigest

from hashpulse.llm.batches import (
    slice_batches,
    map_batches,
    lengths_to_offsets,
    apply_text_udf,
)
from hashpulse.llm.documents import text_or_empty
from hashpulse.llm.weak_labels import (
    LabelModel,
    sigmoid,
    vote_patterns,
    decode_vote_patterns,
)
from hashpulse.llm.words import EncodedWords

SAMPLE_ROWS = 6000

_FEATURE_HASH_BITS = 16
_NUM_HASH_BUCKETS = 1 << _FEATURE_HASH_BITS

# Smooth scores with this many neutral pseudo-words, so a few unusual words do not get a short text rejected.
_NEUTRAL_WORDS = 16


@dataclass(frozen=True)
class QualityModel:
    """A linear model on hashed features (``weights``, ``bias``) and the label model used to train it (``labels``)."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords(texts)
        mean_word_score = words.mean(
            sum(self.weights[buckets] for buckets in _hash_features(words))
        )
        log_odds = self.bias + mean_word_score * words.counts / (
            words.counts + _NEUTRAL_WORDS
        )
        return pa.array(np.where(words.counts > 0, sigmoid(log_odds), 0.0))


def train(
    documents: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> QualityModel:
    """Train a model on the ``doc_id`` and ``text`` columns of a corpus.

    Votes are counted over all rows, including duplicates. Only the scorer is fitted on a sample, of at most
    ``sample_rows`` full documents selected by hash. An empty corpus yields a model that keeps any text with words.
    """
    vote_counts = (
        documents.groupBy(apply_text_udf(vote_patterns, "bigint").alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    patterns = vote_counts["pattern"].to_numpy()
    counts = vote_counts["count"].to_numpy()
    label_model = LabelModel.fit(decode_vote_patterns(patterns), counts)

    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
    sampled = documents.select(uniform.alias("draw"), text_or_empty()).filter(
        col("draw") * int(counts.sum()) <= sample_rows
    )
    examples = map_batches(
        sampled,
        _build_training_examples,
        "draw double, pattern bigint, slots array<int>, shares array<float>",
    )
    training_set = examples.orderBy("draw").limit(sample_rows).toArrow()
    targets = label_model.posterior(
        decode_vote_patterns(training_set["pattern"].to_numpy())
    )
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    return QualityModel(label_model, _fit_weights(training_set, targets, bias), bias)


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` score and a ``kept`` flag that is true for scores of at least ``threshold``."""
    return documents.withColumn("quality", model.score()).withColumn(
        "kept", col("quality") >= threshold
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify`` would keep, without adding columns."""
    return documents.filter(model.score() >= threshold)


def _hash_features(words: EncodedWords) -> list[np.ndarray]:
    """Compute three hashed features per word: the word, its shape, and its shape bigram with the previous word.

    A word's shape encodes its case, its trailing punctuation, and whether it repeats earlier text.
    """
    vocabulary = words.vocabulary
    suffixes = (
        pc.extract_regex(vocabulary, r"(?P<marks>[[:punct:]]{0,2})$")
        .field("marks")
        .dictionary_encode()
    )
    vocab_shapes = _hash_texts(suffixes.dictionary)[suffixes.indices.to_numpy()]
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_lower):
        vocab_shapes = vocab_shapes * np.uint32(2) + predicate(words.cores).to_numpy(
            zero_copy_only=False
        )
    word_shapes = vocab_shapes[words.codes]
    features = (
        _hash_texts(pc.utf8_lower(words.cores))[words.codes],
        word_shapes * np.uint32(4) + words.stutters * np.uint32(2) + words.repeats,
        word_shapes * np.uint32(1_000_003) + words.before(word_shapes, 1),
    )
    # Fibonacci hashing: multiplying by 2^32 over the golden ratio mixes every bit into the high bits.
    return [
        (feature * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_HASH_BITS)
        for feature in features
    ]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, texts.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint32,
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield votes and sparse features for texts with words: hash buckets in ``slots``, frequencies in ``shares``."""
    for batch in slice_batches(batches):
        words = EncodedWords(batch["text"])
        flat_indices = np.concatenate(
            [
                words.document * _NUM_HASH_BUCKETS + buckets
                for buckets in _hash_features(words)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        doc_indices, buckets = np.divmod(flat_indices, _NUM_HASH_BUCKETS)
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
        frequencies = counts / (words.counts[doc_indices] + _NEUTRAL_WORDS)
        columns = {
            "draw": batch["draw"],
            "pattern": vote_patterns(batch["text"]),
            "slots": pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(offsets, frequencies.astype(np.float32)),
        }
        yield pa.record_batch(columns).filter(words.counts > 0)


def _fit_weights(
    training_set: pa.Table, targets: np.ndarray, bias: float, steps: int = 120
) -> np.ndarray:
    """Fit logistic regression on soft labels by accelerated gradient descent, regularized by early stopping."""
    bucket_lists = training_set["slots"].combine_chunks()
    rows = pc.list_parent_indices(bucket_lists).to_numpy()
    buckets = bucket_lists.flatten().to_numpy().astype(np.intp)
    frequencies = (
        training_set["shares"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    # This rate guarantees convergence: the loss curvature is at most a quarter of an example's squared norm.
    learning_rate = 4 / max(frequencies @ frequencies, 1)
    weights = lookahead = np.zeros(_NUM_HASH_BUCKETS)
    for step in range(steps):
        errors = (
            sigmoid(
                bias + np.bincount(rows, lookahead[buckets] * frequencies, len(targets))
            )
            - targets
        )
        next_weights = lookahead - learning_rate * np.bincount(
            buckets, errors[rows] * frequencies, _NUM_HASH_BUCKETS
        )
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return weights.astype(np.float32)
