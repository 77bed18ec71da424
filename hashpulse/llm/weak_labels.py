"""Weak supervision for text quality: heuristic labelling functions and a label model.

Labelling functions can overlap, abstain or be wrong. Expectation-maximisation (Dawid and Skene, 1979)
estimates each one's accuracy on good and junk texts from their agreement alone, without ground truth.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashpulse.llm.words import EncodedWords

JUNK, ABSTAIN, GOOD = -1, 0, 1

# The most common function words in English, German, Spanish and French.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as are be by this at from or an not have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la que el en y los del se las por un para con no una su al es lo
    le les et du une est dans qui pour pas sur par au il ne ce plus
""".split()

# Pseudo-count for each prior. It stabilises the estimates on small corpora and on those without junk.
_PRIOR_TEXTS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_JUNK = 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text by thresholding a word ratio. Abstains between the thresholds or below ``min_words``."""

    name: str
    measure: Callable[[EncodedWords], np.ndarray]
    good_at: float
    junk_at: float
    min_words: int = 1

    def votes(self, words: EncodedWords) -> np.ndarray:
        junk_score = (self.measure(words) - self.good_at) / (
            self.junk_at - self.good_at
        )
        conditions = [words.counts < self.min_words, junk_score <= 0, junk_score >= 1]
        return np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN)


def _make_regex_ratio_fn(pattern: str) -> Callable[[EncodedWords], np.ndarray]:
    return lambda words: words.share(
        pc.match_substring_regex(words.vocabulary, pattern)
    )


def _function_word_ratio(words: EncodedWords) -> np.ndarray:
    """Return each text's fraction of function words, not counting consecutive repeats as matches."""
    is_function_word = pc.is_in(
        pc.utf8_lower(words.cores), pa.array(FUNCTION_WORDS, words.vocabulary.type)
    )
    return words.mean(
        is_function_word.to_numpy(zero_copy_only=False)[words.codes] & ~words.stutters
    )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols",
        _make_regex_ratio_fn(r"[#$%&*+=<>@\\^_{|}~]"),
        good_at=0.1,
        junk_at=0.3,
        min_words=4,
    ),
    LabellingFunction(
        "piled-up marks",
        _make_regex_ratio_fn(r"[[:punct:]]{2}$"),
        good_at=0.1,
        junk_at=0.4,
    ),
    LabellingFunction(
        "words of letters",
        lambda words: words.share(pc.utf8_is_alpha(words.cores)),
        good_at=0.8,
        junk_at=0.6,
    ),
    LabellingFunction(
        "capitals",
        lambda words: words.share(pc.utf8_is_upper(words.cores)),
        good_at=0.2,
        junk_at=0.6,
    ),
    LabellingFunction(
        "function words", _function_word_ratio, good_at=0.12, junk_at=0.05, min_words=20
    ),
    LabellingFunction(
        "stutter",
        lambda words: words.mean(words.stutters),
        good_at=0.1,
        junk_at=0.4,
        min_words=4,
    ),
    LabellingFunction(
        "repeated phrases",
        lambda words: words.mean(words.repeats),
        good_at=0.2,
        junk_at=0.5,
        min_words=10,
    ),
)


def vote_patterns(texts: pa.Array) -> pa.Array:
    """Encode each text's votes as a base-3 integer with one digit per labelling function."""
    words = EncodedWords(texts)
    return pa.array(
        sum((lf.votes(words) + 1) * 3**i for i, lf in enumerate(LABELLING_FUNCTIONS)),
        pa.int64(),
    )


def decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    """Decode the output of ``vote_patterns`` into a matrix with one row of votes per pattern."""
    return patterns[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3 - 1


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of votes."""
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds = log_odds + (votes == GOOD) @ np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_junk)
        )
        log_odds = log_odds + (votes == JUNK) @ np.log(
            (1 - self.accuracy_on_good) / self.accuracy_on_junk
        )
        return sigmoid(log_odds)

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> LabelModel:
        """Fit the model with EM, given the distinct rows of votes and the text count for each."""

        def smooth_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)

        n_good = n_junk = np.zeros(len(votes))
        for _ in range(iterations):
            model = cls(
                float(
                    smooth_rate(
                        n_good.sum(), n_good.sum() + n_junk.sum(), _PRIOR_GOOD_SHARE
                    )
                ),
                smooth_rate(
                    n_good @ (votes == GOOD),
                    n_good @ (votes != ABSTAIN),
                    _PRIOR_ACCURACY_ON_GOOD,
                ),
                smooth_rate(
                    n_junk @ (votes == JUNK),
                    n_junk @ (votes != ABSTAIN),
                    _PRIOR_ACCURACY_ON_JUNK,
                ),
            )
            n_good = counts * model.posterior(votes)
            n_junk = counts - n_good
        return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
