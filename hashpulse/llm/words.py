"""Dictionary-encode the words in a batch of texts so that features are computed once per distinct word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashpulse.llm.batches import lengths_to_offsets

# Punctuation that commonly surrounds a word in prose.
PUNCTUATION = ".,;:!?¡¿'\"()[]«»„“”‘’…-–—"


class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    ``vocabulary`` holds the distinct words. For each word occurrence, ``codes`` holds its vocabulary
    index and ``document`` holds the index of its text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(self.vocabulary).to_numpy() > 0)[codes]
        self.codes = codes[is_word].astype(np.intp)
        self.document = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.document, minlength=len(texts))

    @cached_property
    def cores(self) -> pa.Array:
        """The vocabulary with leading and trailing punctuation stripped."""
        return pc.utf8_trim(self.vocabulary, PUNCTUATION)

    @cached_property
    def stutters(self) -> np.ndarray:
        """Boolean mask of words that repeat the previous word."""
        return self.codes == self.before(self.codes, -1)

    @cached_property
    def repeats(self) -> np.ndarray:
        """Boolean mask of words that end a trigram seen earlier in the same text."""
        previous_codes = self.before(self.codes, -1)
        trigram_keys = self.document.astype(np.uint64)
        for codes in (self.before(previous_codes, -1), previous_codes, self.codes):
            trigram_keys = trigram_keys * np.uint64(len(self.vocabulary) + 1 | 1) + (
                codes + 1
            ).astype(np.uint64)
        is_repeat = np.ones(len(trigram_keys), bool)
        is_repeat[np.unique(trigram_keys, return_index=True)[1]] = False
        return is_repeat

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word ``values`` by one within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.counts)[:-1][self.counts > 0]] = fill_value
        return shifted

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of per-word ``values`` for each text, or 0 for a text with no words."""
        return np.bincount(self.document, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def share(self, vocabulary_mask: pa.Array) -> np.ndarray:
        """Return the fraction of each text's words selected by ``vocabulary_mask``."""
        return self.mean(vocabulary_mask.to_numpy(zero_copy_only=False)[self.codes])
