"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hashpulse.llm.batches import (
    slice_batches,
    get_bytes_and_offsets,
    split_at_offsets,
    map_batches,
    enumerate_parts,
)
from hashpulse.llm.documents import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Approximate size limit of each worker's LRU cache of words and their token ids.
_CACHE_BYTES = 12 << 20

_BEFORE, _BETWEEN = 1, 2

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_LATIN_WORD_RE = re.compile(rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def tokenize_into_pieces(
    documents: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``piece`` is zero-based, and ``start`` and ``length`` are measured in tokens. Each document is encoded
    without special tokens and terminated with ``eos_token_id``, so a null or empty text yields one token.
    Only documents longer than ``max_length`` tokens are split: the first piece holds the remainder and
    all others are full. Rows are processed independently, including duplicates.

    ``tokenizer_file`` is the local path of a ``tokenizers`` library file. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in slice_batches(batches):
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield _build_piece_batch(
                batch["doc_id"],
                ids_with_eos,
                offsets + np.arange(len(offsets)),
                max_length,
            )

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    lengths = np.diff(offsets)
    piece_counts = -(-lengths // max_length)
    doc_index, piece_index = enumerate_parts(piece_counts)
    end = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": split_at_offsets(
                ids, np.append(offsets[doc_index] + start, len(ids)) * ID_TYPE.itemsize
            ),
        }
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical token ids but caches them per distinct word.

    A byte-level tokenizer always starts a new token at the last whitespace before a word and at
    punctuation that follows a letter, so splitting a text there does not change its ids. Other
    tokenizer types receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._cuts = _build_safe_split_table(json.loads(definition)).ravel()
        self._is_byte_level = self._cuts.any()
        self._known = pa.record_batch(
            {name: pa.array([], pa.binary()) for name in ("word", "ids")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[text_offsets] = True
        # Don't treat a text's trailing whitespace as preceding the first word of the next text.
        is_split[:-2] |= (split_types == _BEFORE) & ~is_split[1:-1]
        is_split[1:-1] |= split_types == _BETWEEN
        split_offsets = np.flatnonzero(is_split)
        words = split_at_offsets(data, split_offsets).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words`` and move them to the front of the cache."""
        hit_indices = pc.index_in(self._known["word"], words)
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices.drop_null().to_numpy()] = False
        new_ids = pa.array(
            map(self._learn, words.filter(is_miss).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        order = np.argsort(
            np.concatenate(
                [hit_indices.drop_null().to_numpy(), np.flatnonzero(is_miss)]
            )
        )
        ids = pa.concat_arrays(
            [self._known["ids"].filter(hit_indices.is_valid()), new_ids]
        ).take(order)

        cache = pa.concat_batches(
            [
                pa.record_batch({"word": words, "ids": ids}),
                self._known.filter(hit_indices.is_null()),
            ]
        )
        self._known = cache[
            : len(cache) * _CACHE_BYTES // max(cache.nbytes, _CACHE_BYTES)
        ]
        return ids.cast(pa.large_binary())

    def _learn(self, word: bytes) -> bytes:
        if self._is_byte_level and _LATIN_WORD_RE.fullmatch(word):
            # Skip pre-tokenization: it would not split this word and is slower than the BPE merges.
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of whether a text can safely be split ``_BEFORE`` or ``_BETWEEN`` each byte pair."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    split_table = np.zeros((256, 256), np.uint8)
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["content"][-1].isspace()
            for token in added_tokens
        )
    ):
        word_start_bytes = [
            byte
            for byte in range(ord("!"), 256)
            if byte not in _MULTIBYTE_SPACE_LEAD_BYTES
        ]
        split_table[np.ix_(list(b" \n"), word_start_bytes)] = _BEFORE
        split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            _BETWEEN
        )
    for content in (token["content"].encode() for token in added_tokens):
        split_table[:, content[0]] = split_table[
            list(content[:-1]), list(content[1:])
        ] = 0
    return split_table
