"""Token IDs match the tokenizer's output, and packing is lossless, gapless and as efficient as sequential best fit."""

import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hashpulse.llm import packing, queries, tokens
from hashpulse.session import session_settings
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r 　 \x85\x1c.,!?'é×7語😀<",
    "  ",
    "\n\n",
    "'s",
    "word",
    "Über",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    return tokenizer, tokens.CachingEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def count_best_fit_decreasing_sequences(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(1)
    texts = [
        None,
        "",
        generate_long_text(30_000),
        " a" * 255,
        " a" * 256,
        *(generate_prose(rng, n) for n in range(0, 90, 5)),
    ]
    rows = list(enumerate(texts))
    rows += [(None, "no id"), rows[-1]]
    packed_df = packing.pack_documents(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), capacity=256
    ).cache()
    pieces = packed_df.collect()
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_df.unpersist()
    count_gapless_sequences(pieces, 256)

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], tokens.ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        tokens_by_doc[piece.doc_id] += enumerate(ids.tolist(), piece.start)
        assert piece.length == 256 or piece.piece == piece.start == 0
    for doc_id, text in rows:
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            list(enumerate(ids_of(text))) * rows.count((doc_id, text))
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(2048, 1 + int(rng.lognormvariate(6.2, 0.9))),
        lambda rng: 1 if rng.random() < 0.9 else 700,
        lambda rng: 683,
    ],
    ids=["usual", "mostly empty documents", "all equal"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, draw):
    rng = random.Random(2)
    lengths = [draw(rng) for _ in range(6000)]
    pieces_df = create_df(
        spark,
        "length bigint, sequence_id string, id string",
        [(n, "old", "own") for n in lengths],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_rows = packing.pack_best_fit(pieces_df.repartition(4)).collect()
    assert sorted((row.length, row.id) for row in packed_rows) == sorted(
        (length, "own") for length in lengths
    )
    assert count_gapless_sequences(
        packed_rows, 2048
    ) <= 1.005 * count_best_fit_decreasing_sequences(lengths, 2048)


def test_manifest_contains_checksum_of_each_piece(spark, ids_of):
    ids = np.array(ids_of(generate_long_text(1500)), tokens.ID_TYPE)
    manifest = collect_sorted_rows(
        queries.packing_manifest(documents(spark, [generate_long_text(1500)])),
        "start",
        "length",
        "ids_crc32",
    )
    assert sum(length for _, length, _ in manifest) == len(ids) > 2048
    assert all(
        crc == zlib.crc32(ids[start : start + length])
        for start, length, crc in manifest
    )


def test_empty_input_returns_empty_manifest(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_best_fit(
            create_df(spark, "length bigint", [(length,)]), capacity=8
        )
