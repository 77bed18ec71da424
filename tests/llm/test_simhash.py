"""Tests for SimHash fingerprints and groups, checked against a pure Python reference and all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hashpulse.llm import queries, simhash
from hashpulse.operators.graphs import connected_components
from hashpulse.session import session_settings
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    generate_prose,
    brute_force_components,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


@pytest.mark.parametrize(
    "many", [simhash.MANY_FINGERPRINTS, 10], ids=["coarse grid", "fine grid"]
)
def test_groups_match_brute_force(spark, tmp_path, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY_FINGERPRINTS", many)
    rng = random.Random(7)
    originals = [generate_prose(rng, 600) for _ in range(12)]
    texts = [
        f"{text} {suffix}"
        for text in originals
        for suffix in ("", "x", "y z", "a b c d e f")
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "É two",
        "é two",
        "a  B\tc",
        "a b c",
        "a a a a b",
        generate_long_text(300_000),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [plain_fingerprint(text) for text in texts]
    groups = brute_force_components(
        range(len(texts)),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2,
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", groups[n], groups[n] == n)
        for n in range(len(texts))
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, str(tmp_path))) == expected
    assert any(fingerprints[n] != fingerprints[groups[n]] for n in groups)


@pytest.mark.parametrize("max_distance, segments", [(2, 16), (2, 32), (3, 4)])
def test_pair_search_connects_all_close_pairs_across_batch_boundaries(
    spark, max_distance, segments
):
    rng = random.Random(8)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    expected = brute_force_components(
        signed_fingerprints,
        lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges_df = simhash.close_fingerprints(
            create_df(spark, "node bigint", zip(signed_fingerprints)),
            max_distance,
            segments,
        )
        components = dict(connected_components(edges_df).collect())
    assert {
        node: components.get(node, node) for node in signed_fingerprints
    } == expected


def test_pair_search_receives_only_candidate_fingerprints(spark, monkeypatch):
    original_search = simhash.close_fingerprints
    searched_fingerprints = []

    def search_spy(nodes_df, *args):
        searched_fingerprints.extend(row.node % 2**64 for row in nodes_df.collect())
        return original_search(nodes_df, *args)

    monkeypatch.setattr(simhash, "close_fingerprints", search_spy)
    original_text = generate_prose(random.Random(9), 600)
    near_duplicates = [f"{original_text} ending {n}" for n in range(10)]
    unrelated = [f"text number {n}" for n in range(200)] * 2
    simhash.near_duplicates(documents(spark, near_duplicates + unrelated))
    assert sorted(searched_fingerprints) == sorted(
        set(map(plain_fingerprint, near_duplicates))
    )


@pytest.mark.parametrize("size", [0, 10**9, 10**12])
@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_prefilter_keeps_close_pairs_regardless_of_which_bits_differ(
    spark, max_distance, size
):
    rng, fingerprints = random.Random(10), []
    for flipped_bits in combinations(range(64), max_distance):
        fingerprint = rng.getrandbits(64)
        fingerprints += [
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        ]
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    candidates_df = simhash._drop_isolated_fingerprints(
        create_df(spark, "node bigint", zip(signed_fingerprints)),
        simhash._build_block_masks(max_distance, size),
    )
    assert sorted(candidates_df.toArrow()["node"].to_pylist()) == sorted(
        set(signed_fingerprints)
    )


def test_assigns_groups_to_null_empty_and_duplicate_rows(spark):
    rows = [
        (4, None),
        (3, ""),
        (None, " "),
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (7, "alone"),
        (None, "no id"),
    ]
    groups_df = simhash.near_duplicates(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 3, False),
        (None, 7, False),
        (3, 3, True),
        (4, 3, False),
        *[(7, 7, True)] * 3,
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(n, "the same words again") for n in range(5, 500)]
    rows += [
        (1, "twice"),
        (1, "twice"),
        (None, "twice"),
        (None, "alone"),
        (6, "another text under a used id"),
    ]
    input_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = simhash.remove_near_duplicates(input_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (input_df.columns, [(None,), (1,), (1,), (5,), (6,)])


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
