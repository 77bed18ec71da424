"""Block IDs map two texts to the same identifier if and only if the texts are equal."""

import random
import re
from collections import defaultdict

from hashpulse.llm import exact, queries, queries_sql
from hashpulse.session import session_settings
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_query_matches_sql,
    documents,
    generate_long_text,
    with_conflicting_columns,
)


def test_exact_groups_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        spark,
        queries.exact_groups,
        sample_dir,
        "documents",
        queries_sql.EXACT_GROUPS_SQL,
    )


def test_distinguishes_texts_with_few_distinct_blocks_at_every_level(spark):
    rng = random.Random(9)
    texts = [
        "".join(
            rng.choices(["a", "a", "aa", "é", " ", "\t\n", "\0"], k=rng.randrange(9))
        )
        for _ in range(900)
    ]
    texts += ["a" * length for length in range(40)] * 2 + [None]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert (
            collect_sorted_rows(
                exact.exact_duplicates(documents(spark, texts), block_bytes=3).drop(
                    "digest"
                )
            )
            == expected
        )


def test_handles_long_texts_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = generate_long_text()
    rows = [(3, text), (2, text.replace(" ", " \r\n")), (1, text[:-1] + "!")]
    rows += [(4, "x"), (4, "x"), (None, "x"), (4, " x")]
    groups_df = exact.exact_duplicates(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)),
        block_bytes=1 << 17,
    )
    assert collect_sorted_rows(groups_df.drop("digest")) == [
        (None, 4, 3, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
        (4, 4, 3, True),
        (4, 4, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact.exact_duplicates(documents(spark, [])).collect() == []


def test_block_ids_are_consistent_across_arrow_batches(spark):
    texts = [f"shared start {n % 2} {n % 11 if n % 3 else ''}" for n in range(200)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(
            exact.exact_duplicates(documents(spark, texts), block_bytes=5),
            "doc_id",
            "keep_id",
        )
    assert actual == [(n, texts.index(text)) for n, text in enumerate(texts)]
