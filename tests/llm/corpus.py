"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb

from tests.helpers import assert_same_rows, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ren to sa vel un dor é bi pa".split()
_STOP_WORDS = "the of and to in is that it for".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "content decision kept quality node size copies lines name label category findings removed_lines id row a.b"


def words(rng, word_count):
    synthetic_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_count)
    )
    return [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        for word in synthetic_words
    ]


def generate_prose(rng, word_count):
    """Generate sentences totalling about ``word_count`` words."""
    return " ".join(
        " ".join(words(rng, 10)).capitalize() + "."
        for _ in range(max(1, word_count // 10))
    )


def generate_long_text(word_count=120_000):
    return generate_prose(random.Random(word_count), word_count)


def documents(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs from 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS.split())
    )


def assert_query_matches_sql(spark, query, data_dir, table_name, sql):
    path = Path(data_dir) / f"{table_name}.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        expected = connection.sql(sql)
        actual = query(spark, str(data_dir))
        assert actual.columns == expected.columns
        assert_same_rows([tuple(row) for row in actual.collect()], expected.fetchall())


def brute_force_components(ids, is_linked):
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    component_ids = {}
    for root in sorted(ids):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                candidate
                for candidate in ids
                if candidate not in component_ids and is_linked(node, candidate)
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return component_ids
