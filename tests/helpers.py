"""Helpers for building small test inputs and comparing results."""

import importlib.util
import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from hashpulse.operators.frames import empty
from hashpulse.operators.sentiment import Vocabulary
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.plans.catalog import QUERIES
from hashpulse.sources.schemas import SCHEMAS

START = datetime(2024, 3, 10)


def at(seconds=0, **kwargs):
    return START + timedelta(seconds=seconds, **kwargs)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or (possibly partial) dicts. ``schema`` is a standard table name or DDL string."""
    struct_type = empty(spark, SCHEMAS.get(schema, schema)).schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def lines(spark, *texts):
    """Create feed lines with IDs from 0. Each input is a string or an (arrival seconds, text) tuple."""
    timed_texts = (text if isinstance(text, tuple) else (0, text) for text in texts)
    return create_df(
        spark,
        "feed_lines",
        [(n, at(seconds), n, 0, text) for n, (seconds, text) in enumerate(timed_texts)],
    )


def messages(spark, *rows):
    """Create archived messages with IDs from 0. Each input is a string or a dict of column overrides."""
    overrides = ({"text": row} if isinstance(row, str) else row for row in rows)
    defaults = {"created_at": START, "received_at": START, "lang": "en"}
    return create_df(
        spark,
        "messages",
        [{"msg_id": n, **defaults, **row} for n, row in enumerate(overrides)],
    )


def deliveries(spark, *payloads, first_id=0):
    """Create raw deliveries one second apart. Dict payloads are serialized as JSON."""
    values = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return create_df(
        spark,
        "raw_messages",
        [(n, at(n), value) for n, value in enumerate(values, first_id)],
    )


def payload(msg_id, text, **overrides):
    return {
        "id": msg_id,
        "text": text,
        "lang": "en",
        "created_at": "2024-03-10T00:00:00Z",
        **overrides,
    }


def term_list(spark, *terms, **options):
    return TermList(
        create_df(spark, "track_terms", [(term,) for term in terms]), **options
    )


def topic_rules(spark, *rows, **options):
    return TopicRules(create_df(spark, "topics", rows), **options)


def vocabulary(spark, valences, weights=None, negations=(), **options):
    def create_scores_df(table_name, scores):
        return create_df(
            spark,
            table_name,
            [(term, Decimal(str(value))) for term, value in scores.items()],
        )

    negations_df = create_df(spark, "negations", [(term,) for term in negations])
    return Vocabulary(
        create_scores_df("lexicon", valences),
        create_scores_df("modifiers", weights or {}),
        negations_df,
        **options,
    )


def evaluate(spark, column_func, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("n", column_func(df["value"])).collect())
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows):
    def sort_key(row):
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual, expected = in_order(actual), in_order(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_reference_sql(query_name):
    """Return the DuckDB reference SQL for a catalog query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def assert_matches_sql(result_df, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual = result_df.toArrow()
        assert actual.column_names == expected.columns
        assert_same_rows(
            [tuple(row.values()) for row in actual.to_pylist()], expected.fetchall()
        )
