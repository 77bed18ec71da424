"""Check that stored tables stay consistent across failed writes, retries and compaction."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from hashpulse.operators.frames import sum_per_key
from hashpulse.sinks import folders, tables
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import DayTable, KeyedTable, Table
from tests.helpers import create_df, collect_sorted_rows

SCHEMA = "key bigint, n bigint"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    assert (table.exists(), collect_sorted_rows(table.read())) == (False, [])
    table.replace(create_df(spark, SCHEMA, [(1, 1)]))
    failing_expr = when(col("key") == 99, raise_error("made-up failure")).otherwise(2)
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).toDF("key").withColumn("n", failing_expr))
    assert collect_sorted_rows(Table(spark, tmp_path, SCHEMA).read()) == [(1, 1)]
    assert len(list(tmp_path.iterdir())) == 1


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, 1), (2, 5)]))
    previous_df = table.read()
    table.replace(previous_df.withColumn("n", col("n") + 1))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(1, 1), (2, 5)],
        [(1, 2), (2, 6)],
    )


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", SCHEMA, ["key"], merge=sum_per_key)
    log = BatchLog(spark, tmp_path / "log", SCHEMA)
    for batch_id in (0, 0, 1, 0, 1):
        table.upsert(create_df(spark, SCHEMA, [(1, 10)]), batch_id)
        log.append(create_df(spark, SCHEMA, [(1, 10)]), batch_id)
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read(before=1)),
    ) == ([(1, 20)], [(1, 10)])
    assert collect_sorted_rows(log.read()) == [(1, 10)] * 2


@pytest.mark.parametrize(
    "merge, expected", [(None, {}), (sum_per_key, Counter())], ids=["newest", "sum"]
)
def test_upserts_are_compacted_without_changing_results(
    spark, tmp_path, monkeypatch, merge, expected
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    rng = random.Random(11)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], merge)
    for batch_id in range(20):
        previous_rows = sorted(expected.items())
        updates = dict.fromkeys(rng.sample(range(15), 2), batch_id)
        expected.update(updates)
        table.upsert(create_df(spark, SCHEMA, updates.items()), batch_id)
        if batch_id in (8, 17):
            assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows

    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    keys_df = create_df(spark, "key bigint", [(3,), (7,), (99,)])
    assert collect_sorted_rows(table.lookup(keys_df)) == [
        (key, expected[key]) for key in (3, 7) if key in expected
    ]
    assert len(list(tmp_path.iterdir())) <= 4


def test_snapshots_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    Table(spark, tmp_path, SCHEMA).replace(create_df(spark, SCHEMA, [(1, 1)]))
    (previous_run_dir,) = tmp_path.iterdir()
    monkeypatch.setattr(folders, "_made_here", set())
    for n in (2, 3):
        Table(spark, tmp_path, SCHEMA).replace(create_df(spark, SCHEMA, [(1, n)]))
    assert Table(spark, tmp_path, SCHEMA).retire() == [str(previous_run_dir)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "n") == [(1,), (3,)]


def test_overwrites_only_given_partitions_and_deletes_old_rows_after_grace_period(
    spark, tmp_path
):
    schema = "day date, n bigint"
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    DayTable(spark, tmp_path, schema).replace_days(
        create_df(spark, schema, [(day, 1) for day in days]), days
    )
    DayTable(spark, tmp_path, schema).replace_days(
        create_df(spark, schema, [(days[1], 2)]), days[1:]
    )
    expected = [(days[0], 1), (days[1], 2)]
    assert collect_sorted_rows(DayTable(spark, tmp_path, schema).read()) == expected
    assert spark.read.parquet(str(tmp_path)).count() == 4
    assert DayTable(spark, tmp_path, schema).retire(grace_seconds=0) == []
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "day", "n") == expected
    )
