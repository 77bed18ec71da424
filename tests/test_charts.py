"""Tests for charts, their serialized forms and the snapshot table. The malformed lists are synthetic."""

from urllib.parse import parse_qs

import pytest
from pyspark.errors import PySparkException

from hashpulse.functions import payloads
from hashpulse.operators import charts
from hashpulse.sinks import snapshots
from tests.helpers import at, evaluate, create_df, collect_sorted_rows

CHART_SCHEMA = "labels array<string>, counts array<bigint>"


def test_decode_labels(spark):
    valid = {
        "[]": [],
        " [ '#a' , \"it's\" ] ": ["#a", "it's"],
        "['a, ]','']": ["a, ]", ""],
    }
    valid["['\0\t\n\r😀\"', '/* null']"] = ['\0\t\n\r😀"', "/* null"]
    invalid = ["", "['a',]", "['a' 'b']", "[a]", "['a\\n']", "['a']\n", "[\t'a']", None]
    assert (
        evaluate(spark, payloads.decode_labels, [*valid, *invalid])
        == [*valid.values()] + [None] * 8
    )


def test_decode_counts(spark):
    valid = {
        "[ ]": [],
        "[-0,-7 , 999999999999999999]": [0, -7, 10**18 - 1],
        repr([1] * 50_000): [1] * 50_000,
    }
    invalid = ["[01]", "[+1]", "[1.0]", f"[{10**18}]", "['1']", "[1", "[１]"]
    assert (
        evaluate(spark, payloads.decode_counts, [*valid, *invalid])
        == [*valid.values()] + [None] * 7
    )


def test_top_k_chart_sorts_by_total_then_code_point(spark):
    totals_df = create_df(
        spark, "tag string, total bigint", [("#😀", 2), ("#ﬀ", 2), ("#c", 5), ("#a", 1)]
    )
    assert collect_sorted_rows(charts.build_top_k_chart(totals_df, k=3)) == [
        (["#c", "#ﬀ", "#😀"], [5, 2, 2])
    ]
    assert collect_sorted_rows(
        charts.build_top_k_chart(totals_df.filter("total > 9"))
    ) == [([], [])]


def test_report_layout(spark):
    long_tag = "#" + "x" * 44
    snapshot_df = create_df(
        spark,
        f"interval_end timestamp_ntz, {CHART_SCHEMA}",
        [(at(2), ["#😀", long_tag], [26, 3])],
    )
    assert [
        line
        for _, line in collect_sorted_rows(
            charts.report(snapshot_df), "position", "report_line"
        )
    ] == [
        "----------- 2024-03-10 00:00:02 -----------",
        "#😀".ljust(40) + " 26",
        long_tag + " 3",
    ]


def test_latest_snapshot_with_and_without_since_batch(spark, tmp_path):
    table = snapshots.SnapshotTable(spark, tmp_path / "snapshots")
    assert collect_sorted_rows(table.latest(), "batch_id", "labels", "counts") == [
        (None, [], [])
    ]
    for batch_id in (9, 10):
        table.publish(create_df(spark, CHART_SCHEMA, [(["#a"], [batch_id])]), batch_id)
    assert collect_sorted_rows(table.latest(), "batch_id", "counts") == [(10, [10])]
    assert collect_sorted_rows(table.latest(since_batch=9), "counts") == [([10],)]
    assert collect_sorted_rows(table.latest(since_batch=10), "labels", "counts") == [
        ([], [])
    ]


@pytest.mark.parametrize("chart", [(["#a"], []), (["#a"], None)])
def test_publish_rejects_mismatched_labels_and_counts(spark, tmp_path, chart):
    table = snapshots.SnapshotTable(spark, tmp_path / "snapshots")
    with pytest.raises(PySparkException, match="same length"):
        table.publish(create_df(spark, CHART_SCHEMA, [chart]), 0)
    assert table.history().collect() == []


def test_dashboard_payload_round_trips_and_connection_error_is_logged(
    spark, tmp_path, monkeypatch, caplog
):
    posted = []

    def failing_urlopen(request, timeout):
        posted.append(parse_qs(request.data.decode()))
        raise ConnectionRefusedError

    monkeypatch.setattr(snapshots, "urlopen", failing_urlopen)
    labels, counts = ["#r&b", "#it's", "#é"], [3, 2, 1]
    table = snapshots.SnapshotTable(
        spark, tmp_path / "out", [snapshots.DashboardPoster("http://board.invalid/")]
    )
    table.publish(create_df(spark, CHART_SCHEMA, [(labels, counts)]), 0)

    assert evaluate(spark, payloads.decode_labels, posted[0]["label"]) == [labels]
    assert evaluate(spark, payloads.decode_counts, posted[0]["data"]) == [counts]
    assert "did not reach the dashboard" in caplog.text
