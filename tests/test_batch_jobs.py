"""Load and maintenance jobs are safe to rerun, even after an interruption. The malformed payloads are synthetic."""

import json
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.functions import col

from hashpulse.jobs.archive import DailyArchive, MergedArchive, PayloadArchive
from hashpulse.jobs.backfill import backfill_snapshots, write_report
from hashpulse.jobs.daily_tag_counts import DailyTagCounts
from hashpulse.jobs.label_totals import LabelTotals
from hashpulse.jobs.line_topics import LineTopics
from hashpulse.jobs.topic_counts import TopicCounts
from hashpulse.operators.topics import split_concatenated_terms
from hashpulse.sinks.folders import Folder
from hashpulse.sources.tables import TableReader
from tests.helpers import (
    assert_matches_sql,
    at,
    deliveries,
    fetch,
    create_df,
    lines,
    messages,
    payload,
    collect_sorted_rows,
    get_reference_sql,
)


@contextmanager
def stopped_at_write(number):
    """Interrupt the job at write ``number`` (1-based), after the files are staged but before they are committed."""
    original_move_to = Folder.move_to
    write_counter = iter(range(1, number + 1))

    def commit_or_interrupt(staging, target):
        if next(write_counter) == number:
            raise InterruptedError
        original_move_to(staging, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", commit_or_interrupt)
        yield


def test_load_quarantines_invalid_payloads_and_is_idempotent(spark, tmp_path):
    next_day_payload = payload(2, "other", created_at="2024-03-11T00:00:00Z")
    invalid_payloads = [
        "{oops",
        {"delete": {"id": 1}},
        payload("3", "a"),
        payload(4, "a", created_at="today"),
    ]
    feed_df = deliveries(
        spark,
        payload(1, "first"),
        payload(1, "edit"),
        next_day_payload,
        *invalid_payloads,
    )
    archive = DailyArchive(spark, tmp_path)
    for _ in range(2):
        archive.load(feed_df)
        assert collect_sorted_rows(archive.messages.read(), "msg_id", "text") == [
            (1, "first"),
            (2, "other"),
        ]
    quarantined_rows = collect_sorted_rows(
        archive.quarantine.read(), "delivery_id", "reason", "value"
    )
    assert [row[1] for row in quarantined_rows] == [
        "malformed",
        "no_text",
        "no_id",
        "no_creation_time",
    ]
    assert quarantined_rows[0][2] == "{oops"
    assert {path.name for path in tmp_path.rglob("of_day=*")} == {
        "of_day=2024-03-10",
        "of_day=2024-03-11",
    }


def test_load_preserves_messages_from_previous_loads(spark, tmp_path):
    next_day_payload = payload(2, "next day", created_at="2024-03-11T00:00:00Z")
    for first_id, *payloads in [
        (10, payload(1, "edit"), payload(3, "kept")),
        (20, next_day_payload),
        (0, payload(1, "first")),
    ]:
        DailyArchive(spark, tmp_path).load(
            deliveries(spark, *payloads, first_id=first_id)
        )
    stored_df = DailyArchive(spark, tmp_path).messages.read()
    assert collect_sorted_rows(stored_df, "msg_id", "text") == [
        (1, "first"),
        (2, "next day"),
        (3, "kept"),
    ]
    assert len(list(tmp_path.glob("messages/*/of_day=2024-03-11"))) == 1


def test_payload_loads_accumulate_and_are_idempotent(spark, tmp_path):
    original, edited = (json.dumps(payload(1, text)) for text in ("first", "edit"))
    loads = {
        date(2024, 3, 10): f"{original}\r\n{original}\r{{oops\n\n",
        date(2024, 3, 11): f"{original}\n{edited}",
    }
    for load_date in [*loads, *loads][:3]:
        (tmp_path / f"{load_date}.txt").write_bytes(loads[load_date].encode())
        PayloadArchive(spark, tmp_path / "archive").load(
            f"{tmp_path}/{load_date}.txt", load_date
        )
    archive, (first_date, second_date) = (
        PayloadArchive(spark, tmp_path / "archive"),
        loads,
    )
    assert collect_sorted_rows(archive.read()) == [
        (1, at(), "edit", 1, second_date),
        (1, at(), "first", 3, first_date),
    ]
    assert collect_sorted_rows(archive.quarantine()) == [
        (first_date, "", "malformed"),
        (first_date, "{oops", "malformed"),
    ]


def test_purges_deleted_text_from_disk_without_rewriting_other_partitions(
    spark, tmp_path
):
    MergedArchive(spark, tmp_path).start_from(
        messages(spark, "doomed", {"text": "stays", "created_at": at(days=1)})
    )
    MergedArchive(spark, tmp_path).merge(deliveries(spark, {"delete": {"id": 0}}))
    MergedArchive(spark, tmp_path).table.retire(grace_seconds=0)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/messages"), "text", "merge_no"
    ) == [("stays", 0)]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    archive = MergedArchive(spark, tmp_path)
    archive.start_from(messages(spark, "same moment", "old", "doomed"))
    changes = [
        payload(0, "not later"),
        payload(1, "new"),
        {"delete": {"id": 2}},
        payload(7, "fresh"),
        "{oops",
    ]
    with stopped_at_write(2):
        archive.merge(deliveries(spark, *changes))
    assert collect_sorted_rows(archive.read(), "msg_id", "text") == [
        (0, "same moment"),
        (1, "old"),
        (2, "doomed"),
    ]

    for actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        archive.merge(deliveries(spark, *changes))
        expected = list(zip([0, 1, 7], ["same moment", "new", "fresh"], actions))
        assert (
            collect_sorted_rows(archive.read(), "msg_id", "text", "action") == expected
        )
    assert collect_sorted_rows(archive.quarantine.read(), "value") == [("{oops",)]

    archive.merge(deliveries(spark, payload(2, "back again"), first_id=50))
    assert collect_sorted_rows(archive.read(), "msg_id") == [(0,), (1,), (7,)]


def test_daily_loads_resume_from_first_unapplied_load(spark, tmp_path, awkward_dir):
    messages_df = TableReader(spark, awkward_dir).read("messages")
    days = [date(2024, 3, day) for day in range(8, 13)]
    initial_df = messages_df.filter(col("received_at").cast("date") <= days[1])
    assert DailyTagCounts(spark, tmp_path).apply(initial_df) == days[:2]
    with stopped_at_write(4):
        DailyTagCounts(spark, tmp_path).apply(messages_df)

    table = DailyTagCounts(spark, tmp_path)
    assert (
        table.applied_loads(),
        table.apply(messages_df),
        table.apply(messages_df),
    ) == (days[:3], days[3:], [])
    assert_matches_sql(
        table.counts.read(), awkward_dir, get_reference_sql("daily_tag_counts_upsert")
    )
    with pytest.raises(ValueError, match="older"):
        table.apply(messages(spark, {"received_at": at(days=-30)}))


def test_stale_and_duplicate_updates_do_not_overwrite_totals(
    spark, tmp_path, awkward_dir
):
    requests_df = TableReader(spark, awkward_dir).read("dashboard_requests")
    totals = LabelTotals(spark, tmp_path)
    is_old = col("received_at").cast("date") < date(2024, 3, 10)
    for condition in (~is_old, is_old, is_old):
        totals.apply(requests_df.filter(condition))
    assert_matches_sql(
        totals.read(), awkward_dir, get_reference_sql("latest_total_per_label")
    )


def test_compaction_preserves_totals(spark, tmp_path):
    def add_events(*timestamps):
        schema = "received_at timestamp_ntz, topic string, polarity string"
        counts.add(
            create_df(
                spark, schema, [(timestamp, "A", "neutral") for timestamp in timestamps]
            )
        )

    counts = TopicCounts(spark, tmp_path)
    today = date(2024, 3, 11)
    add_events(at(0), at(1), at(5), at(3, days=1))
    totals = collect_sorted_rows(counts.daily_totals())
    with stopped_at_write(1):
        counts.compact(today)
    assert collect_sorted_rows(counts.daily_totals()) == totals
    assert (
        counts.compact(today),
        counts.compact(today),
        collect_sorted_rows(counts.daily_totals()),
    ) == (True, False, totals)

    add_events(at(0))
    counts.compact(today)
    expected = [(at(0), "day", 4), (at(2, days=1), "interval", 1)]
    assert (
        collect_sorted_rows(counts.table.read(), "period_start", "grain", "n_lines")
        == expected
    )
    TopicCounts(spark, tmp_path).table.retire(grace_seconds=0)
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)), "period_start", "grain", "n_lines"
        )
        == expected
    )


def test_topic_backfill_is_idempotent(spark, tmp_path):
    lines_df, line_topics = lines(spark, "#a", "#b #c", "#a#b", "#c", None), LineTopics(
        spark, tmp_path
    )
    concatenated_terms_df = create_df(
        spark, "topics", [(1, "AB", "#A#b"), (2, "C", "#c")]
    )
    line_topics.classify(lines_df, concatenated_terms_df)
    assert collect_sorted_rows(
        line_topics.backfill(lines_df, split_concatenated_terms(concatenated_terms_df))
    ) == [(0, None, "AB"), (1, "C", "AB")]
    assert (
        collect_sorted_rows(
            line_topics.backfill(
                lines_df, split_concatenated_terms(concatenated_terms_df)
            )
        )
        == []
    )
    assert collect_sorted_rows(line_topics.topics.read()) == [
        (0, "AB"),
        (1, "AB"),
        (2, "AB"),
        (3, "C"),
        (4, None),
    ]
    assert collect_sorted_rows(line_topics.term_list.read(), "term") == [
        ("#A",),
        ("#b",),
        ("#c",),
    ]


def test_backfill_overwrites_snapshots_and_report_is_sorted(
    spark, tmp_path, awkward_dir
):
    reader = TableReader(spark, awkward_dir)
    for _ in range(2):
        snapshots = backfill_snapshots(
            reader.read("feed_lines"), reader.tracked_terms(), tmp_path / "snapshots"
        )
    write_report(snapshots, str(tmp_path / "report"))
    report_text = "".join(
        path.read_text("utf-8") for path in sorted((tmp_path / "report").glob("part-*"))
    )
    assert report_text.splitlines() == [
        line
        for *_, line in sorted(fetch(awkward_dir, get_reference_sql("interval_report")))
    ]
