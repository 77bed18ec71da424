"""Tests for streaming job output across micro-batches."""

import time

import pytest

from hashpulse.sources.batch_logs import batch_path
from hashpulse.sources.replay import StreamReplayer
from hashpulse.sources.streams import open_stream
from hashpulse.streaming.charts import TagTrends, TopicSentiment
from hashpulse.streaming.corrections import (
    EarlyReposts,
    DeduplicatedTagTotals,
    RetractingTagTotals,
)
from hashpulse.streaming.dashboards import DashboardState
from hashpulse.streaming.flows import trend_flow
from hashpulse.streaming.moods import MoodShifts
from hashpulse.streaming.open_tags import DecayedTrends
from hashpulse.streaming.publisher import SentimentPublisher
from hashpulse.streaming.relay import FeedRelay
from hashpulse.streaming.windows import SlidingTopTags, TagEpisodes, TagWindows
from tests.helpers import (
    at,
    deliveries,
    create_df,
    lines,
    messages,
    payload,
    collect_sorted_rows,
    term_list,
    topic_rules,
    vocabulary,
)

HOUR = 3600


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a source directory and runs a job on all available input."""

    def append_and_process(job, table, df, checkpoint="checkpoint"):
        df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / f"inbox-{checkpoint}")
        )
        job.catch_up(
            open_stream(spark, table, str(tmp_path / f"inbox-{checkpoint}")),
            str(tmp_path / checkpoint),
        )

    return append_and_process


@pytest.mark.parametrize(
    "options", [{}, {"inline_limit": 0}], ids=["short list", "long list"]
)
def test_trend_totals_never_expire_but_reset_on_new_checkpoint(
    spark, tmp_path, feed, capsys, options
):
    job = TagTrends(
        spark,
        tmp_path / "output",
        term_list(spark, "#cup", "#goal", "#cupfinal", **options),
    )
    for texts in (
        ["x #cup y", "#CUP, #goal"],
        ["nothing here"],
        ["#goal #goal #cupfinal"],
    ):
        feed(job, "feed_lines", lines(spark, *texts))
    feed(job, "feed_lines", lines(spark, "#cup"), checkpoint="new")

    assert collect_sorted_rows(
        job.snapshots.history(), "batch_id", "labels", "counts"
    ) == [
        (0, ["#cup", "#goal"], [1, 1]),
        (1, ["#cup", "#goal"], [1, 1]),
        (2, ["#goal", "#cup", "#cupfinal"], [3, 1, 1]),
        (3, ["#cup"], [1]),
    ]
    assert f"{'#goal':40} 3\n" in capsys.readouterr().out


def test_sentiment_retains_absent_keys_and_resets_on_new_checkpoint(
    spark, tmp_path, feed
):
    rules, vocab = topic_rules(spark, (1, "A", "#a"), (2, "B", "#b")), vocabulary(
        spark, {"good": 2}
    )
    for texts, checkpoint in [
        (["good #a", "#b"], "old"),
        (["#b", "good"], "old"),
        (["#a"], "new"),
        (["#a"], "new"),
    ]:
        feed(
            TopicSentiment(spark, tmp_path / "output", rules, vocab),
            "feed_lines",
            lines(spark, *texts),
            checkpoint,
        )
    job = TopicSentiment(spark, tmp_path / "output", rules, vocab)
    assert collect_sorted_rows(job.snapshots.history(), "batch_id", "counts") == [
        (0, [1, 1]),
        (1, [1, 2]),
        (2, [1]),
        (3, [2]),
    ]
    assert (
        collect_sorted_rows(job.result(), "labels"),
        collect_sorted_rows(job.totals.read()),
    ) == ([(["A-neutral"],)], [("A", "neutral", 2)])


def test_job_without_run_tracking_rejects_new_checkpoint(spark, tmp_path, feed):
    job = DecayedTrends(spark, tmp_path / "output")
    feed(job, "feed_lines", lines(spark, "#a"))
    with pytest.raises(FileExistsError, match="new checkpoint"):
        feed(job, "feed_lines", lines(spark, "#a"), checkpoint="new")


def test_publishes_every_interval_per_run_regardless_of_batch_boundaries(
    spark, tmp_path, feed
):
    lookups, published = (
        topic_rules(spark, (1, "A", "#a")),
        vocabulary(spark, {"good": 2}),
    ), []
    batches = [
        ([(0, None), (3, "#a")], "old"),
        ([(3.5, "#a"), (1, "late"), (6, "#a good")], "old"),
    ]
    for batch, checkpoint in [*batches, ([(9, "#a")], "new")]:
        job = SentimentPublisher(
            spark, tmp_path / "output", *lookups, [published.append]
        )
        feed(job, "feed_lines", lines(spark, *batch), checkpoint)
    assert collect_sorted_rows(job.result()) == [
        (at(2), 1, 1, [], []),
        (at(4), 1, 3, ["A-neutral"], [2]),
        (at(6), 1, 0, ["A-neutral"], [2]),
        (at(8), 1, 1, ["A-neutral", "A-positive"], [2, 1]),
        (at(10), 2, 1, ["A-neutral"], [1]),
    ]
    assert (
        [row.counts for row in published],
        collect_sorted_rows(job.latest(), "run"),
    ) == ([[1], [2, 1], [1]], [(2,)])


def test_job_consumes_relay_across_restarts_and_directory_boundaries(spark, tmp_path):
    terms, relay_dir = term_list(spark, "#a"), tmp_path / "relay é" / "lines" / "trends"
    batch_log = FeedRelay(spark, tmp_path / "relay é", {"trends": terms}).lines[
        "trends"
    ]
    job = TagTrends(spark, tmp_path / "output", terms)
    totals = []
    for batch_ids in ([], [0, 99], [], [100, 230]):
        for batch_id in batch_ids:
            for empty_batch_id in range(batch_log.next_batch(), batch_id):
                (relay_dir / batch_path(empty_batch_id)).mkdir(parents=True)
            batch_log.append(
                lines(spark, "#a").withColumnRenamed("line_id", "delivery_id"), batch_id
            )
        job.catch_up(
            open_stream(spark, "feed_lines", str(relay_dir), "relay"),
            str(tmp_path / "checkpoint"),
        )
        totals += collect_sorted_rows(job.result(), "counts")
    assert totals == [([],), ([2],), ([2],), ([4],)]


def test_deduplication_keeps_earliest_delivery_when_read_out_of_order(
    spark, tmp_path, feed
):
    job = DeduplicatedTagTotals(
        spark, tmp_path / "output", term_list(spark, "#a", "#b", "#c")
    )
    for line in [(9, "#a"), (5, "#b #b"), (7, "#a"), (1, "#c")]:
        feed(job, "feed_lines", lines(spark, line))
    assert collect_sorted_rows(job.result()) == [
        ("#a", 0, 2),
        ("#b", 0, 2),
        ("#c", 1, 0),
    ]


def test_skewed_repost_join_is_split_across_tasks(spark, tmp_path, feed):
    job = EarlyReposts(spark, tmp_path / "output", shards=16)
    reposts = [
        {"msg_id": n, "repost_of": 0, "author_id": n % 7, "created_at": at(n)}
        for n in range(1, 301)
    ]
    feed(job, "messages", messages(spark, *reposts))
    feed(job, "messages", messages(spark, "the original, read last"))
    assert collect_sorted_rows(job.result()) == [(0, 300, 7, 1)]
    assert len(list((tmp_path / "output" / "matches").glob("commit=2-*/*.parquet"))) > 1


def get_state_operator_metrics(spark, work_dir, messages_df, **options):
    """Run ``EarlyReposts`` on one micro-batch and return the progress metrics of each stateful operator."""
    messages_df.write.parquet(str(work_dir / "inbox"))
    stream_df = open_stream(spark, "messages", str(work_dir / "inbox"))
    queries = EarlyReposts(spark, work_dir / "output", **options).start(
        stream_df, str(work_dir / "checkpoint"), None
    )
    for query in queries:
        query.awaitTermination()
    return [
        operator
        for query in queries
        for operator in query.recentProgress[0].stateOperators
    ]


def test_original_is_replicated_only_to_shards_with_its_reposts(spark, tmp_path):
    duplicated_messages = [
        {"msg_id": n, "received_at": at(seconds)}
        for n in range(200)
        for seconds in (0, 1)
    ]
    messages_df = messages(spark, *duplicated_messages, {"msg_id": 200, "repost_of": 0})
    joins = [
        op
        for op in get_state_operator_metrics(spark, tmp_path, messages_df, shards=16)
        if "Join" in op.operatorName
    ]
    assert 200 < sum(join.numRowsUpdated for join in joins) < 210


def test_new_message_needs_one_state_store_lookup_per_operator(spark, tmp_path):
    operators = get_state_operator_metrics(
        spark, tmp_path, messages(spark, *["never reposted"] * 200)
    )
    for name in ("dedupe", "stateStoreSave"):
        assert (
            sum(
                op.customMetrics["rocksdbGetCount"]
                for op in operators
                if op.operatorName == name
            )
            == 200
        )


def test_handles_edge_case_and_duplicate_reposts_before_and_after_original(
    spark, tmp_path, feed
):
    def make_row(msg_id, repost_of, created, author_id=None, received=0):
        timestamps = {
            "created_at": None if created is None else at(created),
            "received_at": at(received),
        }
        return {
            "msg_id": msg_id,
            "repost_of": repost_of,
            "author_id": author_id,
            **timestamps,
        }

    before = [
        make_row(10, 1, 5, 7),
        make_row(10, 1, 5, 7),
        make_row(11, 99, 5),
        make_row(12, 2, 1, received=9),
        make_row(13, 13, 0),
    ]
    originals = [
        make_row(1, None, 0),
        make_row(1, None, 0),
        make_row(2, None, 0, received=9),
        make_row(3, None, None),
        make_row(None, None, 0),
    ]
    after = [make_row(n, 1, HOUR) for n in range(20, 40)] + [
        make_row(10, 1, 5, 7, received=3),
        make_row(None, 1, 9, 8),
    ]
    ignored = [
        make_row(14, 1, HOUR + 1),
        make_row(15, 1, -1),
        make_row(16, 1, None),
        make_row(17, 10, 6),
        make_row(18, 3, 0),
    ]
    received_earlier = [
        make_row(2, None, -30, received=1),
        make_row(12, 1, 2, 7, received=1),
        make_row(19, 2, 10),
    ]
    job = EarlyReposts(spark, tmp_path / "output")
    results = []
    for batch in (before, [], originals, after + ignored, received_earlier):
        feed(job, "messages", messages(spark, *batch))
        results.append(collect_sorted_rows(job.result()))
    assert results == [
        [],
        [],
        [(1, 1, 1, 5), (2, 1, 0, 1)],
        [(1, 22, 2, 5), (2, 1, 0, 1)],
        [(1, 23, 2, 2), (2, 1, 0, 40)],
    ]


def test_out_of_order_events_extend_session_or_go_to_late_table(spark, tmp_path, feed):
    job = TagEpisodes(spark, tmp_path / "output", gap_seconds=100, grace_seconds=150)
    for event_times in ([0, 200], [100, 49], [1000], [210, 850]):
        feed(
            job,
            "feed_lines",
            lines(spark, *((seconds, "#a") for seconds in event_times)),
        )
    assert collect_sorted_rows(job.finished.read()) == [("#a", at(0), at(200), 3)]
    assert collect_sorted_rows(job.result(), "started_at", "uses") == [
        (at(0), 3),
        (at(850), 1),
        (at(1000), 1),
    ]
    assert collect_sorted_rows(job.late_uses.read(), "received_at") == [
        (at(49),),
        (at(210),),
    ]


def test_late_lines_count_within_grace_period_then_go_to_late_table(
    spark, tmp_path, feed
):
    rules, vocab = topic_rules(spark, (1, "A", "#a")), vocabulary(spark, {"good": 2})
    job, late_line = MoodShifts(
        spark, tmp_path / "output", rules, vocab, grace_seconds=60
    ), (HOUR - 1, "#a good")
    for batch in (
        [(0, "#a"), (HOUR, "#a")],
        [late_line] * 3,
        [(HOUR + 60, "#a")],
        [late_line] * 2,
    ):
        feed(job, "feed_lines", lines(spark, *batch))
    moods = collect_sorted_rows(job.result(), "hour_start", "n_lines", "mood", "shift")
    assert moods == [(at(), 4, 0.75, None), (at(HOUR), 2, 0, -0.75)]
    assert collect_sorted_rows(job.late_lines.read(), "line") == [("#a good",)] * 2


def test_small_batch_writes_only_affected_rows(spark, tmp_path, feed):
    def count_rows_written_for_late_line(job, table):
        feed(
            job,
            "feed_lines",
            lines(spark, *((n * 900, f"#t{n}") for n in range(100))),
            table,
        )
        feed(job, "feed_lines", lines(spark, (9000, "#old")), table)
        return spark.read.parquet(f"{job.output}/{table}/commit=2-*").count()

    assert (
        count_rows_written_for_late_line(
            DecayedTrends(spark, tmp_path / "decayed"), "scores"
        )
        == 1
    )
    assert (
        count_rows_written_for_late_line(
            SlidingTopTags(spark, tmp_path / "sliding"), "charts"
        )
        == 4
    )


def test_running_flow_updates_chart_with_new_deliveries(spark, tmp_path):
    published, input_dir = [], tmp_path / "inbox"
    input_dir.mkdir()
    flow = trend_flow(
        spark, tmp_path / "output", term_list(spark, "#a"), listeners=[published.append]
    )
    queries = flow.start(
        open_stream(spark, "raw_messages", str(input_dir)),
        str(tmp_path / "checkpoint"),
        "0.2 seconds",
    )
    try:
        for expected_total in (2, 4):
            deliveries(spark, payload(1, "#a\n#A"), "busy").coalesce(1).write.mode(
                "append"
            ).parquet(str(input_dir))
            deadline = time.monotonic() + 90
            while [expected_total] not in (snapshot.counts for snapshot in published):
                assert time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(flow.result(), "labels", "counts", "rejected") == [
        (["#a"], [4], 2)
    ]


def test_delete_event_applies_before_or_after_its_message(spark, tmp_path, feed):
    job = RetractingTagTotals(spark, tmp_path / "output", term_list(spark, "#a"))
    steps = [
        ([{"delete": {"id": 1}}, payload(2, "#a #a")], ("#a", 1, 0)),
        ([payload(1, "#a"), payload(2, "#a")], ("#a", 1, 1)),
        ([{"delete": {"id": 2}}, {"delete": {"id": 1}}], ("#a", 0, 2)),
    ]
    for payloads, expected in steps:
        feed(job, "raw_messages", deliveries(spark, *payloads))
        assert collect_sorted_rows(job.result()) == [expected]


def test_rejected_updates_are_quarantined_with_status_code(spark, tmp_path, feed):
    forms = [("['#a']", "[1]"), ("['#b']", None), ("['#b'", "[2]")]
    requests = [
        (n, 1, at(n), "POST", "/updateData", *form) for n, form in enumerate(forms)
    ]
    job = DashboardState(spark, tmp_path / "output")
    feed(
        job, "dashboard_requests", create_df(spark, "dashboard_requests", requests * 2)
    )
    assert collect_sorted_rows(job.result()) == [(1, ["#a"], [1], 0)]
    assert collect_sorted_rows(job.rejected(), "request_id", "status", "label") == [
        (1, 400, "['#b']"),
        (2, 500, "['#b'"),
    ]


def test_late_messages_go_to_late_table(spark, tmp_path, feed):
    job = TagWindows(spark, tmp_path / "output")
    feed(
        job,
        "messages",
        messages(
            spark,
            *({"text": "#a", "received_at": at(seconds)} for seconds in (1200, 1200.1)),
        ),
    )
    assert (
        collect_sorted_rows(job.counts.read()),
        collect_sorted_rows(job.late_rows.read(), "msg_id"),
    ) == ([(at(), "#a", 1)], [(1,)])


def test_mood_shift_at_threshold_alerts_once_when_hour_closes(spark, tmp_path, feed):
    job = MoodShifts(
        spark,
        tmp_path / "output",
        topic_rules(spark, (1, "A", "#a")),
        vocabulary(spark, {"good": 2}),
    )

    def make_hour_rows(hour, n_positive, n_neutral):
        return [
            ((hour + 0.5) * HOUR, text)
            for text in ["#a good"] * n_positive + ["#a"] * n_neutral
        ]

    feed(
        job,
        "feed_lines",
        lines(spark, *make_hour_rows(0, 1, 9), *make_hour_rows(1, 7, 0)),
    )
    assert job.alerts.read().collect() == []
    feed(
        job,
        "feed_lines",
        lines(spark, *make_hour_rows(1, 0, 13), *make_hour_rows(2, 4, 0)),
    )
    feed(job, "feed_lines", lines(spark, *make_hour_rows(4, 0, 9)))
    assert collect_sorted_rows(job.alerts.read(), "hour_start", "shift") == [
        (at(HOUR), 0.25)
    ]
    assert collect_sorted_rows(job.hours.read(), "n_lines") == [(4,), (10,), (20,)]


def test_replay_splits_input_into_equal_time_ranges(spark, tmp_path):
    replayer = StreamReplayer(
        lines(spark, (0, "#a"), (4.9, "#a"), (5, "#a"), (10, "#a")),
        str(tmp_path / "replay"),
        2,
    )
    job = TagTrends(spark, tmp_path / "output", term_list(spark, "#a"))
    job.play(replayer, str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(job.snapshots.history(), "batch_id", "counts") == [
        (0, [2]),
        (1, [4]),
    ]
