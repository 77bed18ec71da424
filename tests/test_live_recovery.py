"""Check that streaming jobs match the batch result across micro-batches, despite failures injected after writes.

Input rows are in random order unless the job requires arrival order.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hashpulse.functions.payloads import topic_label
from hashpulse.operators.charts import ranking
from hashpulse.operators.terms import TermList
from hashpulse.sinks.folders import Folder
from hashpulse.sources.streams import open_stream
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.charts import TagTrends, TopicSentiment
from hashpulse.streaming.corrections import (
    EarlyReposts,
    DeduplicatedTagTotals,
    RetractingTagTotals,
)
from hashpulse.streaming.dashboards import DashboardState
from hashpulse.streaming.flows import trend_flow
from hashpulse.streaming.moods import MoodShifts, TopicHistory
from hashpulse.streaming.open_tags import DecayedTrends, MilestoneAlerts, OpenTagTotals
from hashpulse.streaming.relay import FeedRelay
from hashpulse.streaming.windows import SlidingTopTags, TagEpisodes, TagWindows
from tests.helpers import assert_matches_sql, get_reference_sql

NUM_BATCHES = 3
INJECTED_FAILURE_MESSAGE = "made-up failure after a write"


class RecoveryCase(NamedTuple):
    job: Callable
    table: str
    lists: Callable = lambda given: []
    result: Callable = lambda job, checkpoint: job.result()
    in_order: bool = False


def terms(given):
    return [given.tracked_terms()]


def rules_and_words(given):
    return [given.topic_rules(), given.vocabulary()]


RECOVERY_CASES = {
    "feed_relay": RecoveryCase(
        FeedRelay,
        "raw_messages",
        lambda given: [
            {"trends": given.tracked_terms(), "topics": TermList(given.read("topics"))}
        ],
        lambda job, _: job.result().drop("received_at"),
    ),
    "tag_trends_live": RecoveryCase(
        TagTrends, "feed_lines", terms, lambda job, _: ranking(job.result())
    ),
    "topic_sentiment_live": RecoveryCase(
        TopicSentiment,
        "feed_lines",
        rules_and_words,
        lambda job, _: job.totals.read().select(
            "topic", "polarity", topic_label().alias("label"), "total"
        ),
    ),
    "feed_to_trend_chart": RecoveryCase(
        trend_flow,
        "raw_messages",
        terms,
        lambda flow, _: flow.result().select("labels", "counts", "rejected"),
    ),
    "dashboard_state": RecoveryCase(DashboardState, "dashboard_requests"),
    "stream_totals_without_redeliveries": RecoveryCase(
        DeduplicatedTagTotals, "feed_lines", terms
    ),
    "stream_delete_retractions": RecoveryCase(
        RetractingTagTotals, "raw_messages", terms
    ),
    "stream_early_reposts": RecoveryCase(EarlyReposts, "messages"),
    "stream_open_tag_totals": RecoveryCase(OpenTagTotals, "feed_lines"),
    "stream_decayed_trends": RecoveryCase(DecayedTrends, "feed_lines"),
    "stream_tag_windows": RecoveryCase(TagWindows, "messages"),
    "stream_sliding_top_tags": RecoveryCase(SlidingTopTags, "feed_lines"),
    "topic_sentiment_recovery": RecoveryCase(
        TopicHistory, "feed_lines", rules_and_words
    ),
    "stream_mood_shifts": RecoveryCase(
        MoodShifts, "feed_lines", rules_and_words, in_order=True
    ),
    "stream_milestone_alerts": RecoveryCase(
        MilestoneAlerts, "feed_lines", in_order=True
    ),
    "stream_tag_episodes": RecoveryCase(TagEpisodes, "feed_lines", in_order=True),
}


@pytest.fixture(scope="module")
def failing_second_writes():
    original_add, write_counts = Folder.add, Counter()

    def add_and_fail(folder, name, write):
        original_add(folder, name, write)
        write_counts[folder.path] += 1
        if write_counts[folder.path] == 2:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "add", add_and_fail)
        yield


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory, failing_second_writes, side_by_side):
    root = tmp_path_factory.mktemp("recovery")

    def run_case(name):
        case = RECOVERY_CASES[name]
        input_dir = root / name / "inbox"
        checkpoint = str(root / name / "checkpoint")
        input_dir.mkdir(parents=True)
        rows = pq.read_table(f"{awkward_dir}/{case.table}.parquet")
        lookups = case.lists(TableReader(spark, awkward_dir))
        if case.in_order:
            rows = rows.sort_by(
                [("received_at", "ascending"), ("line_id", "ascending")]
            )

        failure_count = 0
        batch_size = len(rows) // NUM_BATCHES + 1
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                rows.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            while True:
                job = case.job(spark, root / name / "output", *lookups)
                try:
                    job.catch_up(
                        open_stream(spark, case.table, str(input_dir)), checkpoint
                    )
                    break
                except StreamingQueryException as exc:
                    assert INJECTED_FAILURE_MESSAGE in str(exc)
                    failure_count += 1
        assert_matches_sql(
            case.result(job, checkpoint), awkward_dir, get_reference_sql(name)
        )
        return failure_count

    return side_by_side(test_failures_and_batch_borders_change_nothing, run_case)


@pytest.mark.parametrize("name", RECOVERY_CASES)
def test_failures_and_batch_borders_change_nothing(runs, name):
    assert runs[name].result() >= 1
