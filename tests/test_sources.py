"""Lists, streams of bare payloads, and the shared folder."""

from datetime import datetime, timezone
from decimal import Decimal
from types import SimpleNamespace

import pytest

from hashpulse import session
from hashpulse.operators.topics import TopicRules
from hashpulse.sources.lists import read_list, starter_topics
from hashpulse.sources.streams import ROW_FORMATS, parse_payloads, open_stream
from tests.helpers import at, create_df, lines, collect_sorted_rows


def test_reads_lexicon_in_published_tsv_format(spark, tmp_path):
    (tmp_path / "words.txt").write_text('good\t1.9\t0.94\t[2, 1]\r\n\n:")\t-0.5\n')
    lexicon_df = read_list(spark, "lexicon", str(tmp_path / "words.txt"))
    assert collect_sorted_rows(lexicon_df) == [
        (':")', Decimal("-0.5")),
        ("good", Decimal("1.9")),
    ]


def test_reads_list_from_csv(spark, tmp_path):
    (tmp_path / "terms.csv").write_text('term\n#Cup\n"#a,b"\n')
    assert collect_sorted_rows(
        read_list(spark, "track_terms", str(tmp_path / "terms.csv"))
    ) == [("#Cup",), ("#a,b",)]


def test_starter_topics_match_expected_lines(spark):
    cases = {
        "#news about #nba": "NBA",
        "#TechTalk": "Technology",
        "#spacex": "Technology",
        "#rocketship": "Music",
    }
    matched_df = TopicRules(starter_topics(spark)).matched(
        lines(spark, *cases, "nba without the sign")
    )
    assert dict(collect_sorted_rows(matched_df, "line", "topic")) == cases


@pytest.mark.parametrize("file_format", ROW_FORMATS)
def test_file_stream_round_trips_rows_in_each_format(spark, tmp_path, file_format):
    source_df, received = lines(spark, (9000.5, 'é, "#a"'), None), []
    source_df.write.save(f"{tmp_path}/inbox/day=1", file_format)
    writer = open_stream(
        spark, "feed_lines", f"{tmp_path}/inbox", file_format
    ).writeStream.trigger(availableNow=True)
    batch_writer = writer.foreachBatch(
        lambda batch_df, _: received.extend(collect_sorted_rows(batch_df))
    )
    batch_writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert received == collect_sorted_rows(source_df)


def test_parse_payloads_preserves_kafka_partition_offset_and_timestamp(spark):
    record = (b"#a", 1, 5, datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc))
    records_df = create_df(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [record],
    )
    assert collect_sorted_rows(parse_payloads(records_df, "feed_lines")) == [
        (2**48 + 5, at(hours=2.5), None, None, "#a")
    ]


def test_open_stream_rejects_unsupported_sources(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown source format"):
        open_stream(spark, "feed_lines", str(tmp_path), "pigeon")
    with pytest.raises(ValueError, match="bare payloads"):
        open_stream(spark, "messages", str(tmp_path), "text")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
