"""End-to-end CLI tests, from argument parsing to stored output, using synthetic feed data."""

import json
from io import BytesIO
from urllib.parse import parse_qs

import pytest

from hashpulse.cli import COMMANDS, build_parser, main
from hashpulse.jobs.archive import MergedArchive
from hashpulse.jobs.topic_counts import TopicCounts
from hashpulse.sinks import folders, snapshots
from tests.helpers import assert_matches_sql, fetch, payload, get_reference_sql

LIST_OPTION_TABLES = {
    "--terms": "track_terms",
    "--topics": "topics",
    "--lexicon": "lexicon",
    "--modifiers": "modifiers",
    "--negations": "negations",
}
COMMANDS_BY_INPUT_TABLE = {
    "raw_messages": [
        "relay",
        "trend-flow",
        "sentiment-flow",
        "retracting-totals",
        "load-archive",
        "merge-archive",
    ],
    "messages": ["tag-windows", "early-reposts", "load-tag-counts", "load-reach"],
    "rated_lines": ["train-polarity", "learn-lexicon"],
    "dashboard_requests": ["dashboard-state", "load-label-totals"],
}


def build_command_args(name, data_dir, work_dir):
    """Build the CLI arguments to run a command against the standard tables."""
    table = next(
        (table for table, names in COMMANDS_BY_INPUT_TABLE.items() if name in names),
        "feed_lines",
    )
    values = {
        flag: [f"{data_dir}/{file}.parquet"]
        for flag, file in {**LIST_OPTION_TABLES, "--source": table}.items()
    }
    values |= {
        f"--{name}": [f"{work_dir}/{name}"] for name in ("output", "checkpoint")
    } | {"--once": []}
    (options,) = (command.options for command in COMMANDS if command.name == name)
    return [
        name,
        *(arg for flag in values if flag in options for arg in (flag, *values[flag])),
    ]


@pytest.fixture(scope="module")
def exports(spark, awkward_dir, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("commands")

    def run_command(name):
        export_path = f"{root}/{name}/export"
        args = build_parser().parse_args(
            [
                *build_command_args(name, awkward_dir, root / name),
                "--export",
                export_path,
            ]
        )
        args.run(spark, args)
        assert list((root / name / "output").rglob("*.parquet"))
        return spark.read.parquet(export_path)

    return side_by_side(
        test_a_job_stores_its_output_and_exports_its_result, run_command
    )


@pytest.mark.parametrize(
    "name", [command.name for command in COMMANDS if "--source" in command.options]
)
def test_a_job_stores_its_output_and_exports_its_result(exports, name):
    assert not exports[name].result().isEmpty()


def test_trend_flow_builds_chart_from_jsonl_files(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    args = [
        "--source",
        str(input_dir),
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    for batch_id, text in enumerate(["#NBA\n#nets", "go #Nets"]):
        lines = [
            json.dumps(payload(batch_id, text)),
            json.dumps(payload(9, "#nba", lang="fr")),
            "{oops",
        ]
        (input_dir / f"{batch_id}.jsonl").write_text("\n".join(lines))
        main(["trend-flow", "--format", "text", "--once", *args])

    main(["chart", f"{tmp_path}/out/chart/snapshots"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "sLabel": ["#nets", "#nba"],
        "sData": [2, 1],
    }
    main(["chart", f"{tmp_path}/out/chart/snapshots", "--since-batch", "1"])
    assert json.loads(capsys.readouterr().out) == {"sLabel": [], "sData": []}


def test_running_job_republishes_to_dashboard_while_feed_is_idle(
    spark, tmp_path, monkeypatch
):
    request_bodies = []

    def fake_urlopen(request, timeout):
        request_bodies.append(parse_qs(request.data.decode()))
        if len(request_bodies) == 2:
            spark.streams.active[0].stop()
        return BytesIO()

    monkeypatch.setattr(snapshots, "urlopen", fake_urlopen)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines.txt").write_text("#nba #NBA\n")
    args = [
        "--source",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    spark.streams.resetTerminated()
    main(
        [
            "trends",
            "--format",
            "text",
            "--dashboard",
            "http://board.invalid/updateData",
            *args,
        ]
    )
    assert request_bodies == [{"label": ["['#nba']"], "data": ["[2]"]}] * 2


def test_restarted_job_publishes_without_new_input(
    spark, tmp_path, awkward_dir, capsys
):
    reports = []
    for _ in range(2):
        main(build_command_args("sentiment", awkward_dir, tmp_path))
        reports.append(capsys.readouterr().out.splitlines()[1:])
    assert reports[0] and reports[1] == reports[0]


@pytest.mark.parametrize("name", ["load-archive", "merge-archive", "load-payloads"])
def test_archiving_raw_payloads_is_idempotent(spark, tmp_path, name):
    (tmp_path / "feed.jsonl").write_text(json.dumps(payload(1, "hello")) + "\n{oops\n")
    source_args = (
        ["--load", "2024-03-10"]
        if name == "load-payloads"
        else ["--format", "text", "--source"]
    )
    for export_name in ("first", "again"):
        output_args = [
            "--output",
            f"{tmp_path}/out",
            "--export",
            f"{tmp_path}/{export_name}",
        ]
        main([name, *source_args, f"{tmp_path}/feed.jsonl", *output_args])
    assert [row.text for row in spark.read.parquet(f"{tmp_path}/again").collect()] == [
        "hello"
    ]


def test_replaced_lists_partitions_superseded_in_earlier_run(
    spark, tmp_path, awkward_dir, capsys, monkeypatch
):
    for _ in range(2):
        main(build_command_args("load-archive", awkward_dir, tmp_path))
    monkeypatch.setattr(folders, "_made_here", set())
    main(["replaced", f"{tmp_path}/output/messages", "--grace-seconds", "0"])
    first_load_partitions = sorted(
        map(str, tmp_path.glob("output/messages/commit=1-*/of_day=*"))
    )
    assert sorted(capsys.readouterr().out.split()) == first_load_partitions != []


def test_query_writes_result_to_output_directory(spark, tmp_path, awkward_dir):
    main(
        [
            "query",
            "top_tracked_tags",
            "--tables",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        awkward_dir,
        get_reference_sql("top_tracked_tags"),
    )


def test_merge_archive_merges_into_seeded_archive(spark, tmp_path, awkward_dir):
    main(
        [
            *build_command_args("merge-archive", awkward_dir, tmp_path),
            "--start-from",
            f"{awkward_dir}/messages.parquet",
        ]
    )
    merged_df = MergedArchive(spark, f"{tmp_path}/output").read()
    assert_matches_sql(merged_df, awkward_dir, get_reference_sql("feed_archive_merge"))


def test_compacts_streaming_job_history(spark, tmp_path, awkward_dir):
    main(build_command_args("topic-history", awkward_dir, tmp_path))
    main(["compact", "--output", f"{tmp_path}/output", "--before", "2024-03-11"])
    compacted_df = TopicCounts(spark, f"{tmp_path}/output/counts").table.read()
    assert_matches_sql(
        compacted_df, awkward_dir, get_reference_sql("topic_counts_compaction")
    )


def test_reclassifies_stored_lines_after_topic_list_repair(
    spark, tmp_path, awkward_dir, capsys
):
    main(build_command_args("classify", awkward_dir, tmp_path))
    main([*build_command_args("classify", awkward_dir, tmp_path), "--split-glued"])
    reclassified_count = len(
        fetch(awkward_dir, get_reference_sql("topic_reclassification"))
    )
    assert capsys.readouterr().out == f"lines with a new topic: {reclassified_count}\n"


def test_trigger_interval_defaults_to_two_seconds(tmp_path):
    assert (
        build_parser()
        .parse_args(build_command_args("trends", tmp_path, tmp_path))
        .interval
        == "2 seconds"
    )
