"""End-to-end tests for the command-line interface."""

import json
import shlex

import pandas as pd
import pytest

from tests.builders import append_parquet_file, make_sighting
from threadmill import commands
from threadmill.cli import main
from threadmill.plans.catalog import get_public_functions
from threadmill.schemas import SIGHTINGS_SCHEMA

POLL_ARGS = "--sightings ~/polls --feeds ~/feeds.csv"
LOAD_ARGS = (
    "--topic ~/topic --table ~/table --quarantine ~/rejects --progress ~/progress"
)


@pytest.fixture
def threadmill(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and parses the JSON output."""
    (tmp_path / "feeds.csv").write_text("subreddit,fetch_limit\na,1000\na,1\n")
    sightings = [
        make_sighting("p", permalink="/p"),
        make_sighting("untitled", title=None),
    ]
    append_parquet_file(tmp_path / "polls", SIGHTINGS_SCHEMA, sightings)

    def run_cli(command_line: str) -> dict:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)])
        return json.loads(capsys.readouterr().out)

    return run_cli


def read_output_column(cli_output: dict, column_name: str) -> list:
    return sorted(pd.read_parquet(cli_output["location"])[column_name])


@pytest.mark.parametrize("command", get_public_functions(commands))
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.replace("_", "-"), "--help"])
    assert "usage: threadmill" in capsys.readouterr().out


def test_scheduled_run_and_maintenance_commands(threadmill):
    counts = threadmill(
        f"run {POLL_ARGS} --marks ~/marks {LOAD_ARGS} --forum-url https://f.example"
    )
    assert counts == dict(
        published=2, inserted=1, repeated=0, already_stored=0, rejected=1
    )
    assert read_output_column(threadmill("compact-table --table ~/table"), "url") == [
        "https://f.example/p"
    ]
    assert read_output_column(
        threadmill("export --table ~/table --target ~/export"), "id"
    ) == ["p"]
    assert threadmill("compact-topic --topic ~/topic --target ~/compact") == {"kept": 1}
    assert threadmill("republish --table ~/table --topic ~/seeded") == {"published": 1}
    assert threadmill("unblock-marks --marks ~/marks --target ~/sound") == {"kept": 1}

    maintenance_args = "--table ~/table --sightings ~/polls"
    assert (
        threadmill(f"recover {maintenance_args} --quarantine ~/rejects")["rejected"]
        == 1
    )
    assert (
        threadmill(f"merge-sightings {maintenance_args} --quarantine ~/untitled")[
            "rejected"
        ]
        == 1
    )
    assert threadmill(f"repair-times {maintenance_args} --topic ~/topic")["none"] == 0
    assert threadmill(f"erase-authors {maintenance_args}")["erased"] == 0

    report_command = f"report --kind reconcile_source_topic_table {maintenance_args} --topic ~/topic --output ~/out"
    assert read_output_column(threadmill(report_command), "status") == [
        "loaded",
        "unpublished",
    ]
    threadmill("summarise-ids --table ~/table --screen ~/screen")
    screen_output = threadmill(
        "screen-ids --topic ~/topic --screen ~/screen --output ~/out"
    )
    assert read_output_column(screen_output, "maybe_stored") == [True]


def test_pipeline_stages_run_individually(threadmill, tmp_path):
    (tmp_path / "mark.json").write_text('{"last_processed": 100}')
    threadmill("create-table --table ~/table")
    threadmill("import-mark --mark-file ~/mark.json --community a --marks ~/marks")
    extract_args = "--marks ~/marks --ranking hot --lookback 5"
    preview_output = threadmill(
        f"preview {POLL_ARGS} {extract_args} --table ~/table --output ~/out"
    )
    assert read_output_column(preview_output, "id") == ["p"]
    assert threadmill(f"extract {POLL_ARGS} {extract_args} --topic ~/topic") == {
        "published": 2
    }
    assert threadmill(f"load {LOAD_ARGS}")["inserted"] == 1


def test_streaming_commands(threadmill):
    threadmill("create-table --table ~/table")
    stream_args = "--topic ~/topic --output ~/out"
    follow_output = threadmill(
        f"follow-polls {POLL_ARGS} {stream_args} --marks ~/marks --state ~/extract"
    )
    assert read_output_column(follow_output, "id") == ["p", "untitled"]
    assert read_output_column(
        threadmill(f"watch --view health {stream_args} --state ~/health"), "rejected"
    ) == [1]
    delivery_output = threadmill(
        f"check-delivery --sightings ~/polls {stream_args} --state ~/delivery"
    )
    assert read_output_column(delivery_output, "messages") == [0, 1]
    assert (
        read_output_column(
            threadmill(f"alert-reposts {stream_args} --table ~/table --state ~/alerts"),
            "id",
        )
        == []
    )


def test_imports_from_text_files(threadmill, tmp_path):
    (tmp_path / "staged.jsonl").write_text(
        '{"stage_id": 1, "id": "s", "text": "Staged"}'
    )
    (tmp_path / "dump.jsonl").write_text('{"id": "d", "title": "Dumped"}')
    threadmill("create-table --table ~/table")
    import_command = (
        "import-staged --staged ~/staged.jsonl --table ~/table --quarantine ~/rows"
    )
    assert threadmill(import_command)["inserted"] == 1
    dump_args = "--dumps ~/dump.jsonl --quarantine ~/lines"
    assert read_output_column(
        threadmill(f"scan-dumps {dump_args} --output ~/out"), "title"
    ) == ["Dumped"]
    assert threadmill(f"backfill {dump_args} --table ~/table")["inserted"] == 1


def test_report_error_names_missing_location(threadmill):
    with pytest.raises(ValueError, match="location of the posts"):
        threadmill("report --kind author_leaderboard")


def test_named_query_prints_results(spark, data_root, capsys):
    main(
        [
            "query",
            "--name",
            "author_leaderboard",
            "--data-dir",
            str(data_root / "sf0.001"),
        ]
    )
    assert "author_rank" in capsys.readouterr().out
