"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tests import golden
from tests.support import write_feed_files
from tieout.catalog import QUERIES
from tieout.cli import main
from tieout.sources.feeds import FUND_FEED

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "command",
    [
        "daily --run-date 2023-03-27 --strict",
        "backfill --run-date 2023-03-27 --first 2023-03-01",
        "publish --run-date 2023-03-27 --dates 2023-03-24",
        "snapshot-books --dates 2023-03-24",
        "break-register --run-date 2023-03-27",
        "registry-history",
        "late-lots --run-date 2023-03-27",
        "holder-sketches",
        "stream book-holdings --run-date 2023-03-27",
        "query live_instruments --run-date 2023-03-27",
        "query read_fund_positions --run-date 2023-03-27 --export",
    ],
)
def test_command_writes_output(golden_dir, tmp_path, command):
    assert (
        main(
            [*command.split(), "--input", golden_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert list(tmp_path.rglob("part-*"))


def test_ingest_prints_control_totals(tmp_path, capsys):
    inbox_dir = write_feed_files(
        tmp_path / "in", FUND_FEED, golden.tables()[FUND_FEED.table]
    )
    assert (
        main(["ingest", "--input", inbox_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert "94.50000000" in capsys.readouterr().out


def test_missing_feed_prints_error_and_exits_nonzero(golden_dir, tmp_path, capsys):
    path_args = ["--input", golden_dir, "--output", str(tmp_path)]
    assert main(["daily", "--run-date", "2023-03-28", *path_args]) == 1
    assert "registry file for 2023-03-27" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())
