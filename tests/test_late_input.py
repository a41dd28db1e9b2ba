"""Test rerunning incremental jobs after a file arrives late for an already processed date."""

from datetime import date
from pathlib import Path

import pytest

from tests import golden
from tests.support import (
    row_multiset,
    make_feed_file_rows,
    make_feed_line,
    run_spec_query,
    write_tables,
)
from tieout.ledgers import Ledgers
from tieout.plans.breaks.register import update_break_register
from tieout.plans.comparisons import late_postings
from tieout.plans.funds.registry import update_registry_history
from tieout.plans.reports.backfill import restate, run_backfill
from tieout.plans.reports.daily import report_digest
from tieout.rules import DEFAULT_RULES
from tieout.sources.feeds import FEEDS, HOLDER_FEED, OMNIBUS_FEED, REGISTRY_FEED
from tieout.sources.tables import TableFolder

DAYS = [date(2023, 3, day) for day in (22, 23, 24)]


def make_late_files(day):
    """Build synthetic feed files for a second participant."""
    fields_by_feed = {
        OMNIBUS_FEED.name: ("60009003", "CDB", "AAA", "", "", "5"),
        HOLDER_FEED.name: ("999", "NEW", "CDB", "AAA", "5"),
        REGISTRY_FEED.name: ("60009001", "New fund", "888", "NEW"),
    }
    return {
        feed.table: make_feed_file_rows(
            feed, day, [make_feed_line(feed, *fields_by_feed[feed.name])], "60009"
        )
        for feed in FEEDS
        if feed.name in fields_by_feed
    }


def files(directory):
    return set(Path(directory).rglob("*"))


def register(source, path):
    return update_break_register(Ledgers(source, DEFAULT_RULES), path)


def history(source, path):
    return update_registry_history(Ledgers(source, DEFAULT_RULES), path)


def reconciliation(source, path):
    store = late_postings.get_reconciliation_store(source.spark, path)
    late_postings.store_on_time_state(source, DEFAULT_RULES, store)
    late_postings.apply_late_postings(source, DEFAULT_RULES, store)
    return store.read().drop("on_time_qty")


@pytest.fixture
def parsed_dates(monkeypatch):
    """Record the dates passed to `TableFolder.parsed`."""
    recorded_dates = set()
    original_parsed = TableFolder.parsed

    def parsed_spy(source, feed, dates):
        recorded_dates.update(dates)
        return original_parsed(source, feed, dates)

    monkeypatch.setattr(TableFolder, "parsed", parsed_spy)
    return recorded_dates


@pytest.mark.parametrize(
    "job, name",
    [
        (register, "break_register_upsert"),
        (history, "fund_registry_history"),
        (reconciliation, "reconcile_instruments"),
    ],
)
def test_rerun_after_late_file_matches_full_recompute(
    spark, tmp_path, parsed_dates, job, name
):
    tables = golden.tables(DAYS)
    tables["position_history"] += [(DAYS[1], 1, 101, "2", None, "2023-04-30")]
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    source = TableFolder(spark, data_dir)
    initial_rows = row_multiset(job(source, output_dir))
    for part, day in [(1, DAYS[1]), (2, DAYS[0])]:
        write_tables(data_dir, part, **make_late_files(day))
        parsed_dates.clear()
        assert (
            row_multiset(job(source, output_dir))
            == row_multiset(run_spec_query(data_dir, name))
            != initial_rows
        )
        assert min(parsed_dates) == day

    files_before_rerun = files(output_dir)
    parsed_dates.clear()
    job(source, output_dir)
    assert files(output_dir) == files_before_rerun and not parsed_dates


def test_restate_returns_changes_and_rewrites_only_affected_dates(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **golden.tables(DAYS))
    output_dir = str(tmp_path / "out")
    source = TableFolder(spark, data_dir)
    run_backfill(source, output_dir, DEFAULT_RULES)
    unaffected_files = {
        path for path in files(output_dir) if str(DAYS[1]) not in str(path)
    }
    write_tables(data_dir, 1, **make_late_files(DAYS[1]))
    assert row_multiset(restate(source, output_dir, DEFAULT_RULES)) == row_multiset(
        [
            ("own_account_report", DAYS[1], "AAA", None, None, "60009003", 5, 0, 1),
            ("managed_breaks", DAYS[1], "AAA", None, None, None, 5, 0, 1),
        ]
    )
    assert row_multiset(report_digest(spark, output_dir)) == row_multiset(
        run_spec_query(data_dir, "report_digest")
    )
    files_before_rerun = files(output_dir)
    assert restate(source, output_dir, DEFAULT_RULES).isEmpty()
    assert unaffected_files <= files_before_rerun == files(output_dir)
