"""Tests for the report jobs: daily runs, backfills and sheet publishing."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import golden
from tests.support import (
    row_multiset,
    make_feed_file_rows,
    make_feed_line,
    make_df,
    write_feed_files,
    write_tables,
)
from tieout.errors import MissingFeedError, RejectedLinesError
from tieout.ledgers import Ledgers
from tieout.operators.reports import REPORT_SCHEMAS, order_report
from tieout.plans.reports import backfill, fund_breaks, managed_breaks, missing_in_book
from tieout.plans.reports.daily import run_daily
from tieout.plans.reports.from_files import run_from_files
from tieout.plans.reports.sheets import publish_sheets
from tieout.rules import Rules
from tieout.sinks.reports import read_report, read_sheets
from tieout.sources.feed_folder import FeedFolders, FeedSettings
from tieout.sources.feeds import FEEDS, OMNIBUS_FEED
from tieout.sources.tables import TableFolder

MONDAY_RULES = Rules(run_date=date(2023, 3, 27))
WEDNESDAY, THURSDAY, FRIDAY = (date(2023, 3, day) for day in (22, 23, 24))


def source(spark, folder, **tables):
    return TableFolder(spark, write_tables(folder, **tables))


def make_empty_feeds(day):
    """Build a file with no records for each of the four feeds."""
    return {feed.table: make_feed_file_rows(feed, day, [""]) for feed in FEEDS}


def assert_reports(spark, output_dir, days):
    for name, schema in REPORT_SCHEMAS.items():
        report_df = read_report(spark, str(output_dir), name)
        assert dict(report_df.dtypes) == schema
        assert row_multiset(report_df) == row_multiset(
            golden.expected_report_rows(name, days)
        ), name


def list_part_files(folder):
    return set(Path(folder).rglob("part-*"))


def test_daily_run_matches_golden_reports(spark, tmp_path):
    table_source = source(spark, tmp_path / "in", **golden.tables([THURSDAY, FRIDAY]))
    assert (
        run_daily(table_source, str(tmp_path / "out"), MONDAY_RULES, strict=True)
        == FRIDAY
    )
    assert_reports(spark, tmp_path / "out", [FRIDAY])


def test_daily_run_from_text_files_matches_golden_reports(spark, golden_dir, tmp_path):
    for feed in FEEDS:
        write_feed_files(
            tmp_path / "in", feed, golden.tables([THURSDAY, FRIDAY])[feed.table]
        )
    inbox_source = FeedFolders(TableFolder(spark, golden_dir), str(tmp_path / "in"))
    run_daily(inbox_source, str(tmp_path / "out"), MONDAY_RULES)
    assert_reports(spark, tmp_path / "out", [FRIDAY])


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    table_source = source(spark, tmp_path / "in", **golden.tables([THURSDAY, FRIDAY]))
    output_dir = str(tmp_path / "out [1]")
    for day in (THURSDAY, FRIDAY, FRIDAY):
        run_daily(table_source, output_dir, MONDAY_RULES, day)
    assert_reports(spark, output_dir, [THURSDAY, FRIDAY])
    run_daily(
        source(spark, tmp_path / "quiet", **make_empty_feeds(FRIDAY)),
        output_dir,
        MONDAY_RULES,
    )
    assert_reports(spark, output_dir, [THURSDAY])
    assert {path.parent.name for path in list_part_files(output_dir)} == {
        f"as_of_date={THURSDAY}"
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_missing_feed_fails_before_writing_output(spark, tmp_path, feed):
    tables = golden.tables()
    tables[feed.table] = [(f"{name}.tmp", *rest) for name, *rest in tables[feed.table]]
    with pytest.raises(MissingFeedError, match=f"no {feed.name} file"):
        run_daily(
            source(spark, tmp_path / "in", **tables),
            str(tmp_path / "out"),
            MONDAY_RULES,
        )
    assert not (tmp_path / "out").exists()


def test_missing_file_from_expected_participant_raises(spark, golden_dir, tmp_path):
    expected_participants = {"holder": ["60001", "60003"]}
    with pytest.raises(
        MissingFeedError, match="^no holder file .*: 60003_230324_HOLDERS.TXT$"
    ):
        run_daily(
            TableFolder(spark, golden_dir),
            str(tmp_path),
            MONDAY_RULES,
            expected=expected_participants,
        )
    assert not list(tmp_path.iterdir())


def test_run_from_files_supports_per_feed_directory_and_suffix(spark, tmp_path):
    tables = golden.tables([THURSDAY, FRIDAY])
    output_dir = tmp_path / "out"
    book_source = source(spark, tmp_path / "books", **tables)
    for feed in FEEDS[1:]:
        write_feed_files(tmp_path / "in", feed, tables[feed.table])
    friday_rows = [
        (name.replace("TXT", "DAT"), *rest)
        for name, *rest in golden.tables()[OMNIBUS_FEED.table]
    ]
    custom_dir = write_feed_files(tmp_path / "elsewhere", OMNIBUS_FEED, friday_rows)
    settings = FeedSettings(
        f"{custom_dir}/omnibus", "POSITIONS.DAT", "cp1252", ["60001"]
    )
    inbox_source = FeedFolders(book_source, str(tmp_path / "in"), {"omnibus": settings})
    missing_files = run_from_files(
        inbox_source, str(output_dir), MONDAY_RULES, [THURSDAY, FRIDAY]
    )
    assert missing_files == [(THURSDAY, "omnibus", "60001_230323_POSITIONS.DAT")]
    assert_reports(spark, output_dir / "reports", [FRIDAY])
    sheets_df = read_sheets(spark, str(output_dir / "sheets")).select(
        "sheet", "as_of_date"
    )
    assert row_multiset(sheets_df) == {
        (name, FRIDAY): len(golden.expected_report_rows(name))
        for name in REPORT_SCHEMAS
    }


def test_report_is_sorted_by_date_code_then_remaining_columns(spark):
    expected = [
        (9, "B", THURSDAY),
        (1, "A", FRIDAY),
        (1, "A", FRIDAY),
        (2, "A", FRIDAY),
    ]
    expected += [(None, "A", FRIDAY), (0, "a", FRIDAY), (0, None, FRIDAY)]
    df = make_df(
        spark,
        expected[::-1],
        client_id="int",
        instrument_code="string",
        as_of_date="date",
    )
    assert order_report(df).collect() == expected


def test_rejected_line_is_quarantined_or_raises_in_strict_mode(spark, tmp_path):
    # Deliberately malformed: the custodian never uses thousands separators.
    line = make_feed_line(OMNIBUS_FEED, "60002003", "CDB", "AAA", "", "", "1.234,5")
    tables = golden.tables()
    tables[OMNIBUS_FEED.table] += make_feed_file_rows(
        OMNIBUS_FEED, FRIDAY, [line], "60002"
    )
    table_source = source(spark, tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    with pytest.raises(
        RejectedLinesError, match="line 1 of omnibus file 60002_.*bad_quantity"
    ):
        run_daily(table_source, str(output_dir), MONDAY_RULES, strict=True)
    assert not output_dir.exists()
    run_daily(table_source, str(output_dir), MONDAY_RULES)
    assert_reports(spark, output_dir, [FRIDAY])
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert quarantine_df.select("reason", "line_text").collect() == [
        ("bad_quantity", line)
    ]


def test_shared_tax_id_duplicates_managed_break_but_not_fund_break(spark, tmp_path):
    tables = golden.tables()
    tables["persons"] += [
        (5, "João Reis II", "222.222.222-22"),
        (12, "Alfa II", "10000000000110"),
    ]
    tables["book_clients"] += [(5, None, 1, 1), (12, None, 7, 1)]
    tables["position_history"] += [(FRIDAY, 5, 103, "1", None, str(FRIDAY))]
    input_dir = write_tables(tmp_path, **tables)
    breaks_df = managed_breaks(spark, input_dir).filter("instrument_code = 'CCC'")
    assert row_multiset(breaks_df.select("client_id", "diff")) == row_multiset(
        [(2, -5), (5, -5)]
    )
    assert row_multiset(fund_breaks(spark, input_dir)) == row_multiset(
        golden.expected_report_rows("fund_breaks")
    )


def test_rules_control_instrument_scope(spark, golden_dir):
    rules = replace(MONDAY_RULES, excluded_book_types=(), fund_share_type="LCI")
    missing_df = missing_in_book(spark, golden_dir, rules)
    assert [row.instrument_code for row in missing_df.collect()] == ["FFF"]


def test_backfill_resumes_without_reprocessing_finished_dates(
    spark, tmp_path, monkeypatch
):
    tables = golden.tables([WEDNESDAY, THURSDAY, FRIDAY])
    tables["registry_lines"] = golden.tables([WEDNESDAY, FRIDAY])["registry_lines"]
    table_source = source(spark, tmp_path / "in", **tables)
    backfill_dir = str(tmp_path / "out")
    original_write_dates = backfill.write_dates

    def fail_after_writing_friday(ledgers, output_dir):
        original_write_dates(ledgers, output_dir)
        if FRIDAY in ledgers.dates:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "write_dates", fail_after_writing_friday)
        backfill.run_backfill(
            table_source, backfill_dir, MONDAY_RULES, dates_per_pass=1
        )
    progress = backfill.backfill_progress(spark, backfill_dir)
    assert dict(progress.read().collect()) == {
        WEDNESDAY: "finished",
        THURSDAY: "skipped",
    }
    finished_files = {
        path for path in list_part_files(backfill_dir) if str(WEDNESDAY) in str(path)
    }

    late_registry_rows = golden.tables([THURSDAY])["registry_lines"]
    write_tables(tmp_path / "in", part=1, registry_lines=late_registry_rows)
    assert (
        backfill.run_backfill(table_source, backfill_dir, MONDAY_RULES, last=WEDNESDAY)
        == []
    )
    assert backfill.run_backfill(table_source, backfill_dir, MONDAY_RULES) == [
        THURSDAY,
        FRIDAY,
    ]
    assert finished_files < list_part_files(backfill_dir)
    assert_reports(spark, backfill_dir, [WEDNESDAY, THURSDAY, FRIDAY])
    assert backfill.summarize_backfill(spark, backfill_dir).count() == 15


def read_sheet_text(folder):
    return b"".join(
        path.read_bytes() for path in sorted(list_part_files(folder))
    ).decode()


def test_sheets_include_header_and_are_overwritten_by_date(spark, tmp_path):
    output_dir = tmp_path / "out"
    table_source = source(spark, tmp_path / "in", **golden.tables([THURSDAY, FRIDAY]))
    publish_sheets(Ledgers(table_source, MONDAY_RULES), str(output_dir))
    sheet_text = read_sheet_text(
        output_dir / "sheet=missing_at_custodian/date_stamp=20230324"
    )
    assert sheet_text.splitlines()[:2] == [
        "instrument_code;short_name;in_managed_breaks;in_fund_breaks;book_qty;security_id;"
        "issue_date;maturity_date;unit_price;notional",
        "CCC;CDB Solo;Sim;Não;4.00000000;103;2022-06-01;2025-06-02;250.50000000;1002.000000",
    ]
    empty_source = source(spark, tmp_path / "quiet", **make_empty_feeds(FRIDAY))
    publish_sheets(Ledgers(empty_source, MONDAY_RULES), str(output_dir))
    assert {path.parent.name for path in list_part_files(output_dir)} == {
        "date_stamp=20230323"
    }


def test_sheet_part_files_preserve_row_order(
    spark, messy_dir, tmp_path, many_partitions
):
    ledgers = Ledgers(TableFolder(spark, messy_dir), MONDAY_RULES, [FRIDAY])
    rows = (
        publish_sheets(ledgers, str(tmp_path))
        .filter("sheet = 'managed_breaks'")
        .collect()
    )
    sheet_dir = tmp_path / "sheet=managed_breaks/date_stamp=20230324"
    assert len(list_part_files(sheet_dir)) > 1
    assert read_sheet_text(sheet_dir).partition("\n")[2] == "".join(
        f"{row.line}\n" for row in sorted(rows)
    )
