"""Test streaming jobs against their batch specs with incremental, out-of-order and bad input."""

import zlib
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import golden, messy
from tests.support import (
    row_multiset,
    make_feed_file_rows,
    make_feed_line,
    run_spec_query,
    write_tables,
)
from tieout.plans.books.storage import load_books
from tieout.sources.feeds import FEEDS, HOLDER_FEED, OMNIBUS_FEED
from tieout.sources.tables import TableFolder
from tieout.streaming.custody import FeedReadiness, LatestCustody, OwnAccountAlerts
from tieout.streaming.positions import BookHoldings, InstrumentDifferences
from tieout.streaming.requests import RequestForwarder, RequestRetries, RequestTraffic

UPSERT_JOBS = {
    "stream_reconcile_instruments": InstrumentDifferences,
    "stream_book_holdings": BookHoldings,
    "stream_latest_custody": LatestCustody,
    "stream_feed_readiness": FeedReadiness,
    "stream_own_account_alerts": OwnAccountAlerts,
    "stream_request_traffic": RequestTraffic,
    "stream_request_retries": RequestRetries,
}
STREAMED_TABLES = ["position_history", "fund_requests", *(feed.table for feed in FEEDS)]


def write_input_batch(folder, part):
    """Write one of three hash buckets of the messy tables, without splitting holder files."""

    def get_bucket(table, row):
        hash_key = row[0] if table == HOLDER_FEED.table else row
        return (
            zlib.crc32(repr(hash_key).encode()) % 3 if table in STREAMED_TABLES else 0
        )

    tables = {
        table: [row for row in rows if get_bucket(table, row) == part]
        for table, rows in messy.tables(seed=1).items()
    }
    return write_tables(folder, part, **tables)


def make_job(spark, job_class, tmp_path):
    return job_class(
        TableFolder(spark, str(tmp_path / "in"), files_per_batch=1),
        str(tmp_path / "out"),
    )


def test_requests_are_forwarded_exactly_once_across_restarts(spark, tmp_path):
    for part in (0, 1, 2, 2):
        folder = write_input_batch(tmp_path / "in", part)
        outbox_df = make_job(spark, RequestForwarder, tmp_path).catch_up()
        assert row_multiset(outbox_df) == row_multiset(
            run_spec_query(folder, "forward_requests")
        )


def test_date_partitioned_history_can_be_streamed(spark, messy_dir, tmp_path):
    load_books(TableFolder(spark, messy_dir), str(tmp_path))
    holdings_df = BookHoldings.replay(spark, str(tmp_path))
    assert row_multiset(holdings_df) == row_multiset(
        run_spec_query(messy_dir, "stream_book_holdings")
    )


def test_difference_resolved_by_late_input_is_deleted(spark, tmp_path):
    job = make_job(spark, InstrumentDifferences, tmp_path)
    write_tables(tmp_path / "in", **golden.tables())
    initial_codes = {row.instrument_code for row in job.catch_up().collect()}
    write_tables(
        tmp_path / "in",
        1,
        position_history=[(golden.AS_OF_DATE, 1, 101, 2, None, "2023-04-01")],
    )
    assert initial_codes - {
        row.instrument_code for row in job.catch_up().collect()
    } == {"AAA"}


def test_late_files_merge_and_split_alerts(spark, tmp_path):
    job = make_job(spark, OwnAccountAlerts, tmp_path)

    def run_batch(part, days, quantity):
        line = make_feed_line(OMNIBUS_FEED, "60001003", "CDB", "A", "", "", quantity)
        rows = [
            row
            for day in days
            for row in make_feed_file_rows(OMNIBUS_FEED, date(2023, 3, day), [line])
        ]
        write_tables(tmp_path / "in", part, omnibus_lines=rows)
        alerts = (
            job.catch_up().select("start_date", "alert_date", "last_date").collect()
        )
        return sorted(tuple(day.day for day in alert) for alert in alerts)

    assert run_batch(0, [13, 14, 15, 17, 20, 21], "1") == [(13, 15, 15), (17, 21, 21)]
    assert run_batch(1, [16], "1") == [(13, 15, 21)]
    assert run_batch(2, [15], "-1") == [(16, 20, 21)]


def test_long_alert_update_skips_distant_date_partitions(spark, tmp_path):
    job = make_job(spark, OwnAccountAlerts, tmp_path)

    def run_and_check_batch(part, quantity_by_day):
        rows = []
        for day, quantity in quantity_by_day.items():
            line = make_feed_line(
                OMNIBUS_FEED, "60001003", "CDB", "A", "", "", str(quantity)
            )
            rows += make_feed_file_rows(OMNIBUS_FEED, date(2023, 3, day), [line])
        folder = write_tables(tmp_path / "in", part, omnibus_lines=rows)
        alerts = row_multiset(job.catch_up())
        assert alerts and alerts == row_multiset(
            run_spec_query(folder, "stream_own_account_alerts")
        )

    run_and_check_batch(0, {day: day for day in range(1, 24) if day != 14})
    (first_day_file,) = (tmp_path / "out").rglob("as_of_date=2023-03-01/part-*")
    # Corrupt the file so that any later batch that reads it fails.
    first_day_file.write_bytes(b"x" * first_day_file.stat().st_size)
    run_and_check_batch(1, {14: 14})
    run_and_check_batch(2, {24: 24})


def test_late_request_merges_two_bursts(spark, tmp_path):
    job = make_job(spark, RequestRetries, tmp_path)
    noon = datetime(2023, 3, 24, 12)

    def run_batch(part, offsets_seconds):
        rows = [
            (offset, noon + timedelta(seconds=offset), "{}")
            for offset in offsets_seconds
        ]
        write_tables(tmp_path / "in", part, fund_requests=rows)
        return sorted(job.catch_up().select("first_request_id", "requests").collect())

    assert run_batch(0, [0, 300, 900, 1200, 1501]) == [(0, 2), (900, 2)]
    assert run_batch(1, [600]) == [(0, 5)]


def test_bursts_span_midnight_without_reading_previous_partition(spark, tmp_path):
    job = make_job(spark, RequestRetries, tmp_path)
    midnight = datetime(2023, 3, 24)
    write_tables(
        tmp_path / "in", fund_requests=[(1, midnight - timedelta(minutes=1), "{}")]
    )
    job.catch_up()
    (previous_day_file,) = (tmp_path / "out").rglob("as_of_date=2023-03-23/part-*")
    original_bytes = previous_day_file.read_bytes()
    # Corrupt the file so that the next batch fails if it reads it.
    previous_day_file.write_bytes(b"x" * len(original_bytes))
    write_tables(tmp_path / "in", 1, fund_requests=[(2, midnight, "{}")])
    job.start().awaitTermination()
    previous_day_file.write_bytes(original_bytes)
    assert job.result().select("first_request_id", "requests").collect() == [(1, 2)]


def test_holder_file_split_across_batches_fails_stream(spark, tmp_path):
    lines = golden.tables()[HOLDER_FEED.table]
    write_tables(tmp_path / "in", 0, holder_lines=lines[:3])
    write_tables(tmp_path / "in", 1, holder_lines=lines[3:])
    with pytest.raises(StreamingQueryException, match="came in two batches"):
        make_job(spark, LatestCustody, tmp_path).catch_up()
