"""Tests for reading and ingesting custodian files. All records, valid or malformed, are synthetic."""

from datetime import date

import pytest

from tests.support import (
    row_multiset,
    make_feed_file_rows,
    make_feed_line,
    write_feed_files,
    write_tables,
)
from tieout.errors import MissingFeedError, RejectedLinesError
from tieout.plans.feeds import read_holder_positions, read_omnibus_positions
from tieout.plans.feeds.ingest import ingest_feeds
from tieout.plans.feeds.intervals import PositionHistory
from tieout.sources.feed_folder import Inbox, scan_dated_feed
from tieout.sources.feeds import HOLDER_FEED, OMNIBUS_FEED, REGISTRY_FEED

AS_OF_DATE = date(2023, 3, 24)


def make_holder_line(quantity, name="JOÃO"):
    return make_feed_line(HOLDER_FEED, "011.111.111-11", name, "CDB", "AAA", quantity)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rows = [
        row
        for participant in ("60001", "60002")
        for row in make_feed_file_rows(
            HOLDER_FEED,
            AS_OF_DATE,
            [f"ÿ{n}é" * (n % 4) for n in range(1500)],
            participant,
        )
    ]
    inbox_dir = write_feed_files(tmp_path / "in box", HOLDER_FEED, rows)
    lines_df = scan_dated_feed(spark, f"{inbox_dir}/holder", HOLDER_FEED)
    assert row_multiset(lines_df.drop("received_at")) == row_multiset(
        row[:3] for row in rows
    )


def test_filters_files_by_name(spark, tmp_path):
    prefixes = [
        "60001_230324",
        "60002_230324",
        "60001_230323",
        "60001_230230",
        "x60001_230324",
    ]
    rows = [(f"{prefix}_POSITIONS.TXT", 1, "line", None) for prefix in prefixes]
    feed_dir = f"{write_feed_files(tmp_path, OMNIBUS_FEED, rows)}/omnibus"
    assert scan_dated_feed(spark, feed_dir, OMNIBUS_FEED).count() == 3
    filtered_df = scan_dated_feed(
        spark, feed_dir, OMNIBUS_FEED, [AS_OF_DATE], ["60002"]
    )
    assert [row.file_name for row in filtered_df.collect()] == [
        "60002_230324_POSITIONS.TXT"
    ]
    with pytest.raises(MissingFeedError, match="2023-03-22"):
        scan_dated_feed(spark, feed_dir, OMNIBUS_FEED, [date(2023, 3, 22)])


def test_supports_windows_1252_encoding(spark, tmp_path):
    (tmp_path / "60001_230324_POSITIONS.TXT").write_bytes("d’Ávila".encode("cp1252"))
    lines_df = scan_dated_feed(
        spark, str(tmp_path), OMNIBUS_FEED, encoding="windows-1252"
    )
    assert lines_df.first().line_text == "d’Ávila"


def test_rejects_multibyte_encoding(spark, tmp_path):
    (tmp_path / "60001_230324_POSITIONS.TXT").write_bytes("é".encode())
    with pytest.raises(ValueError, match="single-byte"):
        scan_dated_feed(spark, str(tmp_path), OMNIBUS_FEED, encoding="utf-8")


def test_leading_bom_bytes_are_treated_as_data(spark, tmp_path):
    rows = make_feed_file_rows(
        OMNIBUS_FEED, AS_OF_DATE, ["ï»¿", ""]
    ) + make_feed_file_rows(OMNIBUS_FEED, AS_OF_DATE, ["", "ï»¿"], "60002")
    inbox_dir = write_feed_files(tmp_path / "in", OMNIBUS_FEED, rows)
    (tmp_path / "in/omnibus/60003_230324_POSITIONS.TXT").write_bytes(
        b"\xef\xbb\xbfno line end"
    )
    totals_df = ingest_feeds(Inbox(spark, inbox_dir), str(tmp_path / "out"))
    assert totals_df.select("rejected", "accented_chars").collect() == [(1, 1)] * 3


def test_as_of_lookup_reads_stored_intervals(spark, tmp_path):
    monday = date(2023, 3, 27)
    tuesday = date(2023, 3, 28)
    rows = make_feed_file_rows(
        HOLDER_FEED, AS_OF_DATE, [make_holder_line("1")]
    ) + make_feed_file_rows(HOLDER_FEED, tuesday, [make_holder_line("2")])
    positions_df = read_holder_positions(
        spark, write_tables(tmp_path / "in", holder_lines=rows)
    )
    PositionHistory(spark, str(tmp_path / "out")).rebuild(positions_df)
    lookup_dates = [date(2023, 3, 1), monday, monday, tuesday, date(2030, 1, 1)]
    result_df = PositionHistory(spark, str(tmp_path / "out")).as_of(lookup_dates)
    assert not any("holder_lines" in path for path in result_df.inputFiles())
    assert row_multiset(
        result_df.select("lookup_date", "quantity", "file_date")
    ) == row_multiset(
        [(monday, 1, AS_OF_DATE), (tuesday, 2, tuesday), (lookup_dates[-1], 2, tuesday)]
    )


def test_reingesting_file_overwrites_only_its_rows(spark, tmp_path):
    inbox_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_feed_files(
        inbox_dir,
        HOLDER_FEED,
        make_feed_file_rows(
            HOLDER_FEED,
            AS_OF_DATE,
            [make_holder_line("1,5"), "", make_holder_line("x")],
        ),
    )
    write_feed_files(
        inbox_dir,
        HOLDER_FEED,
        make_feed_file_rows(
            HOLDER_FEED, AS_OF_DATE, [make_holder_line("7", "ANA")], "00002"
        ),
    )
    (inbox_dir / "holder/60003_230324_HOLDERS.TXT").touch()
    assert row_multiset(
        ingest_feeds(Inbox(spark, str(inbox_dir)), output_dir)
    ) == row_multiset(
        [
            ("holder", "60001_230324_HOLDERS.TXT", AS_OF_DATE, 1, 1, 1.5, 2),
            ("holder", "00002_230324_HOLDERS.TXT", AS_OF_DATE, 1, 0, 7, 0),
            ("holder", "60003_230324_HOLDERS.TXT", AS_OF_DATE, 0, 0, 0, 0),
        ]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert quarantine_df.select("feed", "line_no", "reason").collect() == [
        ("holder", 4, "bad_quantity")
    ]

    write_feed_files(
        inbox_dir,
        HOLDER_FEED,
        make_feed_file_rows(
            HOLDER_FEED, AS_OF_DATE, [make_holder_line("2"), make_holder_line("3")]
        ),
    )
    totals_df = ingest_feeds(
        Inbox(spark, str(inbox_dir)), output_dir, participants=["60001"]
    )
    assert totals_df.collect() == [
        ("holder", "60001_230324_HOLDERS.TXT", AS_OF_DATE, 2, 0, 5, 2)
    ]
    stored_df = spark.read.parquet(f"{output_dir}/holder").select(
        "tax_id", "holder_name", "quantity"
    )
    expected = [("JOÃO", 2), ("JOÃO", 3), ("ANA", 7)]
    assert row_multiset(stored_df) == row_multiset(
        ("01111111111", *row) for row in expected
    )
    assert not list((tmp_path / "out/quarantine").rglob("part-*"))


def test_control_totals_include_empty_registry_file(spark, tmp_path):
    inbox_dir = write_feed_files(
        tmp_path / "in",
        REGISTRY_FEED,
        make_feed_file_rows(REGISTRY_FEED, AS_OF_DATE, []),
    )
    totals_df = ingest_feeds(Inbox(spark, inbox_dir), str(tmp_path / "out"))
    assert totals_df.collect() == [
        ("registry", "60001_230324_REGISTRY.TXT", AS_OF_DATE, 0, 0, 0, 0)
    ]


def test_strict_mode_ignores_headers_trailers_and_unrecognized_files(spark, tmp_path):
    rows = make_feed_file_rows(
        HOLDER_FEED, AS_OF_DATE, [make_holder_line("1")]
    ) + make_feed_file_rows(HOLDER_FEED, AS_OF_DATE, ["cut"], name="copy.tmp")
    truncated_rows = make_feed_file_rows(OMNIBUS_FEED, AS_OF_DATE, ["a;b"])
    input_dir = write_tables(tmp_path, holder_lines=rows, omnibus_lines=truncated_rows)
    assert read_holder_positions(spark, input_dir, strict=True).count() == 1
    assert read_omnibus_positions(spark, input_dir).isEmpty()
    with pytest.raises(RejectedLinesError, match="field_count"):
        read_omnibus_positions(spark, input_dir, strict=True)
