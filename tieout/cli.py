"""The command line: one subcommand per scheduled job, and ``query`` for the named queries."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tieout.catalog import QUERIES
from tieout.errors import TieoutError
from tieout.ledgers import Ledgers
from tieout.plans.books.storage import load_books
from tieout.plans.breaks.register import update_break_register
from tieout.plans.comparisons import late_postings
from tieout.plans.estimates.sketches import store_holder_sketches
from tieout.plans.feeds.ingest import IngestedFeedSource, ingest_feeds
from tieout.plans.feeds.intervals import PositionHistory
from tieout.plans.feeds.quality import write_quarantine
from tieout.plans.funds.registry import update_registry_history
from tieout.plans.reports.backfill import restate, run_backfill
from tieout.plans.reports.daily import (
    raise_if_files_missing,
    find_missing_files,
    report_digest,
    run_daily,
)
from tieout.plans.reports.from_files import run_from_files
from tieout.plans.reports.sheets import publish_sheets, publish_stored_reports
from tieout.rules import DEFAULT_RULES, Rules
from tieout.session import build_session
from tieout.sinks.exports import export_table
from tieout.sources.database import BookDatabase, DatabaseTable
from tieout.sources.feed_folder import FeedFolders, FeedSettings, Inbox
from tieout.sources.feeds import FEEDS
from tieout.sources.tables import Source, TableFolder
from tieout.streaming.custody import FeedReadiness, LatestCustody, OwnAccountAlerts
from tieout.streaming.positions import BookHoldings, InstrumentDifferences
from tieout.streaming.requests import RequestForwarder, RequestRetries, RequestTraffic

STREAMING_JOBS = {
    "forward-requests": RequestForwarder,
    "request-traffic": RequestTraffic,
    "request-retries": RequestRetries,
    "instrument-differences": InstrumentDifferences,
    "book-holdings": BookHoldings,
    "latest-custody": LatestCustody,
    "feed-readiness": FeedReadiness,
    "own-account-alerts": OwnAccountAlerts,
}

Arguments = argparse.Namespace


def daily(spark: SparkSession, args: Arguments) -> None:
    """Reconcile one business date and write its five reports."""
    source = _build_source(spark, args)
    rules = _build_rules(args)
    expected = {
        name: settings.participants for name, settings in args.feed_settings.items()
    }
    day = run_daily(
        source, args.output, rules, args.business_date, args.strict, expected
    )
    if args.sheets:
        publish_stored_reports(spark, args.output, args.sheets, [day])
    counts = (
        report_digest(spark, args.output, [day]).groupBy("as_of_date", "report").count()
    )
    counts.show(truncate=False)


def daily_from_files(spark: SparkSession, args: Arguments) -> None:
    """Take business dates from the custodian's files to typed tables, reports and sheets."""
    source = _build_source(spark, args)
    rules = _build_rules(args)
    dates = args.dates or [rules.business_date]
    raise_if_files_missing(
        run_from_files(source, args.output, rules, dates, args.strict)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the reports of every complete date that is unfinished or has new input."""
    written = run_backfill(
        _build_source(spark, args),
        args.output,
        _build_rules(args),
        args.first,
        args.last,
    )
    print(f"wrote {len(written)} date(s)", *written)


def restate_reports(spark: SparkSession, args: Arguments) -> None:
    """Correct a backfill's reports for late input, and store which exceptions changed."""
    changes = restate(_build_source(spark, args), args.output, _build_rules(args))
    print("run id", export_table(changes, args.output, "restatements"))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the reports as text sheets, straight from the input."""
    if args.dates:
        raise_if_files_missing(
            find_missing_files(_build_source(spark, args), args.dates)
        )
    publish_sheets(_build_ledgers(spark, args), args.output)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the custodian's text files into typed tables."""
    inbox = Inbox(spark, args.input, args.feed_settings)
    ingest_feeds(inbox, args.output, args.dates, args.participants).show(truncate=False)


def custody_periods(spark: SparkSession, args: Arguments) -> None:
    """Condense the holder files into stored periods of constant quantity."""
    PositionHistory(spark, args.output).rebuild(
        _build_ledgers(spark, args).holder_positions
    )


def custody_as_of(spark: SparkSession, args: Arguments) -> None:
    """Look up any days' custody positions in the stored periods."""
    PositionHistory(spark, args.input).as_of(args.days).write.parquet(args.output)


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Set aside every unusable feed line."""
    write_quarantine(_build_ledgers(spark, args), args.output)


def snapshot_books(spark: SparkSession, args: Arguments) -> None:
    """Copy the book tables into typed storage."""
    load_books(_build_source(spark, args), args.output, args.dates)


def break_register(spark: SparkSession, args: Arguments) -> None:
    """Merge new and changed business dates into the register of holder breaks."""
    update_break_register(_build_ledgers(spark, args), args.output)


def registry_history(spark: SparkSession, args: Arguments) -> None:
    """Merge new and changed registry snapshots into the funds' history."""
    update_registry_history(_build_ledgers(spark, args), args.output)


def late_lots(spark: SparkSession, args: Arguments) -> None:
    """Bring a stored instrument reconciliation up to date with late postings and files."""
    store = late_postings.get_reconciliation_store(spark, args.output)
    source = _build_source(spark, args)
    rules = _build_rules(args)
    late_postings.store_on_time_state(source, rules, store)
    late_postings.apply_late_postings(source, rules, store).show(truncate=False)


def holder_sketches(spark: SparkSession, args: Arguments) -> None:
    """Store the daily summaries from which distinct holders are estimated."""
    store_holder_sketches(_build_ledgers(spark, args), args.output)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    source = TableFolder(spark, args.input, args.files_per_batch)
    STREAMING_JOBS[args.name](source, args.output, _build_rules(args)).start(
        args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show its first rows or store them all."""
    function = QUERIES[args.name]
    options = (
        {"rules": _build_rules(args)}
        if "rules" in inspect.signature(function).parameters
        else {}
    )
    rows = function(spark, args.input, **options)
    if args.output is None:
        rows.show(truncate=False)
    elif args.export:
        print("run id", export_table(rows, args.output, args.name))
    else:
        rows.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile books with custody."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "--run-date": {"required": True, "help": "the day of the run", **day},
        "--dates": {"nargs": "+", "help": "business dates (default: all)", **day},
        "--feed-files": {
            "metavar": "FOLDER",
            "help": "read the feeds from the text files here",
        },
        "--feed-settings": {
            "type": _feed_settings,
            "metavar": "JSON_FILE",
            "help": "per feed: folder, ending, encoding and expected participants",
        },
        "--typed-feeds": {
            "metavar": "FOLDER",
            "help": "read the feeds that ingest stored here",
        },
        "--books-database": {
            "type": _json_file,
            "metavar": "JSON_FILE",
            "help": "read the books over JDBC: url, tables, properties and connections",
        },
        "--strict": {"action": "store_true", "help": "fail on a rejected feed line"},
    }
    sources = ("--feed-files", "--feed-settings", "--typed-feeds", "--books-database")

    def add(
        job: Callable[[SparkSession, Arguments], None],
        *shared: str,
        needs_output: bool = True,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job, run_date=None, dates=None, feed_settings={})
        command.set_defaults(feed_files=None, typed_feeds=None, books_database=None)
        origin = command.add_mutually_exclusive_group(required=True)
        origin.add_argument("--input", metavar="FOLDER")
        command.add_argument("--output", required=needs_output, metavar="FOLDER")
        for name in shared:
            (origin if name == "--books-database" else command).add_argument(
                name, **options[name]
            )
        return command

    command = add(daily, "--run-date", "--strict", *sources)
    command.add_argument(
        "--business-date", help="default: the business day before the run", **day
    )
    command.add_argument(
        "--sheets", metavar="FOLDER", help="also publish the stored reports here"
    )
    command = add(
        daily_from_files,
        "--run-date",
        "--dates",
        "--strict",
        "--feed-settings",
        "--books-database",
    )
    command.add_argument("--feed-files", required=True, **options["--feed-files"])
    command = add(backfill, "--run-date", *sources)
    command.add_argument("--first", default=date.min, **day)
    command.add_argument("--last", default=date.max, **day)
    add(restate_reports, "--run-date", *sources)
    add(publish, "--run-date", "--dates", *sources)
    add(ingest, "--dates", "--feed-settings").add_argument("--participants", nargs="+")
    add(custody_periods, *sources)
    add(custody_as_of).add_argument("--days", nargs="+", required=True, **day)
    add(quarantine, *sources)
    add(snapshot_books, "--dates")
    add(break_register, "--run-date", *sources)
    add(registry_history, *sources)
    add(late_lots, "--run-date", *sources)
    add(holder_sketches, "--dates", *sources)
    command = add(stream, "--run-date")
    command.add_argument("name", choices=STREAMING_JOBS)
    command.add_argument(
        "--every", help='such as "1 minute" (default: stop when caught up)'
    )
    command.add_argument("--files-per-batch", type=int)
    command = add(query, "--run-date", needs_output=False)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--export", action="store_true", help="store by date under a new run id"
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        args.job(build_session(), args)
    except TieoutError as error:
        print(f"tieout: {error}", file=sys.stderr)
        return 1
    return 0


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _feed_settings(path: str) -> dict[str, FeedSettings]:
    settings = _json_file(path)
    if unknown := set(settings) - {feed.name for feed in FEEDS}:
        raise argparse.ArgumentTypeError(f"there is no feed named {min(unknown)}")
    return {name: FeedSettings(**own) for name, own in settings.items()}


def _build_rules(args: Arguments) -> Rules:
    return Rules(args.run_date) if args.run_date else DEFAULT_RULES


def _build_source(spark: SparkSession, args: Arguments) -> Source:
    if database := args.books_database:
        named = database.get("tables", {})
        tables = {ours: DatabaseTable(**theirs) for ours, theirs in named.items()}
        books = BookDatabase(spark, **{**database, "tables": tables})
    else:
        books = TableFolder(spark, args.input)
    if args.typed_feeds:
        return IngestedFeedSource(books, args.typed_feeds)
    return (
        FeedFolders(books, args.feed_files, args.feed_settings)
        if args.feed_files
        else books
    )


def _build_ledgers(spark: SparkSession, args: Arguments) -> Ledgers:
    return Ledgers(_build_source(spark, args), _build_rules(args), args.dates)
