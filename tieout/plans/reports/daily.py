"""The daily job: reconcile one business date and write its five exception reports."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from tieout.errors import MissingFeedError
from tieout.functions.amounts import QUANTITY_TYPE
from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar
from tieout.operators.reports import REPORT_SCHEMAS
from tieout.operators.rows import union_all
from tieout.plans.reports.exceptions import ALL_INPUTS, build_all_reports
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.partitions import replace_partitions
from tieout.sinks.reports import read_report, write_reports
from tieout.sources.feeds import FEEDS, raise_if_lines_rejected
from tieout.sources.schemas import TableSchema, conform_types
from tieout.sources.tables import Source, TableFolder
from tieout.workspace import make_unique_path, run_in_parallel

DIGEST_SCHEMA: TableSchema = {
    "report": "string",
    "as_of_date": "date",
    "instrument_code": "string",
    "client_id": "bigint",
    "security_id": "bigint",
    "account": "string",
    "quantity": QUANTITY_TYPE,
}

# Source column for the digest's quantity, for reports where it has a different name.
DIGEST_QUANTITY_COLUMNS = {
    "fund_breaks": "diff",
    "managed_breaks": "diff",
    "missing_at_custodian": "book_qty",
}


class MissingFile(NamedTuple):
    """An undelivered file. Its name starts with ``*`` if any participant's file is acceptable."""

    as_of_date: date
    feed: str
    file_name: str


def run_daily(
    source: Source,
    output_dir: str,
    rules: Rules,
    business_date: date | None = None,
    strict: bool = False,
    expected: Mapping[str, Sequence[str] | None] | None = None,
) -> date:
    """Reconcile one business date, by default the one before the run date, and return it.

    Nothing is written if `find_missing_files` reports any files or, when ``strict``, if a line is
    rejected. A rerun overwrites that date's reports and leaves other dates unchanged.
    """
    day = business_date or rules.business_date
    raise_if_files_missing(find_missing_files(source, [day], expected))
    write_dates(Ledgers(source, rules, [day]), output_dir, strict)
    return day


def find_missing_files(
    source: Source,
    dates: Sequence[date],
    expected: Mapping[str, Sequence[str] | None] | None = None,
) -> list[MissingFile]:
    """Return the required files that were not delivered for ``dates``.

    ``expected`` maps feed names to the participants that must each deliver a file. A feed that is
    omitted or mapped to ``None`` requires one file from any participant.
    """
    senders, missing = defaultdict(set), []
    # Safe to collect: one row per file for these dates, and participant ids have only five digits.
    for day, participant, feed_name in _list_delivered_files(source, dates).collect():
        senders[day, feed_name].add(participant)
    for day, feed in product(sorted(set(dates)), FEEDS):
        delivered = senders[day, feed.name]
        required = (expected or {}).get(feed.name)
        if required is None:
            required = delivered or ["*"]
        suffix = f"{day:%y%m%d}_{source.named(feed).ending}"
        missing_senders = sorted(set(required) - delivered)
        missing += [
            MissingFile(day, feed.name, f"{sender}_{suffix}")
            for sender in missing_senders
        ]
    return missing


def raise_if_files_missing(missing: Sequence[MissingFile]) -> None:
    """Raise `MissingFeedError` listing every missing file, if there are any."""
    if missing:
        messages = (f"no {feed} file for {day}: {name}" for day, feed, name in missing)
        raise MissingFeedError("; ".join(messages))


def get_complete_dates(source: Source) -> set[date]:
    """Return the dates for which all four feeds have a file."""
    feeds_by_date = (
        _list_delivered_files(source).groupBy("as_of_date").agg(collect_set("feed"))
    )
    return {
        day
        for day, feed_names in feeds_by_date.collect()
        if len(feed_names) == len(FEEDS)
    }


def get_input_dates(source: Source) -> list[date]:
    """Return the sorted dates that have at least one lot or file."""
    return Calendar.of(
        source.read("position_history"), _list_delivered_files(source)
    ).dates


def _list_delivered_files(
    source: Source, dates: Sequence[date] | None = None
) -> DataFrame:
    columns = ("as_of_date", "participant")
    files = {feed.name: source.deliveries(feed, dates) for feed in FEEDS}
    return union_all(
        *(files[name].selectExpr(*columns, f"'{name}' AS feed") for name in files)
    )


def write_dates(ledgers: Ledgers, output_dir: str, strict: bool = False) -> None:
    """Overwrite the report and quarantine partitions for ``ledgers.dates``."""
    rejected_lines = ledgers.stage(*ALL_INPUTS).rejected_lines
    if strict:
        raise_if_lines_rejected(rejected_lines)
    partitions = [(day,) for day in ledgers.dates]
    run_in_parallel(
        ledgers.spark,
        lambda: replace_partitions(
            rejected_lines, f"{output_dir}/quarantine", ["as_of_date"], partitions
        ),
        lambda: write_reports(
            ledgers.spark, build_all_reports(ledgers), output_dir, ledgers.dates
        ),
    )


def report_digest(
    spark: SparkSession, output_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read all stored report rows, projected to the identifying columns in ``DIGEST_SCHEMA``."""
    reports = union_all(
        *(
            read_report(spark, output_dir, name, dates)
            .withColumnRenamed(
                DIGEST_QUANTITY_COLUMNS.get(name, "quantity"), "quantity"
            )
            .withColumn("report", lit(name))
            for name in REPORT_SCHEMAS
        )
    )
    return conform_types(reports, DIGEST_SCHEMA)


def daily_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the daily job and return a digest of every report row it wrote."""
    output_dir = make_unique_path(spark, "reports")
    run_daily(TableFolder(spark, data_dir), output_dir, rules)
    return report_digest(spark, output_dir)
