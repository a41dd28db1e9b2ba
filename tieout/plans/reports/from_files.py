"""End-to-end daily pipeline from custodian feed files to stored reports and text sheets."""

from collections.abc import Sequence
from datetime import date

from tieout.ledgers import Ledgers
from tieout.plans.feeds.ingest import IngestedFeedSource, ingest_feeds
from tieout.plans.reports.daily import MissingFile, find_missing_files, write_dates
from tieout.plans.reports.sheets import publish_stored_reports
from tieout.rules import Rules
from tieout.sources.feed_folder import FeedFolders


def run_from_files(
    source: FeedFolders,
    output_dir: str,
    rules: Rules,
    dates: Sequence[date],
    strict: bool = False,
) -> list[MissingFile]:
    """Process the dates that have all expected files and return the missing files for the rest.

    A date with missing files is skipped without blocking other dates. For complete dates, files
    are ingested into typed tables in ``output_dir/feeds``, reports are computed from those tables
    into ``output_dir/reports``, and ``output_dir/sheets`` is built from the stored reports.
    Rerunning a date overwrites its reports and sheets, even if the new result is empty.
    """
    expected_participants = {
        name: settings.participants for name, settings in source.settings.items()
    }
    missing_files = find_missing_files(source, dates, expected_participants)
    if complete_dates := sorted(
        set(dates) - {file.as_of_date for file in missing_files}
    ):
        ingested_source = IngestedFeedSource(source.books, f"{output_dir}/feeds")
        ingest_feeds(source.inbox, ingested_source.path, complete_dates)
        write_dates(
            Ledgers(ingested_source, rules, complete_dates),
            f"{output_dir}/reports",
            strict,
        )
        publish_stored_reports(
            source.spark,
            f"{output_dir}/reports",
            f"{output_dir}/sheets",
            complete_dates,
        )
    return missing_files
