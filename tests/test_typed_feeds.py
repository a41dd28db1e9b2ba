"""Tests for jobs that read the ingested, typed feed tables."""

from tests import golden
from tests.support import write_feed_files
from tieout.ledgers import Ledgers
from tieout.plans.feeds.ingest import IngestedFeedSource, ingest_feeds
from tieout.rules import DEFAULT_RULES
from tieout.sources.feed_folder import Inbox
from tieout.sources.feeds import HOLDER_FEED
from tieout.sources.tables import TableFolder


def test_typed_feeds_are_read_directly_from_ingest_path(spark, golden_dir, tmp_path):
    inbox_dir = write_feed_files(
        tmp_path / "in", HOLDER_FEED, golden.tables()[HOLDER_FEED.table]
    )
    source = IngestedFeedSource(TableFolder(spark, golden_dir), str(tmp_path / "typed"))
    ingest_feeds(Inbox(spark, inbox_dir), source.path)
    input_files = (
        Ledgers(source, DEFAULT_RULES)
        .stage("parsed_holders")
        .parsed_holders.inputFiles()
    )
    assert input_files and all(source.path in path for path in input_files)
