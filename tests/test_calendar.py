"""Test that the calendar includes business dates with no breaks or no usable records.

The holder and the instrument are synthetic.
"""

from datetime import date

import pytest

from tests.support import make_feed_file_rows, make_feed_line, write_tables
from tieout.plans.breaks import (
    break_episodes,
    break_register_upsert,
    break_roll_forward,
)
from tieout.plans.feeds import custody_position_intervals
from tieout.sources.feeds import HOLDER_FEED, OMNIBUS_FEED

THURSDAY, FRIDAY, MONDAY, TUESDAY, WEDNESDAY = (
    date(2023, 3, day) for day in (16, 17, 20, 21, 22)
)
BOOK_QUANTITY_BY_DAY = {THURSDAY: 4, FRIDAY: 3, MONDAY: 5, TUESDAY: 3, WEDNESDAY: 5}


def files(feed, days, *values):
    return [
        row
        for day in days
        for row in make_feed_file_rows(feed, day, [make_feed_line(feed, *values)])
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write inputs with a constant custody quantity of 5, so Monday and Wednesday have no break."""
    return write_tables(
        tmp_path_factory.mktemp("week"),
        persons=[(1, None, "1")],
        securities=[(1, "A", None, None, None, None, None)],
        position_history=[
            (day, 1, 1, quantity, None, str(day))
            for day, quantity in BOOK_QUANTITY_BY_DAY.items()
        ],
        omnibus_lines=files(
            OMNIBUS_FEED, BOOK_QUANTITY_BY_DAY, "", "CDB", "A", "", "", "5"
        ),
        holder_lines=files(HOLDER_FEED, BOOK_QUANTITY_BY_DAY, "1", "", "CDB", "A", "5"),
    )


def test_day_without_breaks_ends_episode(spark, data_dir):
    assert sorted(break_episodes(spark, data_dir).collect()) == [
        ("A", THURSDAY, FRIDAY, 2, 1, 2, 2, False),
        ("A", TUESDAY, TUESDAY, 1, 2, 2, 2, False),
    ]


def test_roll_forward_includes_days_without_breaks(spark, data_dir):
    assert sorted(break_roll_forward(spark, data_dir).collect()) == [
        (THURSDAY, 0, 1, 0, 0, 0, 1),
        (FRIDAY, 1, 0, 0, 1, 0, 1),
        (MONDAY, 1, 0, 1, 0, 0, 0),
        (TUESDAY, 0, 1, 0, 0, 0, 1),
        (WEDNESDAY, 1, 0, 1, 0, 0, 0),
    ]


def test_day_without_breaks_closes_register_entry(spark, data_dir):
    entries = break_register_upsert(spark, data_dir).collect()
    assert entries == [("1", "A", "closed", THURSDAY, TUESDAY, WEDNESDAY, 3, 2, 2)]


def test_interval_spans_missing_file_but_ends_at_record_without_tax_id(spark, tmp_path):
    valid_rows = files(
        HOLDER_FEED, [THURSDAY, MONDAY, WEDNESDAY], "1", "", "CDB", "A", "5"
    )
    no_tax_id_rows = files(HOLDER_FEED, [TUESDAY], "", "", "CDB", "A", "5")
    input_dir = write_tables(tmp_path, holder_lines=valid_rows + no_tax_id_rows)
    intervals = sorted(
        row[3:] for row in custody_position_intervals(spark, input_dir).collect()
    )
    assert intervals == [(THURSDAY, TUESDAY, 2, 5), (WEDNESDAY, None, 1, 5)]
